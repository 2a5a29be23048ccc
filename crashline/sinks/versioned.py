"""Atomic, versioned commits across multiple Parquet datasets.

A job writes only to new subfolders, then commits by creating a small manifest that lists the current ones:

    <root>/v00000002-rows-<token>/...      written by the second commit
    <root>/_versions/00000002.json         {"datasets": {"rows": [...]}, "notes": {...}}

If a job stops before committing, the previous version stays current. Nothing is overwritten or deleted, so
readers get snapshot isolation. Each folder supports one writer at a time. A writer fails if its version already
exists, but this is a best-effort check rather than a lock: not every store supports exclusive file creation.
"""

import copy
import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crashline.sinks.files import Folder, generate_unique_id, write_parquet

MAX_FOLDERS = 32


@dataclass
class Version:
    """A snapshot of a `VersionedFolder`. Version 0 is the empty state before the first commit."""

    spark: SparkSession
    root: Folder
    number: int
    datasets: dict[str, list[str]]
    notes: dict

    def folders(self, *names: str, after: int = 0) -> list[str]:
        """List the named datasets' subfolders, optionally only those written or compacted after a given version."""
        min_prefix = _version_prefix(after + 1)
        return [
            folder
            for name in names
            for folder in self.datasets.get(name, [])
            if folder >= min_prefix
        ]

    def read(self, schema: StructType | str, *names: str, after: int = 0) -> DataFrame:
        paths = [self.root.path(folder) for folder in self.folders(*names, after=after)]
        if not paths:
            # The always-false filter lets the optimizer prune scans and joins of this empty DataFrame.
            return self.spark.createDataFrame([], schema).filter("false")
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class Draft(Version):
    """The next, uncommitted version. It reads its own writes, which are not yet visible to other readers."""

    def append(self, name: str, rows: DataFrame, **options: str) -> int:
        """Append `rows` to a dataset and return the number of rows written."""
        folder = self._new_folder(name)
        count = write_parquet(rows, self.root.path(folder), **options)
        self.datasets[name] = self.folders(name) + ([folder] if count else [])
        return count

    def replace(self, name: str, rows: DataFrame, **options: str) -> int:
        """Replace a dataset with `rows`, which may be derived from it, and return the number of rows written."""
        self.clear(name)
        return self.append(name, rows, **options)

    def clear(self, *names: str) -> None:
        """Remove datasets from this version. Their files are retained for readers of earlier versions."""
        for name in names:
            self.datasets.pop(name, None)

    def added(self, schema: StructType | str, name: str) -> DataFrame:
        """Return the rows that this draft has written to a dataset."""
        return self.read(schema, name, after=self.number - 1)

    def append_split(
        self,
        rows: DataFrame,
        column: str,
        write: Callable[[DataFrame, str], int] | None = None,
    ) -> int:
        """Append each row to the dataset named by its value in `column`, using a single partitioned write.

        A custom `write` function must use `column` as its first partition column.
        """
        folder = self._new_folder("split")
        count = (write or partial(write_parquet, partition_by=column))(
            rows, self.root.path(folder)
        )
        for partition in self.root.names(f"{folder}/{column}=*"):
            name = partition.removeprefix(f"{column}=")
            self.datasets[name] = [*self.folders(name), f"{folder}/{partition}"]
        return count

    def merge_small_folders(self) -> None:
        """Compact the smaller half of a dataset's folders into one when it exceeds MAX_FOLDERS, e.g. in streaming."""
        for name in [
            name
            for name, folders in self.datasets.items()
            if len(folders) > MAX_FOLDERS
        ]:
            by_size = sorted(self.datasets[name], key=self.root.size, reverse=True)
            self.datasets[name], to_compact = (
                by_size[: MAX_FOLDERS // 2],
                by_size[MAX_FOLDERS // 2 :],
            )
            df = self.spark.read.parquet(
                *map(self.root.path, to_compact),
                mergeSchema=True,
                recursiveFileLookup=True,
            )
            self.append(name, df)

    def _new_folder(self, name: str) -> str:
        return f"{_version_prefix(self.number)}-{name}-{generate_unique_id()}"


class VersionedFolder:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)
        self._newest = 0

    def latest(self) -> Version:
        """Return the latest committed version. Manifests are listed once; later calls only probe for newer ones."""
        number = self._newest
        if not (number and self.root.exists(_manifest_path(number))):
            number = int(
                (self.root.last_name("_versions/*.json") or "0").removesuffix(".json")
            )
        while self.root.exists(_manifest_path(number + 1)):
            number += 1
        self._newest = number
        manifest = (
            json.loads(self.root.read_text(_manifest_path(number)))
            if number
            else {"datasets": {}, "notes": {}}
        )
        return Version(self.spark, self.root, number, **manifest)

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Yield a draft of the next version, and commit it if the block modifies it and does not raise."""
        base = self.latest()
        draft = Draft(
            self.spark,
            self.root,
            base.number + 1,
            dict(base.datasets),
            copy.deepcopy(base.notes),
        )
        yield draft
        draft.merge_small_folders()
        datasets = {
            name: folders for name, folders in draft.datasets.items() if folders
        }
        if (datasets, draft.notes) != (base.datasets, base.notes):
            manifest = json.dumps(
                {"datasets": datasets, "notes": draft.notes}, indent=1, sort_keys=True
            )
            self.root.create_text(_manifest_path(draft.number), manifest)


def _version_prefix(number: int) -> str:
    return f"v{number:08d}"


def _manifest_path(number: int) -> str:
    return f"_versions/{number:08d}.json"
