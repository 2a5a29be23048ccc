"""Helpers for folders and small files on any Hadoop-compatible file system."""

import posixpath
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr


def generate_unique_id() -> str:
    """Generate a random ID to avoid name collisions between runs."""
    return uuid.uuid4().hex[:12]


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> int:
    """Write `rows` as Parquet and return the row count without a second pass. `path` must not already exist."""
    observation = Observation()
    observed_df = rows.observe(observation, expr("count(*) AS rows"))
    observed_df.write.options(**options).parquet(path, partitionBy=partition_by)
    return observation.get["rows"]


class Folder:
    """A folder on local disk, HDFS or an object store, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_of(str(location))
        self._storage = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._storage.makeQualified(path).toString()

    def path(self, name: str) -> str:
        return posixpath.join(self.location, name)

    def _child(self, name: str):
        return self._path_of(self.path(name))

    def make(self, name: str, until_exit: bool = False) -> str:
        """Create a subfolder. With `until_exit`, it must not already exist and is deleted on application exit."""
        child = self._child(name)
        if until_exit and self._storage.exists(child):
            raise FileExistsError(self.path(name))
        self._storage.mkdirs(child)
        if until_exit:
            self._storage.deleteOnExit(child)
        return self.path(name)

    def exists(self, name: str) -> bool:
        return self._storage.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._storage.globStatus(self._child(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None if nothing matches."""
        statuses = self._storage.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def size(self, name: str) -> int:
        return self._storage.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise FileExistsError if it already exists."""
        target = self._child(name)
        temp_path = self._path_of(
            target.getParent(), f".{generate_unique_id()}.partial"
        )
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._storage.exists(target) or not self._storage.rename(temp_path, target):
            raise FileExistsError(self.path(name))
