"""Storage layout of the landing tables, optimised for access by crash id.

Most rows are bucketed by crash id (`settled`) and partitioned by year so that a cutoff prunes older files.
Bucketed data supports joins, aggregations and lookups without a shuffle. The remaining rows are stored unbucketed
(`loose`): recent batches awaiting compaction, and rows with null ids or hot keys that would skew a bucket.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    expr,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from crashline.operators.sieve import split_by_possible_match
from crashline.operators.skew import build_hot_key_predicate, row_salt
from crashline.schemas import CRASH_ID, ROW_ID
from crashline.session import held_setting, shuffle_partitions, will_be_broadcast
from crashline.sinks.buckets import read_bucketed, write_bucketed
from crashline.sinks.files import Folder
from crashline.sinks.versioned import Draft, Version, VersionedFolder

_SETTLED, _LOOSE = "settled", "rows"
_FILE_OPTIONS = {
    "compression": "zstd",
    f"parquet.bloom.filter.enabled#{CRASH_ID}": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


@dataclass(frozen=True)
class BucketedRows:
    """A table's rows, split into a part Spark knows is bucketed and an unbucketed part. An id may appear in both."""

    settled: DataFrame
    loose: DataFrame


@dataclass(frozen=True)
class CompactionResult:
    """File and row counts for a compaction. `rows_before` includes superseded rows that were still stored."""

    files_before: int
    files_after: int
    rows_before: int
    rows_after: int


class StoredRows(ABC):
    """Versioned row storage for a landing table. `landed_in` holds the version that added each row."""

    schema: StructType

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, location)

    def rows(self, version: Version | None = None, after: int = 0) -> DataFrame:
        """Return the rows of a version (the latest by default), optionally only those added since version `after`."""
        version = version or self.folder.latest()
        current_rows = self._current(
            self._stored(version, _SETTLED, _LOOSE, after=after), version
        )
        return current_rows.filter(f"landed_in > {after}") if after else current_rows

    def by_crash_id(self, version: Version | None = None) -> BucketedRows:
        version = version or self.folder.latest()
        bucketed = version.read(self.schema)
        buckets = version.notes.get("buckets")
        for folder in version.folders(_SETTLED):
            bucketed = read_bucketed(
                self.spark, version.root.path(folder), self.schema, CRASH_ID, buckets
            )
        unbucketed = self._stored(version, _LOOSE)
        return BucketedRows(
            self._current(bucketed, version, buckets),
            self._current(unbucketed, version),
        )

    def find(self, *crash_ids: str) -> DataFrame:
        """Look up rows for a few crash ids. The filter is pushed down for bucket pruning and data skipping."""
        table = self.by_crash_id()
        return table.settled.union(table.loose).filter(col(CRASH_ID).isin(*crash_ids))

    def seed(self, rows: DataFrame) -> int:
        """Initialise the table with a copy of rows ingested elsewhere."""
        with self._first_draft() as draft:
            return self._store(draft, rows.drop("landed_in"), settle=True)

    def adopt(self, location: str) -> None:
        """Initialise the table by referencing existing Parquet files, which must not change until `compact` copies them."""
        with self._first_draft() as draft:
            draft.notes["adopted"] = Folder(self.spark, location).location

    def compact(self) -> CompactionResult:
        """Rewrite all batches into the bucketed layout, dropping superseded rows. Audit logs are unchanged.

        Already bucketed rows are not reshuffled unless the number of buckets changes.
        """
        with self.folder.draft() as draft:
            before_df = self._stored(draft, _SETTLED, _LOOSE)
            current_rows = self._current(before_df, draft)
            has_superseded = _has_superseded_rows(draft)
            existing = (
                self.by_crash_id(draft)
                if draft.notes.get("buckets") == shuffle_partitions(self.spark)
                else None
            )
            draft.clear(_SETTLED, _LOOSE)
            draft.notes.pop("adopted", None)
            draft.notes["compacted_in"] = draft.number
            rows_after = self._settle(
                draft, current_rows, _null_or_hot_id_condition(before_df), existing
            )
            after_df = self._stored(draft, _SETTLED, _LOOSE)
        rows_before = before_df.count() if has_superseded else rows_after
        return CompactionResult(
            len(before_df.inputFiles()),
            len(after_df.inputFiles()),
            rows_before,
            rows_after,
        )

    @abstractmethod
    def _without_superseded(
        self, rows: DataFrame, version: Version, after: int
    ) -> DataFrame:
        """Exclude rows marked in the "superseded" dataset since version `after`."""

    @abstractmethod
    def _superseded_keys(self, version: Version, after: int) -> DataFrame:
        """Return keys, as a subset of the table's columns, covering every row that `_without_superseded` removes."""

    def _stored(self, version: Version, *datasets: str, after: int = 0) -> DataFrame:
        stored_rows = version.read(self.schema, *datasets, after=after)
        if "adopted" not in version.notes:
            return stored_rows
        external_rows = self.spark.read.schema(self.schema).parquet(
            version.notes["adopted"]
        )
        return stored_rows.union(external_rows.withColumn("landed_in", expr("1L")))

    def _current(
        self, rows: DataFrame, version: Version, buckets: int | None = None
    ) -> DataFrame:
        """Exclude superseded rows. Only possible matches are shuffled, then rebucketed if `buckets` is set."""
        if not _has_superseded_rows(version):
            return rows
        last_compaction = compacted_in(version)
        superseded_keys = self._superseded_keys(version, last_compaction)
        if will_be_broadcast(superseded_keys):
            return self._without_superseded(rows, version, last_compaction).select(
                *self.schema.names
            )
        candidate_rows, unmatched_rows = split_by_possible_match(rows, superseded_keys)
        retained_rows = self._without_superseded(
            candidate_rows, version, last_compaction
        ).select(*self.schema.names)
        return (
            _union_bucketed(unmatched_rows, retained_rows, buckets)
            if buckets
            else unmatched_rows.union(retained_rows)
        )

    @contextmanager
    def _first_draft(self) -> Iterator[Draft]:
        with self.folder.draft() as draft:
            if draft.number > 1:
                raise ValueError(
                    f"{self.folder.root.location} already holds a landing table"
                )
            yield draft

    def _store(
        self,
        draft: Draft,
        rows: DataFrame,
        settle: bool = False,
        ids: DataFrame | None = None,
    ) -> int:
        """Append rows with a sort and Bloom filter on crash id. `settle` buckets them only if no bucketed data exists.

        If `rows` is expensive to compute, pass `ids`, a superset of its crash ids, for hot key detection.
        """
        source_exprs = {"landed_in": draft.number} | {
            name: name for name in rows.columns
        }
        rows = rows.selectExpr(
            *(
                f"cast({source_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            )
        )
        if not settle or draft.folders(_SETTLED):
            # Unlike bucketing, rebalancing splits a partition that is skewed by a hot key.
            clustered = rows.hint("rebalance", CRASH_ID).sortWithinPartitions(CRASH_ID)
            return draft.append(_LOOSE, clustered, **_FILE_OPTIONS)
        return self._settle(
            draft, rows, _null_or_hot_id_condition(rows if ids is None else ids)
        )

    def _settle(
        self,
        draft: Draft,
        rows: DataFrame,
        is_null_or_hot: Column,
        existing: BucketedRows | None = None,
    ) -> int:
        """Write rows into buckets, storing null and hot keys separately. `existing` is the same data in its current layout."""
        buckets = draft.notes["buckets"] = shuffle_partitions(self.spark)
        partition_cols = {
            "dataset": when(is_null_or_hot, _LOOSE).otherwise(_SETTLED),
            "year": regexp_extract(
                col("crash_date").cast("string"), "^20[0-9][0-9]", 0
            ),
        }
        write = partial(
            write_bucketed,
            key=CRASH_ID,
            buckets=buckets,
            partition_by=list(partition_cols),
            **_FILE_OPTIONS,
        )

        def append(df: DataFrame) -> int:
            return draft.append_split(df.withColumns(partition_cols), "dataset", write)

        def repartition_with_salt(df: DataFrame) -> DataFrame:
            return df.repartition(
                buckets,
                when(is_null_or_hot, row_salt(df).cast("string")).otherwise(
                    col(CRASH_ID)
                ),
            )

        if existing is None:
            return append(repartition_with_salt(rows))
        # Force a bucketed scan; by default Spark only uses one for joins and aggregations.
        with held_setting(
            self.spark, "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"
        ):
            # A newly hot key has few bucketed rows, so the task that reads their bucket can write them directly.
            merged_count = append(
                _union_bucketed(
                    existing.settled, existing.loose.filter(~is_null_or_hot), buckets
                )
            )
        return merged_count + append(
            repartition_with_salt(existing.loose.filter(is_null_or_hot))
        )


def compacted_in(version: Version) -> int:
    """Return the version number of the last compaction, or 0 if the table has never been compacted."""
    return version.notes.get("compacted_in", 0)


def _has_superseded_rows(version: Version) -> bool:
    return bool(version.folders("superseded", after=compacted_in(version)))


def _null_or_hot_id_condition(rows: DataFrame) -> Column:
    """Build a predicate for null and hot crash ids. It only affects layout, so `rows` may include superseded rows."""
    is_hot = build_hot_key_predicate(rows, col(CRASH_ID))
    return col(CRASH_ID).isNull() | (lit(False) if is_hot is None else is_hot)


def _union_bucketed(
    bucketed: DataFrame, unbucketed: DataFrame, buckets: int
) -> DataFrame:
    """Union with one partition per bucket. Spark only detects the co-partitioning if the shuffled side comes first."""
    return unbucketed.repartition(buckets, CRASH_ID).union(bucketed)


def summarise_ids(
    requests: DataFrame, crashes: BucketedRows, people: BucketedRows
) -> DataFrame:
    """Summarise both landing tables for each distinct, non-blank crash id in `requests`, including unmatched ids.

    Requests are shuffled to match the buckets. Unbucketed rows are clustered by id, so partial aggregation
    reduces them before any shuffle.
    """

    def with_summary(
        ids: DataFrame, table: BucketedRows, summary_col: str, value_col: str
    ) -> DataFrame:
        summary = expr(
            f"named_struct('rows', count(*), 'least', min({value_col}), 'greatest', max({value_col}))"
        )
        for part_name, rows in vars(table).items():
            ids = ids.join(
                rows.groupBy(CRASH_ID).agg(summary.alias(part_name)), CRASH_ID, "left"
            )
        return ids.withColumn(summary_col, array_compact(array(*vars(table)))).drop(
            *vars(table)
        )

    def sum_row_counts(summary_col: str) -> Column:
        return expr(f"aggregate({summary_col}.rows, 0L, (total, rows) -> total + rows)")

    ids = requests.select(CRASH_ID).filter(f"{CRASH_ID} != ''").distinct()
    return with_summary(
        with_summary(ids, crashes, "crashes", ROW_ID), people, "people", "crash_date"
    ).select(
        CRASH_ID,
        sum_row_counts("crashes").alias("crash_rows"),
        array_min("crashes.least").alias("first_row_id"),
        sum_row_counts("people").alias("people_rows"),
        array_min("people.least").alias("first_person_date"),
        array_max("people.greatest").alias("last_person_date"),
    )
