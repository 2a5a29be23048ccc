"""Write streams to tables with exactly-once semantics.

Reports can arrive years late and duplicates at any time, so no watermark could evict state without changing
the result. Per-crash state is stored in RocksDB, where a micro-batch accesses only its own keys.
Each batch commits to the result tables once: a batch that is replayed after a restart is detected and not reapplied.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crashline.session import settings
from crashline.sinks.versioned import Draft, VersionedFolder

LAST_BATCH = "last_batch"

# Defaults that apply unless the session overrides them.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files in `input_dir` as a stream. Files are expected to arrive in delivery order."""
    return spark.readStream.schema(schema).parquet(str(input_dir))


def follow(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a `foreachBatch` query at an interval such as '1 minute'; without one, process available data and stop."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)


class LiveTable(ABC):
    """A table maintained by one streaming query and stored under `location` with the query's checkpoint."""

    def __init__(self, spark: SparkSession, location: str):
        self.folder = VersionedFolder(spark, location)

    def follow(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        spark = stream.sparkSession
        with settings(
            spark,
            {
                key: spark.conf.get(key, default)
                for key, default in _ROCKSDB_STATE_CONF.items()
            },
        ):
            return follow(
                self.changes(stream),
                self._apply_once,
                self.folder.root.path("_checkpoint"),
                trigger_interval,
            )

    @abstractmethod
    def changes(self, feed: DataFrame) -> DataFrame:
        """Transform the feed into a stream of changes. The transformation may be stateful."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        """Apply one micro-batch of changes to `draft`."""

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.folder.draft() as draft:
            if batch_id <= draft.notes.get("batch_id", -1):
                # The batch is already committed, but it must still be executed for the state store to advance.
                batch_df.write.format("noop").mode("append").save()
            elif draft.replace(LAST_BATCH, batch_df):
                self.apply(draft.read(batch_df.schema, LAST_BATCH), draft)
                draft.notes["batch_id"] = batch_id


def net_totals(deltas: Sequence[DataFrame], value_col: str) -> DataFrame:
    """Sum the signed `value_col` grouped by all other columns, dropping groups that net to zero."""
    combined = reduce(DataFrame.unionByName, deltas)
    group_cols = [name for name in combined.columns if name != value_col]
    return (
        combined.groupBy(*group_cols)
        .agg(F.sum(value_col).alias(value_col))
        .filter(col(value_col) != 0)
    )
