"""Materialize intermediate results in the shared checkpoint directory, where they survive executor loss."""

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from crashline.session import is_small, settings
from crashline.sinks.files import Folder, generate_unique_id, write_parquet

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Parquet options for rows up to megabytes in size. Row groups are kept small, as readers batch thousands of rows.
LARGE_VALUE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    location = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if location:
        return location
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crashline-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted on application exit."""
    return Folder(spark, get_checkpoint_dir(spark)).make(
        f"crashline-{label}-{generate_unique_id()}", until_exit=True
    )


def materialize_with_count(
    rows: DataFrame, label: str, **options: str
) -> tuple[DataFrame, int]:
    """Materialize `rows` as a scratch Parquet table and return it with its row count.

    Unlike a checkpoint, Parquet gives downstream steps accurate size statistics and supports column pruning.
    """
    path = f"{create_scratch_dir(rows.sparkSession, label)}/rows"
    count = write_parquet(rows, path, **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), count


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    return materialize_with_count(rows, label, **options)[0]


def materialize_if_needed(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` for reuse, unless the data is small enough that recomputing it is cheaper."""
    return rows if is_small(rows) else materialize(rows, label)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes each query's shuffle files as soon as its result is written."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
