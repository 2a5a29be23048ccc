"""Read and write Parquet data bucketed by a key, so Spark can join and group on that key without a shuffle.

Bucketing metadata exists only in the catalog, so each read and write temporarily registers the folder as an
external table. Dropping an external table does not delete its files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from crashline.functions.literals import quoted
from crashline.sinks.files import generate_unique_id


def write_bucketed(
    rows: DataFrame,
    path: str,
    key: str,
    buckets: int,
    partition_by: Sequence[str],
    **options: str,
) -> int:
    """Write `rows` bucketed and sorted by `key`, and return the row count. `path` must not already exist."""
    observation = Observation()
    writer = rows.observe(observation, expr("count(*) AS rows")).write.partitionBy(
        *partition_by
    )
    with _temporary_table(rows.sparkSession) as table:
        writer.bucketBy(buckets, key).sortBy(key).saveAsTable(
            table, format="parquet", path=path, **options
        )
    return observation.get["rows"]


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, buckets: int
) -> DataFrame:
    with _temporary_table(spark) as table:
        spark.sql(
            f"""CREATE TABLE {table} ({schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup true)
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION {quoted(path)}"""
        )
        return spark.table(table)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table = f"crashline_buckets_{generate_unique_id()}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
