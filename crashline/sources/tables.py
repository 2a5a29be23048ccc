"""Read the input tables in a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from crashline import schemas

SCHEMAS = {
    "crash_events": schemas.CRASHES,
    "crash_people": schemas.PEOPLE,
    "crash_feed": schemas.CRASH_FEED,
    "people_feed": schemas.PEOPLE_FEED,
    "crash_files": schemas.EXPORT_FILES,
    "people_files": schemas.EXPORT_FILES,
    "export_blocks": schemas.EXPORT_BLOCKS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crash_events")


def read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crash_people")


def read_landing_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the crash and people landing tables."""
    return read_crashes(spark, data_dir), read_people(spark, data_dir)
