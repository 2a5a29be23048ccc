"""Publish Parquet folders as external tables in the Spark catalog."""

import atexit
import logging
import re
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from crashline.functions.literals import quoted
from crashline.sinks.files import generate_unique_id
from crashline.sinks.versioned import Version

log = logging.getLogger(__name__)

_OWNERSHIP_MARKER = "Published by crashline"


def validate_identifier(name: str) -> str:
    """Return a database or table name, raising ValueError if it is not a plain, unquoted SQL identifier."""
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", name, re.ASCII):
        raise ValueError(f"not a plain database or table name: {name!r}")
    return name


def ensure_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create the database if it does not exist."""
    location_clause = f"LOCATION {quoted(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {validate_identifier(name)} {location_clause}"
    )


def temporary_database_name(spark: SparkSession) -> str:
    """Generate a unique database name. With a persistent catalog, the database is dropped when Python exits."""
    name = f"traffic_{generate_unique_id()}"

    def try_drop_database() -> None:
        with suppress(Py4JError, PySparkException):
            spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")

    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        atexit.register(try_drop_database)
    return name


def publish_table(version: Version, name: str, schema: StructType) -> None:
    """Register `name` as an external table over all datasets of `version`, creating its database if needed.

    A previously published table with the same schema has its location updated, which is atomic for readers.
    Any other table of that name is renamed rather than dropped, since dropping could delete its files.
    """
    spark = version.spark
    database = validate_identifier(name).rpartition(".")[0]
    if database:
        ensure_database(spark, database, version.root.path("database"))
    location = _location(version)
    if spark.catalog.tableExists(name):
        if (
            spark.catalog.getTable(name).description == _OWNERSHIP_MARKER
            and spark.table(name).schema == schema
        ):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted(location)}")
            return
        backup_name = f"{name}_before_{generate_unique_id()}"
        spark.sql(f"ALTER TABLE {name} RENAME TO {backup_name}")
        log.warning("the earlier table %s is now %s", name, backup_name)
    columns = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    spark.sql(
        f"""CREATE TABLE {name} ({columns}) USING parquet OPTIONS (recursiveFileLookup true)
            COMMENT '{_OWNERSHIP_MARKER}' LOCATION {quoted(location)}"""
    )


def _location(version: Version) -> str:
    """Return a single folder if one write produced the whole version, otherwise a brace glob that Spark expands."""
    root = version.root
    folders = version.folders(*version.datasets)
    if not folders:
        return root.make("empty")
    base_dir = folders[0].partition("/")[0]
    partition_dirs = {
        f"{base_dir}/{partition}" for partition in root.names(f"{base_dir}/*=*")
    } or {base_dir}
    return root.path(
        base_dir if partition_dirs == set(folders) else "{" + ",".join(folders) + "}"
    )
