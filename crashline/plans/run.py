"""End-to-end pipeline: ingest export files into landing tables, build incidents and write reports."""

import logging
import tomllib
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crashline.operators.summaries import with_sort_position
from crashline.plans.cleaning import DEFAULT_CUTOFF
from crashline.plans.incidents import (
    DEFAULT_TABLE,
    TABLE_NAME,
    IncidentsTable,
    Published,
    build_incidents_from_landing,
)
from crashline.plans.landing import CrashLanding, PeopleLanding
from crashline.reports.folder import ReportFolder
from crashline.schemas import INCIDENTS
from crashline.session import run_in_parallel
from crashline.sinks.catalog import temporary_database_name
from crashline.sinks.database import Database
from crashline.sinks.scratch import materialize_with_count, create_scratch_dir
from crashline.sources.exports import FILE_ORDER, read_exports

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Inputs, outputs and cutoff for a pipeline run.

    Files are ingested in `file_order` ("name" or "time"), in up to `instalments` separately committed batches.
    With `replace_people`, a new export replaces the people rows loaded under the same file name; otherwise it is
    appended. With `to_database`, incidents are also copied to the relational database configured on the session.
    """

    crash_exports: str
    people_exports: str
    warehouse: str
    table: str = DEFAULT_TABLE
    cutoff: date = DEFAULT_CUTOFF
    file_order: str = "name"
    replace_people: bool = True
    instalments: int = 1
    to_database: bool = False

    @classmethod
    def from_toml(cls, path: str) -> "RunSettings":
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))


class RunStopped(Exception):
    """Raised when a run stops with files still pending. Rerun with the same settings to resume."""


class Warehouse:
    """The tables of one deployment, stored under a common root directory."""

    def __init__(self, spark: SparkSession, location: str, table: str = DEFAULT_TABLE):
        self.location = str(location)
        self.crashes = CrashLanding(spark, f"{location}/crashes")
        self.people = PeopleLanding(spark, f"{location}/people")
        self.incidents = IncidentsTable(spark, f"{location}/incidents", table)
        self.reports = ReportFolder(spark, f"{location}/reports")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse with its own database, scoped to the lifetime of the application."""
        return cls(
            spark,
            create_scratch_dir(spark, "warehouse"),
            f"{temporary_database_name(spark)}.{TABLE_NAME}",
        )


def load_incidents(
    spark: SparkSession, settings: RunSettings, stop_after: int | None = None
) -> Published:
    """Ingest unprocessed exports, oldest first, and then overwrite the incidents table.

    With `stop_after`, for instance to fit a maintenance window, the run raises `RunStopped` after that many
    batches if more remain. Nothing is published until ingestion is complete.
    """
    warehouse = Warehouse(spark, settings.warehouse, settings.table)
    crash_batches, people_batches = (
        _split_into_batches(
            table.unseen_files(read_exports(spark, exports_path, settings.file_order)),
            settings.instalments,
        )
        for table, exports_path in (
            (warehouse.crashes, settings.crash_exports),
            (warehouse.people, settings.people_exports),
        )
    )
    ingest_people = partial(
        warehouse.people.land_files, replace=settings.replace_people
    )
    num_batches = max(len(crash_batches), len(people_batches))
    for batch_index in range(num_batches):
        if batch_index == stop_after:
            raise RunStopped(f"landed {stop_after} of {num_batches} instalments")
        pending = [
            (warehouse.crashes.land_files, crash_batches[batch_index:]),
            (ingest_people, people_batches[batch_index:]),
        ]
        run_in_parallel(
            spark,
            *(partial(ingest, batches[0]) for ingest, batches in pending if batches),
        )
    return warehouse.incidents.replace(
        build_incidents_from_landing(
            warehouse.crashes, warehouse.people, settings.cutoff
        )
    )


def run_all(
    spark: SparkSession, settings: RunSettings, stop_after: int | None = None
) -> Published:
    """Load the incidents and write all reports. The run ends early if a step fails or publishes no rows."""
    result = load_incidents(spark, settings, stop_after)
    if result.succeeded:
        warehouse = Warehouse(spark, settings.warehouse, settings.table)
        incidents = warehouse.incidents.read()
        warehouse.reports.write(incidents)
        if settings.to_database:
            publish_to_database(incidents, Database.from_session(spark))
    return result


def publish_to_database(
    incidents: DataFrame, database: Database, table: str = TABLE_NAME
) -> Published:
    """Overwrite the incidents table in a relational database, creating the database if it does not exist."""
    database.create()
    rows_written, values_rounded = database.replace_table(table, incidents)
    return Published(
        table, rows_written, succeeded=rows_written > 0, values_rounded=values_rounded
    ).logged()


def read_from_database(database: Database, table: str = TABLE_NAME) -> DataFrame:
    return database.read_table(table, INCIDENTS, split=("crash_hour", 0, 24))


def _split_into_batches(exports: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split the exports, in ingestion order, into at most `max_batches` batches with roughly equal file counts."""
    if max_batches == 1:
        return [exports]
    ranked_files = with_sort_position(
        exports.select(*FILE_ORDER).distinct(), FILE_ORDER, "turn"
    )
    file_positions, file_count = materialize_with_count(ranked_files, "turns")
    batch_index_col = expr(
        f"(turn - 1L) * {min(max_batches, file_count)} DIV {file_count}"
    )
    return [
        exports.join(
            file_positions.filter(batch_index_col == batch_index),
            list(FILE_ORDER),
            "left_semi",
        )
        for batch_index in range(min(max_batches, file_count))
    ]
