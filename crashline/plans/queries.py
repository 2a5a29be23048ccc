"""Pipeline jobs over the tables in a data directory. Each writes to a temporary warehouse and reads the result back."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from crashline.operators.ranges import build_range_predicates
from crashline.operators.sieve import split_by_possible_match
from crashline.operators.skew import join_lookup
from crashline.operators.summaries import count_by
from crashline.plans import cleaning, run
from crashline.plans.cleaning import DEFAULT_CUTOFF
from crashline.plans.history import write_version_history
from crashline.plans.incidents import INJURY_SUMMARY_SQL, IncidentsTable
from crashline.plans.landing import LandingTable
from crashline.plans.layout import summarise_ids
from crashline.plans.monthly import MonthlyIncidents
from crashline.plans.run import RunSettings, RunStopped, Warehouse
from crashline.schemas import CRASH_FIELDS, CRASH_ID, PERSON_FIELDS
from crashline.session import run_in_parallel
from crashline.sinks.database import Database
from crashline.sinks.scratch import materialize, create_scratch_dir
from crashline.sources.tables import (
    read_crashes,
    read_landing_tables,
    read_people,
    read_table,
    table_path,
)


def ingest_crash_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON exports as 56 named fields, keeping the first record per row_id."""
    crashes = Warehouse.temporary(spark).crashes
    crashes.land_files(read_table(spark, data_dir, "crash_files"))
    return crashes.rows().drop("file_id", "seq_no", "landed_in")


def ingest_people_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports with strict date parsing, keeping duplicate rows and files."""
    people = Warehouse.temporary(spark).people
    people.land_files(read_table(spark, data_dir, "people_files"))
    return people.rows().select("file_id", *PERSON_FIELDS)


def land_large_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically ingest exports too large for one task, and return each file's status and landed row count."""
    warehouse = Warehouse.temporary(spark)
    exports = read_table(spark, data_dir, "export_blocks")

    def ingest_and_summarise(table: LandingTable) -> DataFrame:
        table.land_files(exports)
        return table.files().join(
            count_by(table.rows(), ["file_id"], "landed_rows"), "file_id", "left"
        )

    crash_stats, people_stats = run_in_parallel(
        spark,
        partial(ingest_and_summarise, warehouse.crashes),
        partial(ingest_and_summarise, warehouse.people),
    )
    return crash_stats.union(people_stats).drop("file_size").fillna(0, ["landed_rows"])


def land_new_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the crash feed into the landing table, skipping row_ids that already exist."""
    crashes = Warehouse.temporary(spark).crashes
    crashes.seed(read_crashes(spark, data_dir))
    crashes.land_feed(read_table(spark, data_dir, "crash_feed"))
    return crashes.rows().drop("file_id", "landed_in")


def append_new_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the people feed to the landing table, quarantining rows without a valid date."""
    people = Warehouse.temporary(spark).people
    people.seed(read_people(spark, data_dir))
    people.land_feed(read_table(spark, data_dir, "people_feed"))
    return people.rows().select(*PERSON_FIELDS, "seq_no")


def upsert_amended_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crash feed into the landing table, keeping the latest amendment of each record."""
    crashes = Warehouse.temporary(spark).crashes
    crashes.seed(read_crashes(spark, data_dir))
    crashes.merge_amendments(read_table(spark, data_dir, "crash_feed"))
    return crashes.rows().drop("file_id", "landed_in")


def compact_landing(
    spark: SparkSession, data_dir: str, num_batches: int = 4
) -> DataFrame:
    """Ingest both feeds in batches, compacting before the last batch, then refresh the incidents.

    Return each crash with its people count, incident count and published cause.
    """
    warehouse = Warehouse.temporary(spark)
    crashes = warehouse.crashes
    people = warehouse.people
    incidents = warehouse.incidents

    def ingest_and_compact(
        table: LandingTable, ingest: Callable[[DataFrame], object], feed: DataFrame
    ) -> None:
        *initial_predicates, last_predicate = build_range_predicates(
            feed, "seq_no", num_batches
        )
        for predicate in initial_predicates:
            ingest(feed.filter(predicate))
        table.compact()
        ingest(feed.filter(last_predicate))

    _seed_landing_tables(warehouse, *read_landing_tables(spark, data_dir))
    incidents.refresh(crashes, people)
    run_in_parallel(
        spark,
        lambda: ingest_and_compact(
            crashes, crashes.merge_amendments, read_table(spark, data_dir, "crash_feed")
        ),
        lambda: ingest_and_compact(
            people, people.land_feed, read_table(spark, data_dir, "people_feed")
        ),
    )
    incidents.refresh(crashes, people)

    incident_stats = (
        incidents.read()
        .groupBy(CRASH_ID)
        .agg(
            count("*").alias("incident_rows"),
            F.min("prim_contributory_cause").alias("published_cause"),
        )
    )
    counts = count_by(people.rows(), [CRASH_ID], "people_rows").join(
        incident_stats, CRASH_ID, "full"
    )
    counts = materialize(counts, "counts", compression="zstd")
    stored_crashes = crashes.by_crash_id()
    candidate_counts, _ = split_by_possible_match(
        counts, stored_crashes.loose.select(CRASH_ID)
    )
    bucketed = stored_crashes.settled.join(counts.hint("merge"), CRASH_ID, "left")
    unbucketed = join_lookup(stored_crashes.loose, candidate_counts, [CRASH_ID], "left")
    enriched_crashes = bucketed.unionByName(unbucketed).fillna(
        0, ["people_rows", "incident_rows"]
    )
    return enriched_crashes.select(*CRASH_FIELDS, "seq_no", *counts.columns[1:])


def crash_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change history of each crash record's cause, severity and weather."""
    crashes = read_crashes(spark, data_dir)
    feed = read_table(spark, data_dir, "crash_feed")
    return write_version_history(
        spark, crashes, feed, create_scratch_dir(spark, "history")
    )


def lookup_by_crash_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket both landing tables by crash id, and look up every id in the people feed."""
    warehouse = Warehouse.temporary(spark)
    _seed_landing_tables(warehouse, *read_landing_tables(spark, data_dir))
    requests = read_table(spark, data_dir, "people_feed")
    return summarise_ids(
        requests, warehouse.crashes.by_crash_id(), warehouse.people.by_crash_id()
    )


def clean_crashes(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return landed crashes since the cutoff as nine typed columns, with missing values filled."""
    return cleaning.clean_crashes(read_crashes(spark, data_dir), cutoff)


def clean_people(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return landed people since the cutoff as nine typed columns, with missing values filled."""
    return cleaning.clean_people(read_people(spark, data_dir), cutoff)


def build_incidents(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Clean and join the landing tables, and publish the incidents table to the catalog."""
    return _seed_and_publish_incidents(spark, data_dir, cutoff).read()


def sql_over_incidents(
    spark: SparkSession, data_dir: str, statement: str = INJURY_SUMMARY_SQL
) -> DataFrame:
    """Publish the incidents and run a SQL query on them, by default a summary by injury."""
    return _seed_and_publish_incidents(spark, data_dir, DEFAULT_CUTOFF).query(statement)


def publish_incidents_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the incidents table in the session's relational database and read it back with SQL."""
    database = Database.from_session(spark)
    run.publish_to_database(
        cleaning.build_incidents_for_write(*read_landing_tables(spark, data_dir)),
        database,
    )
    return run.read_from_database(database)


def refresh_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the incidents, ingest both feeds and refresh the table incrementally."""
    warehouse = Warehouse.temporary(spark)
    warehouse.crashes.adopt(table_path(data_dir, "crash_events"))
    warehouse.people.adopt(table_path(data_dir, "crash_people"))
    warehouse.incidents.refresh(warehouse.crashes, warehouse.people)
    run_in_parallel(
        spark,
        lambda: warehouse.crashes.land_feed(read_table(spark, data_dir, "crash_feed")),
        lambda: warehouse.people.land_feed(read_table(spark, data_dir, "people_feed")),
    )
    warehouse.incidents.refresh(warehouse.crashes, warehouse.people)
    return warehouse.incidents.read()


def backfill_incidents_by_month(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Publish the incidents by month, backfill to an earlier cutoff and return monthly counts before and after."""
    landing_tables = read_landing_tables(spark, data_dir)
    table = MonthlyIncidents(spark, create_scratch_dir(spark, "months"))
    table.publish(*landing_tables)
    return table.backfill(*landing_tables, cutoff)


def run_files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from export files to reports, and return the union of the six count reports."""
    warehouse = Warehouse.temporary(spark)
    run.run_all(spark, _build_run_settings(data_dir, warehouse))
    return warehouse.reports.stacked()


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load after the older half of the files, then resume and publish in a second run."""
    warehouse = Warehouse.temporary(spark)
    settings = _build_run_settings(data_dir, warehouse)
    with suppress(RunStopped):
        run.load_incidents(spark, replace(settings, instalments=2), stop_after=1)
    run.load_incidents(spark, settings)
    return warehouse.incidents.read()


def reload_fresh_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline twice, with large exports redelivered under the same names replacing their people rows."""
    warehouse = Warehouse.temporary(spark)
    exports = read_table(spark, data_dir, "export_blocks")
    input_path = f"{create_scratch_dir(spark, 'inbox')}/exports.parquet"
    for predicate in build_range_predicates(
        exports.select("file_id").distinct(), "file_id", 2
    ):
        exports.filter(predicate).write.mode("append").parquet(input_path)
        run.run_all(
            spark,
            RunSettings(
                input_path, input_path, warehouse.location, warehouse.incidents.name
            ),
        )
    return warehouse.incidents.read()


def _seed_landing_tables(
    warehouse: Warehouse, crashes: DataFrame, people: DataFrame
) -> None:
    run_in_parallel(
        crashes.sparkSession,
        lambda: warehouse.crashes.seed(crashes),
        lambda: warehouse.people.seed(people),
    )


def _seed_and_publish_incidents(
    spark: SparkSession, data_dir: str, cutoff: date
) -> IncidentsTable:
    incidents = Warehouse.temporary(spark).incidents
    incidents.rebuild(*read_landing_tables(spark, data_dir), cutoff)
    return incidents


def _build_run_settings(data_dir: str, warehouse: Warehouse) -> RunSettings:
    return RunSettings(
        crash_exports=table_path(data_dir, "crash_files"),
        people_exports=table_path(data_dir, "people_files"),
        warehouse=warehouse.location,
        table=warehouse.incidents.name,
        replace_people=False,
    )
