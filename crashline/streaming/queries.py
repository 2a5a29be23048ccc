"""Queries that replay a data directory's archived deliveries through the streaming jobs, restarting halfway."""

from pyspark.sql import DataFrame, SparkSession

from crashline.plans.run import Warehouse
from crashline.sinks.scratch import create_scratch_dir
from crashline.sources.tables import read_crashes, read_table
from crashline.streaming.bursts import StreetBursts
from crashline.streaming.counts import CauseReport, CurrentSeverity, DailyEnvironment
from crashline.streaming.landing import (
    start_export_ingestion,
    start_feed_ingestion,
    start_incidents_refresh,
)
from crashline.streaming.replay import replay
from crashline.streaming.runner import LiveTable


def stream_land_crash_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON exports as they arrive and return the deduplicated crash records."""
    crashes = Warehouse.temporary(spark).crashes
    replay(
        [read_table(spark, data_dir, "crash_files")],
        "file_id",
        lambda files: start_export_ingestion(files, crashes),
    )
    return crashes.rows().drop("seq_no", "landed_in")


def stream_land_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest person rows as they arrive and return the daily ingestion summary."""
    people = Warehouse.temporary(spark).people
    replay(
        [read_table(spark, data_dir, "people_feed")],
        "seq_no",
        lambda feed: start_feed_ingestion(feed, people),
    )
    return people.daily_account()


def stream_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the incidents table from both feeds, regardless of which side arrives first."""
    warehouse = Warehouse.temporary(spark)
    feeds = [
        read_table(spark, data_dir, name) for name in ("crash_feed", "people_feed")
    ]
    replay(
        feeds,
        "seq_no",
        lambda crashes, people: start_incidents_refresh(crashes, people, warehouse),
    )
    return warehouse.incidents.read()


def stream_cause_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming person records by injury and by the cause of the matching ingested crash."""
    report = CauseReport(
        spark, create_scratch_dir(spark, "live"), read_crashes(spark, data_dir)
    )
    return _replay_and_read(report, read_table(spark, data_dir, "people_feed"))


def stream_daily_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming crashes by day, weather and lighting, excluding reports that are over a week late."""
    counts = DailyEnvironment(spark, create_scratch_dir(spark, "live"))
    return _replay_and_read(counts, read_table(spark, data_dir, "crash_feed"))


def stream_street_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of crashes on the same street, updating them as reports arrive."""
    bursts = StreetBursts(spark, create_scratch_dir(spark, "live"))
    return _replay_and_read(bursts, read_table(spark, data_dir, "crash_feed"))


def stream_current_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming crashes by cause and severity, moving each amended crash to its new group."""
    counts = CurrentSeverity(spark, create_scratch_dir(spark, "live"))
    return _replay_and_read(counts, read_table(spark, data_dir, "crash_feed"))


def _replay_and_read(table: LiveTable, feed: DataFrame) -> DataFrame:
    replay([feed], "seq_no", table.follow)
    return table.read()
