"""Streaming ingestion into a warehouse. Landing tables track ingested deliveries, so batch retries are idempotent."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from crashline.plans.cleaning import DEFAULT_CUTOFF
from crashline.plans.landing import CrashLanding, PeopleLanding
from crashline.plans.run import Warehouse
from crashline.session import run_in_parallel
from crashline.streaming.runner import follow


def start_export_ingestion(
    files: DataFrame,
    table: CrashLanding | PeopleLanding,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest export files as they arrive. An invalid file is recorded and does not stop the stream."""
    return follow(
        files,
        lambda batch_df, _: table.land_files(batch_df),
        table.folder.root.path("_exports_checkpoint"),
        trigger_interval,
    )


def start_feed_ingestion(
    feed: DataFrame,
    table: CrashLanding | PeopleLanding,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest feed rows as they arrive and quarantine the rejected ones."""
    return follow(
        feed,
        lambda batch_df, _: table.land_feed(batch_df),
        table.folder.root.path("_feed_checkpoint"),
        trigger_interval,
    )


def start_incidents_refresh(
    crash_feed: DataFrame,
    people_feed: DataFrame,
    warehouse: Warehouse,
    cutoff: date = DEFAULT_CUTOFF,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest both feeds and refresh the published incidents table, regardless of which side arrives first.

    A stream-stream join could not retract the unmatched row of a crash whose first person record arrives later.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_in_parallel(
            batch_df.sparkSession,
            lambda: warehouse.crashes.land_feed(
                batch_df.filter("is_crash").select(*crash_feed.columns)
            ),
            lambda: warehouse.people.land_feed(
                batch_df.filter("NOT is_crash").select(*people_feed.columns)
            ),
        )
        warehouse.incidents.refresh(warehouse.crashes, warehouse.people, cutoff)

    crashes = crash_feed.withColumn("is_crash", lit(True))
    people = people_feed.withColumn("is_crash", lit(False))
    combined_feed = crashes.unionByName(people, allowMissingColumns=True)
    return follow(
        combined_feed,
        process_batch,
        warehouse.incidents.folder.root.path("_checkpoint"),
        trigger_interval,
    )
