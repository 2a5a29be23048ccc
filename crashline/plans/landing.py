"""Landing tables for raw crashes (deduplicated by `row_id`) and raw people (duplicates retained).

Each call commits its rows together with its audit logs of processed files and feed rows, rejected records
and skipped records. Ingestion is therefore atomic and idempotent.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from crashline import schemas
from crashline.functions.batches import limit_arrow_batch_size
from crashline.operators.keyed import first_per_key, last_per_key, exclude_existing_keys
from crashline.operators.sieve import prefiltered_semi_join
from crashline.plans.layout import StoredRows
from crashline.schemas import CRASH_ID, ROW_ID
from crashline.session import run_in_parallel, rows_per_task
from crashline.sinks.versioned import Draft, Version
from crashline.sources import crash_json, people_csv
from crashline.sources.exports import FILE_KEY, FILE_ORDER, OK, filter_by_format
from crashline.sources.feeds import (
    amendment_rejection_reason,
    entry_rejection_reason,
    with_named_fields,
    person_rejection_reason,
    revision,
    with_parsed_date,
)

log = logging.getLogger(__name__)

# A report is late if it arrives more than this interval after the crash.
IS_LATE_SQL = "received_at > crash_date + INTERVAL 168 HOURS"

# Lineage columns: the source file or feed row, and the table version that added the row.
_LINEAGE_FIELDS = [
    StructField(name, LongType()) for name in ("file_id", "seq_no", "landed_in")
]
_PEOPLE_FILE_FIELDS = [
    StructField("extra_columns", MapType(StringType(), StringType())),
    StructField("file_name", StringType()),
]

_FILES_SCHEMA = "file_id bigint, file_name string, file_size bigint, status string, data_rows bigint"
_DELIVERIES_SCHEMA = "seq_no bigint, row_id string, reason string"
_SKIPPED_SCHEMA = (
    "row_id string, file_id bigint, file_name string, position bigint, seq_no bigint"
)
_AMENDED_SCHEMA = f"row_id string, landed_in bigint, {CRASH_ID} string, crash_date string, superseded_in bigint"
_REPLACED_SCHEMA = "replaced_name string, superseded_in bigint"
_DAILY_STATS_SCHEMA = "received_day date, landed bigint, rejected bigint, late bigint, oldest_crash timestamp_ntz"


@dataclass(frozen=True)
class LandingResult:
    """Metrics for one ingestion call. `deliveries` counts new files or feed rows, `rejected` the invalid ones."""

    deliveries: int
    rows: int
    skipped: int = 0
    rejected: int = 0


class LandingTable(StoredRows):
    """Base class for landing tables that tracks processed files and feed rows."""

    feed_schema: StructType
    formats: tuple[str, ...]

    def files(self) -> DataFrame:
        """Return the log of processed export files. A `status` other than 'ok' is the rejection reason."""
        return self.folder.latest().read(_FILES_SCHEMA, "files")

    def quarantine(self) -> DataFrame:
        """Return rejected feed rows as received, with their rejection `reason`."""
        quarantine_schema = StructType(
            [*self.feed_schema, StructField("reason", StringType())]
        )
        return self.folder.latest().read(quarantine_schema, "quarantine")

    def unseen_files(
        self, exports: DataFrame, version: Version | None = None
    ) -> DataFrame:
        """Return the exports in this table's formats that are new or have changed since they were processed."""
        processed_files = (version or self.folder.latest()).read(_FILES_SCHEMA, "files")
        return filter_by_format(exports, self.formats).join(
            processed_files, [*FILE_KEY, "file_size"], "left_anti"
        )

    def _record_files(self, draft: Draft, files: DataFrame) -> tuple[int, int, bool]:
        """Log file validation results. Return the file count, the rejected count and whether this is a bulk load."""
        observation = Observation()
        metrics = expr(f"count_if(status != '{OK}') AS rejected"), expr(
            "coalesce(sum(data_rows), 0) AS rows"
        )
        file_count = draft.append("files", files.observe(observation, *metrics))
        return (
            file_count,
            observation.get["rejected"],
            observation.get["rows"] > rows_per_task(self.spark),
        )

    def _record_rows(
        self, draft: Draft, feed: DataFrame, dataset: str = "deliveries"
    ) -> tuple[DataFrame, int]:
        """Log the unprocessed feed rows and return them with their count.

        The anti-join against the log is skipped when every `seq_no` is above the high-water mark.
        """
        high_water_mark = draft.notes.get(f"highest_of_{dataset}")
        if (
            high_water_mark is not None
            and not feed.filter(col("seq_no") <= high_water_mark).isEmpty()
        ):
            feed = exclude_existing_keys(
                feed, draft.read(_DELIVERIES_SCHEMA, dataset), ["seq_no"]
            )
        observation = Observation()
        log_entries = feed.select(
            *(name for name in ("seq_no", ROW_ID, "reason") if name in feed.columns)
        )
        if new_count := draft.append(
            dataset,
            log_entries.observe(
                observation, greatest(F.max("seq_no"), lit(high_water_mark))
            ),
        ):
            (draft.notes[f"highest_of_{dataset}"],) = observation.get.values()
        return feed, new_count

    def _quarantine(self, draft: Draft, feed: DataFrame) -> int:
        """Quarantine rows with a rejection `reason`, rebalancing to avoid one small file per scan task."""
        return draft.append(
            "quarantine", feed.filter("reason IS NOT NULL").hint("rebalance", "seq_no")
        )

    def _report(self, result: LandingResult) -> LandingResult:
        log.log(
            logging.WARNING if result.rejected else logging.INFO,
            "%s: %s",
            self.folder.root.location,
            result,
        )
        return result


class CrashLanding(LandingTable):
    """Raw crashes as 56 string columns, keyed by `row_id`. Null is treated as a single key value."""

    schema = StructType([*schemas.CRASHES, *_LINEAGE_FIELDS])
    feed_schema = schemas.CRASH_FEED
    formats = crash_json.FORMATS

    def skipped(self) -> DataFrame:
        """Return the `row_id` and source of each entry that was skipped as a duplicate."""
        return self.folder.latest().read(_SKIPPED_SCHEMA, "skipped")

    def amended(self, version: Version, after: int) -> DataFrame:
        """Return the ids and crash date of rows superseded by amendments since version `after`."""
        return version.read(_AMENDED_SCHEMA, "superseded", after=after).filter(
            col("superseded_in") > after
        )

    def land_files(self, exports: DataFrame) -> LandingResult:
        """Ingest unprocessed JSON exports, keeping the first record per id by file order, then position."""
        with self.folder.draft() as draft, limit_arrow_batch_size(exports.sparkSession):
            with _cached(
                crash_json.parse_crash_files(self.unseen_files(exports, draft))
            ) as chunks:
                files, entries = crash_json.validate_crash_files(chunks)
                (file_count, rejected_count, is_bulk), skipped_count = run_in_parallel(
                    self.spark,
                    lambda: self._record_files(draft, files),
                    lambda: self._skip_repeats(
                        draft,
                        with_named_fields(entries, [ROW_ID]),
                        [*FILE_ORDER, "position"],
                    ),
                )
                new_rows = _exclude_skipped(draft, entries, [*FILE_KEY, "position"])
                inserted_count = self._store(
                    draft,
                    new_rows,
                    settle=is_bulk,
                    ids=with_named_fields(entries, [CRASH_ID]),
                )
        return self._report(
            LandingResult(file_count, inserted_count, skipped_count, rejected_count)
        )

    def land_feed(self, feed: DataFrame) -> LandingResult:
        """Insert feed entries with new ids, keeping the lowest `seq_no` per id. Existing rows are never updated."""
        with self.folder.draft() as draft:
            feed, new_count = self._record_rows(
                draft,
                with_named_fields(feed, [ROW_ID]).withColumn(
                    "reason", entry_rejection_reason()
                ),
            )
            valid_ids = draft.added(_DELIVERIES_SCHEMA, "deliveries").filter(
                "reason IS NULL"
            )
            rejected_count, skipped_count = run_in_parallel(
                self.spark,
                lambda: self._quarantine(draft, feed),
                lambda: self._skip_repeats(draft, valid_ids, ["seq_no"]),
            )
            inserted_count = self._store(
                draft,
                _exclude_skipped(draft, feed.filter("reason IS NULL"), ["seq_no"]),
            )
        return self._report(
            LandingResult(new_count, inserted_count, skipped_count, rejected_count)
        )

    def merge_amendments(self, feed: DataFrame) -> LandingResult:
        """Upsert amendments, keeping the latest `updated_at` per id and breaking ties by highest `seq_no`.

        This is merge-on-read: only the upserts and a log of superseded rows are written; `compact` applies that log.
        """
        with self.folder.draft() as draft:
            feed, new_count = self._record_rows(
                draft,
                feed.withColumn("reason", amendment_rejection_reason()),
                "amendments",
            )
            with _cached(
                self._newer_than_stored(draft, feed.filter("reason IS NULL"))
            ) as upserts:
                superseded = upserts.filter("stored IS NOT NULL").selectExpr(
                    ROW_ID, "stored.*", _superseded_in_sql(draft)
                )
                rejected_count, upserted_count, _ = run_in_parallel(
                    self.spark,
                    lambda: self._quarantine(draft, feed),
                    lambda: self._store(draft, with_named_fields(upserts)),
                    lambda: draft.append("superseded", superseded),
                )
        return self._report(
            LandingResult(
                new_count,
                upserted_count,
                new_count - rejected_count - upserted_count,
                rejected_count,
            )
        )

    def _without_superseded(
        self, rows: DataFrame, version: Version, after: int
    ) -> DataFrame:
        return rows.join(
            self.amended(version, after), [ROW_ID, "landed_in"], "left_anti"
        )

    def _superseded_keys(self, version: Version, after: int) -> DataFrame:
        return self.amended(version, after).select(ROW_ID, "landed_in")

    def _skip_repeats(
        self, draft: Draft, entries: DataFrame, order_by: list[str]
    ) -> int:
        """Log all entries but the first per new id as skipped, so the wide rows only need to join this small log."""
        ids = entries.select(ROW_ID, *order_by)
        first_entries = first_per_key(ids, [ROW_ID], order_by)
        if draft.number > 1:
            first_entries = exclude_existing_keys(
                first_entries, self.rows(draft), [ROW_ID]
            )
        return draft.append("skipped", ids.join(first_entries, order_by, "left_anti"))

    def _newer_than_stored(self, draft: Draft, entries: DataFrame) -> DataFrame:
        """Return the latest entry per id, unless the existing row is at least as recent. `stored` describes that row."""
        revisions = with_named_fields(entries, [ROW_ID, "updated_at"])
        revisions = revisions.select(
            ROW_ID, revision().alias("revision"), "seq_no", "entry"
        )
        row_metadata = struct(
            revision().alias("revision"), "seq_no", "landed_in", CRASH_ID, "crash_date"
        )
        existing_rows = self.rows(draft).select(ROW_ID, row_metadata.alias("stored"))
        matched_rows = prefiltered_semi_join(
            existing_rows, revisions.select(ROW_ID).distinct()
        )
        latest = last_per_key(revisions, [ROW_ID], ["revision", "seq_no"])
        return latest.join(matched_rows, ROW_ID, "left").filter(
            "(revision, seq_no) > (stored.revision, stored.seq_no)"
        )


class PeopleLanding(LandingTable):
    """Raw people with parsed dates. The table has no primary key, so rows are not deduplicated."""

    schema = StructType([*schemas.PEOPLE, *_PEOPLE_FILE_FIELDS, *_LINEAGE_FIELDS])
    feed_schema = schemas.PEOPLE_FEED
    formats = people_csv.FORMATS

    def land_files(self, exports: DataFrame, replace: bool = False) -> LandingResult:
        """Append unprocessed CSV exports. A single invalid row rejects the whole file.

        With `replace`, the latest valid, non-empty file supersedes all earlier files with the same name.
        """
        with self.folder.draft() as draft:
            with _cached(
                people_csv.parse_people_files(self.unseen_files(exports, draft))
            ) as chunks:
                previous_files = draft.read(_FILES_SCHEMA, "files")
                file_count, rejected_count, is_bulk = self._record_files(
                    draft, people_csv.validate_people_files(chunks)
                )
                accepted_files = draft.added(
                    f"{_FILES_SCHEMA}, pieces bigint", "files"
                ).filter(f"status = '{OK}' AND data_rows > 0")
                if replace:
                    accepted_files = last_per_key(
                        accepted_files, ["file_name"], ["file_id"]
                    )
                    replacement_files = accepted_files.join(
                        previous_files, "file_name", "left_semi"
                    )
                    draft.append(
                        "superseded",
                        replacement_files.selectExpr(
                            "file_name AS replaced_name", _superseded_in_sql(draft)
                        ),
                    )
                records = people_csv.extract_named_records(
                    people_csv.filter_chunks_by_file(chunks, accepted_files)
                )
                appended_count = self._store(
                    draft, with_parsed_date(records), settle=is_bulk
                )
        return self._report(
            LandingResult(file_count, appended_count, rejected=rejected_count)
        )

    def land_feed(self, feed: DataFrame) -> LandingResult:
        """Append unprocessed feed rows. Rows with an invalid date are quarantined individually."""
        with self.folder.draft() as draft:
            feed, new_count = self._record_rows(draft, feed)
            parsed_feed = with_parsed_date(feed)
            rejected_count, appended_count, _ = run_in_parallel(
                self.spark,
                lambda: self._quarantine(
                    draft, feed.withColumn("reason", person_rejection_reason())
                ),
                lambda: self._store(
                    draft, parsed_feed.filter("crash_date IS NOT NULL")
                ),
                lambda: draft.replace(
                    "account",
                    _update_daily_stats(
                        draft.read(_DAILY_STATS_SCHEMA, "account"), parsed_feed
                    ),
                ),
            )
        return self._report(
            LandingResult(new_count, appended_count, rejected=rejected_count)
        )

    def daily_account(self) -> DataFrame:
        """Return feed stats per day received: landed, rejected and late row counts, and the oldest crash date landed."""
        return self.folder.latest().read(_DAILY_STATS_SCHEMA, "account")

    def _without_superseded(
        self, rows: DataFrame, version: Version, after: int
    ) -> DataFrame:
        replaced_files = version.read(_REPLACED_SCHEMA, "superseded", after=after)
        return rows.join(
            replaced_files,
            expr("file_name = replaced_name AND landed_in < superseded_in"),
            "left_anti",
        )

    def _superseded_keys(self, version: Version, after: int) -> DataFrame:
        return version.read(_REPLACED_SCHEMA, "superseded", after=after).selectExpr(
            "replaced_name AS file_name"
        )


def _exclude_skipped(
    draft: Draft, entries: DataFrame, join_keys: list[str]
) -> DataFrame:
    return with_named_fields(
        entries.join(draft.added(_SKIPPED_SCHEMA, "skipped"), join_keys, "left_anti")
    )


def _superseded_in_sql(draft: Draft) -> str:
    return f"{draft.number}L AS superseded_in"


def _update_daily_stats(daily_stats: DataFrame, parsed_feed: DataFrame) -> DataFrame:
    new_stats = parsed_feed.selectExpr(
        "date(received_at) AS received_day",
        "bigint(crash_date IS NOT NULL) AS landed",
        "bigint(crash_date IS NULL) AS rejected",
        f"bigint(({IS_LATE_SQL}) IS TRUE) AS late",
        "crash_date AS oldest_crash",
    )
    sums = (F.sum(name).alias(name) for name in ("landed", "rejected", "late"))
    oldest_crash = F.min("oldest_crash").alias("oldest_crash")
    return (
        daily_stats.unionByName(new_stats)
        .groupBy("received_day")
        .agg(*sums, oldest_crash)
    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a DataFrame shared by several outputs. Blocks lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
