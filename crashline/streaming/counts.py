"""Streaming aggregations over the people and crash feeds."""

import json
from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, lit, to_date, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crashline.functions.blanks import filled_text
from crashline.functions.injuries import INJURY_COLUMN
from crashline.operators.summaries import count_by
from crashline.plans.cleaning import DEFAULT_CUTOFF, clean_crashes, clean_people
from crashline.plans.landing import IS_LATE_SQL
from crashline.schemas import CRASH_ID, ROW_ID
from crashline.session import run_in_parallel
from crashline.sinks.versioned import Draft
from crashline.sources.feeds import (
    amendment_rejection_reason,
    with_named_fields,
    revision,
    with_parsed_date,
)
from crashline.streaming.first_reports import deduplicate_crash_feed
from crashline.streaming.runner import LiveTable, net_totals

CAUSE = "prim_contributory_cause"
SEVERITY = "most_severe_injury"

_DELTA_COLUMNS = pd.Index([CAUSE, SEVERITY, "crashes"])


class CauseReport(LiveTable):
    """Streaming count of the people feed by injury and crash cause, with the cause looked up in `crashes`.

    A person counts once for each matching crash row, or once under a null cause if there is no match.
    """

    _COUNTS = f"{CAUSE} string, {INJURY_COLUMN} string, num_cases bigint"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        crashes: DataFrame,
        cutoff: date = DEFAULT_CUTOFF,
    ):
        super().__init__(spark, location)
        self._causes = clean_crashes(crashes, cutoff).select(CRASH_ID, CAUSE)
        self._cutoff = cutoff

    def read(self) -> DataFrame:
        return self.folder.latest().read(self._COUNTS, "counts")

    def changes(self, feed: DataFrame) -> DataFrame:
        return clean_people(with_parsed_date(feed), self._cutoff).select(
            CRASH_ID, INJURY_COLUMN
        )

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        # Pre-aggregate both sides and multiply the counts so that a skewed key cannot cause a join explosion.
        people_counts = count_by(batch_df, [CRASH_ID, INJURY_COLUMN], "people")
        batch_causes = self._causes.join(
            batch_df.select(CRASH_ID).distinct(), CRASH_ID, "left_semi"
        )
        joined = people_counts.join(
            count_by(batch_causes, [CRASH_ID, CAUSE], "crashes"), CRASH_ID, "left"
        )
        deltas = joined.selectExpr(
            CAUSE, INJURY_COLUMN, "people * coalesce(crashes, 1) AS num_cases"
        )
        draft.replace(
            "counts",
            net_totals([draft.read(self._COUNTS, "counts"), deltas], "num_cases"),
        )


class DailyEnvironment(LiveTable):
    """Streaming count of the deduplicated crash feed by crash day, weather and lighting.

    Reports that are undated or more than a week late are written to the `set_aside` table instead.
    """

    _CONDITIONS = ("weather_condition", "lighting_condition")
    _COUNTS = "crash_day date, weather_condition string, lighting_condition string, crashes bigint"
    _SET_ASIDE = """row_id string, seq_no bigint, received_at timestamp_ntz, raw_date string,
        weather_condition string, lighting_condition string, reason string"""

    def read(self) -> DataFrame:
        return self.folder.latest().read(self._COUNTS, "counts")

    def set_aside(self) -> DataFrame:
        """Return the reports excluded from the counts, with a `reason` of 'undated' or 'late'."""
        return self.folder.latest().read(self._SET_ASIDE, "set_aside")

    def changes(self, feed: DataFrame) -> DataFrame:
        reason = expr(
            f"CASE WHEN crash_date IS NULL THEN 'undated' WHEN {IS_LATE_SQL} THEN 'late' END"
        )
        return deduplicate_crash_feed(feed, self._CONDITIONS).withColumn(
            "reason", reason
        )

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        deltas = batch_df.where("reason IS NULL").select(
            to_date("crash_date").alias("crash_day"),
            *map(filled_text, self._CONDITIONS),
            expr("1L AS crashes"),
        )
        counts = net_totals([draft.read(self._COUNTS, "counts"), deltas], "crashes")
        run_in_parallel(
            draft.spark,
            lambda: draft.replace("counts", counts),
            lambda: draft.append(
                "set_aside", batch_df.where("reason IS NOT NULL").drop("crash_date")
            ),
        )


class CurrentSeverity(LiveTable):
    """Streaming count of crashes by the cause and severity of their latest version."""

    _VERSION = f"revision bigint, seq_no bigint, {CAUSE} string, {SEVERITY} string"
    _COUNTS = f"{CAUSE} string, {SEVERITY} string, crashes bigint"

    def read(self) -> DataFrame:
        return self.folder.latest().read(self._COUNTS, "counts")

    def changes(self, feed: DataFrame) -> DataFrame:
        entries = with_named_fields(
            feed.where(amendment_rejection_reason().isNull()),
            [ROW_ID, "updated_at", CAUSE, SEVERITY],
        )
        fields = (
            coalesce(revision(), lit(-1)),
            col("seq_no"),
            *map(filled_text, (CAUSE, SEVERITY)),
        )
        # Spark builds a pandas Series per column per group, which costs far more than parsing one JSON array.
        version_json = to_json(array(*(field.cast("variant") for field in fields)))
        grouped = entries.select(ROW_ID, version_json.alias("version")).groupBy(ROW_ID)
        no_timeout = GroupStateTimeout.NoTimeout
        return grouped.applyInPandasWithState(
            _emit_count_deltas, self._COUNTS, self._VERSION, "update", no_timeout
        )

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        draft.replace(
            "counts",
            net_totals([draft.read(self._COUNTS, "counts"), batch_df], "crashes"),
        )


def _emit_count_deltas(
    _: tuple, arrivals: Iterator[pd.DataFrame], current: GroupState
) -> Iterator[pd.DataFrame]:
    """When a newer version of a crash arrives, emit -1 for its previous group, if any, and +1 for its new group."""
    latest = max(
        tuple(json.loads(version))
        for pdf in arrivals
        for _, version in pdf.to_numpy().tolist()
    )
    if not current.exists or latest > current.get:
        retractions = [(*current.get[2:], -1)] if current.exists else []
        current.update(latest)
        # Explicit columns and dtype avoid pandas type inference for every crash.
        yield pd.DataFrame(
            [*retractions, (*latest[2:], 1)], columns=_DELTA_COLUMNS, dtype=object
        )
