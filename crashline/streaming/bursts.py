"""Detect bursts of crashes in quick succession by sessionizing the crash feed per street."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, hour, to_date

from crashline.functions.blanks import is_present
from crashline.sinks.versioned import Draft
from crashline.streaming.first_reports import deduplicate_crash_feed
from crashline.streaming.runner import LAST_BATCH, LiveTable

_SESSION_GAP = "INTERVAL 60 MINUTES"
_SESSIONS_SCHEMA = "street_name string, first_crash timestamp_ntz, last_crash timestamp_ntz, crashes bigint"


class StreetBursts(LiveTable):
    """Consumes the crash feed and maintains per-street sessions of crashes that are less than an hour apart.

    Single-crash sessions are also stored, since late data can merge them into a burst at any time. Sessions are
    partitioned by month and split at month boundaries, so a batch reads and rewrites only the months it affects.
    """

    def read(self) -> DataFrame:
        """Return the sessions with at least two crashes."""
        version = self.folder.latest()
        near_boundary = f"{_month_expr(f'first_crash - {_SESSION_GAP}')} != {_month_expr(f'last_crash + {_SESSION_GAP}')}"
        sessions = version.read(
            _SESSIONS_SCHEMA, *version.datasets.keys() - {LAST_BATCH}
        )
        return (
            sessions.filter(f"NOT ({near_boundary})")
            .union(_merge_sessions(sessions.filter(near_boundary)))
            .filter("crashes > 1")
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        return (
            deduplicate_crash_feed(feed, ["street_name"])
            .filter(is_present("street_name"))
            .filter("crash_date IS NOT NULL")
        )

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        # Crashes in the same clock hour always share a session. Pre-aggregating them limits even the busiest
        # street to one row per hour.
        crash_sessions = batch.selectExpr(
            "*",
            "crash_date AS first_crash",
            "crash_date AS last_crash",
            "1L AS crashes",
        )
        hourly_sessions = _aggregate_sessions(
            crash_sessions, to_date("crash_date"), hour("crash_date")
        )
        affected_months = [
            month
            for (month,) in batch.selectExpr(_month_expr("crash_date"))
            .distinct()
            .collect()
        ]
        month = expr(_month_expr("first_crash"))
        sessions = _merge_sessions(
            draft.read(_SESSIONS_SCHEMA, *affected_months).union(hourly_sessions), month
        )
        draft.clear(*affected_months)
        draft.append_split(
            sessions.withColumn("month", month).hint("rebalance", "month"), "month"
        )


def _month_expr(timestamp_expr: str) -> str:
    return f"left(string({timestamp_expr}), 7)"


def _merge_sessions(sessions: DataFrame, *partition_keys: Column) -> DataFrame:
    window = Window.partitionBy("street_name", *partition_keys).orderBy("first_crash")
    previous_end = F.max("last_crash").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (col("first_crash") < previous_end + expr(_SESSION_GAP)).eqNullSafe(
        True
    )
    with_session_id = sessions.withColumn("starts", ~is_within_gap).withColumn(
        "run_no", count_if("starts").over(window)
    )
    return _aggregate_sessions(with_session_id, *partition_keys, col("run_no"))


def _aggregate_sessions(sessions: DataFrame, *keys: Column) -> DataFrame:
    """Aggregate sessions with the same street and `keys` into a single session."""
    aggregations = {"first_crash": F.min, "last_crash": F.max, "crashes": F.sum}
    aggregated = sessions.groupBy("street_name", *keys).agg(
        *(func(name).alias(name) for name, func in aggregations.items())
    )
    return aggregated.select("street_name", *aggregations)
