"""Data profiling for the landing tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, lit, when

from crashline.functions.parsing import format_iso_timestamp
from crashline.operators.summaries import count_by, count_values, add_missing_keys
from crashline.plans.cleaning import (
    DEFAULT_CUTOFF,
    crash_passes_cutoff,
    person_passes_cutoff,
)
from crashline.schemas import PERSON_FIELDS, ROW_ID


def profile_landing_tables(
    crashes: DataFrame, people: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each table's total row count, plus its row count and date range since the cutoff.

    Crash dates are compared as raw strings, as in the cutoff filter, so 'unknown' can sort as the newest.
    """

    def profile_table(
        table_name: str, df: DataFrame, passes_cutoff: Column
    ) -> DataFrame:
        date_since_cutoff = when(passes_cutoff, col("crash_date"))
        return df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("total_rows"),
            count(date_since_cutoff).alias("rows_since_cutoff"),
            F.min(date_since_cutoff).alias("oldest_date"),
            F.max(date_since_cutoff).alias("newest_date"),
        )

    formatted_dates = {
        name: format_iso_timestamp(col(name)) for name in ("oldest_date", "newest_date")
    }
    people_profile = profile_table(
        "crash_people", people, person_passes_cutoff(cutoff)
    ).withColumns(formatted_dates)
    return profile_table(
        "crash_events", crashes, crash_passes_cutoff(cutoff)
    ).unionByName(people_profile)


def get_oldest_and_newest_crashes(
    crashes: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the oldest and newest crash rows since the cutoff by raw date string, breaking ties by lowest row_id."""
    return _get_oldest_and_newest(
        crashes.filter(crash_passes_cutoff(cutoff)), ties=[ROW_ID]
    )


def get_oldest_and_newest_people(
    people: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the oldest and newest person rows since the cutoff, breaking ties by the other fields, ascending."""
    tiebreakers = [name for name in PERSON_FIELDS if name != "crash_date"]
    return _get_oldest_and_newest(
        people.filter(person_passes_cutoff(cutoff)), tiebreakers
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Profile each string column: null and empty counts, plus distinct count, max length and mode of other values."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    non_empty_filter = "FILTER (WHERE value != '')"
    profile = (
        count_values(df, string_columns)
        .groupBy("column_name")
        .agg(
            expr("sum(row_count) FILTER (WHERE value IS NULL) AS nulls"),
            expr("sum(row_count) FILTER (WHERE value = '') AS empties"),
            expr(f"count(*) {non_empty_filter} AS distinct_values"),
            expr(f"max(length(value)) {non_empty_filter} AS max_length"),
            expr(f"min((-row_count AS rarity, value)) {non_empty_filter} AS top"),
        )
    )
    return add_missing_keys(profile, "column_name", string_columns).selectExpr(
        f"'{table_name}' AS table_name",
        "column_name",
        *(
            f"coalesce({metric}, 0) AS {metric}"
            for metric in ("nulls", "empties", "distinct_values")
        ),
        "max_length",
        "top.value AS top_value",
        "coalesce(-top.rarity, 0) AS top_count",
    )


def find_duplicate_people(people: DataFrame) -> DataFrame:
    """Find duplicate person rows and their number of `copies`. Each duplicate inflates the report counts."""
    return count_by(people, PERSON_FIELDS, "copies").filter("copies > 1")


def _get_oldest_and_newest(df: DataFrame, ties: Sequence[str]) -> DataFrame:
    """Return the oldest and newest rows, finding the date bounds first so that full-row scans can skip most data."""

    def get_boundary_row(label: str, bound: Column) -> DataFrame:
        candidates = df.filter(col("crash_date") == df.agg(bound).scalar())
        return (
            candidates.orderBy(*map(asc_nulls_last, ties))
            .limit(1)
            .selectExpr(f"'{label}' AS extreme", "*")
        )

    return get_boundary_row("oldest", F.min("crash_date")).unionByName(
        get_boundary_row("newest", F.max("crash_date"))
    )
