"""Outcomes aggregated per crash rather than per person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, count, count_if, dayofweek, expr

from crashline.functions.injuries import (
    INJURY_COLUMN,
    grade_name,
    grade_number,
    is_fatal,
    is_injured,
)
from crashline.operators.skew import join_lookup
from crashline.operators.summaries import count_at_levels, count_by
from crashline.schemas import CRASH_ID


def summarize_crash_outcomes(
    clean_crashes: DataFrame, clean_people: DataFrame
) -> DataFrame:
    """Return one row per crash id with its people and injury counts, worst injury and age range.

    Both sides are aggregated by id before the join, so duplicate crash rows do not inflate the people counts.
    """
    crashes = (
        clean_crashes.dropna(subset=[CRASH_ID])
        .groupBy(CRASH_ID)
        .agg(count("*").alias("crash_rows"), F.min("crash_date").alias("crash_date"))
    )
    people = clean_people.groupBy(CRASH_ID).agg(
        count("*").alias("people"),
        count_if(is_injured()).alias("injured"),
        count_if(is_fatal()).alias("killed"),
        grade_name(F.max(grade_number())).alias("worst_injury"),
        expr("min(age) FILTER (WHERE age >= 0) AS youngest"),
        expr("max(age) FILTER (WHERE age >= 0) AS oldest"),
    )
    return crashes.join(people, CRASH_ID, "left").fillna(
        0, ["people", "injured", "killed"]
    )


def outcomes_by_hour(clean_crashes: DataFrame, clean_people: DataFrame) -> DataFrame:
    """Count total, injury and fatal crashes by weekday (Sunday is 1) and hour."""
    injury_crashes = (
        clean_people.filter(is_injured())
        .groupBy(CRASH_ID)
        .agg(bool_or(is_fatal()).alias("was_fatal"))
    )
    crashes = clean_crashes.select(
        CRASH_ID, dayofweek("crash_date").alias("weekday"), "crash_hour"
    )
    return (
        join_lookup(crashes, injury_crashes, [CRASH_ID], "left")
        .groupBy("weekday", "crash_hour")
        .agg(
            count("*").alias("crashes"),
            count("was_fatal").alias("injury_crashes"),
            count_if("was_fatal").alias("fatal_crashes"),
        )
        .withColumn("injury_share", expr("injury_crashes / crashes"))
    )


def environment_subtotals(incidents: DataFrame) -> DataFrame:
    """Return case counts and exact distinct crash counts for every grouping set of weather, lighting and injury.

    `rolled_up` is a bitmask of the omitted columns (4, 2 and 1 respectively). It distinguishes a subtotal from
    the null injury of crashes with no people.
    """
    grouping_bits = {"weather_condition": 4, "lighting_condition": 2, INJURY_COLUMN: 1}

    def build_grouping_set(grouping_id: int) -> Column:
        keys = (
            f"{'string(NULL)' if grouping_id & bit else key} AS {key}"
            for key, bit in grouping_bits.items()
        )
        return expr(f"struct({grouping_id} AS rolled_up, {', '.join(keys)})")

    grouping_sets = array(*map(build_grouping_set, range(8)))
    return count_at_levels(
        count_by(incidents, [CRASH_ID, *grouping_bits], "cases"),
        grouping_sets,
        CRASH_ID,
    )
