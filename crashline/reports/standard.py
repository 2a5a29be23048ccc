"""The nine standard reports, each computed from the incidents table or from its `cause_counts`.

Reports count incident rows, not crashes: a crash with three people counts three times, and one with none counts once.
Strings are compared exactly, and `sort_pos` is the display order for charts. Instead of the incidents, a count
report also accepts `num_cases` pre-aggregated by the columns that it reads.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from crashline.functions.blanks import NO_NUMBER, fill_null_number
from crashline.functions.injuries import INJURY_COLUMN
from crashline.operators.summaries import (
    count_by,
    with_frequency_rank,
    with_sort_position,
)
from crashline.plans.cleaning import has_person
from crashline.sinks.scratch import materialize_if_needed

log = logging.getLogger(__name__)

SEXES = ("M", "F")
CAUSE = "prim_contributory_cause"
ACTION = "driver_action"
CONDITION = "physical_condition"


def time_of_day(incidents: DataFrame) -> DataFrame:
    """Count incidents by reported hour, using -1 for a missing hour."""
    counts = _count_cases_by(
        incidents, [fill_null_number("crash_hour").alias("crash_hour")], "num_crashes"
    )
    return with_sort_position(counts, ["crash_hour"], "sort_pos")


def filter_known_age_and_sex(incidents: DataFrame) -> DataFrame:
    """Keep people recorded as M or F whose age is not the fill value -1. Other implausible ages are retained."""
    return incidents.filter(
        has_person() & col("sex").isin(*SEXES) & (col("age") != NO_NUMBER)
    )


def age_sex_injury(incidents: DataFrame) -> DataFrame:
    """Count cases by age, sex and injury, and add the age as an axis label such as '34.0'."""
    counts = _count_cases_by(
        filter_known_age_and_sex(incidents), ["age", "sex", INJURY_COLUMN], "cases"
    )
    ranked = with_sort_position(counts, ["age", "sex"], "sort_pos")
    return ranked.selectExpr(
        "age", "string(age) AS age_label", "sex", INJURY_COLUMN, "cases", "sort_pos"
    )


def age_axes(incidents: DataFrame) -> DataFrame:
    """Return the distinct ages for each sex, numbered in ascending order, as axes for the two age charts."""
    ages = filter_known_age_and_sex(incidents).select("sex", "age").distinct()
    return with_sort_position(ages, ["age"], "axis_pos", group=["sex"])


def safety_measures(incidents: DataFrame) -> DataFrame:
    """Count people by safety equipment, airbag deployment and injury."""
    safety_columns = ["safety_equipment", "airbag_deployed"]
    counts = _count_cases_by(
        incidents.filter(has_person()), [*safety_columns, INJURY_COLUMN], "cases"
    )
    return with_sort_position(counts, safety_columns, "sort_pos")


def environment(incidents: DataFrame) -> DataFrame:
    """Count incidents by weather and lighting."""
    group_keys = ["weather_condition", "lighting_condition"]
    return with_sort_position(
        _count_cases_by(incidents, group_keys, "num_crashes"), group_keys, "sort_pos"
    )


def cause_counts(incidents: DataFrame) -> DataFrame:
    """Count cases by cause, action and physical condition. Three of the reports are built from this aggregate."""
    return _count_cases_by(incidents, [CAUSE, ACTION, CONDITION], "num_cases")


def crash_causes(causes: DataFrame) -> DataFrame:
    """Add a sort position to `cause_counts`. Crashes without person rows have a null action and physical condition."""
    return with_sort_position(causes, [CAUSE, ACTION, CONDITION], "sort_pos")


def cause_frequency(causes: DataFrame) -> DataFrame:
    """Rank the causes in `cause_counts` by their number of action and condition pairs, and include case counts."""
    totals = causes.groupBy(CAUSE).agg(
        count("*").alias("num_combinations"), F.sum("num_cases").alias("num_cases")
    )
    return with_frequency_rank(totals, "num_combinations", "sort_pos")


def action_condition_matrix(causes: DataFrame) -> DataFrame:
    """Build a heat map of action by physical condition from `cause_counts`: one row per cell, with 0 if empty."""
    grouped = causes.dropna(subset=[ACTION, CONDITION]).groupBy(ACTION, CONDITION)
    counts = materialize_if_needed(
        grouped.agg(F.sum("num_cases").alias("num_cases")), "matrix"
    )
    row_axis = with_sort_position(counts.select(ACTION).distinct(), [ACTION], "row_pos")
    column_axis = with_sort_position(
        counts.select(CONDITION).distinct(), [CONDITION], "column_pos"
    )
    width = column_axis.agg(F.max("column_pos")).scalar()
    cells = row_axis.withColumn("width", width).withColumn(
        "column_pos", expr("explode(sequence(1, width))")
    )
    matrix = cells.join(column_axis, "column_pos").join(
        counts, [ACTION, CONDITION], "left"
    )
    return matrix.selectExpr(
        ACTION,
        CONDITION,
        "coalesce(num_cases, 0) AS num_cases",
        "row_pos",
        "column_pos",
    )


def cell_phone(incidents: DataFrame) -> DataFrame:
    """Count cases by phone use.

    Crashes without people sort last, labelled 'Unknown'; `has_person` distinguishes them from a recorded 'Unknown'.
    """
    ranked = with_sort_position(
        _count_cases_by(incidents, ["cell_phone_use"], "num_cases"),
        ["cell_phone_use"],
        "sort_pos",
    )
    flagged = ranked.withColumn("has_person", col("cell_phone_use").isNotNull())
    return flagged.fillna("Unknown", ["cell_phone_use"])


def geo_points(incidents: DataFrame) -> DataFrame:
    """Return the coordinates and location label of every incident, including duplicates and fill values."""
    points = incidents.select("latitude", "longitude", "location")
    if points.isEmpty():
        log.warning("there are no incidents to put on the map")
    return points


def _count_cases_by(
    incidents: DataFrame, keys: Sequence[Column | str], count_column: str
) -> DataFrame:
    if "num_cases" in incidents.columns:
        return incidents.groupBy(*keys).agg(F.sum("num_cases").alias(count_column))
    return count_by(incidents, keys, count_column)
