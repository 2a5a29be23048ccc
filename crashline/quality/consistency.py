"""Find landed crashes that are inconsistent internally or with their person rows. Cleaning does not remove them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, explode, expr, when

from crashline.functions.geo import has_valid_coordinates
from crashline.functions.injuries import is_fatal, is_injured
from crashline.functions.parsing import iso_date, readable_number
from crashline.operators.skew import join_lookup
from crashline.plans.cleaning import with_parsed_columns
from crashline.schemas import CRASH_ID, ROW_ID


def find_implausible_crashes(crashes: DataFrame) -> DataFrame:
    """Return one row per crash and violated rule. A comparison with an unparseable value is not a violation."""
    numeric_columns = (
        "latitude",
        "longitude",
        "crash_hour",
        "crash_day_of_week",
        "crash_month",
    )
    parsed = with_parsed_columns(
        crashes,
        **{name: readable_number(name) for name in numeric_columns},
        **{name: iso_date(name) for name in ("crash_date", "date_police_notified")},
    )
    hour_in_range = "crash_hour >= 0 AND crash_hour < 24"
    rules = {
        "bad_date": expr("crash_date IS NULL"),
        "not_located": ~has_valid_coordinates(),
        "hour_range": expr(f"NOT ({hour_in_range})"),
        "hour_mismatch": expr(
            f"{hour_in_range} AND floor(crash_hour) != hour(crash_date)"
        ),
        "weekday_mismatch": expr("crash_day_of_week != dayofweek(crash_date)"),
        "month_mismatch": expr("crash_month != month(crash_date)"),
        "notified_early": expr("date_police_notified < crash_date"),
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return parsed.select(ROW_ID, explode(violations).alias("rule")).filter(
        "rule IS NOT NULL"
    )


def find_injury_mismatches(crashes: DataFrame, people: DataFrame) -> DataFrame:
    """Find crashes whose reported injury or fatality count differs from the count in their person rows."""
    reported_counts = crashes.filter(col(CRASH_ID).isNotNull()).select(
        ROW_ID,
        CRASH_ID,
        readable_number("injuries_total").alias("reported_injured"),
        readable_number("injuries_fatal").alias("reported_fatal"),
    )
    person_counts = people.groupBy(CRASH_ID).agg(
        count("*").alias("people"),
        count_if(is_injured()).alias("listed_injured"),
        count_if(is_fatal()).alias("listed_fatal"),
    )
    return (
        join_lookup(reported_counts, person_counts, [CRASH_ID], "left")
        .fillna(0, ["people", "listed_injured", "listed_fatal"])
        .filter("reported_injured != listed_injured OR reported_fatal != listed_fatal")
        .select(
            ROW_ID,
            CRASH_ID,
            "people",
            "reported_injured",
            "listed_injured",
            "reported_fatal",
            "listed_fatal",
        )
    )
