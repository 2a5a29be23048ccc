"""Detect spelling variants and distribution drift in categorical columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from crashline.functions.parsing import month_start
from crashline.operators.keyed import first_per_key
from crashline.operators.summaries import count_values
from crashline.schemas import CRASH_CATEGORIES, PERSON_CATEGORIES


def find_spelling_variants(crashes: DataFrame, people: DataFrame) -> DataFrame:
    """Find raw values that differ from the most common spelling only in case or padding, splitting report groups."""
    counts = count_values(crashes, CRASH_CATEGORIES).unionByName(
        count_values(people, PERSON_CATEGORIES)
    )
    spellings = counts.filter("value != ''").selectExpr(
        "column_name", "upper(trim(value)) AS folded", "value AS spelling", "row_count"
    )
    group_keys = ["column_name", "folded"]
    most_common = first_per_key(
        spellings, group_keys, [-col("row_count"), "spelling"]
    ).withColumnsRenamed({"spelling": "usual_spelling", "row_count": "usual_count"})
    return (
        spellings.join(most_common, group_keys)
        .filter("spelling != usual_spelling")
        .drop("folded")
    )


def monthly_drift(clean_crashes: DataFrame) -> DataFrame:
    """Measure month-over-month drift in the distributions of weather, lighting and cause.

    `drift` is the total variation distance, from 0 to 1, and `new_values` counts the values absent from the
    previous month. Both are null if the previous month has no crashes.
    """
    by_month = clean_crashes.withColumn("crash_month", month_start("crash_date"))
    # Emit each count twice: for its own month, and as the baseline for the next month.
    stacked_counts = count_values(
        by_month, CRASH_CATEGORIES, by=["crash_month"]
    ).selectExpr(
        "column_name",
        "value",
        "stack(2, crash_month, row_count, 0L, add_months(crash_month, 1), 0L, row_count) AS (crash_month, now, past)",
    )
    keys = ["column_name", "crash_month"]
    counts = stacked_counts.groupBy(*keys, "value").agg(
        F.sum("now").alias("now"), F.sum("past").alias("past")
    )
    totals = counts.groupBy(*keys).agg(
        F.sum("now").alias("crashes"), expr("nullif(sum(past), 0) AS past_crashes")
    )
    # The monthly totals are safe to broadcast: four-digit years allow fewer than 120,000 months.
    return (
        counts.join(broadcast(totals.filter("crashes > 0")), keys)
        .groupBy(*keys, "crashes")
        .agg(
            expr("sum(abs(now / crashes - past / past_crashes)) / 2 AS drift"),
            expr("sum(nvl2(past_crashes, bigint(past = 0), NULL)) AS new_values"),
        )
        .withColumn("drift", expr("if(drift > 1, 1, drift)"))
    )
