"""Crash trends over time and by patrol area, computed from the landing table. No cutoff date is applied."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, rank, to_date, year

from crashline.functions.blanks import filled_text
from crashline.functions.parsing import iso_date, month_start
from crashline.operators.quantiles import cumulative_distribution, percentile
from crashline.operators.summaries import count_by
from crashline.plans.cleaning import dated, with_parsed_columns
from crashline.sinks.scratch import materialize_if_needed

CAUSE = "prim_contributory_cause"
BEAT = "beat_of_occurrence"


def daily_trend(crashes: DataFrame) -> DataFrame:
    """Count crashes for every day in the data's date range, with a 7-day moving average and a 28-day baseline.

    A day is `unusual` if its count is more than three standard deviations above the mean of the previous 28 days.
    Each count is exploded to the days whose windows include it, which avoids a single-partition sort.
    """
    daily_counts = materialize_if_needed(
        count_by(dated(crashes), [to_date("crash_date").alias("day")], "crashes"),
        "days",
    )
    date_range = daily_counts.agg(
        expr("struct(min(day) AS first, max(day) AS last)")
    ).scalar()
    bounds = crashes.sparkSession.range(1).select(date_range.alias("span"))
    date_spine = bounds.selectExpr(
        "explode(sequence(span.first, span.last)) AS day", "0L AS crashes", "0 AS ago"
    )
    rolling_sums = (
        daily_counts.withColumn("ago", expr("explode(sequence(0, 28))"))
        .unionByName(date_spine)
        .groupBy(expr("date_add(day, ago) AS crash_day"))
        .agg(
            expr("sum(if(ago = 0, crashes, 0)) AS crashes"),
            expr("sum(if(ago < 7, crashes, 0)) AS week"),
            expr("sum(if(ago > 0, crashes, 0)) AS before"),
            expr(
                "sum(if(ago > 0, cast(crashes AS decimal(18, 0)) * crashes, 0)) AS squares"
            ),
        )
        .withColumn("span", date_range)
    )
    # Multiply both sides by 28 and square them to avoid floating-point error at the threshold.
    excess = "cast(28 * crashes - before AS decimal(18, 0))"
    is_outlier = f"{excess} > 0 AND {excess} * {excess} > 9 * (28 * squares - cast(before AS decimal(18, 0)) * before)"
    return rolling_sums.filter("crash_day <= span.last").selectExpr(
        "crash_day",
        "crashes",
        "if(datediff(crash_day, span.first) >= 6, week / 7, NULL) AS average_7",
        "if(datediff(crash_day, span.first) >= 28, before / 28, NULL) AS baseline_28",
        f"if(datediff(crash_day, span.first) >= 28, {is_outlier}, NULL) AS unusual",
    )


def cause_year_over_year(crashes: DataFrame) -> DataFrame:
    """Count monthly crashes by cause, with year-to-date totals and year-over-year growth."""
    month = month_start("crash_date").alias("crash_month")
    counts = count_by(dated(crashes), [month, filled_text(CAUSE)], "crashes")
    cause_window = (
        f"PARTITION BY {CAUSE} ORDER BY year(crash_month) * 12 + month(crash_month)"
    )
    return counts.selectExpr(
        "*",
        f"""coalesce(sum(crashes) OVER ({cause_window} RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING), 0)
                AS year_before""",
    ).selectExpr(
        "crash_month",
        CAUSE,
        "crashes",
        f"sum(crashes) OVER (PARTITION BY {CAUSE}, year(crash_month) ORDER BY crash_month) AS year_to_date",
        "year_before",
        "try_divide(crashes - year_before, year_before) AS growth",
    )


def notification_delays(crashes: DataFrame) -> DataFrame:
    """Compute exact percentiles of the police notification delay in whole seconds, by year and report type."""
    parsed = with_parsed_columns(
        crashes,
        crashed=iso_date("crash_date"),
        notified=iso_date("date_police_notified"),
    )
    delays = parsed.filter("notified >= crashed").select(
        year("crashed").alias("crash_year"),
        filled_text("report_type"),
        expr("bigint(notified - crashed) AS delay"),
    )
    group_cols = ["crash_year", "report_type"]
    return (
        cumulative_distribution(delays, group_cols, "delay")
        .groupBy(*group_cols)
        .agg(
            F.max("total").alias("crashes"),
            *(
                percentile(percent).alias(f"p{percent}_seconds")
                for percent in (50, 90, 99)
            ),
            F.max("value").alias("max_seconds"),
        )
    )


def top_causes_by_beat(crashes: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` causes in each patrol area, including ties, with their share of the area's crashes."""
    counts = count_by(crashes, [filled_text(BEAT), filled_text(CAUSE)], "crashes")
    # Spark also applies the rank limit before the shuffle, so one task need not receive all of a beat's causes.
    ranked = counts.withColumn(
        "cause_rank", rank().over(Window.partitionBy(BEAT).orderBy(desc("crashes")))
    )
    totals = counts.groupBy(BEAT).agg(F.sum("crashes").alias("total"))
    top_causes = ranked.filter(col("cause_rank") <= top_n).join(totals, BEAT)
    return top_causes.selectExpr(
        BEAT, CAUSE, "crashes", "crashes / total AS share", "cause_rank"
    )
