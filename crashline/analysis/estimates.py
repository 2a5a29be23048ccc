"""Approximate aggregations with known error bounds, computed from bounded-size sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
)

from crashline.functions.blanks import NO_DATA, blank_to_null
from crashline.functions.injuries import INJURY_COLUMN
from crashline.functions.parsing import month_start
from crashline.operators.sketches import frequent_values, merge_lane
from crashline.reports.standard import filter_known_age_and_sex
from crashline.sinks.versioned import VersionedFolder

# A theta sketch of 2^14 entries is exact up to that many values and has a standard error of 0.8 % beyond.
_SKETCH_LG_NOM_ENTRIES = 14
_SUMMARY_SCHEMA = "month date, cases bigint, crashes binary, locations binary"


class MonthlySummaries:
    """Persisted monthly sketches of distinct crashes and locations, mergeable over any range of months.

    Theta sketches are used because, unlike Spark's HyperLogLog sketches, they give the same estimate
    regardless of row order, partitioning or duplicates.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.folder = VersionedFolder(spark, location)

    def write(self, incidents: DataFrame) -> int:
        """Overwrite the summaries using incidents that have a crash date, and return the number of months."""
        # Prefix the ids because sketches ignore the empty string, which is a valid crash id.
        sketch_inputs = incidents.select(
            month_start("crash_date").alias("month"),
            merge_lane(),
            expr("'#' || crash_record_id AS crashes"),
            expr(f"nullif(location, '{NO_DATA}') AS locations"),
        )
        partials = (
            sketch_inputs.filter("month IS NOT NULL")
            .groupBy("month", "merge_lane")
            .agg(
                count("*").alias("cases"), *_sketch_exprs("theta_sketch_agg({0}, {1})")
            )
        )
        monthly = partials.groupBy("month").agg(
            F.sum("cases").alias("cases"), *_sketch_exprs("theta_union_agg({0}, {1})")
        )
        with self.folder.draft() as draft:
            return draft.replace("months", monthly)

    def by_period(self) -> DataFrame:
        """Return estimates for each month, each year (null month) and overall (null year)."""
        monthly = self._read().selectExpr(
            "year(month) AS crash_year", "month(month) AS crash_month", "*"
        )
        return (
            monthly.rollup("crash_year", "crash_month")
            .agg(*_estimate_columns())
            .filter("cases > 0")
        )

    def between(self, first_month: date, last_month: date) -> DataFrame:
        """Return one row of estimates for an inclusive range of months. The day of the month is ignored."""
        return (
            self._read()
            .filter(col("month").between(first_month.replace(day=1), last_month))
            .agg(*_estimate_columns())
        )

    def _read(self) -> DataFrame:
        return self.folder.latest().read(_SUMMARY_SCHEMA, "months")


def age_quantiles(
    incidents: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate age percentiles by sex and injury, with a rank error of at most 0.1 percentage points."""
    ages = percentile_approx("age", [percent / 100 for percent in percentiles], 1000)
    groups = (
        filter_known_age_and_sex(incidents)
        .groupBy("sex", INJURY_COLUMN)
        .agg(count("*").alias("cases"), ages.alias("ages"))
    )
    age_by_percentile = explode(map_from_arrays(lit(list(percentiles)), "ages")).alias(
        "pct", "age"
    )
    return groups.select("*", age_by_percentile).select(
        "sex", INJURY_COLUMN, "pct", "cases", "age"
    )


def frequent_locations(crashes: DataFrame) -> DataFrame:
    """Return all locations with at least 0.1% of the crashes that have a location, and none with under 0.05%.

    The threshold is the midpoint of the two shares, which leaves a margin larger than the approximation error.
    """
    candidates = frequent_values(crashes, blank_to_null("location"), most=2000)
    return candidates.filter("occurrences * 4000 >= total_rows * 3").toDF(
        "location", "crashes", "total_rows"
    )


def _estimate_columns() -> list[Column]:
    cases = expr("coalesce(sum(cases), 0) AS cases")
    return [cases, *_sketch_exprs("theta_sketch_estimate(theta_union_agg({0}, {1}))")]


def _sketch_exprs(template: str) -> list[Column]:
    return [
        expr(template.format(name, _SKETCH_LG_NOM_ENTRIES)).alias(name)
        for name in ("crashes", "locations")
    ]
