"""Injury risk factor analyses. Each takes incidents and counts only those with a graded injury."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, try_divide, when

from crashline.functions.blanks import NO_DATA, NO_NUMBER
from crashline.functions.injuries import (
    GRADES,
    grade_number,
    is_graded,
    is_injured,
    is_severe,
)
from crashline.operators.summaries import add_missing_keys
from crashline.schemas import CRASH_CATEGORIES
from crashline.sinks.scratch import materialize

BEHAVIOUR_FACTORS = ("driver_action", "physical_condition", "cell_phone_use")
FACTORS = (
    "crash_hour",
    *CRASH_CATEGORIES,
    "sex",
    "safety_equipment",
    "airbag_deployed",
    *BEHAVIOUR_FACTORS,
)
COMBINED_FACTORS = (*CRASH_CATEGORIES, "safety_equipment", *BEHAVIOUR_FACTORS)


def injury_rate_by_age_band(incidents: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute injury rates by sex and 10-year age band, with Wilson score intervals. Band 80 is open-ended."""
    people = incidents.filter(is_graded()).filter("sex IN ('M', 'F') AND age >= 0")
    counts = people.groupBy(
        F.expr("int(floor(least(age, 80)) DIV 10 * 10) AS age_band"), "sex"
    ).agg(count("*").alias("cases"), count_if(is_injured()).alias("injured"))
    centre = f"injured + {z * z / 2}D"
    denominator = f"(cases + {z * z}D)"
    margin = f"{z}D * sqrt(injured / cases * (cases - injured) + {z * z / 4}D)"
    return counts.selectExpr(
        "*",
        "injured / cases AS injury_rate",
        f"if(injured = 0, 0, ({centre} - {margin}) / {denominator}) AS rate_low",
        f"if(injured = cases, 1, ({centre} + {margin}) / {denominator}) AS rate_high",
    )


def equipment_relative_risk(incidents: DataFrame) -> DataFrame:
    """Compute the relative risk of severe injury for each equipment type versus none, stratified by airbag state."""
    rates = (
        incidents.filter(is_graded())
        .groupBy("airbag_deployed", "safety_equipment")
        .agg(count("*").alias("cases"), count_if(is_severe()).alias("severe"))
        .withColumn("severe_rate", F.expr("severe / cases"))
    )
    rates = materialize(rates, "rates")
    baseline_rates = rates.filter("safety_equipment = 'NONE'").selectExpr(
        "airbag_deployed", "severe_rate AS base_rate"
    )
    joined = rates.join(baseline_rates, "airbag_deployed", "left")
    return joined.withColumn(
        "relative_risk", try_divide("severe_rate", "base_rate")
    ).drop("base_rate")


def phone_use_odds(incidents: DataFrame) -> DataFrame:
    """Compute injury odds ratios for phone use: crude, and Mantel-Haenszel adjusted for hour, weather and lighting."""
    people = (
        incidents.filter(is_graded())
        .filter("cell_phone_use IN ('Y', 'N')")
        .withColumn("hurt", is_injured())
    )
    cell_conditions = {
        "phone_injured": "cell_phone_use = 'Y' AND hurt",
        "phone_unhurt": "cell_phone_use = 'Y' AND NOT hurt",
        "other_injured": "cell_phone_use = 'N' AND hurt",
        "other_unhurt": "cell_phone_use = 'N' AND NOT hurt",
    }
    strata = people.groupBy(
        "crash_hour", "weather_condition", "lighting_condition"
    ).agg(
        count("*").alias("cases"),
        *(
            F.expr(f"count_if({cond}) AS {name}")
            for name, cond in cell_conditions.items()
        ),
    )
    return strata.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in cell_conditions),
        """try_divide(double(sum(phone_injured)) * sum(other_unhurt), double(sum(phone_unhurt)) * sum(other_injured))
           AS crude_odds_ratio""",
        """try_divide(sum(phone_injured / cases * other_unhurt), sum(phone_unhurt / cases * other_injured))
           AS adjusted_odds_ratio""",
    )


def factor_association(incidents: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each factor and injury grade, ignoring placeholder values."""
    factor_exprs = {name: f"nullif({name}, '{NO_DATA}')" for name in FACTORS}
    factor_exprs["crash_hour"] = f"string(nullif(crash_hour, {NO_NUMBER}))"
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in factor_exprs.items())
    observations = incidents.filter(is_graded()).withColumn("grade", grade_number())
    grades = range(1, len(GRADES) + 1)
    crosstab = (
        observations.selectExpr(
            "grade", f"stack({len(factor_exprs)}, {stack_args}) AS (factor, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("factor", "value")
        .agg(
            count("*").alias("line_total"),
            *(F.expr(f"count_if(grade = {g}) AS seen_{g}") for g in grades),
        )
    )
    marginals = crosstab.groupBy("factor").agg(
        F.sum("line_total").alias("cases"),
        count("*").alias("height"),
        F.expr(" + ".join(f"int(sum(seen_{g}) > 0)" for g in grades)).alias("width"),
        *(F.expr(f"sum(seen_{g}) / sum(line_total) AS share_{g}") for g in grades),
    )
    chi_square_terms = " + ".join(
        f"coalesce(try_divide(pow(seen_{g} - line_total * share_{g}, 2), line_total * share_{g}), 0)"
        for g in grades
    )
    # The marginals have only one row per factor, so they are safe to broadcast.
    stats = (
        crosstab.join(broadcast(marginals), "factor")
        .groupBy("factor", "cases", "height", "width")
        .agg(
            F.expr(
                f"sum({chi_square_terms}) FILTER (WHERE height > 1 AND width > 1) AS chi_square"
            )
        )
    )
    return add_missing_keys(stats, "factor", FACTORS).selectExpr(
        "factor",
        "coalesce(cases, 0) AS cases",
        "chi_square",
        "nvl2(chi_square, (height - 1) * (width - 1), NULL) AS degrees_of_freedom",
        "sqrt(try_divide(chi_square, cases * (least(height, width) - 1))) AS cramers_v",
    )


def frequent_combinations(incidents: DataFrame, min_support_pct: int = 1) -> DataFrame:
    """Find combinations of factor values shared by at least `min_support_pct`% of injured people, with their lift.

    A null is a wildcard for that factor. Values below the minimum support are replaced with null up front. The
    rest are expanded in two passes, aggregating in between, to avoid the 128 copies per row of a full cube.
    """
    counts = (
        incidents.filter(is_graded())
        .groupBy(*COMBINED_FACTORS)
        .agg(count("*").alias("cases"), count_if(is_injured()).alias("injured"))
    )
    counts = materialize(counts, "combinations")
    sums = [
        F.expr("coalesce(sum(cases), 0) AS cases"),
        F.expr("coalesce(sum(injured), 0) AS injured"),
    ]
    totals = counts.agg(*sums).first()
    is_frequent = col("injured") * 100 >= max(totals.injured * min_support_pct, 1)

    # The collect is bounded: each factor has at most 100 / min_support_pct frequent values.
    by_item = counts.unpivot(
        ["cases", "injured"], list(COMBINED_FACTORS), "factor", "value"
    ).groupBy("factor", "value")
    frequent_items = (
        by_item.agg(*sums).filter(is_frequent & (col("value") != NO_DATA)).collect()
    )
    candidates = {
        name: [row.value for row in frequent_items if row.factor == name]
        for name in COMBINED_FACTORS
    }
    counts = counts.groupBy(
        *(
            when(col(name).isin(candidates[name]), col(name)).alias(name)
            for name in candidates
        )
    ).agg(*sums)

    for factor_group in (COMBINED_FACTORS[:3], COMBINED_FACTORS[3:]):
        for name in factor_group:
            counts = counts.withColumn(
                name, F.expr(f"explode(nvl2({name}, array({name}, NULL), array(NULL)))")
            )
        counts = counts.groupBy(*COMBINED_FACTORS).agg(*sums)
    num_factors = " + ".join(f"int({name} IS NOT NULL)" for name in COMBINED_FACTORS)
    lift = f"try_divide(injured / cases * {totals.cases}, {totals.injured})"
    itemsets = counts.filter(is_frequent).filter(f"{num_factors} > 0")
    return itemsets.selectExpr(
        *COMBINED_FACTORS,
        f"{num_factors} AS factors",
        "cases",
        "injured",
        f"{lift} AS lift",
    )
