"""Estimate adjusted odds ratios for injury risk factors.

The coefficients are the output, so they are fitted to full precision with Newton's method. MLlib's solvers
test convergence on the change in loss, which determines only about half of a coefficient's digits. Spark aggregates
the gradient and Hessian over all rows; only those sums are collected to the driver.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from crashline.functions.injuries import is_graded, is_injured
from crashline.sinks.scratch import materialize

TERMS = {
    "intercept": "1",
    "age_decades": "age / 10",
    "male": "sex = 'M'",
    "no_equipment": "safety_equipment = 'NONE'",
    "phone": "cell_phone_use = 'Y'",
    "impaired": "physical_condition = 'IMPAIRED'",
    "speeding": "driver_action = 'SPEEDING'",
    "daylight": "lighting_condition = 'DAYLIGHT'",
    "clear": "weather_condition = 'CLEAR'",
}

_PENALTY = np.diag([float(term != "intercept") for term in TERMS])
_UPPER_TRIANGLE_INDICES = np.triu_indices(len(TERMS))
_MAX_ITERATIONS = 100

# Newton's method converges quadratically: the remaining error is about the square of the last step.
_CONVERGENCE_TOLERANCE = 1e-6


def fit_injury_odds(incidents: DataFrame) -> DataFrame:
    """Fit a logistic regression on people aged 0 to 120 with an injury grade and return each term's odds ratio.

    Minimises the log loss plus an L2 penalty of half the sum of squared coefficients, excluding the intercept.
    Odds ratios are null if nobody or everybody is injured.
    """
    people = incidents.filter(is_graded() & col("age").between(0, 120))
    counts_df = people.groupBy(
        *(expr(f"double({term_sql}) AS {term}") for term, term_sql in TERMS.items())
    ).agg(count("*").alias("cases"), count_if(is_injured()).alias("injured"))
    counts_df = materialize(counts_df, "odds")
    totals_df = counts_df.selectExpr(
        "coalesce(sum(cases), 0) AS cases", "coalesce(sum(injured), 0) AS injured"
    )
    case_count, injured_count = totals_df.first()
    odds_ratios = (
        np.exp(_fit(counts_df, injured_count / case_count))
        if 0 < injured_count < case_count
        else ["NULL"] * len(TERMS)
    )
    stack_args = ", ".join(
        f"'{term}', double({ratio})"
        for term, ratio in zip(TERMS, odds_ratios, strict=True)
    )
    return totals_df.selectExpr(
        f"stack({len(TERMS)}, {stack_args}) AS (term, odds_ratio)", "cases"
    )


def _fit(counts_df: DataFrame, injury_rate: float) -> np.ndarray:
    coefficients = np.zeros(len(TERMS))
    coefficients[0] = math.log(injury_rate / (1 - injury_rate))
    best_loss, step = math.inf, np.zeros(len(TERMS))
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = _evaluate_objective(counts_df, coefficients + step)
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        coefficients = coefficients + step
        best_loss = loss
        step = -np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return coefficients + step
    raise ArithmeticError(
        f"the injury odds did not converge in {_MAX_ITERATIONS} steps"
    )


def _evaluate_objective(
    counts_df: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the penalised loss, gradient and Hessian in a single pass."""
    names = list(TERMS)
    log_odds_sql = " + ".join(
        f"{name} * {value}D" for name, value in zip(names, coefficients, strict=True)
    )
    scored_df = counts_df.selectExpr("*", f"{log_odds_sql} AS log_odds").selectExpr(
        "*", "1 / (1 + exp(-log_odds)) AS risk"
    )
    gradient_exprs = (f"sum((cases * risk - injured) * {name})" for name in names)
    hessian_exprs = (
        f"sum(cases * risk * (1 - risk) * {names[i]} * {names[j]})"
        for i, j in zip(*_UPPER_TRIANGLE_INDICES, strict=True)
    )
    loss, gradient, upper_triangle = scored_df.selectExpr(
        "sum(cases * (greatest(log_odds, 0) + log1p(exp(-abs(log_odds)))) - injured * log_odds)",
        f"array({', '.join(gradient_exprs)})",
        f"array({', '.join(hessian_exprs)})",
    ).first()
    hessian = np.zeros_like(_PENALTY)
    hessian[_UPPER_TRIANGLE_INDICES] = hessian.T[_UPPER_TRIANGLE_INDICES] = (
        upper_triangle
    )
    return (
        loss + coefficients @ _PENALTY @ coefficients / 2,
        gradient + _PENALTY @ coefficients,
        hessian + _PENALTY,
    )
