"""Forecast daily crash counts for each beat (patrol area).

A single beat has too few crashes to estimate its own weekly or yearly seasonality, so a forecast is the beat's daily
mean multiplied by citywide weekday and seasonal factors. Factors based on few crashes are shrunk towards 1.
All three are estimated from the full history, with exponentially decaying weights for older years.
"""

from collections import Counter
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lit, to_date

from crashline.functions.blanks import is_present
from crashline.operators.summaries import count_by
from crashline.plans.cleaning import dated
from crashline.sinks.scratch import materialize

BEAT_COLUMN = "beat_of_occurrence"

# Weights decay in 52-week steps to avoid bias towards any weekday or season.
_STEP_DAYS = 364
_YEAR_DAYS = 365.25

# Prior strength: a factor based on this many expected crashes is shrunk halfway towards 1.
_PRIOR_CRASHES = 100


def forecast_beats(
    crashes: DataFrame,
    start_date: date = date(2025, 12, 1),
    days: int = 28,
    yearly_decay: float = 0.5,
) -> DataFrame:
    """Return forecast and `actual` counts for `days` days from `start_date`, for each beat with an earlier crash.

    Each year has `yearly_decay` times the weight of the next. Years with no crashes citywide count as missing data.
    """
    valid_df = dated(crashes.filter(is_present(BEAT_COLUMN))).withColumn(
        "crash_day", to_date("crash_date")
    )
    daily_counts = materialize(
        count_by(valid_df, [BEAT_COLUMN, "crash_day"], "actual"), "beat-days"
    )
    history_df = daily_counts.withColumn(
        "ago", datediff(lit(start_date), "crash_day")
    ).filter("ago > 0")

    # Safe to collect: the citywide totals have at most one row per calendar day.
    city_counts = Counter(
        dict(history_df.groupBy("ago").agg(F.sum("actual")).collect())
    )
    decay_steps = {
        lag: (lag - 1) // _STEP_DAYS
        for lag in range(1, max(city_counts, default=0) + 1)
    }
    observed_steps = {decay_steps[lag] for lag in city_counts}
    latest_step = min(observed_steps, default=0)
    weights = {
        lag: yearly_decay ** (step - latest_step)
        for lag, step in decay_steps.items()
        if step in observed_steps
    }
    weighted_days = sum(weights.values()) or 1
    daily_mean = (
        sum(weight * city_counts[lag] for lag, weight in weights.items())
        / weighted_days
    )

    def estimate_factor(lag_filter: Callable[[int], bool]) -> float:
        """Return the smoothed ratio of observed to expected crashes on the days matching `lag_filter`."""
        selected_weights = {
            lag: weight for lag, weight in weights.items() if lag_filter(lag)
        }
        observed_crashes = sum(
            weight * city_counts[lag] for lag, weight in selected_weights.items()
        )
        return (observed_crashes + _PRIOR_CRASHES) / (
            daily_mean * sum(selected_weights.values()) + _PRIOR_CRASHES
        )

    seasonal_factor = estimate_factor(lambda lag: -lag % _YEAR_DAYS < days)
    weekday_factors = [
        estimate_factor(lambda lag, offset=offset: (lag + offset) % 7 == 0)
        for offset in range(7)
    ]
    horizon_exprs = (
        f"(DATE '{start_date + timedelta(offset)}', level * {seasonal_factor * weekday_factors[offset % 7]}D)"
        for offset in range(days)
    )
    weight = f"pow({yearly_decay}D, (ago - 1) DIV {_STEP_DAYS} - {latest_step})"
    levels = history_df.groupBy(BEAT_COLUMN).agg(
        expr(f"sum(actual * {weight}) / {weighted_days}D AS level")
    )
    forecasts = levels.selectExpr(
        BEAT_COLUMN,
        f"inline(array({', '.join(horizon_exprs)})) AS (crash_day, forecast)",
    )
    return forecasts.join(daily_counts, [BEAT_COLUMN, "crash_day"], "left").selectExpr(
        BEAT_COLUMN, "crash_day", "coalesce(actual, 0) AS actual", "forecast"
    )
