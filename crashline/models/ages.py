"""Impute a person's age from the other crash report fields using ridge regression."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr

from crashline.functions.parsing import timestamp_ntz_literal, readable_number
from crashline.models.training import (
    DEFAULT_SPLIT_DATE,
    SCORE_DECIMALS,
    WEIGHT_COLUMN,
    ScoringResult,
    fit_and_save,
    record_metrics,
)
from crashline.plans.cleaning import with_parsed_columns
from crashline.schemas import CRASH_ID, PERSON_CATEGORIES
from crashline.sinks.scratch import materialize, materialize_with_count

FEATURES = ("person_type", *PERSON_CATEGORIES)
MAX_AGE = 120

_SLOTS = 512


def impute_ages(
    people: DataFrame, model_path: str, split_date: date = DEFAULT_SPLIT_DATE
) -> ScoringResult:
    """Train on known ages before `split_date`, save the model to `model_path` and predict ages for all other rows."""
    people = with_parsed_columns(people, age=readable_number("age"))
    people = people.withColumn(
        "recorded_age", expr(f"if(age BETWEEN 0 AND {MAX_AGE}, age, NULL)")
    )
    is_training = col("recorded_age").isNotNull() & (
        col("crash_date") < timestamp_ntz_literal(split_date)
    ).eqNullSafe(True)
    mean_ages = (
        people.filter(is_training)
        .groupBy(*FEATURES)
        .agg(avg("recorded_age").alias("label"), count("*").alias(WEIGHT_COLUMN))
    )
    examples, n_examples = materialize_with_count(mean_ages, "examples")
    estimator = LinearRegression(
        weightCol=WEIGHT_COLUMN, regParam=0.005, standardization=False, solver="normal"
    )
    model = (
        fit_and_save(examples, FEATURES, _SLOTS, [estimator], model_path)
        if n_examples
        else None
    )

    predictions = with_estimated_age(people.filter(~is_training), model)
    predictions = materialize(
        predictions.select(
            CRASH_ID, "person_id", "person_type", "recorded_age", "estimated_age"
        ),
        "scores",
    )
    metrics = predictions.selectExpr(
        "count(recorded_age) AS rows",
        "avg(pow(estimated_age - recorded_age, 2)) AS mean_squared_error",
        "var_pop(recorded_age) AS variance_of_ages",
    )
    return record_metrics(predictions, metrics.first().asDict(), model_path)


def with_estimated_age(people: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `estimated_age`, clamped to [0, 120], to raw person records. It is null if `model` is None."""
    if model is None:
        return people.selectExpr("*", "double(NULL) AS estimated_age")
    age_expr = f"round(least(greatest(prediction, 0), {MAX_AGE}), {SCORE_DECIMALS}) AS estimated_age"
    return model.transform(people).selectExpr(*people.columns, age_expr)
