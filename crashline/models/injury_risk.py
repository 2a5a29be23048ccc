"""Predict the probability that a person in a crash is injured, using logistic regression."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, lit

from crashline.functions.injuries import is_graded, is_injured
from crashline.functions.parsing import timestamp_ntz_literal
from crashline.models.training import (
    DEFAULT_SPLIT_DATE,
    SCORE_DECIMALS,
    WEIGHT_COLUMN,
    ScoringResult,
    fit_and_save,
    record_metrics,
)
from crashline.operators.summaries import count_by
from crashline.schemas import CRASH_CATEGORIES, CRASH_ID
from crashline.sinks.scratch import materialize, materialize_with_count

FEATURES = (
    *CRASH_CATEGORIES,
    "age_band",
    "sex",
    "safety_equipment",
    "airbag_deployed",
    "driver_action",
    "physical_condition",
    "cell_phone_use",
)

_SLOTS = 4096
_NUM_RISK_BINS = 1000


def predict_injury_risk(
    incidents: DataFrame, model_dir: str, split_date: date = DEFAULT_SPLIT_DATE
) -> ScoringResult:
    """Train on graded incidents before `split_date`, save the model in `model_dir` and score the later ones."""
    labelled_df = incidents.filter(is_graded()).withColumn("injured", is_injured())
    train_df = _with_features(
        labelled_df.filter(col("crash_date") < timestamp_ntz_literal(split_date))
    )
    counts_df = count_by(
        train_df, [*FEATURES, expr("double(injured) AS label")], WEIGHT_COLUMN
    )
    examples, example_count = materialize_with_count(counts_df, "examples")
    estimator = LogisticRegression(
        family="binomial", weightCol=WEIGHT_COLUMN, regParam=0.005, maxIter=25, tol=1e-4
    )
    model = (
        fit_and_save(examples, FEATURES, _SLOTS, [estimator], model_dir)
        if example_count
        else None
    )

    test_df = with_risk(
        labelled_df.filter(col("crash_date") >= timestamp_ntz_literal(split_date)),
        model,
    )
    scored_df = test_df.select(
        CRASH_ID,
        "crash_date",
        "age",
        "sex",
        "safety_equipment",
        "airbag_deployed",
        "injured",
        "risk",
    )
    scored_df = materialize(scored_df, "scores")
    return record_metrics(scored_df, _compute_metrics(scored_df), model_dir)


def with_risk(incidents: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `risk` to incidents that have a person record; it is null if `model` is None."""
    if model is None:
        return incidents.withColumn("risk", lit(None).cast("double"))
    risk = F.round(vector_to_array(col("probability"))[1], SCORE_DECIMALS)
    return model.transform(_with_features(incidents)).select(
        *incidents.columns, risk.alias("risk")
    )


def _with_features(incidents: DataFrame) -> DataFrame:
    return incidents.withColumn(
        "age_band", expr("if(age BETWEEN 0 AND 120, floor(least(age, 80) / 10), -1)")
    )


def _compute_metrics(scored_df: DataFrame) -> dict:
    """Compute the row count, injury rate, mean predicted risk and ROC AUC (approximated with 1,000 risk bins)."""
    risk_bins = (
        scored_df.filter("risk IS NOT NULL")
        .groupBy(floor(col("risk") * _NUM_RISK_BINS))
        .agg(count_if("injured"), count_if(~col("injured")), F.sum("risk"))
    )
    positives = negatives = 0
    concordant_pairs = total_risk = 0.0
    for _, bin_positives, bin_negatives, bin_risk in sorted(risk_bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        total_risk = total_risk + bin_risk
    row_count = positives + negatives
    return {
        "rows": row_count,
        "injured_share": positives / row_count if row_count else None,
        "mean_risk": total_risk / row_count if row_count else None,
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }
