"""Predict a crash's primary cause from categorical features using naive Bayes."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, col, desc, expr, lit

from crashline.functions.blanks import NO_DATA, filled_text
from crashline.functions.parsing import timestamp_ntz_literal, iso_date
from crashline.models.training import (
    DEFAULT_SPLIT_DATE,
    SCORE_DECIMALS,
    WEIGHT_COLUMN,
    ScoringResult,
    fit_and_save,
    record_metrics,
)
from crashline.operators.summaries import count_by
from crashline.schemas import ROW_ID
from crashline.sinks.scratch import materialize

FEATURES = (
    "first_crash_type",
    "sec_contributory_cause",
    "weather_condition",
    "lighting_condition",
    "traffic_control_device",
    "road_defect",
)

_SLOTS = 4096


def suggest_causes(
    crashes: DataFrame,
    model_dir: str,
    split_date: date = DEFAULT_SPLIT_DATE,
    most_causes: int = 1000,
) -> ScoringResult:
    """Train on labelled crashes before `split_date`, save the model in `model_dir` and score all other crashes.

    The model needs 32 kB per class, so training is limited to the `most_causes` most frequent causes. The metrics
    include the number of `training_rows` and how many of them were `left_out` by this limit.
    """
    recorded_cause_sql = f"if(prim_contributory_cause IN ('', '{NO_DATA}', 'UNDETERMINED'), NULL, prim_contributory_cause)"
    crashes = crashes.select(
        ROW_ID,
        "crash_date",
        expr(recorded_cause_sql).alias("recorded_cause"),
        *FEATURES,
    )
    is_training = col("recorded_cause").isNotNull() & (
        iso_date("crash_date") < timestamp_ntz_literal(split_date)
    ).eqNullSafe(True)
    model, training_stats = _train_model(
        crashes.filter(is_training), model_dir, most_causes
    )

    scored_df = with_suggestion(crashes.filter(~is_training), model)
    scored_df = materialize(
        scored_df.select(ROW_ID, "recorded_cause", "suggested_cause", "confidence"),
        "scores",
    )
    metrics_df = scored_df.selectExpr(
        "count(recorded_cause) AS rows",
        "avg(int(suggested_cause = recorded_cause)) AS accuracy",
    )
    return record_metrics(
        scored_df, metrics_df.first().asDict() | training_stats, model_dir
    )


def with_suggestion(crashes: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the predicted cause and its probability to raw crashes; both are null if `model` is None."""
    if model is None:
        return crashes.selectExpr(
            "*", "string(NULL) AS suggested_cause", "double(NULL) AS confidence"
        )
    confidence = F.round(array_max(vector_to_array(col("probability"))), SCORE_DECIMALS)
    scored_df = model.transform(_with_features(crashes))
    return scored_df.select(
        *crashes.columns, "suggested_cause", confidence.alias("confidence")
    )


def _train_model(
    train_df: DataFrame, model_dir: str, most_causes: int
) -> tuple[PipelineModel | None, dict]:
    examples = materialize(
        count_by(
            _with_features(train_df), [*FEATURES, "recorded_cause"], WEIGHT_COLUMN
        ),
        "examples",
    )
    cause_counts = examples.groupBy("recorded_cause").agg(
        F.sum(WEIGHT_COLUMN).alias("crashes")
    )
    top_cause_counts = dict(
        cause_counts.orderBy(desc("crashes"), "recorded_cause").take(most_causes)
    )
    row_count = (
        sum(top_cause_counts.values())
        if len(top_cause_counts) < most_causes
        else examples.agg(F.sum(WEIGHT_COLUMN)).first()[0]
    )
    causes = list(top_cause_counts)
    training_stats = {
        "training_rows": row_count,
        "left_out": row_count - sum(top_cause_counts.values()),
    }
    if not causes:
        return None, training_stats
    label = array_position(lit(causes), col("recorded_cause")) - 1
    labelled_df = examples.withColumn("label", label).filter("label >= 0")
    stages = [
        NaiveBayes(weightCol=WEIGHT_COLUMN, smoothing=0.05),
        IndexToString(
            inputCol="prediction", outputCol="suggested_cause", labels=causes
        ),
    ]
    return (
        fit_and_save(labelled_df, FEATURES, _SLOTS, stages, model_dir),
        training_stats,
    )


def _with_features(crashes: DataFrame) -> DataFrame:
    return crashes.withColumns({name: filled_text(name) for name in FEATURES})
