"""Shared utilities for model training and persistence.

Categorical features are hashed into a fixed number of buckets. As a result, no vocabulary is collected,
unseen values need no special handling, and duplicate rows can be aggregated into one weighted row before
training.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame

from crashline.sinks.files import Folder

log = logging.getLogger(__name__)

# Models are trained on rows before this date and evaluated on the rest.
DEFAULT_SPLIT_DATE = date(2025, 1, 1)

WEIGHT_COLUMN = "weight"

# Round scores so that floating-point summation order across tasks does not change results between runs.
SCORE_DECIMALS = 6


@dataclass(frozen=True)
class ScoringResult:
    """Scored rows and the evaluation metrics computed on those with a known label."""

    rows: DataFrame
    quality: dict


def fit(
    examples: DataFrame,
    feature_cols: Sequence[str],
    num_features: int,
    stages: Sequence,
) -> PipelineModel:
    """Fit a pipeline of a feature hasher followed by `stages` on weighted examples."""
    input_cols = list(feature_cols)
    hasher = FeatureHasher(
        inputCols=input_cols,
        categoricalCols=input_cols,
        numFeatures=num_features,
        outputCol="features",
    )
    return Pipeline(stages=[hasher, *stages]).fit(examples)


def fit_and_save(
    examples: DataFrame,
    feature_cols: Sequence[str],
    num_features: int,
    stages: Sequence,
    model_dir: str,
) -> PipelineModel:
    """Fit and save a model, then return the reloaded copy. `model_dir` must not already contain a model."""
    fit(examples, feature_cols, num_features, stages).save(f"{model_dir}/model")
    return load_model(model_dir)


def load_model(model_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{model_dir}/model")


def record_metrics(
    scored_df: DataFrame, metrics: dict, model_dir: str
) -> ScoringResult:
    """Log the quality and keep it beside the model, as `quality.json`."""
    log.info("quality of %s: %s", model_dir, metrics)
    Folder(scored_df.sparkSession, model_dir).create_text(
        "quality.json", json.dumps(metrics, indent=1)
    )
    return ScoringResult(scored_df, metrics)
