"""Queries that train and apply models on the tables in a data directory. Models are saved to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from crashline.models import ages, causes, forecast, injury_odds, injury_risk, scenarios
from crashline.plans.cleaning import read_incidents
from crashline.sinks.scratch import create_scratch_dir
from crashline.sources.tables import read_crashes, read_people


def predict_injury_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's injury probability from 2025 onwards, using a model trained on earlier incidents."""
    return injury_risk.predict_injury_risk(
        read_incidents(spark, data_dir), create_scratch_dir(spark, "model")
    ).rows


def injury_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each factor's effect on the odds of injury, controlling for the other factors."""
    return injury_odds.fit_injury_odds(read_incidents(spark, data_dir))


def suggest_missing_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing crash causes, and score later crashes as a holdout set."""
    return causes.suggest_causes(
        read_crashes(spark, data_dir), create_scratch_dir(spark, "model")
    ).rows


def impute_missing_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages, and score later person records as a holdout set."""
    return ages.impute_ages(
        read_people(spark, data_dir), create_scratch_dir(spark, "model")
    ).rows


def forecast_beat_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily crash counts per beat for the four weeks from 2025-12-01."""
    return forecast.forecast_beats(read_crashes(spark, data_dir))


def crash_scenario_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incidents into typical scenarios by time, weather, lighting, cause and behaviour."""
    return scenarios.assign_scenarios(read_incidents(spark, data_dir))
