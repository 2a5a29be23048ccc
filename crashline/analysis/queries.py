"""Analytical queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from crashline.analysis import estimates, outcomes, risks, trends
from crashline.plans.cleaning import clean_crashes, clean_people, read_incidents
from crashline.sinks.scratch import create_scratch_dir
from crashline.sources.tables import read_crashes, read_landing_tables


def crash_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crash in one row, with its people, injuries and worst outcome."""
    return outcomes.summarize_crash_outcomes(*_read_cleaned_tables(spark, data_dir))


def hourly_crash_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often crashes hurt or kill someone, by weekday and hour."""
    return outcomes.outcomes_by_hour(*_read_cleaned_tables(spark, data_dir))


def environment_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and distinct crashes by weather, lighting and injury at every level of subtotal."""
    return outcomes.environment_subtotals(read_incidents(spark, data_dir))


def injury_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injury rates by age band and sex, with confidence intervals."""
    return risks.injury_rate_by_age_band(read_incidents(spark, data_dir))


def safety_equipment_relative_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk of severe injury with each kind of safety equipment, against using none."""
    return risks.equipment_relative_risk(read_incidents(spark, data_dir))


def phone_use_adjusted_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How phone use changes the odds of injury, raw and adjusted for hour, weather and lighting."""
    return risks.phone_use_odds(read_incidents(spark, data_dir))


def factor_injury_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each reported factor is associated with the injury grade."""
    return risks.factor_association(read_incidents(spark, data_dir))


def injury_factor_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of conditions that are frequent among the injured, and how they raise the injury rate."""
    return risks.frequent_combinations(read_incidents(spark, data_dir))


def daily_crash_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily crashes with a moving average, and the days far above the four weeks before."""
    return trends.daily_trend(read_crashes(spark, data_dir))


def cause_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cause's monthly crashes against the same month a year earlier."""
    return trends.cause_year_over_year(read_crashes(spark, data_dir))


def notification_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles of how long after a crash the police are notified."""
    return trends.notification_delays(read_crashes(spark, data_dir))


def top_causes_by_beat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three leading crash causes in every patrol area."""
    return trends.top_causes_by_beat(read_crashes(spark, data_dir))


def approx_distinct_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct crashes and locations by month, by year and overall, from stored monthly sketches."""
    summaries = estimates.MonthlySummaries(
        spark, create_scratch_dir(spark, "summaries")
    )
    summaries.write(read_incidents(spark, data_dir))
    return summaries.by_period()


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated age distribution for each sex and injury."""
    return estimates.age_quantiles(read_incidents(spark, data_dir))


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points where crashes recur most, with a bounded counting error."""
    return estimates.frequent_locations(read_crashes(spark, data_dir))


def _read_cleaned_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    crashes, people = read_landing_tables(spark, data_dir)
    return clean_crashes(crashes), clean_people(people)
