"""The standard reports for a data directory. Each publishes the incidents table first and then reads it."""

from pyspark.sql import DataFrame, SparkSession

from crashline.plans import queries as load
from crashline.plans.cleaning import read_incidents
from crashline.plans.run import Warehouse
from crashline.reports import saved_sql, standard
from crashline.reports.folder import ReportFolder
from crashline.sinks.scratch import create_scratch_dir
from crashline.sources.tables import read_landing_tables


def report_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by hour of the day."""
    return standard.time_of_day(load.build_incidents(spark, data_dir))


def report_age_sex_injury(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by age, sex and injury, writing one output per sex."""
    reports = ReportFolder(spark, create_scratch_dir(spark, "reports"))
    reports.write(load.build_incidents(spark, data_dir), ["age_sex_injury"])
    return reports.read("age_sex_injury")


def report_safety_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by safety equipment, airbag deployment and injury."""
    return standard.safety_measures(load.build_incidents(spark, data_dir))


def report_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by weather and lighting."""
    return standard.environment(load.build_incidents(spark, data_dir))


def report_crash_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by primary cause, action and physical condition."""
    return standard.crash_causes(
        standard.cause_counts(load.build_incidents(spark, data_dir))
    )


def report_cause_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank primary causes by their number of action and condition pairs, and include their case counts."""
    return standard.cause_frequency(
        standard.cause_counts(load.build_incidents(spark, data_dir))
    )


def report_action_condition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heat map of action by physical condition, with one row per cell."""
    return standard.action_condition_matrix(
        standard.cause_counts(load.build_incidents(spark, data_dir))
    )


def report_cell_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by phone use. Crashes without person rows sort last, labelled 'Unknown'."""
    return standard.cell_phone(load.build_incidents(spark, data_dir)).drop("has_person")


def report_geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates and location label of every incident, for the map."""
    return standard.geo_points(load.build_incidents(spark, data_dir))


def age_axis_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ages for each sex, numbered in ascending order."""
    return standard.age_axes(read_incidents(spark, data_dir))


def sql_report_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved SQL reports, unchanged, on the published incidents; store every result and union the counts."""
    incidents = Warehouse.temporary(spark).incidents
    incidents.rebuild(*read_landing_tables(spark, data_dir))
    return saved_sql.stacked(
        incidents.run_script(
            saved_sql.SAVED_REPORTS, create_scratch_dir(spark, "results")
        )
    )
