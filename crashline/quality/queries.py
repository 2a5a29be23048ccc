"""Profiles, audits and checks of the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from crashline.plans.cleaning import clean_crashes, clean_people
from crashline.quality import (
    categories,
    cleaning_audits,
    consistency,
    deliveries,
    profiles,
)
from crashline.schemas import CLEAN_CRASHES, CLEAN_PEOPLE
from crashline.sources.tables import (
    read_crashes,
    read_landing_tables,
    read_people,
    read_table,
)


def profile_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing table's total row count, plus its row count and date range since the cutoff."""
    return profiles.profile_landing_tables(*read_landing_tables(spark, data_dir))


def oldest_newest_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest and newest landed crash rows since the cutoff."""
    return profiles.get_oldest_and_newest_crashes(read_crashes(spark, data_dir))


def oldest_newest_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest and newest landed person rows since the cutoff."""
    return profiles.get_oldest_and_newest_people(read_people(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, empty and distinct counts, max length and mode of every landed string column."""
    crashes, people = read_landing_tables(spark, data_dir)
    return profiles.column_profile(crashes, "crash_events").union(
        profiles.column_profile(people, "crash_people")
    )


def repeated_people_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows in the people landing table."""
    return profiles.find_duplicate_people(read_people(spark, data_dir))


def audit_crash_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each JSON export can be ingested, and how many of its rows are too short, too long or new."""
    return deliveries.crash_file_audit(read_table(spark, data_dir, "crash_files")).drop(
        "file_name"
    )


def audit_people_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV export can be ingested, how its header differs and whether it is a duplicate."""
    return deliveries.people_file_audit(
        read_table(spark, data_dir, "people_files")
    ).drop("file_name")


def compare_export_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crash and person records added, changed or withdrawn since the previous export with the same name."""
    return deliveries.diff_exports(read_table(spark, data_dir, "export_blocks")).drop(
        "file_name"
    )


def skipped_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed entries that ingestion skips as duplicates, and the updates dropped as a result."""
    return deliveries.find_skipped_duplicates(
        read_crashes(spark, data_dir), read_table(spark, data_dir, "crash_feed")
    )


def validate_cleaned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both cleaned tables against their declared types and non-null key constraint."""
    crashes, people = read_landing_tables(spark, data_dir)
    crash_checks = cleaning_audits.validate_schema(
        clean_crashes(crashes), CLEAN_CRASHES, "clean_crashes"
    )
    return crash_checks.union(
        cleaning_audits.validate_schema(
            clean_people(people), CLEAN_PEOPLE, "clean_people"
        )
    )


def fill_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning replaces in each column, by reason."""
    return cleaning_audits.audit_fill_values(*read_landing_tables(spark, data_dir))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed rows that match in the incidents join, and the unmatched rows by reason."""
    return cleaning_audits.audit_join_coverage(*read_landing_tables(spark, data_dir))


def flag_implausible_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag landed crashes with an invalid or inconsistent time or location."""
    return consistency.find_implausible_crashes(read_crashes(spark, data_dir))


def reconcile_injury_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crashes whose reported injury counts do not match their person rows."""
    return consistency.find_injury_mismatches(*read_landing_tables(spark, data_dir))


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category values that differ only in case or in leading and trailing spaces."""
    return categories.find_spelling_variants(*read_landing_tables(spark, data_dir))


def category_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distributions of weather, lighting and cause."""
    return categories.monthly_drift(clean_crashes(read_crashes(spark, data_dir)))
