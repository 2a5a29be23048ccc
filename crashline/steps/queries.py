"""Queries that expose intermediate load results, for debugging missing or changed rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from crashline.functions.parsing import parse_form_date, iso_date, readable_number
from crashline.operators.keyed import first_per_key
from crashline.operators.summaries import count_by, pivot_sum, with_frequency_rank
from crashline.plans.cleaning import (
    cleaned_column,
    build_incidents_for_write,
    read_incidents,
)
from crashline.plans.run import Warehouse, publish_to_database
from crashline.reports.standard import ACTION, CONDITION, cause_counts
from crashline.schemas import CRASH_FIELDS, CRASH_ID, ROW_ID
from crashline.sinks.database import Database
from crashline.sources.crash_json import read_crash_files
from crashline.sources.feeds import entry_rejection_reason, with_named_fields
from crashline.sources.people_csv import extract_named_records, parse_people_files
from crashline.sources.tables import (
    read_crashes,
    read_landing_tables,
    read_table,
    table_path,
)


def scan_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every positional row in the accepted JSON exports, including duplicates, with its file ID and position."""
    _, entries = read_crash_files(read_table(spark, data_dir, "crash_files"))
    return entries.selectExpr("file_id", "position", "to_json(entry) AS entry")


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in the CSV exports as strings, including records from rejected files."""
    records = extract_named_records(
        parse_people_files(read_table(spark, data_dir, "people_files"))
    )
    return records.drop("file_name", "extra_columns")


def project_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the 56 positional fields of each non-empty crash feed entry into named columns."""
    entries = read_table(spark, data_dir, "crash_feed").filter(
        entry_rejection_reason().isNull()
    )
    return with_named_fields(entries).select("seq_no", *CRASH_FIELDS)


def agg_dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the crash feed by row_id, keeping the first entry with its crash ID and date."""
    entries = project_positional(spark, data_dir).select(
        ROW_ID, "seq_no", CRASH_ID, "crash_date"
    )
    return first_per_key(entries, [ROW_ID], ["seq_no"])


def sink_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load outcome of each crash feed entry, based on the landing table and its logs."""
    crashes = Warehouse.temporary(spark).crashes
    crashes.adopt(table_path(data_dir, "crash_events"))
    crashes.land_feed(read_table(spark, data_dir, "crash_feed"))
    return _union_outcomes(
        landed=crashes.rows(),
        skipped=crashes.skipped(),
        quarantined=crashes.quarantine(),
    )


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load outcome of each people feed row, based on the landing table and its quarantine."""
    people = Warehouse.temporary(spark).people
    people.land_feed(read_table(spark, data_dir, "people_feed"))
    return _union_outcomes(landed=people.rows(), quarantined=people.quarantine())


def sink_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the incidents and return the reported row count and status alongside the table's actual row count."""
    incidents = Warehouse.temporary(spark).incidents
    result = incidents.rebuild(*read_landing_tables(spark, data_dir))
    return incidents.read().selectExpr(
        f"{result.rows_written}L AS rows_written",
        "count(*) AS rows_read",
        f"{result.succeeded} AS succeeded",
    )


def scan_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents into the relational database and count them there by weather and lighting."""
    database = Database.from_session(spark)
    incidents = build_incidents_for_write(*read_landing_tables(spark, data_dir))
    table = publish_to_database(incidents, database, "trial_incidents").table
    return database.count_by(
        table, ["weather_condition", "lighting_condition"], "num_crashes"
    )


def join_left_crash_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident rows that would be published, without writing them."""
    return read_incidents(spark, data_dir)


def agg_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per action in the causes report, ranked by descending frequency."""
    report_rows = cause_counts(read_incidents(spark, data_dir)).dropna(subset=[ACTION])
    return with_frequency_rank(
        count_by(report_rows, [ACTION], "lines"), "lines", "sort_pos"
    )


def agg_pivot_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot case counts to one row per action and one column per observed physical condition, filling gaps with 0."""
    return pivot_sum(
        cause_counts(read_incidents(spark, data_dir)), ACTION, CONDITION, "num_cases"
    )


def fn_timestamp_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date in the people feed. A null result means the row would be quarantined."""
    return _parse_distinct_values(
        read_table(spark, data_dir, "people_feed"),
        "crash_date",
        parsed=parse_form_date("crash_date"),
    )


def fn_timestamp_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date in the crash landing table. A null result leaves the crash without a date."""
    return _parse_distinct_values(
        read_crashes(spark, data_dir), "crash_date", parsed=iso_date("crash_date")
    )


def fn_numeric_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed and cleaned values of each distinct hour in the crash landing table."""
    column = "crash_hour"
    return _parse_distinct_values(
        read_crashes(spark, data_dir),
        column,
        parsed=readable_number(column),
        cleaned=cleaned_column(column),
    )


def _parse_distinct_values(
    df: DataFrame, column: str, **parsed_columns: Column
) -> DataFrame:
    return count_by(df, [column], "row_count").withColumns(parsed_columns)


def _union_outcomes(**dfs_by_outcome: DataFrame) -> DataFrame:
    labelled = (
        df.selectExpr("seq_no", f"'{outcome}' AS outcome")
        for outcome, df in dfs_by_outcome.items()
    )
    return reduce(DataFrame.union, labelled).filter("seq_no IS NOT NULL")
