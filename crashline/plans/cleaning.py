"""Transform landing rows into incidents: apply the cutoff, cast columns, fill missing values and join."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode_outer, struct

from crashline.functions.blanks import fill_null_number, filled_text
from crashline.functions.geo import has_valid_coordinates
from crashline.functions.parsing import (
    timestamp_ntz_literal,
    iso_date,
    readable_number,
    truncated_number,
)
from crashline.operators.skew import left_join_children
from crashline.schemas import CLEAN_CRASHES, CLEAN_PEOPLE, CRASH_ID
from crashline.sources.tables import read_landing_tables

DEFAULT_CUTOFF = date(2024, 1, 1)

# Parsers for the columns that are cleaned into non-string types.
PARSERS = {
    "crash_date": iso_date,
    "crash_hour": truncated_number,
    "latitude": readable_number,
    "longitude": readable_number,
    "age": readable_number,
}


def crash_passes_cutoff(cutoff: date = DEFAULT_CUTOFF) -> Column:
    """Compare the raw date string to the cutoff: 'unknown' passes, but the cutoff date without a time does not."""
    return col("crash_date") >= f"{cutoff.year:04d}-{cutoff:%m-%dT%H:%M:%S}"


def person_passes_cutoff(cutoff: date = DEFAULT_CUTOFF) -> Column:
    """Compare the person record's own date to the cutoff. It can differ from the date on the crash record."""
    return col("crash_date") >= timestamp_ntz_literal(cutoff)


def clean_crashes(crashes: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return crashes since the cutoff as nine typed columns. Value ranges are not validated."""
    return crashes.filter(crash_passes_cutoff(cutoff)).select(
        *map(cleaned_column, CLEAN_CRASHES.names)
    )


def clean_people(people: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return people since the cutoff as nine typed columns. Duplicates are kept, as they may be separate passengers."""
    return people.filter(person_passes_cutoff(cutoff)).select(
        *map(cleaned_column, CLEAN_PEOPLE.names)
    )


def cleaned_column(name: str) -> Column:
    """Map blank strings to 'No Data', unparseable numbers to -1 and unparseable dates to null. The id is unchanged."""
    if name == CRASH_ID:
        return col(name)
    if name not in PARSERS:
        return filled_text(name)
    parsed = PARSERS[name](name)
    return (parsed if name == "crash_date" else fill_null_number(parsed)).alias(name)


def build_incidents(
    crashes: DataFrame, people: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return one row per crash and person, plus one row for each crash without people.

    Missing values are filled before the join, so 'No Data' and -1 mean a blank field and null means no person.
    """
    return left_join_children(
        clean_crashes(crashes, cutoff), clean_people(people, cutoff), CRASH_ID
    )


def build_incidents_for_write(
    crashes: DataFrame, people: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Like `build_incidents`, but use a sort-merge join to sort by crash id and spread the write across tasks."""
    return left_join_children(
        clean_crashes(crashes, cutoff),
        clean_people(people, cutoff),
        CRASH_ID,
        merge=True,
    )


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build incidents from `data_dir` without publishing them, so a query scans only the columns it needs."""
    return build_incidents(*read_landing_tables(spark, data_dir))


def has_person() -> Column:
    return col("injury_classification").isNotNull()


def with_parsed_columns(rows: DataFrame, **parsed: Column) -> DataFrame:
    """Like `withColumns`, but downstream filters reuse the new columns instead of parsing the strings again.

    Spark inlines a column's expression into every predicate that references it, except across a generator.
    """
    parsed_struct = struct(*(column.alias(name) for name, column in parsed.items()))
    return (
        rows.withColumn("_parsed", explode_outer(array(parsed_struct)))
        .drop(*parsed)
        .selectExpr("* EXCEPT (_parsed)", "_parsed.*")
    )


def with_coordinates(crashes: DataFrame) -> DataFrame:
    """Parse `latitude` and `longitude` of landed crashes as numbers. Unparseable values become null."""
    return with_parsed_columns(
        crashes,
        latitude=readable_number("latitude"),
        longitude=readable_number("longitude"),
    )


def filter_valid_coordinates(crashes: DataFrame) -> DataFrame:
    """Return the landed crashes with valid coordinates, parsed as numbers."""
    return with_coordinates(crashes).filter(has_valid_coordinates())


def dated(crashes: DataFrame) -> DataFrame:
    """Return the landed crashes with a parseable `crash_date`, converted to a timestamp."""
    return with_parsed_columns(crashes, crash_date=iso_date("crash_date")).filter(
        "crash_date IS NOT NULL"
    )
