"""Parsing and validation for feed rows: positional crash entries and person rows with string dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from crashline.functions.parsing import parse_form_date, parse_digits
from crashline.schemas import CRASH_FIELDS


def with_named_fields(
    entries: DataFrame, fields: Sequence[str] = CRASH_FIELDS
) -> DataFrame:
    """Extract `fields` from the positional `entry` array into columns. Fields missing from a short entry are null."""
    existing_columns = set(entries.columns)
    field_exprs = (
        f"get(entry, {CRASH_FIELDS.index(name)}) AS {name}"
        for name in fields
        if name not in existing_columns
    )
    return entries.selectExpr("*", *field_exprs)


def entry_rejection_reason() -> Column:
    """Return the reason an `entry` cannot be inserted as a new crash, or null if it is valid."""
    return expr(
        "CASE WHEN entry IS NULL OR array_size(entry) = 0 THEN 'empty_entry' END"
    )


def amendment_rejection_reason() -> Column:
    """Return the reason an `entry` cannot update a stored crash, or null if valid. Short entries would erase fields."""
    return expr(f"""CASE WHEN entry IS NULL OR array_size(entry) = 0 THEN 'empty_entry'
                 WHEN array_size(entry) < {len(CRASH_FIELDS)} THEN 'short_entry'
                 WHEN get(entry, 0) IS NULL THEN 'null_row_id' END""")


def person_rejection_reason() -> Column:
    """Return the reason a person row cannot be loaded, or null if it is valid."""
    return when(parse_form_date("crash_date").isNull(), "bad_date")


def revision() -> Column:
    """Parse `updated_at` as a revision number. Anything but 1 to 18 digits becomes null, which sorts as oldest."""
    return parse_digits("updated_at", 18)


def with_parsed_date(people: DataFrame) -> DataFrame:
    """Parse the `crash_date` string as a timestamp. Invalid dates become null."""
    return people.withColumn("crash_date", parse_form_date("crash_date"))
