"""Blank value checks and placeholders. Blank means null or the empty string; whitespace is not blank."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

NO_DATA = "No Data"
NO_NUMBER = -1


def is_present(column: str) -> Column:
    return expr(f"{column} IS NOT NULL AND {column} != ''")


def blank_to_null(column: str) -> Column:
    return expr(f"nullif({column}, '')")


def filled_text(name: str) -> Column:
    """Replace blanks with 'No Data', keeping the column name. Values are not trimmed or case-folded."""
    return expr(f"if({name} != '', {name}, '{NO_DATA}') AS {name}")


def fill_null_number(column: Column | str) -> Column:
    return coalesce(column, lit(NO_NUMBER))
