"""Injury severity scale. Grades are matched exactly, so any other spelling is treated as ungraded."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, get, lit

INJURY_COLUMN = "injury_classification"

# Ordered by increasing severity.
GRADES = ("NONE", "POSSIBLE", "MINOR", "SERIOUS", "FATAL")


def _has_min_grade(grade: str, column: str) -> Column:
    return col(column).isin(*GRADES[GRADES.index(grade) :])


def is_graded(column: str = INJURY_COLUMN) -> Column:
    return _has_min_grade("NONE", column)


def is_injured(column: str = INJURY_COLUMN) -> Column:
    return _has_min_grade("POSSIBLE", column)


def is_severe(column: str = INJURY_COLUMN) -> Column:
    return _has_min_grade("SERIOUS", column)


def is_fatal(column: str = INJURY_COLUMN) -> Column:
    return _has_min_grade("FATAL", column)


def grade_number(column: str = INJURY_COLUMN) -> Column:
    """Return the 1-based severity rank, or 0 for an ungraded value."""
    return array_position(lit(list(GRADES)), col(column))


def grade_name(rank: Column) -> Column:
    """Return the grade for a severity rank, or null for 0. This is the inverse of `grade_number`."""
    return get(lit(list(GRADES)), (rank - 1).cast("int"))
