"""Exact percentiles for groups of any size; Spark's built-in `percentile` buffers a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from crashline.operators.ordered import OrderedGroups
from crashline.operators.summaries import count_by


def cumulative_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each distinct `value` per group with its inclusive cumulative count (`up_to`) and the group's `total`.

    Group the result again to apply `percentile` or `median`.
    """
    counts_df = count_by(df, [*group_cols, col(value_col).alias("value")], "copies")
    return (
        OrderedGroups(counts_df, ["value"], group_cols)
        .running_sum("up_to", "copies")
        .total("total", "copies")
        .rows()
    )


def percentile(percent: int) -> Column:
    """Return the smallest value with at least `percent`% of the rows at or below it."""
    return expr(f"min(value) FILTER (WHERE up_to * 100 >= total * {percent})")


def median() -> Column:
    """Return the median, averaging the two middle values when the row count is even."""
    return (percentile(50) + expr("min(value) FILTER (WHERE up_to * 2 > total)")) / 2
