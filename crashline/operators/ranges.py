"""Split a table into contiguous ranges of an integer column."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx


def build_range_predicates(df: DataFrame, column: str, num_ranges: int) -> list[Column]:
    """Return up to `num_ranges` ascending range predicates with similar row counts. Every bigint matches exactly one."""
    split_points = []
    if num_ranges > 1:
        quantiles = [i / num_ranges for i in range(1, num_ranges)]
        split_points = sorted(
            set(
                df.agg(percentile_approx(column, quantiles, 100 * num_ranges)).first()[
                    0
                ]
                or []
            )
        )
    bounds = [-(2**63) - 1, *split_points, 2**63 - 1]
    return [
        col(column).between(lower + 1, upper)
        for lower, upper in pairwise(bounds)
        if lower < upper
    ]
