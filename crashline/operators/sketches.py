"""Fixed-size column sketches, built without shuffling the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

_MERGE_TASKS = 256

# A frequent-items sketch that tracks this many values has a count error of at most 3.5 / 32768 of all rows.
_MAX_TRACKED_VALUES = 24_576


def merge_lane() -> Column:
    """Return a grouping column that merges per-partition sketches in parallel before the final single-task merge."""
    return expr(f"spark_partition_id() % {_MERGE_TASKS} AS merge_lane")


def frequent_values(df: DataFrame, value_col: Column, most: int) -> DataFrame:
    """Return the top `most` non-null values by frequency as (value, occurrences, total_rows).

    `total_rows` is exact; `occurrences` is an estimate with an error below `total_rows` / 9,000.
    """
    partial_sketches = (
        df.select(value_col.alias("value"), merge_lane())
        .filter("value IS NOT NULL")
        .groupBy("merge_lane")
        .agg(
            expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES}) AS sketch"),
            expr("count(*) AS seen"),
        )
    )
    # Group by a constant so that empty input produces no rows; the merge would otherwise fail.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES}) AS sketch"),
        expr("sum(seen) AS total_rows"),
    )
    return merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {most})) AS (value, occurrences)",
        "total_rows",
    )
