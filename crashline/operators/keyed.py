"""Deduplicate and match rows by key. All key comparisons are null-safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by `order_by` ascending with nulls first."""
    return _deduplicate_by_key(df, keys, min_by, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, sorted by `order_by` ascending with nulls first."""
    return _deduplicate_by_key(df, keys, max_by, order_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable, order_by: Sequence
) -> DataFrame:
    """Keep one row per key. Unlike a window, an aggregate shuffles one row per key from each task, even under skew."""
    value_cols_sql = ", ".join(name for name in df.columns if name not in keys)
    selected_row = agg_func(expr(f"struct({value_cols_sql})"), struct(*order_by)).alias(
        "_chosen"
    )
    return df.groupBy(*keys).agg(selected_row).select(*keys, "_chosen.*")


def exclude_existing_keys(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `existing_df`. Keys must be unique on both sides.

    A semi join first filters the existing keys to those in the incoming batch. Spark can broadcast a small batch
    for that, whereas a direct anti join would always shuffle the keys of the whole table.
    """
    matched_keys = _null_safe_join(
        existing_df.select(*keys), incoming_df.select(*keys), keys, "left_semi"
    )
    return _null_safe_join(incoming_df, matched_keys, keys, "left_anti")


def _null_safe_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    renamed_df = keys_df.toDF(*(f"_other_{key}" for key in keys))
    return df.join(
        renamed_df, expr(" AND ".join(f"{key} <=> _other_{key}" for key in keys)), how
    )
