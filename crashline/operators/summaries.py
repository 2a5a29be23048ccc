"""Count, ranking and pivot operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc, explode, expr

from crashline.functions.literals import deduplicate_column_names, string_array_sql
from crashline.operators.ordered import OrderedGroups
from crashline.session import is_small
from crashline.sinks.scratch import materialize


def count_by(df: DataFrame, keys: Sequence[Column | str], output_col: str) -> DataFrame:
    """Count the rows for each combination of keys, including null keys."""
    return df.groupBy(*keys).agg(expr(f"count(*) AS {output_col}"))


def count_by_each(
    df: DataFrame, key_sets: Sequence[Sequence[str]], output_col: str
) -> list[DataFrame]:
    """Compute `count_by` for several grouping sets with one scan and one shuffle.

    Counts that fit in one task are coalesced to one partition, so grouping and ranking them needs no further shuffle.
    """
    keys = sorted({key for key_set in key_sets for key in key_set})
    grouping_sets = sorted({tuple(sorted(key_set)) for key_set in key_sets})
    grouped = df.groupingSets(grouping_sets, *keys)
    counts = materialize(
        grouped.agg(F.grouping_id().alias("_left_out"), count("*").alias(output_col)),
        "counts",
    )
    counts = counts.coalesce(1) if is_small(counts) else counts

    def select_counts(key_set: Sequence[str]) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in key_set
        )
        return counts.filter(f"_left_out = {grouping_id}").select(*key_set, output_col)

    return [select_counts(key_set) for key_set in key_sets]


def count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return value counts for several string columns, as (column_name, value, row_count).

    Uses one scan and one shuffle regardless of the number of columns.
    """
    unpivoted = df.selectExpr(
        *by, f"posexplode(array({', '.join(columns)})) AS (place, value)"
    )
    counts = count_by(unpivoted, [*by, "place", "value"], "row_count")
    return counts.selectExpr(
        *by, f"{string_array_sql(columns)}[place] AS column_name", "value", "row_count"
    )


def add_missing_keys(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each expected value of `key` missing from a summary."""
    expected = df.sparkSession.sql(
        f"SELECT explode({string_array_sql(values)}) AS {key}"
    )
    return expected.join(df, key, "left")


def with_sort_position(
    df: DataFrame, keys: Sequence[str], output_col: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based dense rank over `keys`, ascending with nulls last. Strings sort by code point.

    Row order is not guaranteed once a table is stored or collected, so reports keep their sort order in a column.
    """
    return (
        OrderedGroups(df, [asc_nulls_last(key) for key in keys], group)
        .dense_rank(output_col, keys)
        .rows()
    )


def with_frequency_rank(
    counts: DataFrame, count_col: str, output_col: str
) -> DataFrame:
    """Rank rows by descending count; ties share a rank."""
    return OrderedGroups(counts, [desc(count_col)]).rank(output_col).rows()


def pivot_sum(
    df: DataFrame, index_col: str, pivot_col: str, value_col: str
) -> DataFrame:
    """Pivot to a wide table of `value_col` sums, filling empty cells with 0. Rows with null keys are dropped.

    Each value of `pivot_col` becomes a column, in ascending order; where names differ only in case, the later
    ones are numbered. Spark raises an error if there are more values than `spark.sql.pivotMaxValues`.
    """
    non_null = df.dropna(subset=[index_col, pivot_col])
    sums = materialize(
        non_null.groupBy(index_col, pivot_col).agg(F.sum(value_col).alias(value_col)),
        "cells",
    )
    pivoted = sums.groupBy(index_col).pivot(pivot_col).sum(value_col)
    renamed = pivoted.toDF(*(f"column_{i}" for i in range(len(pivoted.columns))))
    return renamed.fillna(0).toDF(*deduplicate_column_names(pivoted.columns))


def count_at_levels(
    base_counts: DataFrame,
    levels: Column,
    distinct_col: str,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum `cases` and count the distinct non-null values of `distinct_col`, as `crashes`, at several grouping levels.

    `base_counts` has one row per finest-grained group and value; `levels` is an array of structs listing the groups
    each row belongs to. Rows are repartitioned by value once, before the levels are exploded, so the distinct
    counts need no large shuffle. `partition_cols` must be constant within every group; they reduce the skew
    caused by frequent values.
    """
    partition_keys = [distinct_col, *partition_cols]
    exploded = base_counts.repartition(*partition_keys).select(
        *partition_keys, "cases", explode(levels).alias("level")
    )
    per_value = exploded.select(*partition_keys, "cases", "level.*")
    group_keys = per_value.columns[len(partition_keys) + 1 :]
    per_value = per_value.groupBy(*partition_keys, *group_keys).agg(
        F.sum("cases").alias("cases")
    )
    return per_value.groupBy(*group_keys).agg(
        F.sum("cases").alias("cases"), count(distinct_col).alias("crashes")
    )
