"""Skew-aware joins that use salting to spread a hot key across many tasks.

Rows with a hot key are salted, and the matching rows on the other side are replicated for every salt value. The
salt is derived from a row's position in the input, so duplicate rows are spread too and task retries are
deterministic. Hot key detection only affects performance: the result equals a plain join whichever keys are found.
"""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from crashline.session import (
    ROWS_PER_TASK,
    run_in_parallel,
    is_small,
    rows_per_task,
    shuffle_partitions,
    will_be_broadcast,
)

log = logging.getLogger(__name__)

_MAX_HOT_KEYS = 100_000

# Expected sample count for a key that just fills one task, and a lower bound that it almost never falls below.
_SAMPLED_PER_TASK, _SAMPLED_AT_LEAST = 128, 80
_SALTS_PER_PARTITION = 4
_SALT_COLUMN = "_lane"
_MATCHED_COLUMN = "_matched"


def build_hot_key_predicate(rows: DataFrame, key: Column) -> Column | None:
    """Return a predicate matching the values of `key` too frequent for one task, or None if there are none.

    Keys are counted in a sample sized to hold about a hundred rows of a key that just fills one task, so a hot key
    is detected however small its share of the table is.
    """
    if is_small(rows):
        return None
    task_capacity = rows_per_task(rows.sparkSession)
    keys_df = rows.select(key.alias("value")).filter("value IS NOT NULL")
    threshold = task_capacity
    if task_capacity > _SAMPLED_PER_TASK:
        keys_df = keys_df.sample(_SAMPLED_PER_TASK / task_capacity, seed=0)
        threshold = _SAMPLED_AT_LEAST
    hot_keys = (
        keys_df.groupBy("value")
        .count()
        .filter(col("count") > threshold)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if len(hot_keys) == _MAX_HOT_KEYS:
        log.warning(
            "only the %d largest keys are split; raise %s", _MAX_HOT_KEYS, ROWS_PER_TASK
        )
    return (
        key.isin([row.value for row in hot_keys]).eqNullSafe(True) if hot_keys else None
    )


def get_salt_count(rows: DataFrame) -> int:
    return _SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)


def row_salt(rows: DataFrame) -> Column:
    """Return the salt expression for rows with a hot key."""
    return pmod(_row_position_hash(rows), lit(get_salt_count(rows)))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup table with few rows per key (inner, left, semi or anti).

    Adaptive query execution (AQE) does not split a skewed join whose other side was just aggregated on the join key.
    """
    is_hot = (
        None
        if will_be_broadcast(lookup)
        else build_hot_key_predicate(rows, xxhash64(*keys))
    )
    if is_hot is None:
        return rows.join(lookup, list(keys), how)
    return (
        _with_salt(rows, dealt=is_hot)
        .join(_with_salt(lookup, copied=is_hot), [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def with_partner(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Semi-join `rows` to `other`. The key may be skewed on both sides; null keys never match."""
    return join_lookup(rows, other.select(key).distinct(), [key], "left_semi")


def without_partner(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Anti-join `rows` to `other`, returning the rows that `with_partner` excludes."""
    return join_lookup(rows, other.select(key).distinct(), [key], "left_anti")


def left_join_children(
    parents: DataFrame, children: DataFrame, key: str, merge: bool = False
) -> DataFrame:
    """Left-join `parents` to `children`, handling key skew on either side.

    AQE cannot handle a parent with very many children, because it never splits the right side of a left join.
    Set `merge` to force a sort-merge join even where Spark would broadcast.
    """

    def left_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        return left.join(right.hint("merge") if merge else right, list(keys), "left")

    hot_in_children, hot_in_parents = run_in_parallel(
        parents.sparkSession,
        lambda: build_hot_key_predicate(children, col(key)),
        lambda: build_hot_key_predicate(parents, xxhash64(key)),
    )
    if hot_in_children is None and hot_in_parents is None:
        return left_join(parents, children, key)
    not_hot_in_children = lit(True) if hot_in_children is None else ~hot_in_children
    hot_in_parents_only = (
        None if hot_in_parents is None else hot_in_parents & not_hot_in_children
    )
    left = _with_salt(parents, dealt=hot_in_parents_only, copied=hot_in_children)
    right = _with_salt(
        children, dealt=hot_in_children, copied=hot_in_parents_only
    ).withColumn(_MATCHED_COLUMN, lit(True))
    # A replicated parent is known to have children, so drop unmatched replicas rather than treat them as childless.
    return (
        left_join(left, right, key, _SALT_COLUMN)
        .filter(col(_MATCHED_COLUMN).isNotNull() | not_hot_in_children)
        .drop(_SALT_COLUMN, _MATCHED_COLUMN)
    )


def _with_salt(
    rows: DataFrame, dealt: Column | None = None, copied: Column | None = None
) -> DataFrame:
    """Salt rows matching `dealt`, replicate rows matching `copied` for every salt, and give the rest salt 0."""
    rows = rows.withColumn(
        _SALT_COLUMN,
        lit(0) if dealt is None else when(dealt, row_salt(rows)).otherwise(0),
    )
    if copied is None:
        return rows
    max_salt = when(copied, get_salt_count(rows) - 1).otherwise(col(_SALT_COLUMN))
    return rows.withColumn(_SALT_COLUMN, explode(sequence(_SALT_COLUMN, max_salt)))


def _row_position_hash(rows: DataFrame) -> Column:
    """Return the partition id, hashed with the file row index for Parquet input, which packs duplicates densely."""
    try:
        row_index = rows.metadataColumn("_metadata")["row_index"]
        rows.select(row_index)
    except AnalysisException:
        return spark_partition_id()
    return F.hash(spark_partition_id(), row_index)
