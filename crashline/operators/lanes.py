"""Salted joins that scale each key's salt count with its row count.

A key's rows are distributed across salt values, and its lookup rows are replicated for every salt. Keys are hashed
into a fixed number of buckets, each using the salt count of its largest key. The bucket table is therefore small enough
to broadcast however many keys are hot, and no hot key is left unsalted because its share of the table is small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from crashline.session import rows_per_task
from crashline.sinks.scratch import materialize

SALT_COLUMN = "_lane"
GROUP_ROWS_COLUMN = "group_rows"

_SLOTS = 1 << 20


class KeySalter:
    """Salts join keys based on a table of `keys` and their row counts in `group_rows`.

    Key columns must have the same types in every table that is salted or replicated.
    """

    def __init__(self, counts_df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self._slot = pmod(xxhash64(*keys), lit(_SLOTS))
        rows_per_salt = rows_per_task(counts_df.sparkSession)
        hot_buckets = (
            counts_df.filter(col(GROUP_ROWS_COLUMN) > rows_per_salt)
            .groupBy(self._slot.alias("_slot"))
            .agg(ceil(F.max(GROUP_ROWS_COLUMN) / rows_per_salt).alias(SALT_COLUMN))
        )
        # Spark eliminates joins with an empty table. A sentinel row keeps the plan the same with and without hot keys.
        self._lanes = hot_buckets.union(counts_df.sparkSession.sql("SELECT -1L, 1L"))

    def deal(self, df: DataFrame, by: Column | None = None) -> DataFrame:
        """Assign each row a salt derived from the numeric column `by`, which defaults to a hash of the row."""
        by = xxhash64(lit(SALT_COLUMN), *df.columns) if by is None else by
        return self._with_lane_count(df).withColumn(SALT_COLUMN, pmod(by, SALT_COLUMN))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every salt value of its key."""
        return self._with_lane_count(df).withColumn(
            SALT_COLUMN, explode(sequence(lit(0), col(SALT_COLUMN) - 1))
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        by: Column | None = None,
    ) -> DataFrame:
        """Salt the counted table `df` using `by` and join it to a lookup with few rows per key. Both may be any size."""
        return (
            self.deal(df, by)
            .join(self.copy(lookup_df).hint("merge"), [*self.keys, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def _with_lane_count(self, df: DataFrame) -> DataFrame:
        joined_df = df.join(broadcast(self._lanes), self._slot == col("_slot"), "left")
        return joined_df.drop("_slot").withColumn(
            SALT_COLUMN, coalesce(SALT_COLUMN, lit(1))
        )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, having: str = "true"
) -> DataFrame:
    """Add group aggregates to each row, like a window but without shuffling a whole group to one task.

    Only groups matching `having` are returned; it may reference the aggregates and `group_rows`. Keys must not be null.
    """
    totals_df = (
        df.groupBy(*keys)
        .agg(count("*").alias(GROUP_ROWS_COLUMN), *aggregates)
        .filter(having)
    )
    totals_df = materialize(totals_df, "groups")
    return KeySalter(totals_df, keys).join(df, totals_df.drop(GROUP_ROWS_COLUMN))
