"""Window functions (ranks, running sums, lag and lead) over ordered groups of any size.

A plain window sorts each group in one task. Here an oversized group is range-partitioned into consecutive
slices, the window runs within each slice, and a small broadcast table carries offsets and boundary values between them.
Without `group`, the whole table is one group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from crashline.operators.skew import build_hot_key_predicate, get_salt_count
from crashline.session import is_small
from crashline.sinks.scratch import materialize

_SLICE_COLUMN = "_slice"


class OrderedGroups:
    """Builder for window columns that share a grouping and sort order. Call `rows()` to get the result."""

    def __init__(
        self, rows: DataFrame, order: Sequence[Column | str], group: Sequence[str] = ()
    ):
        self._order = list(order)
        self._group = list(group)
        self._added: dict[str, Column] = {}
        self._summaries: list[Column] = []
        self._carries: dict[str, Column] = {}
        self._whole, self._sliced = _split_large_groups(rows, self._group, self._order)
        partition_cols = (
            self._group if self._sliced is None else [*self._group, _SLICE_COLUMN]
        )
        self._window = Window.partitionBy(*partition_cols).orderBy(*self._order)

    def rank(self, name: str) -> "OrderedGroups":
        """Add the row's 1-based rank within its group; ties share a rank and leave gaps."""
        return self._add_counted(name, F.rank().over(self._window), count("*"), "int")

    def dense_rank(self, name: str, sort_keys: Sequence[str]) -> "OrderedGroups":
        """Add the row's dense rank within its group. `sort_keys` must be the columns of the sort order."""
        distinct_count = count_distinct(struct(*sort_keys))
        return self._add_counted(
            name, F.dense_rank().over(self._window), distinct_count, "int"
        )

    def running_sum(self, name: str, value_col: Column | str) -> "OrderedGroups":
        """Add the running sum of an integer column, including the current row. The sort order must have no ties."""
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._add_counted(
            name, F.sum(value_col).over(running_window), F.sum(value_col), "bigint"
        )

    def total(self, name: str, value_col: Column | str) -> "OrderedGroups":
        """Add the sum of an integer column over the whole group."""

        def sum_over_partition(values: Column | str, window: WindowSpec) -> Column:
            return F.sum(values).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )

        self._added[name] = coalesce(
            self._carry(lambda: F.sum(value_col), sum_over_partition),
            sum_over_partition(value_col, self._window),
        )
        return self

    def previous(self, name: str, columns: Sequence[str]) -> "OrderedGroups":
        """Add the previous row's `columns` as a struct, or null. The sort order must be ascending with no ties."""
        value = struct(*columns)
        boundary_value = self._carry(
            lambda: max_by(value, struct(*self._order)), lambda c, w: lag(c).over(w)
        )
        self._added[name] = coalesce(lag(value).over(self._window), boundary_value)
        return self

    def following(self, name: str, columns: Sequence[str]) -> "OrderedGroups":
        """Add the next row's `columns` as a struct, or null. The sort order must be ascending with no ties."""
        value = struct(*columns)
        boundary_value = self._carry(
            lambda: min_by(value, struct(*self._order)), lambda c, w: lead(c).over(w)
        )
        self._added[name] = coalesce(lead(value).over(self._window), boundary_value)
        return self

    def rows(self) -> DataFrame:
        if self._sliced is None:
            return self._whole.withColumns(self._added)
        slice_summaries = self._sliced.groupBy(_SLICE_COLUMN).agg(*self._summaries)
        # Safe to broadcast: one row per slice, bounded by the salt count plus the number of hot keys.
        carry_df = broadcast(slice_summaries.withColumns(self._carries))
        combined_df = self._whole.unionByName(
            self._sliced.join(carry_df, _SLICE_COLUMN), allowMissingColumns=True
        )
        return combined_df.withColumns(self._added).drop(_SLICE_COLUMN, *self._carries)

    def _add_counted(
        self, name: str, local_value: Column, slice_total: Column, data_type: str
    ) -> "OrderedGroups":
        def sum_preceding(total: Column, slice_window: WindowSpec) -> Column:
            return F.sum(total).over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            )

        offset = coalesce(self._carry(lambda: slice_total, sum_preceding), lit(0))
        self._added[name] = (local_value + offset).cast(data_type)
        return self

    def _carry(
        self,
        agg_func: Callable[[], Column],
        window_func: Callable[[Column, WindowSpec], Column],
    ) -> Column:
        """Register and return a column that applies `window_func` to a group's ordered per-slice aggregates."""
        if self._sliced is None:
            return lit(None)
        name = f"_carry_{len(self._carries)}"
        slice_window = Window.partitionBy(f"{_SLICE_COLUMN}.owner").orderBy(
            f"{_SLICE_COLUMN}.number"
        )
        self._summaries.append(agg_func().alias(name))
        self._carries[name] = window_func(col(name), slice_window)
        return col(name)


def _split_large_groups(
    rows: DataFrame, group: list[str], order: list[Column | str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of unsplit groups, and those of oversized groups with a slice ID (or None). Ties share a slice."""
    if is_small(rows):
        return rows, None
    rows = materialize(rows, "ordered")
    group_key = struct(lit(0).alias("_all"), *group)
    is_large = build_hot_key_predicate(rows, xxhash64(group_key))
    if is_large is None:
        return rows, None
    partitioned_df = rows.filter(is_large).repartitionByRange(
        get_salt_count(rows), *group, *order
    )
    slice_id = struct(group_key.alias("owner"), spark_partition_id().alias("number"))
    # Every job resamples the range boundaries, so materialize the slices before they are used twice.
    return rows.filter(~is_large), materialize(
        partitioned_df.withColumn(_SLICE_COLUMN, slice_id), "slices"
    )
