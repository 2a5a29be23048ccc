"""Exact spatiotemporal range search for nearby, recent events, without enumerating all pairs.

Events are grouped into space-time blocks, each summarised by its bounding box, event count and latest event.
An event is joined only to the few top-level blocks around it. Blocks fully in range are counted as a whole
and blocks fully out of range are pruned. Only partially overlapping blocks are subdivided: into smaller blocks
while they are dense, and finally into individual points. This keeps the cost of dense areas well below quadratic.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from crashline.functions.geo import (
    METRES_PER_DEGREE,
    chord_metres,
    cartesian_coordinates,
)
from crashline.operators.components import connected_components
from crashline.operators.skew import join_lookup
from crashline.sinks.scratch import materialize

# A point is an event's location in degrees and its wall-clock time in microseconds.
POINT_COLUMNS = ("latitude", "longitude", "micros")

# The same point with Cartesian coordinates in metres, so distances need no trigonometry.
_AXES = ("x", "y", "z", "micros")

# Each level splits a block in four along each of its three dimensions, up to twelve levels below the top.
_BITS_PER_LEVEL = 2
_DEPTH_BITS = 24
_CROWDED = 256

_SEARCH_CELL_COLUMNS = ["cell_row", "cell_column", "cell_tick"]
_OWN_BLOCK_COLUMNS = ["own_row", "own_column", "own_tick"]
_TOP_BLOCK_COLUMNS = ["top_row", "top_column", "top_tick"]


class SpatiotemporalRange:
    """Range search within `metres` (great-circle) and `minutes`, inclusive. Latitudes must be below 85 degrees."""

    def __init__(self, metres: float, minutes: int):
        self._metres = metres
        self._micros = minutes * 60_000_000

    def earlier_events(self, events: DataFrame) -> DataFrame:
        """Summarise the strictly earlier events in range of each point that has any. `id` must be unique.

        `found` is their count, and `latest` holds the id and point of the most recent, with ties broken by lowest id.
        """
        # Numbering points from newest to oldest lets the search use integers, which Spark can hash-aggregate.
        distinct_points = events.groupBy(*POINT_COLUMNS).agg(
            count("*").alias("events"), F.min("id").alias("id")
        )
        numbered = distinct_points.orderBy(desc("micros"), "id").withColumn(
            "number", monotonically_increasing_id()
        )
        points = materialize(numbered.select("*", *cartesian_coordinates()), "moments")

        matches = self._search(
            points, self._meet_top_blocks(points), ["number"], either_way=False
        )
        matches = materialize(matches, "found")
        point_lookup = points.select(
            col("number").alias("latest"),
            struct("id", *POINT_COLUMNS).alias("described"),
        )
        return (
            join_lookup(matches, point_lookup, ["latest"])
            .join(points, "number")
            .selectExpr(*POINT_COLUMNS, "found", "described AS latest")
        )

    def block_name(self) -> Column:
        """Return the id of a point's top-level block. Any two events in one block are in range of each other."""
        return _block_id(self._block(0))

    def block_links(self, events: DataFrame) -> DataFrame:
        """Return edges (a, b) between block ids that give the same connectivity as all in-range event pairs."""
        own_block = dict(
            zip(_OWN_BLOCK_COLUMNS, map(expr, self._block(0)), strict=True)
        )
        points = materialize(
            events.select(*POINT_COLUMNS)
            .distinct()
            .select("*", *cartesian_coordinates()),
            "moments",
        )
        points = points.selectExpr("*", "1L AS events", "0L AS number").withColumns(
            own_block
        )
        is_other_block = " OR ".join(
            f"{own} != {top}"
            for own, top in zip(_OWN_BLOCK_COLUMNS, _TOP_BLOCK_COLUMNS, strict=True)
        )
        pairs = self._meet_top_blocks(points).filter(is_other_block)
        matches = self._search(
            points,
            pairs,
            _OWN_BLOCK_COLUMNS + _TOP_BLOCK_COLUMNS,
            either_way=True,
            thin=_filter_unconnected,
        )
        return matches.select(*_edge_endpoints())

    def _search(
        self,
        points: DataFrame,
        pairs: DataFrame,
        keys: list[str],
        either_way: bool,
        thin: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Aggregate in-range events by `keys`, starting from candidate (point, top-level block) pairs.

        When blocks are dense, `thin` may use the resolved pairs to prune undecided pairs that no longer matter.
        """
        may_overlap, is_contained = self._reach_tests(either_way)
        query_cols = [*_AXES, *keys]
        aggregations = [F.sum("found").alias("found"), F.min("latest").alias("latest")]
        settled = []
        for depth in range(0, _DEPTH_BITS + 1, _BITS_PER_LEVEL):
            grouped = pairs.filter(may_overlap).groupBy(
                *query_cols, when(~is_contained, col("block")).alias("parent")
            )
            classified = materialize(
                grouped.agg(*aggregations, F.max("moments").alias("moments")),
                "vicinity",
            )
            settled.append(classified.filter("parent IS NULL"))
            undecided = classified.filter("parent IS NOT NULL")
            is_dense = depth < _DEPTH_BITS and _has_dense_block(undecided)
            if is_dense and thin:
                undecided = materialize(
                    thin(reduce(DataFrame.union, settled), undecided), "vicinity"
                )
                is_dense = _has_dense_block(undecided)
            child_blocks = (
                self._blocks(points, depth + _BITS_PER_LEVEL)
                if is_dense
                else self._singles(points, depth)
            )
            pairs = join_lookup(
                undecided.select(*query_cols, "parent"), child_blocks, ["parent"]
            )
            if not is_dense:
                break
        point_matches = pairs.filter(is_contained).groupBy(*keys).agg(*aggregations)
        matches = reduce(
            DataFrame.union,
            (df.select(*point_matches.columns) for df in settled),
            point_matches,
        )
        return matches.groupBy(*keys).agg(*aggregations)

    def _reach_tests(self, either_way: bool) -> tuple[Column, Column]:
        """Return predicates for whether a block may overlap a point's range and whether it is fully contained.

        Even when later events count, searching backward in time finds every pair from one of its endpoints.
        """

        def within_radius_sql(delta_template: str) -> str:
            squares = (
                f"{delta_template} * {delta_template}".format(axis) for axis in "xyz"
            )
            return f"{' + '.join(squares)} <= {chord_metres(self._metres) ** 2}D"

        start = f"micros - {self._micros}"
        search_end, range_end = (
            ("micros", f"micros + {self._micros}")
            if either_way
            else ("micros - 1", "micros - 1")
        )
        min_delta = "greatest(min_{0} - {0}, {0} - max_{0}, 0)"
        max_delta = "greatest({0} - min_{0}, max_{0} - {0})"
        return (
            expr(
                f"max_micros >= {start} AND min_micros <= {search_end} AND {within_radius_sql(min_delta)}"
            ),
            expr(
                f"min_micros >= {start} AND max_micros <= {range_end} AND {within_radius_sql(max_delta)}"
            ),
        )

    def _meet_top_blocks(self, points: DataFrame) -> DataFrame:
        """Join each point to the top-level blocks in every search cell (4 x 4 x 2 blocks) that its range overlaps."""

        def explode_cells_sql(centre: str, radius: str) -> str:
            return f"explode(sequence({', '.join(self._grid_line(centre + sign + radius, -2) for sign in '-+')}))"

        radius = f"{1.001 * self._metres / METRES_PER_DEGREE}D"
        first_time_bucket = self._tick(f"micros - {self._micros}", -1)
        last_time_bucket = self._tick("micros", -1)
        wrapped_longitudes = """if(abs(longitude) + east_west < 180,
            array(longitude), array(longitude, longitude - sign(longitude) * 360))"""
        query_points = (
            points.selectExpr(
                "*", f"{radius} / cos(radians(abs(latitude) + {radius})) AS east_west"
            )
            .selectExpr("*", f"explode({wrapped_longitudes}) AS meridian")
            .selectExpr(
                "*", f"{explode_cells_sql('meridian', 'east_west')} AS cell_column"
            )
            .selectExpr("*", f"{explode_cells_sql('latitude', radius)} AS cell_row")
            .selectExpr(
                "*",
                f"explode(sequence({first_time_bucket}, {last_time_bucket})) AS cell_tick",
            )
        )
        top_blocks = self._blocks(points, 0).selectExpr(
            "*",
            "block_row AS top_row",
            "block_column AS top_column",
            "block_tick AS top_tick",
            "block_row >> 2 AS cell_row",
            "block_column >> 2 AS cell_column",
            "block_tick >> 1 AS cell_tick",
        )
        return join_lookup(query_points, top_blocks, _SEARCH_CELL_COLUMNS)

    def _blocks(self, points: DataFrame, depth: int) -> DataFrame:
        """Aggregate points into blocks at `depth`. The `block` and `parent` hashes need only distinguish neighbours."""
        index_cols = ("block_row", "block_column", "block_tick")
        block_keys = (
            expr(f"{index_sql} AS {name}")
            for index_sql, name in zip(self._block(depth), index_cols, strict=True)
        )
        blocks = points.groupBy(
            *block_keys, expr(self._parent(depth - _BITS_PER_LEVEL))
        ).agg(
            *(
                expr(f"{bound}({axis}) AS {bound}_{axis}")
                for axis in _AXES
                for bound in ("min", "max")
            ),
            expr("sum(events) AS found"),
            expr("min(number) AS latest"),
            expr("count(*) AS moments"),
        )
        return blocks.withColumn("block", xxhash64(*index_cols))

    def _singles(self, points: DataFrame, parent_depth: int) -> DataFrame:
        """Represent each point as its own block, which is always either fully in range or fully out of range."""
        bounding_box = (
            f"{axis} AS {bound}_{axis}" for axis in _AXES for bound in ("min", "max")
        )
        return points.selectExpr(
            self._parent(parent_depth),
            *bounding_box,
            "events AS found",
            "number AS latest",
        )

    def _parent(self, depth: int) -> str:
        return f"xxhash64({', '.join(self._block(depth))}) AS parent"

    def _block(self, depth: int) -> list[str]:
        """Return SQL for a point's block row, column and time bucket, with top-level blocks halved `depth` times."""
        return [
            self._grid_line("latitude", depth),
            self._grid_line("longitude", depth),
            self._tick("micros", depth),
        ]

    def _grid_line(self, degrees: str, depth: int) -> str:
        """Return SQL for a grid index. A top-level block's side is 0.7 radii, keeping its diagonal under the radius."""
        return f"floor(({degrees}) * {METRES_PER_DEGREE / (0.7 * self._metres) * 2**depth}D)"

    def _tick(self, micros: str, depth: int) -> str:
        """Return SQL for a time bucket. A top-level block spans the largest power of two that fits the time window."""
        return f"shiftright({micros}, {max(self._micros.bit_length() - 1 - depth, 0)})"


def _has_dense_block(undecided: DataFrame) -> bool:
    return not undecided.filter(f"moments > {_CROWDED}").isEmpty()


def _block_id(block: list[str]) -> Column:
    """Build a block id with the time bucket first, so that blocks sort close to their neighbours."""
    return expr(f"concat_ws(' ', 'block', {', '.join(reversed(block))})")


def _edge_endpoints() -> list[Column]:
    return [
        _block_id(_OWN_BLOCK_COLUMNS).alias("a"),
        _block_id(_TOP_BLOCK_COLUMNS).alias("b"),
    ]


def _filter_unconnected(settled: DataFrame, undecided: DataFrame) -> DataFrame:
    """Drop undecided pairs whose blocks `settled` already connects. In dense areas, that covers nearly all blocks."""
    components = connected_components(settled.select(*_edge_endpoints()).distinct())
    edges = undecided.select("*", *_edge_endpoints())
    for endpoint in "ab":
        edges = join_lookup(
            edges,
            components.toDF(endpoint, f"{endpoint}_component"),
            [endpoint],
            "left",
        )
    return edges.filter("coalesce(a_component, a) != coalesce(b_component, b)").select(
        *undecided.columns
    )
