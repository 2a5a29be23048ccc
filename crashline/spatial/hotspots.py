"""Detect grid cells with unusually high crash counts. Input is the crash landing table, with no cutoff applied."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, min_by

from crashline.functions.geo import grid_cell
from crashline.operators.components import connected_components
from crashline.operators.skew import join_lookup
from crashline.operators.summaries import count_by
from crashline.plans.cleaning import filter_valid_coordinates
from crashline.sinks.scratch import materialize

CELLS_PER_DEGREE = 500

_NEIGHBOUR_OFFSETS = list(product((-1, 0, 1), repeat=2))

# Cell IDs are assigned in row-major order, with a row length far larger than the grid width.
_ROW_LENGTH = 2**32


def count_crashes_by_cell(
    crashes: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    return count_by(
        filter_valid_coordinates(crashes), grid_cell(cells_per_degree), "crashes"
    )


def hotspot_scores(
    crashes: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Compute the Getis-Ord statistic for each non-empty cell, over the cell and its non-empty neighbours.

    The score is null if all cells have the same count, or if the neighbourhood includes every non-empty cell.
    """
    cells = count_crashes_by_cell(crashes, cells_per_degree)
    global_stats = cells.selectExpr(
        """struct(count(*) AS cells, avg(crashes) AS mean,
                  if(min(crashes) = max(crashes), 0, stddev_pop(crashes)) AS deviation)"""
    ).scalar()
    offsets = ", ".join(f"({dy} AS dy, {dx} AS dx)" for dy, dx in _NEIGHBOUR_OFFSETS)
    neighbourhoods = (
        cells.selectExpr("*", f"inline(array({offsets}))")
        .groupBy(expr("cell_y + dy AS cell_y"), expr("cell_x + dx AS cell_x"))
        .agg(
            expr("sum(crashes) FILTER (WHERE dy = 0 AND dx = 0) AS crashes"),
            expr("int(count(*)) AS near_cells"),
            expr("sum(crashes) AS near_crashes"),
        )
        .filter("crashes IS NOT NULL")
    )
    std_error = "overall.deviation * sqrt(try_divide((overall.cells - near_cells) * near_cells, overall.cells - 1))"
    return neighbourhoods.withColumn("overall", global_stats).selectExpr(
        "* EXCEPT (overall)",
        f"try_divide(near_crashes - overall.mean * near_cells, {std_error}) AS score",
    )


def hotspot_zones(
    crashes: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Merge adjacent cells with above-average crash counts into zones. Diagonal neighbours count as adjacent.

    Each zone is identified by the indexes of its first cell, ordered by `cell_y` and then `cell_x`.
    """
    cells = materialize(count_crashes_by_cell(crashes, cells_per_degree), "cells")
    floored_mean = cells.selectExpr("sum(crashes) DIV greatest(count(*), 1)").scalar()
    nodes = cells.selectExpr("*", f"cell_y * {_ROW_LENGTH} + cell_x AS node")
    dense_cells = nodes.filter(col("crashes") > floored_mean)
    forward_neighbours = ", ".join(
        f"node + {dy * _ROW_LENGTH + dx}"
        for dy, dx in _NEIGHBOUR_OFFSETS
        if (dy, dx) > (0, 0)
    )
    candidate_edges = dense_cells.selectExpr(
        "node AS a", f"explode(array({forward_neighbours})) AS b"
    )
    edges = candidate_edges.join(
        dense_cells.selectExpr("node AS b"), "b", "left_semi"
    ).select("a", "b")

    members = dense_cells.join(connected_components(edges), "node", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "node")), "members"
    )
    zones = members.groupBy("component").agg(
        F.min("cell_y").alias("zone_y"),
        min_by("cell_x", "node").alias("zone_x"),
        count("*").alias("zone_cells"),
        F.sum("crashes").alias("zone_crashes"),
    )
    return join_lookup(members, zones, ["component"]).drop("component", "node")
