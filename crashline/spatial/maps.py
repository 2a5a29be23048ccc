"""Aggregate and sample crash locations so maps can be rendered at any data volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number, xxhash64

from crashline.functions.geo import grid_cell, has_valid_coordinates, mercator_tile
from crashline.operators.summaries import count_at_levels, count_by
from crashline.plans.cleaning import filter_valid_coordinates
from crashline.schemas import CRASH_ID, ROW_ID


def tile_counts(
    incidents: DataFrame, min_zoom: int = 8, max_zoom: int = 16
) -> DataFrame:
    """Count incidents with valid coordinates and their distinct crashes per Web Mercator tile at each zoom level."""
    max_zoom_counts = count_by(
        incidents.filter(has_valid_coordinates()),
        [CRASH_ID, *mercator_tile(max_zoom)],
        "cases",
    )

    def tile_expr(zoom: int) -> str:
        x, y = (
            f"shiftright({axis}, {max_zoom - zoom}) AS {axis}"
            for axis in ("tile_x", "tile_y")
        )
        return f"struct({zoom} AS zoom, {x}, {y})"

    levels = expr(f"array({', '.join(map(tile_expr, range(min_zoom, max_zoom + 1)))})")
    return count_at_levels(
        max_zoom_counts.withColumn("widest", expr(tile_expr(min_zoom))),
        levels,
        CRASH_ID,
        ["widest"],
    )


def sample_points(
    crashes: DataFrame, per_cell: int = 10, cells_per_degree: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to `per_cell` crashes from each grid cell, with weights that sum to the cell's total count.

    Stratifying by cell keeps sparse areas visible. Rows are ranked by a hash of row_id, so the sample is
    independent of input order.
    """
    cell_key = ["cell_y", "cell_x"]
    points = filter_valid_coordinates(crashes).select(
        ROW_ID, "latitude", "longitude", *grid_cell(cells_per_degree)
    )
    # Spark also applies the row_number limit before the shuffle, so dense cells are pruned on the map side.
    sample_rank = row_number().over(
        Window.partitionBy(*cell_key).orderBy(xxhash64(lit(seed), ROW_ID), ROW_ID)
    )
    sampled = points.withColumn("draw", sample_rank).filter(col("draw") <= per_cell)
    return sampled.join(count_by(points, cell_key, "crashes"), cell_key).selectExpr(
        *points.columns, f"crashes / least(crashes, {per_cell}) AS weight"
    )
