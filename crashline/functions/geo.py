"""Geospatial helpers for coordinates in degrees: validation, distances, grid cells and map tiles."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
MAX_LATITUDE = 85


def has_valid_coordinates() -> Column:
    """Check that numeric `latitude` and `longitude` are in range and not placeholders (0 or -1). Never null."""
    return expr(f"""(abs(latitude) < {MAX_LATITUDE} AND abs(longitude) < 180
             AND latitude NOT IN (0, -1) AND longitude NOT IN (0, -1)) IS TRUE""")


def great_circle_metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance between two points, which is exactly 0 for equal coordinates."""
    haversine = f"""pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"""
    return expr(f"{2 * EARTH_RADIUS_M} * asin(least(sqrt({haversine}), 1))")


def cartesian_coordinates() -> list[Column]:
    """Return the point's Earth-centred Cartesian coordinates `x`, `y` and `z`, in metres."""
    xy_radius = f"{EARTH_RADIUS_M} * cos(radians(latitude))"
    return [
        expr(f"{xy_radius} * cos(radians(longitude)) AS x"),
        expr(f"{xy_radius} * sin(radians(longitude)) AS y"),
        expr(f"{EARTH_RADIUS_M} * sin(radians(latitude)) AS z"),
    ]


def chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to its straight-line chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_metres / (2 * EARTH_RADIUS_M))


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the point's `cell_y` and `cell_x` on a regular latitude/longitude grid."""
    return [
        expr(f"int(floor(latitude * {cells_per_degree})) AS cell_y"),
        expr(f"int(floor(longitude * {cells_per_degree})) AS cell_x"),
    ]


def mercator_tile(zoom: int) -> list[Column]:
    """Return `tile_x` and `tile_y` of the Web Mercator tile that contains the point."""
    northing = "ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()"
    return [
        expr(f"int(floor((longitude + 180) / 360 * {2**zoom})) AS tile_x"),
        expr(f"int(floor((1 - {northing}) / 2 * {2**zoom})) AS tile_y"),
    ]
