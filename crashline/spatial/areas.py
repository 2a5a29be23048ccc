"""Cluster crash locations into compact areas with k-means, for example to position response units."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, expr, struct

from crashline.operators.summaries import count_by
from crashline.plans.cleaning import filter_valid_coordinates
from crashline.schemas import ROW_ID
from crashline.sinks.scratch import materialize_with_count

Point = tuple[float, float]

_POINT_COLUMNS = ("latitude", "longitude")
_SITES_PER_TASK = 1_000_000
_MIN_TASKS = 8

# Centroids have converged once moving them all to their cluster means would reduce the cost by at most this fraction.
_CONVERGENCE_TOLERANCE = 0.005

# Round centroids to about a centimetre to mask floating-point differences caused by summation order across tasks.
_DECIMALS = 7


def cluster_crashes(crashes: DataFrame, areas: int = 20, seed: int = 0) -> DataFrame:
    """Assign each crash with valid coordinates to the nearest of `areas` centroids, by Euclidean distance in degrees.

    No cluster is empty, so there are fewer than `areas` if there are too few distinct points. Clusters are numbered
    from 1 by latitude and then longitude, and are deterministic regardless of input partitioning.
    """
    points = filter_valid_coordinates(crashes).select(ROW_ID, *_POINT_COLUMNS)
    sites, site_count = materialize_with_count(
        count_by(points, _POINT_COLUMNS, "crashes"), "sites"
    )
    if site_count <= areas:
        centroids = [(site.latitude, site.longitude) for site in sites.collect()] or [
            (0.0, 0.0)
        ]
    else:
        centroids = _settle(sites, _fit(sites, site_count, areas, seed), areas)
    return _with_nearest_centroid(points, centroids).drop(*_POINT_COLUMNS)


def _fit(sites: DataFrame, site_count: int, areas: int, seed: int) -> list[Point]:
    """Fit k-means centroids. MLlib samples initial centroids per partition, so repartition deterministically first."""
    num_partitions = max(site_count // _SITES_PER_TASK, _MIN_TASKS)
    partitioned = sites.repartition(
        num_partitions, *_POINT_COLUMNS
    ).sortWithinPartitions(*_POINT_COLUMNS)
    kmeans = KMeans(
        k=areas, seed=seed, weightCol="crashes", initSteps=3, maxIter=15, solver="row"
    )
    model = kmeans.fit(
        partitioned.select(
            array_to_vector(array(*_POINT_COLUMNS)).alias("features"), "crashes"
        )
    )
    return [_round_point(*centroid) for centroid in model.clusterCenters()]


def _settle(sites: DataFrame, centroids: list[Point], areas: int) -> list[Point]:
    """Continue Lloyd's algorithm until no cluster is empty and the centroids have converged."""
    while True:
        stats = _compute_cluster_stats(sites, centroids)
        if len(stats) < areas:
            farthest_sites = sorted(
                (row.farthest for row in stats if row.farthest.distance > 0),
                reverse=True,
            )
            updated = [tuple(row.centre) for row in stats] + [
                site[1:] for site in farthest_sites[: areas - len(stats)]
            ]
        elif sum(row.saving for row in stats) > _CONVERGENCE_TOLERANCE * sum(
            row.cost for row in stats
        ):
            updated = [
                _round_point(row.centre[0] + row.dy, row.centre[1] + row.dx)
                for row in stats
            ]
        else:
            updated = centroids
        if set(updated) == set(centroids):
            return centroids
        centroids = updated


def _compute_cluster_stats(sites: DataFrame, centroids: list[Point]) -> list[Row]:
    """Collect each non-empty cluster's cost, offset to its mean, cost reduction from recentring, and farthest site."""
    return (
        _with_nearest_centroid(sites, centroids)
        .selectExpr(
            "*",
            "latitude - centre_latitude AS dy",
            "longitude - centre_longitude AS dx",
        )
        .groupBy(struct("centre_latitude", "centre_longitude").alias("centre"))
        .agg(
            expr("sum(crashes) AS crashes"),
            expr("sum(crashes * dy) / sum(crashes) AS dy"),
            expr("sum(crashes * dx) / sum(crashes) AS dx"),
            expr("sum(crashes * (dy * dy + dx * dx)) AS cost"),
            expr(
                "max((dy * dy + dx * dx AS distance, latitude, longitude)) AS farthest"
            ),
        )
        .withColumn("saving", expr("crashes * (dy * dy + dx * dx)"))
        .collect()
    )


def _with_nearest_centroid(points: DataFrame, centroids: list[Point]) -> DataFrame:
    centroids = sorted(set(centroids))
    sq_distances = (
        f"(latitude - {y}D) * (latitude - {y}D) + (longitude - {x}D) * (longitude - {x}D)"
        for y, x in centroids
    )
    latitudes, longitudes = (
        ", ".join(f"{value}D" for value in axis)
        for axis in zip(*centroids, strict=True)
    )
    return (
        points.selectExpr("*", f"array({', '.join(sq_distances)}) AS squares")
        .selectExpr(
            "* EXCEPT (squares)",
            "int(array_position(squares, array_min(squares))) AS area_no",
        )
        .selectExpr(
            "*",
            f"element_at(array({latitudes}), area_no) AS centre_latitude",
            f"element_at(array({longitudes}), area_no) AS centre_longitude",
        )
    )


def _round_point(latitude: float, longitude: float) -> Point:
    return round(float(latitude), _DECIMALS), round(float(longitude), _DECIMALS)
