"""Tests that check approximate and randomised results against exact results and documented error bounds."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, month, year

from crashline.analysis import queries as analysis
from crashline.analysis.estimates import (
    MonthlySummaries,
    age_quantiles,
    frequent_locations,
)
from crashline.plans.cleaning import filter_valid_coordinates, read_incidents
from crashline.sources.tables import read_crashes
from crashline.spatial import areas
from crashline.spatial import queries as spatial
from crashline.spatial.maps import sample_points
from tests.comparing import physical_plan
from tests.samples import make_crash, table, values


@pytest.mark.parametrize(
    "query",
    [
        analysis.approx_distinct_crashes,
        analysis.approx_age_quantiles,
        analysis.approx_frequent_locations,
        spatial.sample_map_points,
        spatial.crash_area_centres,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_distinct_counts_of_small_tables_are_exact(spark, awkward_dir):
    dated_df = read_incidents(spark, awkward_dir).filter("crash_date IS NOT NULL")
    exact_df = dated_df.rollup(year("crash_date"), month("crash_date")).agg(
        F.count("*"),
        count_distinct("crash_record_id"),
        expr("count(DISTINCT nullif(location, 'No Data'))"),
    )
    assert values(analysis.approx_distinct_crashes(spark, awkward_dir), "*") == values(
        exact_df, "*"
    )


def test_monthly_sketches_merge_and_ignore_duplicates(spark, tmp_path):
    incidents = spark.range(300_000).selectExpr(
        "make_timestamp_ntz(2024, 1 + id % 3, 1, 0, 0, 0) AS crash_date",
        "string(id) AS crash_record_id",
        "string(id % 50000) AS location",
    )
    summaries = MonthlySummaries(spark, tmp_path)
    assert summaries.write(incidents) == 3
    two_month_totals = summaries.between(date(2024, 2, 10), date(2024, 3, 1)).first()
    assert tuple(two_month_totals) == (
        200_000,
        pytest.approx(200_000, rel=0.05),
        pytest.approx(50_000, rel=0.05),
    )

    estimates = values(
        summaries.by_period(), "crash_year", "crash_month", "crashes", "locations"
    )
    summaries.write(incidents.union(incidents).repartition(13))
    assert (
        values(
            summaries.by_period(), "crash_year", "crash_month", "crashes", "locations"
        )
        == estimates
    )


def test_age_quantiles_are_within_rank_error_bound(spark, awkward_dir):
    large_group_df = spark.range(50_000).selectExpr(
        "pow(id % 997, 2) / 9000 AS age",
        "'M' AS sex",
        "'many' AS injury_classification",
    )
    incidents = (
        read_incidents(spark, awkward_dir)
        .select(*large_group_df.columns)
        .union(large_group_df)
    )
    ages_by_group = defaultdict(list)
    for age, sex, injury in incidents.filter(
        "sex IN ('M', 'F') AND age != -1"
    ).collect():
        ages_by_group[sex, injury].append(age)
    quantiles = age_quantiles(incidents).collect()
    assert len(quantiles) == 5 * len(ages_by_group)
    for sex, injury, pct, cases, age in quantiles:
        ages = np.array(ages_by_group[sex, injury])
        assert cases == len(ages) and age in ages
        assert (
            100 * (ages < age).mean() <= pct + 1
            and 100 * (ages <= age).mean() >= pct - 1
        )


def test_frequent_locations_are_within_error_bounds_at_high_cardinality(spark):
    crashes = spark.range(0, 400_000, 1, 7).selectExpr(
        """CASE WHEN id % 100 = 0 THEN '' WHEN id % 3 = 0 THEN 'junction'
                WHEN id % 5 = 0 THEN 'site ' || int(sqrt(id / 5)) ELSE string(id) END AS location"""
    )
    exact_counts = Counter(
        dict(
            crashes.filter("location != ''")
            .groupBy("location")
            .count()
            .filter("count > 1")
            .collect()
        )
    )
    total = 396_000
    estimates = {row.location: row for row in frequent_locations(crashes).collect()}
    assert {
        location for location, count in exact_counts.items() if count >= total / 1000
    } <= set(estimates)
    assert len(estimates) > 1
    for location, row in estimates.items():
        assert (
            exact_counts[location] >= total / 2000
            and abs(row.crashes - exact_counts[location]) <= total / 5000
        )
        assert row.total_rows == total


def test_map_sample_is_stratified_weighted_and_deterministic(spark, awkward_dir):
    crashes = read_crashes(spark, awkward_dir)
    points = {
        row.row_id: (row.latitude, row.longitude)
        for row in filter_valid_coordinates(crashes).collect()
    }
    cell_sizes = Counter(
        (np.floor(latitude * 50), np.floor(longitude * 50))
        for latitude, longitude in points.values()
    )
    sampled_rows = values(sample_points(crashes), "*")
    assert Counter(row[3:5] for row in sampled_rows) == {
        cell: min(size, 10) for cell, size in cell_sizes.items()
    }
    assert all(
        row[1:3] == points[row[0]] and row[5] == max(cell_sizes[row[3:5]] / 10, 1)
        for row in sampled_rows
    )
    assert (
        values(sample_points(crashes.orderBy("street_no").repartition(5)), "*")
        == sampled_rows
    )
    assert values(sample_points(crashes, seed=1), "*") != sampled_rows


def test_per_cell_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in physical_plan(
        sample_points(read_crashes(spark, sample_dir))
    )


def assert_converged(rows, num_clusters: int) -> None:
    points = np.array([(row.latitude, row.longitude) for row in rows])
    labels = np.array([row.area_no for row in rows]) - 1
    centroids = sorted(
        {(row.centre_latitude, row.centre_longitude, row.area_no) for row in rows}
    )
    assert [centroid[2] for centroid in centroids] == list(range(1, num_clusters + 1))
    squared_distances = ((points[:, None] - np.array(centroids)[:, :2]) ** 2).sum(
        axis=2
    )
    assert (
        squared_distances[np.arange(len(points)), labels]
        == squared_distances.min(axis=1)
    ).all()
    inertia_at_means = sum(
        points[labels == i].var(axis=0).sum() * (labels == i).sum()
        for i in range(num_clusters)
    )
    assert inertia_at_means >= 0.99 * squared_distances.min(axis=1).sum()


def test_clustering_converges_and_is_deterministic(spark, sample_dir):
    crashes = read_crashes(spark, sample_dir)
    clustered_df = areas.cluster_crashes(crashes)
    rows = (
        filter_valid_coordinates(crashes).join(clustered_df, "row_id", "full").collect()
    )
    assert_converged(rows, 20)
    assert values(areas.cluster_crashes(crashes.repartition(3)), "*") == values(
        clustered_df, "*"
    )


def test_clustering_handles_fewer_points_than_clusters(spark):
    latitudes = ["38.5", "38.50", "38.123456789012", "0", "north"]
    crashes = table(
        spark,
        "crash_events",
        *(make_crash(text, latitude=text, longitude="7") for text in latitudes),
    )
    centroids = values(areas.cluster_crashes(crashes), "area_no", "centre_latitude")
    assert centroids == [(1, 38.123456789012), (2, 38.5), (2, 38.5)]


def test_poor_initial_centroids_leave_no_empty_clusters(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        areas, "_fit", lambda *_: [(38.4, -46.7), (-80.0, 0.0), (-80.0, 0.1)]
    )
    crashes = read_crashes(spark, awkward_dir)
    assert_converged(
        filter_valid_coordinates(crashes)
        .join(areas.cluster_crashes(crashes, areas=6), "row_id")
        .collect(),
        6,
    )
