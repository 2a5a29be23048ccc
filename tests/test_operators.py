import math
import statistics
from collections import defaultdict
from itertools import combinations_with_replacement
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, rank, spark_partition_id, struct

from crashline.operators import vicinity
from crashline.operators.components import connected_components
from crashline.operators.ordered import OrderedGroups
from crashline.operators.quantiles import cumulative_distribution, median, percentile
from crashline.operators.ranges import build_range_predicates
from crashline.operators.skew import join_lookup, left_join_children
from crashline.operators.summaries import (
    count_by,
    count_by_each,
    pivot_sum,
    with_sort_position,
)
from crashline.operators.vicinity import SpatiotemporalRange
from tests.comparing import assert_same_rows, physical_plan
from tests.samples import make_df, values

HOUR = 3_600_000_000


@pytest.fixture
def skewed(spark, as_if_large, set_option):
    """Return a DataFrame of 3,000 rows in 30 partitions, where half the rows are identical."""
    set_option("spark.sql.shuffle.partitions", 8)
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(0, 3000, 1, 30).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id) END AS key",
        "id % 2 * id AS detail",
    )


def max_partition_rows(df) -> int:
    return (
        df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_left_join_children_balances_skewed_children(spark, skewed):
    keys = ["hot", "hot", "1", "childless", None]
    parents = make_df(
        spark, [(key, i) for i, key in enumerate(keys)], "key string, parent int"
    )
    joined = left_join_children(parents, skewed, "key")
    assert_same_rows(joined.collect(), parents.join(skewed, "key", "left").collect())
    assert max_partition_rows(joined) < 1000


def test_left_join_children_balances_duplicates_from_single_small_file(
    spark, skewed, tmp_path
):
    path = str(tmp_path / "children")
    skewed.coalesce(1).write.parquet(path)
    children = (
        spark.read.parquet(path)
        .filter("detail >= 0")
        .selectExpr("key", "-detail AS detail")
    )
    joined = left_join_children(
        make_df(spark, [("hot",)], "key string"), children, "key", merge=True
    )
    assert joined.columns == ["key", "detail"]
    assert joined.count() == 1500
    assert max_partition_rows(joined) < 500


def test_left_join_children_balances_parents_with_hot_or_null_keys(spark, skewed):
    parents = skewed.union(skewed.selectExpr("nullif(key, 'hot')", "detail"))
    children = make_df(
        spark, [("hot", 1), ("3", 2), ("3", 3), (None, 4)], "key string, child int"
    )
    joined = left_join_children(parents, children, "key")
    assert_same_rows(joined.collect(), parents.join(children, "key", "left").collect())
    assert max_partition_rows(joined) < 1200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_balances_hot_key_across_partitions(spark, skewed, how):
    lookup = make_df(spark, [("hot", 1), ("3", 2), (None, 3)], "key string, found int")
    joined = join_lookup(skewed, lookup, ["key"], how)
    assert_same_rows(joined.collect(), skewed.join(lookup, "key", how).collect())
    assert max_partition_rows(joined) < 750


@pytest.mark.parametrize("group", [[], ["key"]])
def test_ordered_groups_match_native_window_functions(spark, as_if_large, group):
    df = spark.range(300).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN string(id % 50) END AS key",
        "nullif(id, 30) AS step",
        "id % 5 AS amount",
    )
    ordered = (
        OrderedGroups(df, ["step"], group).rank("place").running_sum("so_far", "amount")
    )
    actual = (
        ordered.total("total", "amount")
        .previous("before", ["amount"])
        .following("after", ["amount"])
        .rows()
    )
    window = Window.partitionBy(*group).orderBy("step")
    expected = df.select(
        "*",
        rank().over(window),
        F.sum("amount").over(window),
        F.sum("amount").over(Window.partitionBy(*group)),
        lag(struct("amount")).over(window),
        lead(struct("amount")).over(window),
    )
    assert_same_rows(actual.collect(), expected.collect())
    assert "_slice" in physical_plan(actual)
    assert "SinglePartition" not in physical_plan(actual)


def test_sort_position_is_dense_rank_with_nulls_last(spark, as_if_large):
    df = spark.range(200).selectExpr("nullif(id % 20, 0) AS key")
    ranked = with_sort_position(df, ["key"], "place").distinct()
    assert values(ranked, "*") == [*((n, n) for n in range(1, 20)), (None, 20)]


def test_exact_quantiles(spark, as_if_large):
    rng = Random(0)
    groups = {
        size: sorted(rng.randint(0, 60) for _ in range(size))
        for size in (1, 2, 10, 101, 200)
    }
    df = make_df(
        spark,
        [(size, value) for size, sample in groups.items() for value in sample],
        "size int, delay int",
    )
    actual = (
        cumulative_distribution(df, ["size"], "delay")
        .groupBy("size")
        .agg(percentile(90), median())
    )
    assert values(actual, "*") == [
        (size, sample[math.ceil(size * 9 / 10) - 1], statistics.median(sample))
        for size, sample in groups.items()
    ]


def test_range_predicates_cover_each_value_exactly_once(spark):
    df = make_df(
        spark, [(-(2**63),), *((i**3,) for i in range(10)), (2**63 - 1,)], "id bigint"
    )
    partitions = [
        values(df.filter(predicate), "id")
        for predicate in build_range_predicates(df, "id", 3)
    ]
    assert [len(partition) for partition in partitions] == [4, 4, 4]
    assert [value for partition in partitions for value in partition] == values(
        df, "id"
    )
    assert len(build_range_predicates(df.filter("false"), "id", 3)) == 1


def test_pivot_drops_null_keys_and_fills_empty_cells(spark):
    rows = [
        ("a", "x", 1),
        ("a", "x", 2),
        ("b", "y.z", 4),
        (None, "x", 8),
        ("c", None, 16),
    ]
    pivoted = pivot_sum(
        make_df(spark, rows, "line string, kind string, cases bigint"),
        "line",
        "kind",
        "cases",
    )
    assert pivoted.columns == ["line", "x", "y.z"]
    assert values(pivoted, "*") == [("a", 3, 0), ("b", 0, 4)]


def test_connected_components_on_graph_too_large_for_one_task(spark, set_option):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", 150)
    node_ids = Random(0).sample(range(10_000), 1000)
    chain = node_ids[:600]
    star = node_ids[600:900]
    pairs = node_ids[900:]
    edges = [*zip(chain, chain[1:], strict=False), *((star[0], leaf) for leaf in star)]
    edges += [*zip(pairs[::2], pairs[1::2], strict=True)] * 2
    members = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, edges, "a bigint, b bigint"), most_edges=150
    ).collect():
        members[component].append(node)
    expected = [chain, star, *zip(pairs[::2], pairs[1::2], strict=True)]
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in members.items())


def haversine_metres(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point[:2]) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.fixture
def crowd(spark, monkeypatch):
    """Return events as a dict and a DataFrame.

    Covers identical coordinates, dense clusters and their surroundings, the antimeridian, high latitudes
    and events exactly one hour apart.
    """
    monkeypatch.setattr(vicinity, "_CROWDED", 8)
    rng = Random(0)

    def sample_points(latitude, longitude, jitter_degrees, jitter_micros, count):
        for _ in range(count):
            lon = (
                longitude + rng.uniform(-jitter_degrees, jitter_degrees) + 180
            ) % 360 - 180
            yield latitude + rng.uniform(
                -jitter_degrees, jitter_degrees
            ), lon, rng.randint(-jitter_micros, jitter_micros)

    points = [
        *sample_points(38.4, -46.7, 0, HOUR, 300),
        *sample_points(38.4, -46.7, 0.0001, HOUR // 60, 200),
        *sample_points(38.4, -46.7, 0.005, 2 * HOUR, 300),
        *(
            point
            for gap in (0, 0.00108, 0.00222)
            for point in sample_points(10 + gap, 0, 0.0001, HOUR // 60, 40)
        ),
        *sample_points(-16.5, 180, 0.002, HOUR, 60),
        *sample_points(84.9, 0, 0.01, HOUR, 60),
        *[(0.0, 0.0, half_hours * HOUR // 2) for half_hours in (0, 0, 2, 2, 3, 5)],
    ]
    events = {f"e{i}": point for i, point in enumerate(points)}
    rows = [(event_id, *point) for event_id, point in events.items()]
    return events, make_df(
        spark, rows, "id string, latitude double, longitude double, micros bigint"
    )


def test_earlier_events_match_brute_force_on_dense_data(crowd):
    events, df = crowd
    expected = {}
    for point in set(events.values()):
        gaps = (
            (point[2] - other[2], key)
            for key, other in events.items()
            if haversine_metres(point, other) <= 250
        )
        if neighbors := [(gap, key) for gap, key in gaps if 0 < gap <= HOUR]:
            expected[point] = (len(neighbors), min(neighbors)[1])
    actual = SpatiotemporalRange(250, 60).earlier_events(df)
    assert {row[:3]: (row.found, row.latest.id) for row in actual.collect()} == expected


def test_block_links_match_brute_force_components_on_dense_data(crowd):
    def find_components(edges) -> set:
        component_by_node = {}
        for edge in edges:
            first, second = (
                component_by_node.setdefault(node, {node}) for node in edge
            )
            if first is not second:
                first |= second
                component_by_node.update(dict.fromkeys(second, first))
        return {
            frozenset(component & set(events))
            for component in component_by_node.values()
        }

    events, df = crowd
    search_range = SpatiotemporalRange(100, 30)
    actual_edges = [
        *df.select("id", search_range.block_name()).collect(),
        *search_range.block_links(df).collect(),
    ]
    assert find_components(actual_edges) == find_components(
        (a, b)
        for a, b in combinations_with_replacement(events, 2)
        if abs(events[a][2] - events[b][2]) <= HOUR // 2
        and haversine_metres(events[a], events[b]) <= 100
    )


def test_count_by_each_distinguishes_null_keys_from_ungrouped_columns(spark):
    df = make_df(
        spark,
        [("a", 1), ("a", None), (None, 1), (None, None), (None, None)],
        "x string, y int",
    )
    grouping_sets = [["x"], ["y", "x"], ["y"], ["x", "y"]]
    for keys, counts in zip(
        grouping_sets, count_by_each(df, grouping_sets, "n"), strict=True
    ):
        assert_same_rows(counts.collect(), count_by(df, keys, "n").collect())
    assert all(
        counts.isEmpty()
        for counts in count_by_each(df.filter("false"), grouping_sets, "n")
    )
