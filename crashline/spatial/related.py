"""Link crashes by proximity in space and time. Input is the crash landing table, with no cutoff applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from crashline.functions.blanks import is_present
from crashline.functions.geo import great_circle_metres, has_valid_coordinates
from crashline.functions.parsing import to_epoch_micros, iso_date
from crashline.operators.components import connected_components
from crashline.operators.skew import join_lookup
from crashline.operators.vicinity import POINT_COLUMNS, SpatiotemporalRange
from crashline.plans.cleaning import dated, filter_valid_coordinates, with_coordinates
from crashline.schemas import CRASH_ID, ROW_ID
from crashline.sinks.scratch import materialize, materialize_if_needed


def find_secondary_crashes(
    crashes: DataFrame, metres: float = 250, minutes: int = 60
) -> DataFrame:
    """Find crashes with strictly earlier crashes nearby. `candidates` counts those, and the latest is the primary."""
    events = dated(filter_valid_coordinates(crashes)).withColumn(
        "micros", to_epoch_micros(col("crash_date"))
    )
    events = materialize_if_needed(events.select(ROW_ID, *POINT_COLUMNS), "events")
    earlier_events = SpatiotemporalRange(metres, minutes).earlier_events(
        events.withColumnRenamed(ROW_ID, "id")
    )
    return join_lookup(events, earlier_events, POINT_COLUMNS).select(
        ROW_ID,
        col("found").alias("candidates"),
        expr("latest.id AS primary_row_id"),
        expr("(micros - latest.micros) DIV 1000000 AS gap_seconds"),
        great_circle_metres(
            "latitude", "longitude", "latest.latitude", "latest.longitude"
        ).alias("distance_m"),
    )


def find_linked_groups(
    crashes: DataFrame, metres: float = 100, minutes: int = 30
) -> DataFrame:
    """Find groups of two or more records transitively linked by a shared crash ID or proximity in space and time.

    To keep the graph small, all records in a spatiotemporal block form a single node, and nodes that
    share a crash ID are connected to one hub node rather than pairwise.
    """
    search_range = SpatiotemporalRange(metres, minutes)
    events = with_coordinates(crashes).withColumn(
        "micros", when(has_valid_coordinates(), to_epoch_micros(iso_date("crash_date")))
    )
    node_id = when(col("micros").isNotNull(), search_range.block_name()).otherwise(
        expr(f"'row ' || {ROW_ID}")
    )
    records = materialize(
        events.select(ROW_ID, CRASH_ID, *POINT_COLUMNS, node_id.alias("node")),
        "records",
    )

    proximity_edges = search_range.block_links(records.filter("micros IS NOT NULL"))
    nodes_with_crash_id = records.filter(is_present(CRASH_ID)).selectExpr(
        CRASH_ID, "node AS a"
    )
    hubs = (
        nodes_with_crash_id.groupBy(CRASH_ID)
        .agg(F.min("a").alias("b"), count("*").alias("records"))
        .filter("records > 1")
    )
    shared_id_edges = join_lookup(nodes_with_crash_id, hubs, [CRASH_ID]).select(
        "a", "b"
    )
    components = connected_components(proximity_edges.union(shared_id_edges).distinct())

    members = join_lookup(records.select(ROW_ID, "node"), components, ["node"], "left")
    members = materialize(
        members.selectExpr(ROW_ID, "coalesce(component, node) AS component"), "members"
    )
    groups = members.groupBy("component").agg(
        F.min(ROW_ID).alias("group_id"), count("*").alias("group_size")
    )
    return join_lookup(members, groups.filter("group_size > 1"), ["component"]).drop(
        "component"
    )
