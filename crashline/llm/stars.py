"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al. (2014), "Connected Components in MapReduce and Beyond". Neither step increases the edge
count, and a path of n nodes converges in O(log n) steps. Adjacency lists are never collected: each node's minimum
neighbour is computed by aggregation and attached with a salted join.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from crashline.operators.lanes import GROUP_ROWS_COLUMN, KeySalter
from crashline.session import rows_per_task
from crashline.sinks.scratch import materialize


def find_min_id_components(pairs: DataFrame) -> DataFrame:
    """Return (node, component) for each non-root node of an edge list, where `component` is the minimum reachable ID.

    The result is itself an edge list, so it can be extended and passed in again.
    """
    pairs = pairs.toDF("a", "b").filter("a != b")
    edges = pairs.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    for star_step in cycle((_large_star, _small_star)):
        edges = materialize(edges.distinct(), "star-edges")
        endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
        nodes = endpoints.groupBy("node").agg(
            F.min("low").alias("least"), count("*").alias(GROUP_ROWS_COLUMN)
        )
        # Only intermediate nodes (neither root nor leaf) change edges. High-degree nodes are also kept, for salting.
        is_intermediate = (col("least") < col("node")) & (col(GROUP_ROWS_COLUMN) > 1)
        is_high_degree = col(GROUP_ROWS_COLUMN) > rows_per_task(pairs.sparkSession)
        nodes = materialize(
            nodes.filter(is_intermediate | is_high_degree), "star-nodes"
        )
        if nodes.filter(is_intermediate).isEmpty():
            return edges.toDF("node", "component")
        edges = star_step(edges, nodes)


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = _with_min_neighbour(edges.withColumnRenamed("low", "node"), nodes)
    return joined.selectExpr("high", "coalesce(least, node) AS low")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _with_min_neighbour(edges.withColumnRenamed("high", "node"), nodes)
    return joined.selectExpr(
        "if(least < low, low, node) AS high", "coalesce(least, low) AS low"
    )


def _with_min_neighbour(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return KeySalter(nodes, ["node"]).join(edges, nodes.select("node", "least"), "left")
