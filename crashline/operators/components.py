"""Compute connected components by iterative graph contraction.

In each iteration, tasks find the components of their local edges and pick the lowest-hash node of each as its root.
Every node is then mapped to its lowest-hash root, and only edges between different roots remain. With a new
hash seed each time, every iteration eliminates a constant fraction of the nodes, so even a long chain takes a number
of iterations that is logarithmic in its length (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). No component, however large, has to fit into one task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crashline.operators.skew import join_lookup
from crashline.sinks.scratch import materialize, materialize_with_count


def connected_components(edges: DataFrame, most_edges: int = 1_000_000) -> DataFrame:
    """Label each linked `node` in the edges (a, b) with a `component`, identified by one of its member nodes.

    A task holds about `most_edges` edges at a time. Convergence is fastest when nodes sort close to their neighbours.
    """
    mappings = []
    edges, edge_count = materialize_with_count(edges.where("a != b"), "edges")
    while edge_count:
        mapping_df, edges = _contract_graph(edges, len(mappings), most_edges)
        mappings.append(mapping_df)
        edges, edge_count = materialize_with_count(edges, "edges")
    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping_df in reversed(mappings):
        resolved_df = join_lookup(
            mapping_df, components.toDF("component", "final"), ["component"], "left"
        )
        components = materialize(
            resolved_df.selectExpr("node", "coalesce(final, component) AS component"),
            "components",
        )
    return components


def _contract_graph(
    edges: DataFrame, seed: int, most_edges: int
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction and return the (node, component) mapping and the remaining edges between components."""
    node_type = edges.dtypes[0][1]
    hashed_edges = edges.repartitionByRange("a", "b").selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS a_hash", f"xxhash64({seed}, b) AS b_hash"
    )
    local_roots = hashed_edges.mapInPandas(
        _make_root_finder(most_edges), f"node {node_type}, root {node_type}"
    )
    roots = materialize(local_roots, "roots")
    mapping_df = roots.groupBy("node").agg(
        expr(f"min_by(root, (xxhash64({seed}, root), root)) AS component")
    )
    root_edges = (
        roots.join(mapping_df, "node")
        .selectExpr("root AS node", "component AS a")
        .distinct()
    )
    contracted_edges = join_lookup(root_edges, mapping_df, ["node"]).where(
        "a != component"
    )
    return (
        mapping_df,
        contracted_edges.selectExpr(
            "least(a, component) AS a", "greatest(a, component) AS b"
        ).distinct(),
    )


def _make_root_finder(
    most_edges: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the union-find function for `mapInPandas`. Helpers are nested so executors do not need this package."""

    def union_find(edges: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(np.concatenate([edges.a, edges.b]))
        hashes = np.empty(len(nodes), dtype=np.int64)
        hashes[codes] = np.concatenate([edges.a_hash, edges.b_hash])
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[codes], 2)
        parent = np.arange(len(nodes))
        while (is_unmerged := parent[a] != parent[b]).any():
            a = parent[a[is_unmerged]]
            b = parent[b[is_unmerged]]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
        return pd.DataFrame(
            {"node": nodes[hash_order], "root": nodes[hash_order][parent]}
        )

    def find_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= most_edges:
                yield union_find(pd.concat(buffer))
                buffer = []
        if buffer:
            yield union_find(pd.concat(buffer))

    return find_roots
