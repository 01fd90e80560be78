"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.operators.kernels import link_in_batches
from basketlift.sources.scratch import materialize, materialize_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a `root` that identifies its connected component.

    Each iteration ranks the nodes by a reseeded hash and merges every node into the lowest-ranked node
    reachable within a batch of edges. This removes a constant fraction of the nodes on average, so the
    iteration count is logarithmic even for a long chain. A high-degree node's edges stay spread over batches.
    """
    root_mappings = []
    edges = materialize(edges.select("a", "b"))
    node_type = dict(edges.dtypes)["a"]
    while not root_mappings or not edges.isEmpty():
        ranks = {
            f"{endpoint}_rank": F.xxhash64(F.lit(len(root_mappings)), endpoint)
            for endpoint in ("a", "b")
        }
        mapping = materialize(
            edges.withColumns(ranks)
            .mapInArrow(
                link_in_batches, f"node {node_type}, root {node_type}, rank bigint"
            )
            .groupBy("node")
            .agg(F.min(F.struct("rank", "root")).root.alias("root"))
        )
        root_mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = edges.join(mapping.toDF(endpoint, f"{endpoint}_root"), endpoint)
        contracted = edges.selectExpr(
            "least(a_root, b_root) AS a", "greatest(a_root, b_root) AS b"
        )
        edges = materialize_table(contracted.filter("a != b").distinct())

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        resolved = mapping.join(roots.toDF("root", "last_root"), "root", "left")
        roots = materialize(
            resolved.selectExpr("node", "coalesce(last_root, root) AS root")
        )
    return roots
