"""Connected components by randomized contraction (Bögeholz et al. 2020).

In each round, every node picks as its leader the node with the lowest hash among itself and its neighbors, and the
edges are rewritten to connect those leaders. The graph shrinks by a constant fraction per round regardless of its
topology. Every round is materialized, so losing an executor only requires rerunning one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.sources.scratch import materialize

# Once at most this many edges (4 MB) remain, finish in a single task instead of running more rounds.
MAX_LOCAL_EDGES = 250_000


def connected_components(
    links: DataFrame, finish_links: int = MAX_LOCAL_EDGES, iteration: int = 0
) -> DataFrame:
    """Label each ``node`` linked to another by an ``(a, b)`` edge with a ``component`` ID, which is a member's ID."""
    links = materialize(
        links.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if links.count() <= finish_links:
        single_group = links.withColumn("part", F.lit(0)).groupBy("part")
        return materialize(
            single_group.applyInArrow(
                _compute_local_components, "node bigint, component bigint"
            )
        )

    neighbors_df = links.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    min_hash_node = (
        f"IF(xxhash64(node, {iteration}) < xxhash64(other, {iteration}), node, other)"
    )
    leader = F.expr(f"min_by({min_hash_node}, xxhash64({min_hash_node}, {iteration}))")
    leader_lookup = LookupTable.store(
        neighbors_df.groupBy("node").agg(
            leader.alias("leader"), F.count("*").alias(WEIGHT_COLUMN)
        ),
        "node",
    )
    # Each pass replaces the first endpoint with its leader and swaps the endpoints, so two passes relabel both.
    for _ in range(2):
        links = leader_lookup.attach(
            links.toDF("node", "other"), how="inner", salt_by="other"
        ).select("other", "leader")

    leader_components_df = connected_components(
        links.toDF("a", "b"), finish_links, iteration + 1
    ).withColumnRenamed("node", "leader")
    labeled_df = LookupTable.measure(leader_components_df, "leader").attach(
        leader_lookup.rows, salt_by="node"
    )
    return materialize(
        labeled_df.selectExpr("node", "coalesce(component, leader) AS component")
    )


def _compute_local_components(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.stack([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "component": nodes[roots]})
