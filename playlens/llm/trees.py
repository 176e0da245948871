"""Preorder traversal of trees too large for one task, by list ranking their Euler tours (Tarjan and Vishkin 1985).

An Euler tour enters and exits each node once. Every step points to its predecessor, and pointer jumping computes prefix
sums along the tour. No two steps point to the same step, so neither deep nor wide trees produce a hot join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.sources.scratch import materialize

_JUMPS_PER_CHECKPOINT = 3
# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row number ``no``, ordered by ``order_by`` and then ``tie_breakers``, using range partitioning."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(
        *order_by, *tie_breakers
    )
    indexed_df = materialize(
        sorted_df.withColumn("no", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("no", _ROW_BITS).cast("int")
    counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = []
    n_preceding = 0
    for partition in range(max(counts, default=0) + 1):
        offsets.append(f"{n_preceding - (partition << _ROW_BITS)}L")
        n_preceding += counts.get(partition, 0)
    return indexed_df.withColumn(
        "no", F.col("no") + F.get(F.expr(f"array({', '.join(offsets)})"), partition_id)
    )


def compute_preorder(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Return the zero-based preorder index (``place``) and ``depth`` of each ``node`` in its tree.

    Siblings are visited in node id order. Ids must be non-negative, roots must have a null ``parent``, and no tree may
    have more than ``max_nodes`` nodes.
    """
    steps, jump_distance = _build_euler_tour(nodes), 1
    while jump_distance < 2 * max_nodes:
        steps = materialize(steps)
        predecessors = steps.toDF("target", "further", "more_entered", "more_open")
        for _ in range(_JUMPS_PER_CHECKPOINT):
            # Give steps that have reached the start a unique unmatched join key, since nulls would all go to one task.
            joined = steps.withColumn(
                "target", F.expr("coalesce(back, -1 - step)")
            ).join(predecessors, "target", "left")
            steps = joined.selectExpr(
                "step",
                "further AS back",
                "n_entered + coalesce(more_entered, 0) AS n_entered",
                "n_open + coalesce(more_open, 0) AS n_open",
            )
        jump_distance *= _JUMPS_PER_CHECKPOINT + 1
    return steps.filter("step % 2 = 0").selectExpr(
        "step div 2 AS node", "n_entered - 1 AS place", "n_open - 1 AS depth"
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build the tour steps, each with its predecessor ``back`` and its count increments.

    Step ``2n`` enters node ``n`` and step ``2n + 1`` exits it.
    """
    siblings = add_row_numbers(nodes.select("node", "parent"), ["parent", "node"])
    prev_siblings = siblings.selectExpr("parent", "no + 1 AS no", "node AS elder")
    last_children = (
        siblings.groupBy("parent").agg(F.max("node")).toDF("node", "youngest")
    )
    linked_nodes = siblings.join(prev_siblings, ["parent", "no"], "left").join(
        last_children, "node", "left"
    )
    enter_expr = "2 * node, coalesce(2 * elder + 1, 2 * parent), 1L, 1L"
    exit_expr = "2 * node + 1, coalesce(2 * youngest + 1, 2 * node), 0L, -1L"
    return linked_nodes.selectExpr(
        f"stack(2, {enter_expr}, {exit_expr}) AS (step, back, n_entered, n_open)"
    )
