"""Cluster near-duplicate documents using Order MinHash candidates verified by banded alignment.

The pairs within a bucket are never enumerated, and buckets are never truncated:

1. Exact duplicates are collapsed into one text.
2. Each text is compared with the pivot (most representative text) of each of its buckets. This resolves most texts.
3. If a pivot's candidate pool still contains several clusters, those clusters are compared with each other. Oversized
   pools, such as those caused by a passage shared by unrelated documents, are first regrouped by prefix filtering.
   Similar texts always share one of their rarest shingles (Chaudhuri et al. 2006), while unrelated ones drop out.

Each candidate pool is split into tiles of bounded size, and a task holds two tiles at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.numeric import formulas_to_columns, with_formulas
from playlens.llm.arrays import make_text_udf
from playlens.llm.components import MAX_LOCAL_EDGES, connected_components
from playlens.llm.documents import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    annotate,
    select_keyed_texts,
    row_key_columns,
    temp_column_name,
)
from playlens.llm.order_minhash import SKETCH_TYPE, OrderMinHash
from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.sources.scratch import materialize_with_cleanup, materialize


@dataclass(frozen=True)
class CandidatePoolConfig:
    """Size limits. A tile holds about ``tile_texts`` or ``tile_shingles``; pools above ``crowd_texts`` are regrouped."""

    tile_texts: int = 512
    tile_shingles: int = 500_000
    crowd_texts: int = 256
    finish_links: int = MAX_LOCAL_EDGES


def cluster_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    sizes: CandidatePoolConfig = CandidatePoolConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, its cluster's ``class_id`` and ``class_size``, and whether the row is ``kept``.

    A cluster is a connected component of similar texts, identified by its smallest id. The row with that id is kept
    (only one copy, if duplicated). Texts are never truncated. Texts shorter than a shingle match only on identical
    words, and texts without words, including nulls, form one cluster. Null ids sort last, and other columns are ignored.
    """
    id_exprs = {
        name: f"nullif({name}, {NULL_ID_SENTINEL})" for name in ("doc_id", "class_id")
    }
    return _compute_clusters(docs, method, sizes).select(
        *formulas_to_columns(id_exprs), "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    sizes: CandidatePoolConfig = CandidatePoolConfig(),
) -> DataFrame:
    """Return the row that ``cluster_near_duplicates`` keeps from each cluster, with its original columns."""
    by_row_key = (
        _compute_clusters(docs, method, sizes)
        .filter("class_size > 1")
        .groupBy(*ROW_KEY)
    )
    keep_flags = by_row_key.agg(
        F.bool_or("kept").alias("finding"), F.bool_and("kept").alias("all_kept")
    )
    # The finding is false for rows to drop, and true for duplicate rows of which one copy is kept.
    duplicates = materialize(keep_flags.filter("NOT all_kept").drop("all_kept"))
    keep_one_col = temp_column_name()
    flagged = annotate(docs, duplicates, lambda keep_one: {keep_one_col: keep_one})
    deduplicated = flagged.filter(F.isnull(keep_one_col))
    if not duplicates.filter("finding").isEmpty():
        is_first = (
            F.row_number().over(
                Window.partitionBy(*row_key_columns()).orderBy(keep_one_col)
            )
            == 1
        )
        deduplicated = deduplicated.union(
            flagged.filter(F.col(keep_one_col))
            .withColumn(keep_one_col, is_first)
            .filter(F.col(keep_one_col))
        )
    return deduplicated.drop(keep_one_col)


def _compute_clusters(
    docs: DataFrame, method: OrderMinHash, sizes: CandidatePoolConfig
) -> DataFrame:
    def build_clusters() -> DataFrame:
        sketched = select_keyed_texts(docs).select(
            *ROW_KEY, make_text_udf(method.sketch, SKETCH_TYPE)("text").alias("sketch")
        )
        # Materializing makes the nondeterministic node ids stable. They never appear in the result.
        rows = materialize(
            sketched.select(
                *ROW_KEY, F.monotonically_increasing_id().alias("node"), "sketch.*"
            )
        )
        first_row_expr = "min(struct(doc_id, row_hash, node, n_shingles, buckets))"
        texts = rows.groupBy("digest").agg(
            *formulas_to_columns({"first": first_row_expr, WEIGHT_COLUMN: "count(*)"})
        )
        texts = materialize(texts.select("digest", "first.*", WEIGHT_COLUMN))
        return _assign_cluster_ids(
            rows, texts, _link_similar_texts(docs, texts, method, sizes)
        )

    return materialize_with_cleanup(docs.sparkSession, build_clusters)


def _link_similar_texts(
    docs: DataFrame, texts: DataFrame, method: OrderMinHash, sizes: CandidatePoolConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` whose text is similar to another."""
    pivot_pools = _build_candidate_pools(texts)
    candidates = materialize(
        texts.join(pivot_pools, "node", "semi").selectExpr(*ROW_KEY, "node AS finding")
    )
    candidate_texts = annotate(
        docs.select("doc_id", "text"), candidates, lambda node: {"node": node}
    )
    candidate_texts = LookupTable.store(
        candidate_texts.filter("node IS NOT NULL").selectExpr(
            "node", "coalesce(text, '') AS text"
        ),
        "node",
    )
    verifier = _CandidateVerifier(candidate_texts.always_shuffled(), method, sizes)

    edges = verifier.links(
        with_formulas(pivot_pools, {"label": "node", "asks": "node = pool"})
    )
    components = connected_components(edges, sizes.finish_links)

    non_pivots = pivot_pools.filter("node <> pool").join(components, "node", "left")
    unresolved = _find_unresolved_pools(
        non_pivots.selectExpr(
            *pivot_pools.columns, "coalesce(component, node) AS label"
        )
    )
    is_oversized = F.col("n_texts") > sizes.crowd_texts
    pools = unresolved.filter(~is_oversized)
    oversized_pools = unresolved.filter(is_oversized)
    if not oversized_pools.isEmpty():
        pools = pools.unionByName(
            _find_unresolved_pools(verifier.regroup(oversized_pools))
        )
    return connected_components(
        components.toDF("a", "b").union(verifier.links(pools)), sizes.finish_links
    )


def _build_candidate_pools(texts: DataFrame) -> DataFrame:
    """Pair each ``node`` with its buckets' pivots, as ``pool``. A pivot is the member with the largest total bucket size."""
    members = texts.select(
        "node", "row_hash", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = LookupTable.store(
        members.groupBy("bucket")
        .agg(F.count("*").alias(WEIGHT_COLUMN))
        .filter(f"{WEIGHT_COLUMN} > 1"),
        "bucket",
    )
    collisions = buckets.always_shuffled().attach(
        members, [WEIGHT_COLUMN], "inner", salt_by="node"
    )
    collisions = materialize(
        collisions.withColumn(
            "company", F.sum(WEIGHT_COLUMN).over(Window.partitionBy("node"))
        ).drop(WEIGHT_COLUMN)
    )
    agg_exprs = {
        "pool": "max_by(node, struct(company, row_hash))",
        WEIGHT_COLUMN: "count(*)",
    }
    pivots = LookupTable.store(
        collisions.groupBy("bucket").agg(*formulas_to_columns(agg_exprs)), "bucket"
    )
    pools = pivots.attach(collisions, how="inner", salt_by="node")
    return materialize(pools.select("pool", "node", "n_shingles").distinct())


def _find_unresolved_pools(pools: DataFrame) -> DataFrame:
    """Return pools with multiple labels, adding ``n_texts``. ``asks`` flags texts without the pool's most common label."""
    pools = materialize(pools)
    agg_exprs = {
        "commonest": "max_by(label, struct(count, label))",
        "n_labels": "count(*)",
        WEIGHT_COLUMN: "sum(count)",
    }
    summary = (
        pools.groupBy("pool", "label")
        .count()
        .groupBy("pool")
        .agg(*formulas_to_columns(agg_exprs))
    )
    unresolved = LookupTable.store(summary.filter("n_labels > 1"), "pool").attach(
        pools, ["commonest", WEIGHT_COLUMN], "inner", "node"
    )
    return materialize(
        unresolved.selectExpr(
            *pools.columns, "label <> commonest AS asks", f"{WEIGHT_COLUMN} AS n_texts"
        )
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verification steps that need the full text. ``bodies`` holds the text of every node that shares a bucket."""

    bodies: LookupTable
    method: OrderMinHash
    sizes: CandidatePoolConfig

    def links(self, pools: DataFrame) -> DataFrame:
        """Return edges between labels that connect each query text (``asks``) to all similar texts in its ``pool``."""
        load_expr = f"least(greatest(1D / {self.sizes.tile_texts}, n_shingles / {self.sizes.tile_shingles}), 1D)"
        agg_exprs = {
            "asking_tiles": f"ceil(sum(IF(asks, {load_expr}, 0D)))",
            "other_tiles": f"ceil(sum(IF(asks, 0D, {load_expr})))",
            WEIGHT_COLUMN: "count(*)",
        }
        tiled = LookupTable.store(
            pools.groupBy("pool").agg(*formulas_to_columns(agg_exprs)), "pool"
        ).attach(pools, None, "inner", "node")
        tile_expr = "IF(asks, pmod(xxhash64(node), asking_tiles), asking_tiles + pmod(xxhash64(node), other_tiles))"
        # Each query tile is paired with every other tile. Within-tile comparisons run in its pairing with the last tile.
        paired_tile_expr = "explode(array_remove(sequence(0L, IF(asks, asking_tiles + other_tiles, asking_tiles) - 1), tile))"
        assignments = with_formulas(
            with_formulas(tiled, {"tile": tile_expr}), {"met": paired_tile_expr}
        ).selectExpr(
            "struct(pool, least(tile, met), greatest(tile, met)) AS meeting",
            "node",
            "label",
            "tile < met AS asks",
            "tile > met OR met = asking_tiles + other_tiles - 1 AS answers",
        )
        method = self.method

        def compare_tiles(tile_pair: pa.Table) -> pa.Table:
            link_args = (
                tile_pair[name].to_numpy() for name in ("label", "asks", "answers")
            )
            edges = np.array(
                method.links(tile_pair["text"].combine_chunks(), *link_args), np.int64
            ).reshape(-1, 2)
            return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

        tile_pairs = self.bodies.attach(
            assignments, how="inner", salt_by="meeting"
        ).groupBy("meeting")
        return tile_pairs.applyInArrow(compare_tiles, "a bigint, b bigint")

    def regroup(self, oversized_pools: DataFrame) -> DataFrame:
        """Regroup oversized pools by prefix filtering, so that any two similar texts share a new pool with a negative id.

        A text with a budget of ``k`` edits shares one of its ``k + 1`` rarest tokens with each similar text.
        A token's pool id is derived from the smallest node containing it, so tokens from one passage share a pool.
        """
        members = materialize(
            oversized_pools.select("node", "n_shingles", "label").distinct()
        )
        tokens = F.explode(
            make_text_udf(self.method.tokens, "array<bigint>")("text")
        ).alias("token")
        texts = self.bodies.rows.join(members, "node", "semi").dropDuplicates(["node"])
        node_tokens = materialize(texts.select("node", tokens))
        token_stats = node_tokens.groupBy("token").agg(
            *formulas_to_columns({WEIGHT_COLUMN: "count(*)", "pool": "~min(node)"})
        )
        token_stats = LookupTable.store(
            token_stats.filter(f"{WEIGHT_COLUMN} > 1"), "token"
        ).always_shuffled()
        shared_tokens = token_stats.attach(
            node_tokens, [WEIGHT_COLUMN, "pool"], "inner", "node"
        )
        # Rank by descending frequency so that tokens unique to one text can be skipped without affecting the ranks.
        frequency_rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc(WEIGHT_COLUMN), "token")
        )
        ranked = shared_tokens.withColumn("place", frequency_rank).join(members, "node")
        prefix_tokens = ranked.filter(
            f"place >= n_shingles - {self.method.budget_sql('n_shingles')}"
        )
        return prefix_tokens.select("pool", *members.columns).distinct()


def _assign_cluster_ids(
    rows: DataFrame, texts: DataFrame, components: DataFrame
) -> DataFrame:
    """Propagate the components of the distinct texts back to all rows."""
    labelled = (
        texts.drop("buckets")
        .join(components, "node", "left")
        .filter(f"component IS NOT NULL OR {WEIGHT_COLUMN} > 1")
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    agg_exprs = {
        "first": "min(struct(doc_id, row_hash, node))",
        "class_size": f"sum({WEIGHT_COLUMN})",
        WEIGHT_COLUMN: "count(*)",
    }
    clusters = LookupTable.store(
        labelled.groupBy("component").agg(*formulas_to_columns(agg_exprs)), "component"
    )
    by_digest = clusters.attach(labelled, how="inner", salt_by="node").select(
        "digest", "first", "class_size", WEIGHT_COLUMN
    )
    clustered_rows = LookupTable.store(by_digest, "digest").attach(
        rows.drop("buckets"), salt_by="node"
    )
    return clustered_rows.selectExpr(
        *ROW_KEY,
        "coalesce(first.doc_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(first.node = node, true) AS kept",
    )
