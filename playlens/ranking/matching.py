"""Distribute lists and games across tasks so that each served list is paired with each game block exactly once.

A catalog of at most ``spark.playlens.catalogBlockGames`` games is broadcast as a single block. A larger catalog is
partitioned, and each task receives one block and one tile of lists, so neither side has to fit on a single executor. In
both cases a list is aggregated into one row with at most one block's worth of game ids, whatever its original length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.ranking import search
from playlens.ranking.blocks import GameBlock, MatchBatch
from playlens.ranking.catalog import Catalog
from playlens.ranking.presets import Preset
from playlens.session import CATALOG_BLOCK_GAMES, get_size_limit, get_task_count
from playlens.sources.scratch import materialize

MatchStep = Callable[[MatchBatch], Iterator[pa.RecordBatch]]

_LISTS_PER_TILE = 100_000


def count_blocks(catalog: Catalog) -> int:
    """Return the number of blocks the catalog is partitioned into."""
    return max(
        1,
        math.ceil(
            catalog.size
            / get_size_limit(catalog.games.sparkSession, CATALOG_BLOCK_GAMES)
        ),
    )


def run_step(
    catalog: Catalog,
    lists: DataFrame,
    step: MatchStep,
    schema: str,
    details: DataFrame | None = None,
) -> DataFrame:
    """Apply ``step`` to every served list and block. ``details`` adds input columns, with one row per ``request_id``."""
    if count_blocks(catalog) == 1:
        id_aggs = {
            "listed": "collect_set(listed_id)",
            "liked": "sort_array(collect_set(liked_id))",
        }
        return _run_with_broadcast_catalog(
            catalog,
            _join_details(catalog.served(lists, **id_aggs), details),
            step,
            schema,
        )

    centroids = catalog.centroids(lists).selectExpr("request_id", catalog.vector)
    requests = materialize(
        _join_details(centroids.join(catalog.served(lists), "request_id"), details)
    )
    if catalog.preset.diversity_factor > 0:
        # Novelty is relative to a list's most-reviewed candidate, which requires a maximum across all blocks.
        block_max_df = _run_on_tiles(
            catalog,
            lists,
            requests,
            search.top_popularity,
            search.TOP_POPULARITY_SCHEMA,
        )
        request_max_df = block_max_df.groupBy("request_id").agg(
            F.max("top_popularity").alias("top_popularity")
        )
        requests = materialize(requests.join(request_max_df, "request_id"))
    return _run_on_tiles(catalog, lists, requests, step, schema)


def _join_details(requests: DataFrame, details: DataFrame | None) -> DataFrame:
    return (
        requests
        if details is None
        else requests.join(details.hint("merge"), "request_id")
    )


def _run_with_broadcast_catalog(
    catalog: Catalog, requests: DataFrame, step: MatchStep, schema: str
) -> DataFrame:
    broadcast_games = catalog.shared_numbers
    preset = catalog.preset
    # Requests are small but expensive to score, so set the partition count explicitly rather than by data size.
    partitioned_df = requests.repartition(
        get_task_count(requests.sparkSession), F.xxhash64("request_id")
    )
    return partitioned_df.mapInArrow(
        lambda batches: _run_in_task(batches, broadcast_games.value, preset, step),
        schema,
    )


def _run_on_tiles(
    catalog: Catalog,
    lists: DataFrame,
    requests: DataFrame,
    step: MatchStep,
    schema: str,
) -> DataFrame:
    preset = catalog.preset
    n_blocks = count_blocks(catalog)
    n_tiles = math.ceil(
        max(
            requests.count() / _LISTS_PER_TILE,
            get_task_count(requests.sparkSession) / n_blocks,
        )
    )

    def hash_to_bucket(key: str, n_buckets: int) -> Column:
        return F.expr(f"int(pmod(xxhash64({key}), {n_buckets}))")

    def explode_buckets(n_buckets: int) -> Column:
        return F.expr(f"explode(sequence(0, {n_buckets - 1}))")

    def run_on_tile(tile: pa.Table, block: pa.Table) -> pa.Table:
        result_batches = list(_run_in_task(tile.to_batches(), block, preset, step))
        return pa.Table.from_batches(result_batches) if result_batches else pa.table({})

    listed_df = (
        catalog.marked(lists)
        .groupBy("request_id", hash_to_bucket("listed_id", n_blocks).alias("block"))
        .agg(F.collect_set("listed_id").alias("listed"))
    )
    tiles = requests.select(
        "*",
        hash_to_bucket("request_id", n_tiles).alias("tile"),
        explode_buckets(n_blocks).alias("block"),
    )
    blocks = catalog.numbers.select(
        "*",
        explode_buckets(n_tiles).alias("tile"),
        hash_to_bucket("app_id", n_blocks).alias("block"),
    )
    grouped_requests, grouped_games = (
        df.repartition(n_tiles * n_blocks, "tile", "block").groupBy("tile", "block")
        for df in (tiles.join(listed_df, ["request_id", "block"], "left"), blocks)
    )
    return grouped_requests.cogroup(grouped_games).applyInArrow(run_on_tile, schema)


def _run_in_task(
    batches: Iterable[pa.RecordBatch], block: pa.Table, preset: Preset, step: MatchStep
) -> Iterator[pa.RecordBatch]:
    if block.num_rows == 0:
        return
    games = GameBlock.of(block.sort_by("app_id"))
    for batch in batches:
        for match_batch in MatchBatch.in_slices(batch, games, preset):
            yield from step(match_batch)
