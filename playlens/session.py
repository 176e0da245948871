"""Spark session setup, library configuration and helpers for running actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import playlens

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BROADCAST_BYTES = "spark.playlens.broadcastBytes"
CATALOG_BLOCK_GAMES = "spark.playlens.catalogBlockGames"
PERCENTILE_VALUES = "spark.playlens.percentileValues"
STATE_PARTITIONS = "spark.playlens.statePartitions"

_DEFAULT_LIMITS = {
    BROADCAST_BYTES: 128 * 1024 * 1024,
    CATALOG_BLOCK_GAMES: 100_000,
    PERCENTILE_VALUES: 250_000,
}
# Building a broadcast table keeps several copies in memory, and a query plan may build multiple tables at once.
_HEAP_TO_BROADCAST_RATIO = 64
_SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Training generates several hundred classes. The default cache size of 100 forces recompilation on repeated passes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(playlens)


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("playlens").config(
        map={**_SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Return the size limit configured for ``config_key``, or its default."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes: the configured value, or else the default capped by driver heap size."""
    if spark.conf.get(BROADCAST_BYTES, None) is not None:
        return get_size_limit(spark, BROADCAST_BYTES)
    max_heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return min(
        _DEFAULT_LIMITS[BROADCAST_BYTES], max_heap_bytes // _HEAP_TO_BROADCAST_RATIO
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a wide stage. Spark's default of 200 shuffle partitions is ignored in local mode."""
    partitions = (
        spark.conf.get(SHUFFLE_PARTITIONS, "1")
        if is_local(spark)
        else spark.conf.get(SHUFFLE_PARTITIONS)
    )
    return max(spark.sparkContext.defaultParallelism, int(partitions))


def get_state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions for a new stream: as configured, or else at most one per core.

    Every micro-batch opens and commits one state store per partition, and Spark does not coalesce small shuffle
    partitions in stateful streams. A partition count tuned for the largest batch job would slow every micro-batch.
    """
    default_partitions = min(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    return int(spark.conf.get(STATE_PARTITIONS, str(default_partitions)))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
