"""Spark session settings, and helpers for jobs that run several actions."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# The JVM does not JIT-compile methods over 8000 bytes, so skip whole-stage codegen for stages that exceed the limit.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# These settings do not affect results; the library works in any session.
_DEFAULT_SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single report generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression slows down building a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 12
_TASKS_PER_CORE = 4

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INPUT_BYTES_PER_PARTITION = 64 * 2**20
# Above this limit, tracking shuffle blocks costs more than letting tasks spill.
_MAX_PARTITIONS = 200_000

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

# Scan and shuffle partition sizes for small tasks. Sorting or aggregating needs several times this much memory.
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 32 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}
_INPUT_BYTES_PER_SMALL_TASK = 16 * 2**20

# By default AQE does not coalesce a cached plan's shuffle partitions, so later passes run a task for each tiny one.
_COALESCE_CACHED_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_settings_lock = threading.RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the CLI's SparkSession. Master and resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName("cardpulse")
        .config(map={**_DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def brief_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override settings for a short call that snapshots them. A lock stops threads restoring each other's values."""
    with _settings_lock, session_settings(spark, settings):
        yield


def get_shuffle_settings(
    spark: SparkSession,
    input_bytes: int,
    bytes_per_partition: int = _INPUT_BYTES_PER_PARTITION,
) -> dict[str, str]:
    """Return settings that scale initial shuffle partitions to the input size; AQE coalesces the small ones.

    The result is empty if the session already has enough partitions or the user configured an initial count.
    """
    num_partitions = min(input_bytes // bytes_per_partition, _MAX_PARTITIONS)
    if spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or num_partitions <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        return {}
    return {_INITIAL_PARTITIONS_KEY: str(num_partitions)}


def get_small_task_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return settings that scale task count rather than task size with the input, preserving user-configured sizes."""
    limits = {
        key: str(size)
        for key, size in _SMALL_TASK_BYTES.items()
        if not spark.conf.get(key, None)
    }
    return limits | get_shuffle_settings(
        spark, input_bytes, _INPUT_BYTES_PER_SMALL_TASK
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that keeps every core busy throughout a stage, even when task durations vary."""
    return _TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def get_split_size_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that give each scan several splits per core, or an empty dict if the user configured a count.

    By default Spark targets one split per core and packs the largest files together, which can cause straggler tasks.
    """
    return (
        {}
        if spark.conf.get(_MIN_PARTITIONS_KEY, None)
        else {_MIN_PARTITIONS_KEY: str(get_target_parallelism(spark))}
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    with brief_settings(df.sparkSession, _COALESCE_CACHED_PARTITIONS):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, at most ``at_once`` at a time, and return their results in order.

    The final stages of a report are tiny, so running actions sequentially leaves most of the cluster idle.
    If an action fails, its exception is raised after the others have finished.
    """
    with ThreadPoolExecutor(at_once or MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
