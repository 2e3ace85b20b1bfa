"""Spark session setup, scoped configuration and concurrency helpers."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SCAN_PARTITIONS = "spark.sql.files.minPartitionNum"
_ADVISORY_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# A task can sort or group this many full-width readings in a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000

# Shuffle size of a key-only row. It takes over ten times as much space in a task's hash table.
_NARROW_ROW_BYTES = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If omitted, ``master`` comes from spark-submit."""
    builder = SparkSession.builder.appName("apronworks").config(
        map=SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply runtime settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed to use all cores with at most ``ROWS_PER_TASK`` rows per task."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def scoped_parallelism(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Raise scan and shuffle partition counts to at least :func:`estimate_task_count` inside a ``with`` block.

    AQE coalesces small partitions by byte size, so the advisory size is set to one task's worth of narrow rows.
    """
    config_keys = (_SCAN_PARTITIONS, _SHUFFLE_PARTITIONS)
    task_count = estimate_task_count(spark, row_count)
    current_counts = (
        spark.conf.get(key) or spark.sparkContext.defaultParallelism
        for key in config_keys
    )
    overrides = {
        key: task_count
        for key, count in zip(config_keys, current_counts)
        if task_count > int(count)
    }
    return session_settings(
        spark, overrides | {_ADVISORY_PARTITION_SIZE: ROWS_PER_TASK * _NARROW_ROW_BYTES}
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
