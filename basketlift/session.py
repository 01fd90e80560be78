"""Helpers for creating and configuring a Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by a hot card, device or product key, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete checkpoint files for intermediate results once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # A run generates more classes than the default codegen cache holds, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column expression dominates plan building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = RLock()


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session with the recommended settings.

    Master, memory, shuffle partitions and `spark.checkpoint.dir` are left to the cluster config. No
    result depends on these settings, so every job also accepts an externally created session.
    """
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings while holding a lock.

    Other threads see the overrides, so they must only affect query plans, never results.
    """
    with _SETTINGS_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, str(value))
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply a function that runs Spark jobs to each item in a thread pool, and wait for all calls to finish."""
    with ThreadPoolExecutor() as executor:
        futures = [
            executor.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        ]
    return [future.result() for future in futures]
