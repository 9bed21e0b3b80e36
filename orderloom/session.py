"""Spark session configuration and session helpers shared by jobs."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Compile generated code once and reuse it across all jobs and micro-batches in the session.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site would cost several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# With many keys, hash aggregation of sets falls back to a sort that stores each key twice. Planning a sort aggregate
# up front stores each key once.
SORT_AGGREGATE_SETTINGS = {"spark.sql.execution.useObjectHashAggregateExec": "false"}

_settings_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. No job depends on them for correctness."""
    builder = SparkSession.builder.appName("orderloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the task count for stages that adaptive execution cannot size: Python workloads and stateful streaming."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are not already set. A lock blocks concurrent callers until the context exits."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def register_package_by_value() -> None:
    """Register this package for pickling by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
