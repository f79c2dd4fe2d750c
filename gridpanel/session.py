"""Spark session setup and helpers for running independent actions concurrently."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # The raw tables compress to about four bytes per row, so even a file of a few megabytes
    # is worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Not-null filters inferred from joins would re-evaluate each raw key's cleaning expression.
    "spark.sql.constraintPropagation.enabled": "false",
    # Tables are partitioned by month, giving too few directories to justify a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "300",
    "spark.ui.enabled": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    # A job compiles a few hundred codegen stages, most of which are reused.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix domain sockets avoid TCP delayed-ACK latency in each Python task. They require a short
# socket path, so on a cluster this setting is left to the administrators.
LOCAL_DEFAULTS = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Under ``spark-submit``, leave ``master`` unset."""
    is_local = master is not None and master.partition("[")[0] == "local"
    options = {
        **SESSION_DEFAULTS,
        **(LOCAL_DEFAULTS if is_local else {}),
        **(config or {}),
    }
    builder = SparkSession.builder.appName("gridpanel").config(map=options)
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Clone the session with SQL config overrides, leaving the original unchanged."""
    session = spark.newSession()
    base_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**base_conf, **overrides}.items():
        session.conf.set(key, value)
    return session


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def map_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, with up to ``at_once`` concurrent calls.

    Results are returned in input order. Threads inherit the caller's job group and scheduler
    pool, and are all joined before the call exits, even if an action fails.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument actions with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
