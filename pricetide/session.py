"""SparkSession setup and job execution helpers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkConf, SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# None of these settings affect query results, so any other session returns the same rows.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and micro-batches repeat the same stages, so let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it.

    ``settings`` override the cluster configuration, which overrides ``SESSION_DEFAULTS``.
    """
    settings = dict(settings or {})
    # Config from spark-submit and spark-defaults.conf is only readable once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(settings.items()))
    cluster_conf = SparkConf()
    defaults = {
        key: value
        for key, value in SESSION_DEFAULTS.items()
        if not cluster_conf.contains(key)
    }
    builder = SparkSession.builder.appName("pricetide")
    if master:
        builder = builder.master(master)
    return builder.config(map=defaults | settings).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs don't leave executors idle.

    Results are in input order. If an action fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def memoize_per_context(build: Callable[..., T]) -> Callable[..., T]:
    """Cache the column expressions that ``build`` returns, keyed by SparkContext and arguments.

    Building the staging expressions takes about a thousand JVM calls, which every job and
    micro-batch would otherwise repeat. The cached expressions hold no data.
    """
    cached_build = cache(lambda sc, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def ship_to_executors(function: Callable[..., T]) -> Callable[..., T]:
    """Register the function's module for pickling by value, so executors don't need the package."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
