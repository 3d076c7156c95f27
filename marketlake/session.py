"""Spark session creation and helpers for temporary config, caching and concurrent actions."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SESSION_SETTINGS = {
    "spark.app.name": "marketlake",
    "spark.ui.enabled": "false",
    # Spark renders the query plan for the UI after every stage, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    # Loads and micro-batches repeat the same few hundred plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of each column expression costs a dozen JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session for jobs. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.config(map={**_SESSION_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's files and memory."""
    return bool(re.fullmatch(r"local(\[.*])?", spark.sparkContext.master))


def override_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> AbstractContextManager[None]:
    """Apply ``settings`` inside the block and restore the previous values on exit."""
    return _apply_temporary_conf(
        spark, settings, {key: spark.conf.get(key, None) for key in settings}
    )


def apply_conf_defaults(
    spark: SparkSession, settings: Mapping[str, object]
) -> AbstractContextManager[None]:
    """Apply ``settings`` inside the block, skipping keys already set on the session."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return _apply_temporary_conf(spark, defaults, dict.fromkeys(defaults))


@contextmanager
def _apply_temporary_conf(
    spark: SparkSession,
    settings: Mapping[str, object],
    previous_settings: Mapping[str, str | None],
) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for all actions inside the block and unpersist it on exit.

    Lineage is preserved, so cached blocks are recomputed if an executor is lost. Adaptive query
    execution may resize the cached partitions like any others.
    """
    aqe_settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True}
    with apply_conf_defaults(df.sparkSession, aqe_settings):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def alongside(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run a Spark action in a background thread during the block and wait for it on exit."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
        future.result()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
