"""Spark session setup."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Rows of ids compress so well that the default of 1 MB would leave most cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Iterative jobs accumulate checkpoints; let Spark delete them once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "5min",
    # One iteration can generate more classes than the default codegen cache holds (100).
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column slows down plans that are built in loops.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    The library works with any session; this is only a convenience.
    """
    builder = SparkSession.builder.appName("linkrank")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even if executors are still starting."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within the block and restore the previous values on exit.

    Settings are session-scoped, so concurrent callers each need ``spark.newSession()``.
    """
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


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete shuffle files when a job finishes instead of waiting for GC."""
    return temporary_settings(spark, SHUFFLE_CLEANUP_SETTINGS)
