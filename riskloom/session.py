"""SparkSession setup, with defaults tuned for wide loan tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These affect performance only, never results, and can be set on a running session.
PERFORMANCE_SETTINGS = {
    # The JVM does not JIT-compile larger methods, which makes scoring six times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if a downstream stage then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# For steps that run each action only once. Without this, shuffle files remain until the driver runs garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Keep one writer open per dataset split, so tasks do not have to sort and spill all their rows before writing.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = PERFORMANCE_SETTINGS
) -> SparkSession:
    """Apply `settings` without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def tuned(
    spark: SparkSession, settings: Mapping[str, str] = PERFORMANCE_SETTINGS
) -> Iterator[SparkSession]:
    """Call `apply_default_settings` on entry and unset the settings it added on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        yield apply_default_settings(spark, settings)
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = apply_default_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )
    if spark.sparkContext.master.startswith("local"):
        apply_default_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark
