"""Build a Spark session tuned for these jobs. They produce the same results on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that must be in place before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A streaming service reuses the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that apply unless the cluster or the caller has set a value.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # DataFrames are cached for only a few actions, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def build_session(
    app_name: str = "feedmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
