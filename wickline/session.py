"""Spark session settings."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Settings required by the jobs: timestamps use UTC, duplicate JSON keys resolve to the last value, and
# skew join optimization applies even when it introduces an extra shuffle.
_REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Defaults for sessions created by this package. The codegen cache is sized to retain all compiled
# stages between micro-batches, and RocksDB keeps streaming state off the JVM heap.
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master and resources come from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName("wickline").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for name, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_settings_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with ``prefix``, with the prefix stripped."""
    all_settings = spark.conf.getAll
    return {
        name.removeprefix(prefix): all_settings[name]
        for name in all_settings
        if name.startswith(prefix)
    }


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def ship_code() -> None:
    """Register this package for pickling by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
