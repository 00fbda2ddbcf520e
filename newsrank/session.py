"""SparkSession setup and the default configuration that the jobs expect."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_RUNTIME_DEFAULTS = {
    # Lookup joins rely on AQE to handle skewed keys, even when that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep Arrow batches small, since a Python task holds several off-heap copies of each.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # The JVM never JIT-compiles larger methods; interpreting them is slower than Spark's fallback.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Loading ICU case mappings costs seconds per new JVM, and Java lowercases Spanish identically.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Streaming state keys are never evicted, so the state store must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Above 2,000 partitions Spark otherwise reports average block sizes, which hides data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A single micro-batch generates more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the library's runtime defaults without overriding existing session settings."""
    for key, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a tuned session; master and resources come from `options` or spark-submit."""
    builder = SparkSession.builder.appName("newsrank")
    return tune(
        builder.config(map={**_STARTUP_OPTIONS, **(options or {})}).getOrCreate()
    )
