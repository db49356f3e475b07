"""SparkSession configuration for sparecast jobs. The library also works with any caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from sparecast.sizing import LISTING_PARALLELISM_KEY

# Settings read at application startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Model search generations and micro-batches repeat the same query plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only when neither the cluster nor the caller has set a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "sparecast", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, leaving master, memory and partition counts to the cluster configuration."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(overrides or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    # Cap file listing parallelism; otherwise Spark launches one task per dealer directory.
    listing_parallelism = str(2 * spark.sparkContext.defaultParallelism)
    for key, value in {
        **SQL_DEFAULTS,
        LISTING_PARALLELISM_KEY: listing_parallelism,
    }.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
