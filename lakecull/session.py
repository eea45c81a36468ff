"""Build a Spark session with the settings the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Fixed at session startup. A purge runs many short queries, so these reduce per-query overhead.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if not already set by spark-submit, spark-defaults.conf or the caller.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # About four million ids. Smaller key sets are broadcast, so tables are purged without a shuffle.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Write a table's retained rows and each rule's changes in one pass, without sorting by output partition.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Streaming state has one row per listed number and is never evicted, so keep it off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned Spark session. The jobs produce the same results on any other session."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("lakecull").config(map=merged_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in RECOMMENDED_SETTINGS.items():
        if name not in merged_settings and not spark.sparkContext.getConf().contains(
            name
        ):
            spark.conf.set(name, value)
    return spark
