"""Spark session configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Runtime settings that the jobs need in any session, including externally created ones.
JOB_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams accept arbitrarily late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Rows can be large, so use small Arrow batches to limit Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # JSON objects may contain duplicate keys. The last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_STARTUP_SETTINGS = {
    # Jobs repeat the same stages across passes and micro-batches, so reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("crosstally").config(
        map={**_STARTUP_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_job_defaults(spark: SparkSession) -> None:
    """Apply ``JOB_DEFAULTS`` without overriding values already set on the session."""
    for name, value in JOB_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
