"""SparkSession setup for the CLI. The library also works with any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default encoding has no min/max statistics, so time filters could not skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch generates more classes than the default cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid creating a separate class loader and Python workers each time a stream starts.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "clerkwork",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name).config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def lasting_partitions(spark: SparkSession) -> int:
    """Return the partition count for streaming state and bucketed tables.

    Spark never coalesces these, so the shuffle partition count is capped at the number of cores
    in local mode.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sc = spark.sparkContext
    is_local = sc.master.partition("[")[0] == "local"
    return (
        min(shuffle_partitions, sc.defaultParallelism)
        if is_local
        else shuffle_partitions
    )
