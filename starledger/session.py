"""SparkSession setup for the CLI, and helpers for reading session settings and plan statistics."""

from pyspark.sql import DataFrame, SparkSession

# Recommended Spark settings for this library. None of them affects results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Unlike the legacy default, these timestamps have statistics, so time filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings allow generated code to be reused across micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(app_name: str = "starledger") -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(df) <= threshold


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, based on file sizes; very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_scan_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables of `df`, excluding those of unknown size."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return sum(
        size for size in sizes if size < df.sparkSession._jconf.defaultSizeInBytes()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the master is `local` or `local[n]`, where all tasks share the same disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_write_parallelism(spark: SparkSession) -> int:
    """Return the task count for a write of unknown size, capped at the core count in local mode."""
    sc = spark.sparkContext
    if is_local_mode(spark):
        return min(get_shuffle_partitions(spark), sc.defaultParallelism)
    return max(get_shuffle_partitions(spark), sc.defaultParallelism)
