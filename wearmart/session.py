"""Spark session configuration and execution helpers."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 partitions Spark averages the sizes of shuffle blocks, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Lets each task drop rows over the report limit before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
    # Jobs rerun dozens of plans; the default cache size would force recompilation on every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, each streaming query start gets a new class loader and misses the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Target compressed input size per task. The data is about ten times larger in memory.
_TASK_BYTES = 16 << 20

_MAX_PARALLEL_STEPS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("wearmart")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides, leaving the original unchanged."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def with_session_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind a DataFrame to a cloned session so that the settings do not affect other jobs."""
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        return clone_session(df.sparkSession, settings).table(view_name)
    finally:
        df.sparkSession.catalog.dropTempView(view_name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    initial_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_count or spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_partition_count(spark: SparkSession, size_bytes: int) -> int:
    """Estimate a partition count for cases where AQE cannot be relied on to choose one.

    Starts at one partition per core and grows with data size, up to the shuffle partition count.
    """
    target_count = max(spark.sparkContext.defaultParallelism, size_bytes // _TASK_BYTES)
    return min(target_count, get_shuffle_partitions(spark))


def target_bytes_per_task(spark: SparkSession) -> int:
    """Return the target input size for a task that must hold all its rows in memory."""
    return min(_TASK_BYTES, spark._jconf.filesMaxPartitionBytes())


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size from optimized plan statistics, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate the number of tasks needed to scan a DataFrame."""
    return math.ceil(
        estimate_size_bytes(df) / df.sparkSession._jconf.filesMaxPartitionBytes()
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, wait for all of them and return their results."""
    with ThreadPoolExecutor(_MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, func: Callable[[Any], Any], items: Iterable[Any]
) -> list[Any]:
    """Apply a function to each item concurrently and return the results in input order."""
    return run_in_parallel(spark, *(partial(func, item) for item in items))
