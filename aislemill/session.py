"""Spark session configuration, and helpers for jobs that run multiple Spark actions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Target number of narrow rows to sort or aggregate per task, regardless of input size.
ROWS_PER_TASK = 250_000

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An ingestion run or streaming micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With one session per process, artifact isolation only adds remote import lookups for every compiled class.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("aislemill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the target partition count, allowing for cluster executors that have not registered yet."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def task_count(spark: SparkSession, rows: float, per_task: int | None = None) -> int:
    """Return the number of tasks needed to use every core, with at most ``per_task`` rows per task."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(rows / (per_task or ROWS_PER_TASK)),
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it never launches a task."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions in a thread pool, so that small ones don't leave cores idle."""
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_metadata(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect metadata for building later plans, raising above ``max_rows`` to protect driver memory."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"the input has more than {max_rows:,} {description}")
    return collected
