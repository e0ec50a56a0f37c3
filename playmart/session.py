"""SparkSession setup and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid coalescing a small date-partitioned table into one task that writes many files serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Iterations and micro-batches repeat their plans; these let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the settings the jobs are tuned for.

    Omit ``master`` under ``spark-submit``. Results are the same on any other session;
    only skew join handling requires adaptive query execution, which Spark enables by default.
    """
    builder = SparkSession.builder.appName("playmart")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()
    # By default Spark lists files with one task per directory, so task startup overhead dominates.
    if spark.conf.get(LISTING_PARALLELISM_SETTING, None) is None:
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(
            LISTING_PARALLELISM_SETTING, max(cores, get_shuffle_partitions(spark))
        )
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all jobs, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
