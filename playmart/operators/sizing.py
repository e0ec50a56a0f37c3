"""DataFrame size estimation for broadcast and partitioning decisions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

BROADCAST_LIMIT_BYTES = 128 * 2**20
# Skip measuring a table whose input files exceed the broadcast budget by this factor.
_MAX_OVERESTIMATE_FACTOR = 16
# Building a broadcast holds several copies in memory, so cap it at this fraction of the heap.
_HEAP_FRACTION = 1 / 16
_ROW_GROUP_BYTES = 128 * 2**20
ROWS_PER_TASK = 250_000


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def total_bytes(df: DataFrame) -> Column:
    """Build an aggregate expression for the in-memory size of a flat DataFrame.

    Counts 8 bytes per row and per field, plus the length of string and binary values.
    """
    row_bytes = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def measure_bytes(df: DataFrame) -> int:
    """Scan a flat DataFrame to measure its in-memory size."""
    return df.agg(total_bytes(df)).collect()[0][0]


def broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def broadcast_budget_bytes(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> float:
    """Return the maximum broadcast size for ``df``, or -1 if auto-broadcast is disabled."""
    heap_bytes = df.sparkSession._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return (
        -1
        if broadcast_threshold(df) < 0
        else min(limit_bytes, heap_bytes * _HEAP_FRACTION)
    )


def can_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the measured size of ``df`` fits the broadcast budget.

    The optimizer's estimate is only used to rule out a broadcast.
    """
    budget = broadcast_budget_bytes(df, limit_bytes)
    return (
        estimate_bytes(df) <= _MAX_OVERESTIMATE_FACTOR * budget
        and measure_bytes(df) <= budget
    )


def choose_task_count(
    spark: SparkSession, num_rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Choose a task count: at least one per core, with at most about ``rows_per_task`` each."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / rows_per_task)
    )


def ensure_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition an input that may have fewer row groups than cores, ahead of expensive work.

    Larger inputs already have enough parallelism and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_bytes(df) >= cores * _ROW_GROUP_BYTES // 2:
        return df
    return df.repartition(cores, *partition_cols)
