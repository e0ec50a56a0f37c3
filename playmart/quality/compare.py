"""Row-level comparison of two copies of a table, e.g. to validate a warehouse migration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.sizing import ROWS_PER_TASK, choose_task_count
from playmart.sources.scratch import materialize_observing


def compare_row_counts(
    ours: DataFrame, theirs: DataFrame, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each distinct row of either table with its counts, ``in_ours`` and ``in_theirs``.

    Columns are matched by name, numbers are compared by value, and nulls are treated as equal.
    There is no join, so duplicate keys on both sides cause no fan-out.

    Rows are counted first, then repartitioned to about ``task_rows`` per task. Spark would size
    the tasks by compressed bytes, a poor estimate of the memory the aggregation needs.
    """
    return _row_counts_with_task_count(ours, theirs, task_rows)[0]


def _row_counts_with_task_count(
    ours: DataFrame, theirs: DataFrame, task_rows: int
) -> tuple[DataFrame, int]:
    """Return the result of ``compare_row_counts`` and the number of tasks it uses."""
    combined = ours.withColumn("_ours", F.lit(True)).unionByName(
        theirs.select(*ours.columns).withColumn("_ours", F.lit(False))
    )
    combined, metrics = materialize_observing(combined, rows=F.count("*"))
    num_tasks = choose_task_count(combined.sparkSession, metrics["rows"], task_rows)
    repartitioned = combined.repartition(num_tasks, *ours.columns)
    counts = repartitioned.groupBy(*ours.columns).agg(
        F.count_if("_ours").alias("in_ours"),
        F.count_if(~F.col("_ours")).alias("in_theirs"),
    )
    return counts, num_tasks


def difference_summary(
    ours: DataFrame, theirs: DataFrame, key: str, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Return one row counting the matching rows, the rows unique to each side and differing keys.

    Nearly every key may differ, so the key aggregation uses as many tasks as the row aggregation.
    """
    common_count = F.least("in_ours", "in_theirs")
    count_exprs = {
        "equal_rows": common_count,
        "only_ours": F.col("in_ours") - common_count,
        "only_theirs": F.col("in_theirs") - common_count,
    }
    differs = F.col("in_ours") != F.col("in_theirs")
    counts, num_tasks = _row_counts_with_task_count(ours, theirs, task_rows)
    differing_key = F.when(differs, F.col(key))
    # Salt the rows with no differing key, which would otherwise all land in one partition.
    salt = F.when(
        differing_key.isNull(), F.pmod(F.xxhash64(*ours.columns), F.lit(num_tasks))
    )
    salted = counts.withColumns({"_key": differing_key, "_salt": salt})
    grouped = salted.repartition(num_tasks, "_key", "_salt").groupBy("_key", "_salt")
    return grouped.agg(
        *[F.sum(expr).alias(name) for name, expr in count_exprs.items()]
    ).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_exprs],
        F.count("_key").alias("differing_keys"),
    )
