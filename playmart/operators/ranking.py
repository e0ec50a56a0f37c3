"""Top-N selection and ranking without sorting an entire group or table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join


def asc_nulls_last(*names: str) -> list[Column]:
    """Return the library's standard tie-breaking sort order: ascending, with nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark optimizes a row number with a small constant bound into a window group limit that also
    runs before the shuffle, so each task emits at most ``limit`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key, with all its columns."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def rank_by_count(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Rank rows by descending ``count_col``. As in SQL RANK, ties share a rank and leave gaps.

    Only the histogram of the counts is sorted in a single task. Counts that sum to n have fewer
    than sqrt(2n) + 1 distinct values, or under 1.5 million when n is a trillion.
    """
    preceding_window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram_df = df.groupBy(count_col).agg(F.count("*").alias("_rows"))
    preceding_count = F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0))
    return lookup_join(
        df,
        histogram_df.select(count_col, (preceding_count + 1).alias(rank_col)),
        count_col,
    )
