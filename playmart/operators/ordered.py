"""Per-key lag, lead and running totals, for keys too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_width: int,
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    running: Mapping[str, str] | None = None,
    merged: Sequence[Column] = (),
) -> DataFrame:
    """Add lag, lead and running-sum columns per key, ordered by the integer column ``order_col``.

    A plain window processes all rows of a key in one task. Here each key is split into slices
    spanning ``slice_width`` values of ``order_col``, which are sorted independently. Values that
    carry across slices are computed on a summary with one row per slice and joined back.

    Each mapping goes from an output column name to its source column. The keys, ``order_col``
    and source columns must not be null.

    Args:
        previous: the value at the nearest strictly smaller ``order_col``, or null if none exists.
        following: the value at the nearest strictly larger ``order_col``, or null if none exists.
        running: the sum over all rows up to and including the current ``order_col`` value.
        merged: aggregates that first collapse rows tied on ``order_col``, in the same shuffle.
    """
    previous, following, running = previous or {}, following or {}, running or {}
    slice_keys = [*keys, "_slice"]
    # Must be non-nullable, or the join would filter only one branch and compute ``df`` twice.
    slice_id = F.coalesce(floor_div(F.col(order_col), slice_width), F.lit(0))
    sliced_df = df.withColumn("_slice", slice_id)
    if merged:
        sliced_df = (
            sliced_df.repartition(*slice_keys)
            .groupBy(*slice_keys, order_col)
            .agg(*merged)
        )
        df = sliced_df.drop("_slice")

    summary_df = sliced_df.groupBy(*slice_keys).agg(
        *[F.max_by(source, order_col).alias(name) for name, source in previous.items()],
        *[
            F.min_by(source, order_col).alias(name)
            for name, source in following.items()
        ],
        *[F.sum(source).alias(name) for name, source in running.items()],
    )
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    boundary_df = summary_df.select(
        *slice_keys,
        *[F.lag(name).over(summary_window).alias(name) for name in previous],
        *[F.lead(name).over(summary_window).alias(name) for name in following],
        *[
            (F.sum(name).over(summary_window) - F.col(name)).alias(name)
            for name in running
        ],
    )

    # The offset within the slice sorts like ``order_col`` but avoids overflow in the frame bounds.
    offset = F.pmod(F.col(order_col).cast("bigint"), F.lit(slice_width))
    asc_window = Window.partitionBy(*slice_keys).orderBy(offset)
    desc_window = Window.partitionBy(*slice_keys).orderBy(offset.desc())
    window_cols = {
        name: F.sum(source).over(asc_window) + F.col(name)
        for name, source in running.items()
    }
    for mapping, window in ((previous, asc_window), (following, desc_window)):
        preceding_window = window.rangeBetween(Window.unboundedPreceding, -1)
        for name, source in mapping.items():
            window_cols[name] = F.coalesce(F.last(source).over(preceding_window), name)
    return sliced_df.join(boundary_df, slice_keys).select(
        *df.columns, *[expr.alias(name) for name, expr in window_cols.items()]
    )
