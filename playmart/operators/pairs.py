"""All-pairs generation within groups, using tiles of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.session import get_shuffle_partitions

TILE_SIZE = 512


def with_group_size(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``group_size`` with a count and a join, as a window would send each group to one task."""
    sizes_df = df.groupBy(*group_cols).agg(F.count("*").alias("group_size"))
    return lookup_join(df, sizes_df, group_cols, "inner")


def tiled_pairs(
    df: DataFrame, group_cols: Sequence[str], key: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return a row of structs (a, b), with ``a[key] < b[key]``, for every pair in each group.

    The output is quadratic in group size, so callers should first filter groups down to candidate
    members. Groups larger than ``tile_size`` are hash-partitioned into blocks, and each pair of
    blocks forms a tile that can be processed independently.

    ``df`` must be unique on ``group_cols`` and ``key``, with a ``group_size`` column no smaller
    than the actual group size. Its other columns are included in the structs.
    """
    payload_cols = [
        name for name in df.columns if name not in (*group_cols, key, "group_size")
    ]
    num_blocks = F.ceil(F.col("group_size") / tile_size)
    own_block = F.col("own")
    other_block = F.col("other")
    replicated_df = df.select(
        *group_cols,
        F.struct(key, *payload_cols).alias("member"),
        F.pmod(F.xxhash64(key), num_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
    ).withColumns(
        {
            "low": F.least(own_block, other_block),
            "high": F.greatest(own_block, other_block),
        }
    )
    # Fix the partition count: tiles are small before the explode, so Spark would coalesce them.
    tiles_df = (
        replicated_df.repartition(
            get_shuffle_partitions(df.sparkSession), *group_cols, "low", "high"
        )
        .groupBy(*group_cols, "low", "high")
        .agg(
            F.collect_list(F.when(own_block == F.col("low"), F.col("member"))).alias(
                "lows"
            ),
            F.collect_list(F.when(own_block == F.col("high"), F.col("member"))).alias(
                "highs"
            ),
        )
    )
    x, y = F.col("x"), F.col("y")
    is_ordered = x[key] < y[key]
    return (
        tiles_df.withColumn("x", F.explode("lows"))
        .withColumn("y", F.explode("highs"))
        .filter(is_ordered | (F.col("low") != F.col("high")))
        .select(F.when(is_ordered, x).otherwise(y), F.when(is_ordered, y).otherwise(x))
        .toDF("a", "b")
    )
