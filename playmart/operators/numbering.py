"""Surrogate key generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.codes import EMPTY_CODEBOOK, Codebook


def with_dense_ids(
    rows: DataFrame,
    name: str,
    seed: int = 0,
    step: int = 1,
    shard_bits: int = 14,
    together: Column | None = None,
    codes: Codebook = EMPTY_CODEBOOK,
) -> DataFrame:
    """Deduplicate ``rows`` and prepend an id column with values ``seed``, ``seed + step``, ...

    Rows are hash-partitioned on all columns into ``2**shard_bits`` shards, so a hot user, song or
    timestamp cannot cause skew. The shard count also caps parallelism. Each shard numbers its own
    rows, offset by the total count of the preceding shards. Only the offsets table, with one row
    per shard, is globally sorted or broadcast. Deduplication reuses the same shuffle and sort.

    Ids depend only on the set of rows, not on their order or partitioning, so a task retried
    after executor loss assigns the same ids.

    Args:
        together: a hash of a subset of columns, used to co-locate small groups of rows in a shard.
            Where it is null, the row is sharded by all its columns.
        codes: a codebook that reduces shuffle size without affecting the ids.
    """
    # Counting and numbering reuse one shuffle. This requires deriving the shard after the shuffle,
    # so both need the same columns, and with a bitmask, so neither gets an inferred null filter.
    row_hash = F.xxhash64(*rows.columns)
    shard_hash = row_hash if together is None else F.coalesce(together, row_hash)
    shard = shard_hash.bitwiseAND(2**shard_bits - 1)
    sharded_df = rows.repartition(shard).withColumn("_shard", shard)
    if codes.tables:
        # Compute the shard first, since encoding replaces the values it is derived from.
        sharded_df = codes.through(
            rows.withColumn("_shard", shard), lambda df: df.repartition("_shard")
        )
    shard_window = Window.partitionBy("_shard").orderBy(*rows.columns)
    is_first = F.rank().over(shard_window) == F.row_number().over(shard_window)
    ranked_df = sharded_df.withColumns(
        {"_within": F.dense_rank().over(shard_window), "_first": is_first}
    )
    shard_counts_df = ranked_df.groupBy("_shard").agg(F.max("_within").alias("_rows"))
    running_total = F.sum("_rows").over(Window.orderBy("_shard"))
    offsets_df = shard_counts_df.select(
        "_shard", (running_total - F.col("_rows")).alias("_offset")
    )
    distinct_df = ranked_df.filter("_first").join(F.broadcast(offsets_df), "_shard")
    index = F.col("_offset") + F.col("_within") - 1
    return distinct_df.select((index * step + seed).alias(name), *rows.columns)
