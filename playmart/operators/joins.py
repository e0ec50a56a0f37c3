"""Joins between a large, possibly skewed table and a lookup table with one or a few rows per key."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.codes import EMPTY_CODEBOOK, Codebook
from playmart.operators.sizing import (
    BROADCAST_LIMIT_BYTES,
    broadcast_threshold,
    estimate_bytes,
    can_broadcast,
    broadcast_budget_bytes,
    total_bytes,
)
from playmart.session import run_concurrently, get_shuffle_partitions
from playmart.sources.scratch import (
    materialize,
    materialize_observing,
    temporary_folder,
)

_SAMPLE_FRACTION = 0.01
# Measured size of a row containing a single hash.
_HASH_BYTES = 16
_MAX_FILTER_WORDS = 2**20


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` on shared key columns, using null-safe equality.

    Adaptive query execution splits a hot key across tasks only when both sides of the join read
    directly from a shuffle, which a freshly aggregated ``table`` does not. A null-safe comparison
    hashes differently from a grouping, so it gives each side its own shuffle and keeps the join
    eligible for skew handling. Spark still broadcasts a side that it estimates to be small.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def except_distinct(
    rows: DataFrame, existing_df: DataFrame, codes: Codebook = EMPTY_CODEBOOK
) -> DataFrame:
    """Return the distinct rows not in ``existing_df``, using null-safe equality on all columns.

    A single aggregation removes both duplicates and existing rows, whereas a distinct plus an anti
    join would shuffle twice.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.drop("_known").columns).agg(
            F.max("_known").alias("_known")
        )

    flagged_df = existing_df.select(*rows.columns).withColumn("_known", F.lit(True))
    distinct_df = codes.through(
        rows.withColumn("_known", F.lit(False)).union(flagged_df), deduplicate
    )
    return distinct_df.filter("NOT _known").drop("_known")


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Keep the ``rows`` that match ``keys_df`` on its columns, possibly with false positives.

    ``rows`` is not shuffled. A key set too large to broadcast is reduced to a bounded-size Bloom
    filter, in which each key sets three bits of one word. Key types must match on both sides.
    """
    if can_broadcast(keys_df, limit_bytes):
        return lookup_join(rows, F.broadcast(keys_df), keys_df.columns, "left_semi")
    budget_bytes = broadcast_budget_bytes(rows, limit_bytes)
    if (
        num_words := min(int(budget_bytes // (2 * _HASH_BYTES)), _MAX_FILTER_WORDS)
    ) < 1:
        return rows
    key_hash = _key_hash(keys_df.columns)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", one, pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter_df), might_contain, "left_semi")


def enrich(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    at_most: DataFrame | None = None,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Run a skew-aware ``lookup_join`` on the event log or fact table, where one key may dominate.

    If the measured size of ``table`` is at most ``limit_bytes``, it is broadcast and ``rows`` is
    not shuffled. Otherwise only the most referenced keys are broadcast. The rest of both sides is
    shuffled, with hot keys salted by the ``spread_by`` columns. Hot keys are detected by sampling
    ``rows``, which affects only partitioning, never the result. ``rows`` is evaluated several
    times and must be deterministic.

    Args:
        at_most: a size proxy for ``table`` with the same keys, no smaller but cheaper to measure.
    """
    sizing_df = table if at_most is None else at_most
    if can_broadcast(sizing_df, limit_bytes):
        return lookup_join(rows, F.broadcast(table), keys, how)
    broadcast_keys = _select_broadcast_keys(
        rows, sizing_df, keys, broadcast_budget_bytes(rows, limit_bytes)
    )
    return _partial_broadcast_join(
        rows, table, keys, how, broadcast_keys, _plan_salting(rows, [keys], spread_by)
    )


def enrich_with_all(
    rows: DataFrame,
    tables: Sequence[DataFrame],
    *,
    spread_by: Sequence[str],
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Like ``enrich``, but for several tables, using the first column of each as its join key.

    Each table is materialized once and measured during the write. A single pass over ``rows``
    finds the hot keys for all tables too large to broadcast. Those are joined first, so columns
    from the broadcast tables are never shuffled.
    """
    jobs = [
        partial(materialize_observing, table, bytes=total_bytes(table))
        for table in tables
    ]
    budget_bytes = broadcast_budget_bytes(rows, limit_bytes)
    lookups = [
        (t, metrics["bytes"] <= budget_bytes)
        for t, metrics in run_concurrently(rows.sparkSession, *jobs)
    ]
    shuffled_keys = [
        table.columns[:1] for table, is_broadcastable in lookups if not is_broadcastable
    ]
    salting = _plan_salting(rows, shuffled_keys, spread_by) if shuffled_keys else ()
    enriched_df = rows
    for table, is_broadcastable in sorted(lookups, key=lambda entry: entry[1]):
        join_key = table.columns[:1]
        if is_broadcastable:
            enriched_df = lookup_join(enriched_df, F.broadcast(table), join_key)
        else:
            broadcast_keys = _select_broadcast_keys(
                rows, table, join_key, budget_bytes / len(shuffled_keys)
            )
            enriched_df = _partial_broadcast_join(
                enriched_df, table, join_key, "left", broadcast_keys, salting
            )
    return enriched_df.select(
        *rows.columns, *[name for table in tables for name in table.columns[1:]]
    )


def _select_broadcast_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], budget_bytes: float
) -> DataFrame | None:
    """Return the hashes of the keys that cover the most ``rows`` within half of ``budget_bytes``.

    The other half is reserved because a broadcast stores each key twice. A key missing from
    ``table`` costs only its hash. Returns None unless more rows are covered than ``table`` has,
    since the cost of shuffling ``table`` would otherwise outweigh the savings.
    """
    # Equal values of different types hash differently.
    if budget_bytes <= 0 or rows.select(*keys).dtypes != table.select(*keys).dtypes:
        return None
    key_hash = _key_hash(keys).alias("_wanted")
    key_counts_df = rows.groupBy(key_hash).agg(F.count("*").alias("rows"))
    key_sizes_df = table.groupBy(key_hash).agg(
        F.count("*").alias("held"), total_bytes(table).alias("bytes")
    )
    cost = F.coalesce("bytes", F.lit(0)) + _HASH_BYTES
    # Quantize rows per byte into a few thousand scores, using the hash as a tiebreaker.
    score = F.floor(F.log2(F.col("rows") / cost) * 4) * 32 + F.pmod(
        "_wanted", F.lit(32)
    )
    key_stats_df = key_counts_df.join(key_sizes_df, "_wanted", "full").withColumns(
        {"bytes": cost, "grade": score}
    )
    with temporary_folder(rows.sparkSession, "demand") as folder:
        scored_df, metrics = materialize_observing(
            key_stats_df, folder, held=F.sum("held")
        )
        histogram = (
            scored_df.filter("rows > 0").groupBy("grade").sum("rows", "bytes").collect()
        )
        min_score, covered_rows, remaining_bytes = None, 0, budget_bytes / 2
        for bin_score, bin_rows, bin_bytes in sorted(histogram, reverse=True):
            if bin_bytes > remaining_bytes:
                break
            min_score, covered_rows, remaining_bytes = (
                bin_score,
                covered_rows + bin_rows,
                remaining_bytes - bin_bytes,
            )
        if covered_rows <= (metrics["held"] or 0):
            return None
        return materialize(
            scored_df.filter(F.col("grade") >= min_score).select("_wanted")
        )


def _partial_broadcast_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    broadcast_keys: DataFrame | None,
    salting: tuple[Column, dict[int, int]],
) -> DataFrame:
    """Use a broadcast join for key hashes in ``broadcast_keys`` and a salted join for the rest."""
    if broadcast_keys is None:
        return _salted_join(rows, table, keys, how, *salting)

    def filter_keys(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(
            F.broadcast(broadcast_keys), _key_hash(keys) == F.col("_wanted"), join_type
        )

    broadcast_joined_df = lookup_join(
        filter_keys(rows, "semi"), F.broadcast(filter_keys(table, "semi")), keys, how
    )
    shuffle_joined_df = _salted_join(
        filter_keys(rows, "anti"), filter_keys(table, "anti"), keys, how, *salting
    )
    return broadcast_joined_df.union(shuffle_joined_df)


def _plan_salting(
    rows: DataFrame, keys: Sequence[Sequence[str]], spread_by: Sequence[str]
) -> tuple[Column, dict[int, int]]:
    """Return a salt expression for ``rows`` and the partition count per hot key, for all joins."""
    salt = F.xxhash64(*spread_by)
    key_hashes = F.array(*map(_key_hash, keys))
    exploded_df = rows.select(F.explode(key_hashes).alias("key"), salt.alias("salt"))
    salt_factors, has_duplicate_skew = hot_keys(
        exploded_df, F.col("key"), F.col("salt"), joins=len(keys)
    )
    # Only the input partition id distinguishes duplicates, but using it blocks predicate pushdown.
    return (
        F.xxhash64(salt, F.spark_partition_id()) if has_duplicate_skew else salt
    ), salt_factors


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(",".join(keys)), *keys)


def hot_keys(
    rows: DataFrame, key: Column, salt: Column, joins: int = 1, sampled_at: float = 1.0
) -> tuple[dict[int, int], bool]:
    """Find values of a non-null ``key`` that exceed half a partition, and the partitions each needs.

    ``rows`` may combine the keys of several ``joins``. Key frequencies sum to one, so each join has
    fewer than two hot keys per partition. The returned flag indicates whether any key exceeds the
    threshold on duplicate ``salt`` values alone.

    Args:
        sampled_at: the sampling fraction already applied to ``rows``, if any.
    """
    max_hot_keys = 2 * joins * get_shuffle_partitions(rows.sparkSession)
    fraction = min(_SAMPLE_FRACTION / sampled_at, 1.0)
    sample_df = rows.select(key.alias("key"), salt.alias("salt")).sample(
        fraction, seed=0
    )
    counts_df = (
        sample_df.groupBy("key", "salt")
        .count()
        .rollup("key")
        .agg(F.sum("count").alias("rows"), F.sum(F.col("count") - 1).alias("repeats"))
    )
    top_counts = counts_df.orderBy(F.desc("rows"), "key").take(max_hot_keys + 1)
    # The rollup's grand total sorts first.
    threshold = top_counts[0].rows / max_hot_keys if top_counts else 0
    hot_key_stats = [stats for stats in top_counts[1:] if stats.rows > threshold]
    salt_factors = {
        stats.key: math.ceil(stats.rows / threshold) for stats in hot_key_stats
    }
    return salt_factors, any(stats.repeats > threshold for stats in hot_key_stats)


def replicate_if_small(
    table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``table`` if its measured size is within the limit.

    A larger table gets a sort-merge join hint instead, which produces the same result.
    """
    return table.hint("broadcast" if can_broadcast(table, limit_bytes) else "merge")


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    salt: Column,
    salt_factors: dict[int, int],
) -> DataFrame:
    """Run a salted ``lookup_join``, where ``salt_factors`` maps hot key hashes to partition counts.

    Only the ``table`` rows of hot keys are replicated. ``salt`` must be stable across task retries.
    """
    # Spark would auto-broadcast any table that is small on disk, regardless of its in-memory size.
    would_auto_broadcast = estimate_bytes(table) <= broadcast_threshold(table)
    if not salt_factors:
        return lookup_join(
            rows, table.hint("merge") if would_auto_broadcast else table, keys, how
        )
    hot_keys_df = rows.sparkSession.createDataFrame(
        pa.table({"_hash": list(salt_factors), "_ways": list(salt_factors.values())})
    )

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot_keys_df), _key_hash(keys) == F.col("_hash"), "left"
        )
        return joined_df.select(*df.columns, salt_expr.alias("_salt"))

    salt_factor = F.coalesce("_ways", F.lit(1))
    rows = add_salt(rows, F.pmod(salt, salt_factor))
    table = add_salt(table, F.explode(F.sequence(F.lit(0), salt_factor - 1)))
    return lookup_join(rows, table.hint("merge"), [*keys, "_salt"], how).drop("_salt")
