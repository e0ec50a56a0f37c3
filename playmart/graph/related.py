"""Exact top-k related artists by session co-occurrence, for sessions of any size."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.analytics.sequences import SESSION_KEYS
from playmart.functions.numbers import ratio
from playmart.operators.joins import enrich, lookup_join
from playmart.operators.pairs import tiled_pairs
from playmart.operators.ranking import top_per_key
from playmart.plans.star import drop_null_rows
from playmart.session import get_shuffle_partitions
from playmart.sources.scratch import materialize, materialize_observing

# Approximate number of bitmasks and artists compared in one task.
_MASKS_PER_BLOCK = 1024
_ARTISTS_PER_BLOCK = 8192


def related_artists(
    plays: DataFrame,
    size: int = 10,
    min_shared: int = 2,
    long_session: int = 256,
    most_giants: int = 1024,
) -> DataFrame:
    """Return each artist's top ``size`` related artists by number of shared sessions.

    Pairs must share at least ``min_shared`` sessions. Ties are broken by higher Jaccard index,
    then by smaller id. Artists in too few sessions are filtered out first, and regular sessions
    with the same artists are collapsed into one weighted session before pairs are counted.

    To avoid a pair explosion, the largest ``most_giants`` sessions with more than ``long_session``
    artists are encoded as a bitmask per artist instead. These two settings only affect how
    sessions are counted, not the result.
    """
    session_artists = (
        drop_null_rows(plays, *SESSION_KEYS, "artist_id")
        .select(*SESSION_KEYS, "artist_id")
        .distinct()
    )
    session_artists = materialize(session_artists)
    totals = session_artists.groupBy("artist_id").agg(F.count("*").alias("sessions"))
    totals = materialize(totals.filter(F.col("sessions") >= min_shared))
    frequent = enrich(
        session_artists,
        totals.drop("sessions"),
        ["artist_id"],
        "inner",
        spread_by=SESSION_KEYS,
    )
    is_large = F.col("group_size") > long_session
    session_artists, metrics = materialize_observing(
        _collapse_identical_sessions(frequent, long_session), long=F.count_if(is_large)
    )

    if metrics["long"]:
        oversized = (
            session_artists.filter(is_large)
            .select("group_size", *SESSION_KEYS)
            .distinct()
        )
        large_sessions = oversized.orderBy(F.desc("group_size"), *SESSION_KEYS).limit(
            most_giants
        )
        pairs = _pairs_with_large_sessions(
            session_artists, large_sessions, totals, size, min_shared
        )
    else:
        pairs = _symmetrize_pairs(
            _count_shared_sessions(session_artists).filter(
                F.col("shared") >= min_shared
            )
        )

    pairs = lookup_join(pairs, totals.toDF("b", "b_sessions"), "b")
    top_pairs = top_per_key(pairs, ["a"], _ranking_order(), size, "related_rank")
    union_size = F.col("a_sessions") + F.col("b_sessions") - F.col("shared")
    return top_pairs.join(totals.toDF("a", "a_sessions"), "a", "left").select(
        F.col("a").alias("artist_id"),
        F.col("b").alias("related_artist_id"),
        F.col("shared").alias("shared_sessions"),
        ratio("shared", union_size).alias("jaccard"),
        "related_rank",
    )


def _ranking_order() -> list[Column]:
    # For equal shared counts, the artist with fewer sessions has the higher Jaccard index.
    return [F.desc("shared"), F.asc("b_sessions"), F.asc("b")]


def _collapse_identical_sessions(
    session_artists: DataFrame, long_session: int
) -> DataFrame:
    """Deduplicate sessions with the same artists, adding ``group_size`` and ``weight`` columns.

    Single-artist sessions are dropped. Artist sets are compared by a 128-bit digest to avoid
    collecting them. Large sessions are not merged, since each may need its own bit in the mask.
    """
    digest = [F.bit_xor(F.xxhash64(F.lit(seed), "artist_id")) for seed in range(2)]
    sessions = session_artists.groupBy(*SESSION_KEYS).agg(
        F.count("*").alias("group_size"), F.array(*digest).alias("digest")
    )
    session_key = F.struct(*SESSION_KEYS)
    merged = (
        sessions.filter("group_size > 1")
        .groupBy(
            "group_size",
            "digest",
            F.when(F.col("group_size") > long_session, session_key),
        )
        .agg(F.min(session_key).alias("first"), F.count("*").alias("weight"))
    )
    return lookup_join(
        session_artists,
        merged.select("first.*", "group_size", "weight"),
        SESSION_KEYS,
        "inner",
    )


def _count_shared_sessions(session_artists: DataFrame) -> DataFrame:
    """Count shared sessions for each co-occurring artist pair, as (a, b, shared) with a < b."""
    pairs = tiled_pairs(session_artists, SESSION_KEYS, "artist_id").groupBy(
        "a.artist_id", "b.artist_id"
    )
    return pairs.agg(F.sum("a.weight")).toDF("a", "b", "shared")


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("stack(2, a, b, b, a)", "shared").toDF("a", "b", "shared")


def _pairs_with_large_sessions(
    session_artists: DataFrame,
    large_sessions: DataFrame,
    totals: DataFrame,
    size: int,
    min_shared: int,
) -> DataFrame:
    """Return candidate pairs (a, b, shared) that include every artist's top ``size``.

    Pairs that share a regular session get their large-session count added from the bitmasks. For
    pairs that share only large sessions, just the top matches are needed, and these are the same
    for all artists with the same mask. One session containing every artist thus costs a single
    comparison.
    """
    bit = (F.row_number().over(Window.orderBy(*SESSION_KEYS)) - 1).alias("bit")
    large_sessions, metrics = materialize_observing(
        large_sessions.select(*SESSION_KEYS, bit), bits=F.count("*")
    )
    words = range(math.ceil(metrics["bits"] / 64))
    with_bits = session_artists.join(F.broadcast(large_sessions), SESSION_KEYS, "left")
    mask = F.array(
        *[F.expr(f"bit_or(if(bit div 64 = {w}, 1L << (bit % 64), 0L))") for w in words]
    )
    artist_masks = (
        with_bits.filter("bit IS NOT NULL").groupBy("artist_id").agg(mask.alias("mask"))
    )
    masks = materialize(artist_masks)

    pairs = _count_shared_sessions(with_bits.filter("bit IS NULL").drop("bit"))
    for side in ("a", "b"):
        pairs = lookup_join(pairs, masks.toDF(side, f"{side}_mask"), side)
    overlap_sql = " + ".join(
        f"coalesce(bit_count(a_mask[{w}] & b_mask[{w}]), 0)" for w in words
    )
    pair_counts = pairs.selectExpr("a", "b", f"shared + {overlap_sql} AS shared")

    # Fetch one extra match, since an artist may be among the top matches for its own mask.
    artists = masks.join(totals, "artist_id").toDF("b", "mask", "b_sessions")
    top_matches = _top_k_per_mask(artists, size + 1, min_shared)
    mask_pairs = lookup_join(masks.toDF("a", "mask"), top_matches, "mask").filter(
        "a <> b"
    )

    # Take the max for pairs in both sets, since mask_pairs only counts large sessions.
    regular_pairs = _symmetrize_pairs(pair_counts.filter(F.col("shared") >= min_shared))
    merged = regular_pairs.union(mask_pairs.select("a", "b", "shared"))
    return merged.groupBy("a", "b").agg(F.max("shared").alias("shared"))


def _top_k_per_mask(artists: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return the top ``k`` of ``artists`` (b, mask, b_sessions) for each mask, by shared bits.

    Uses block matrix multiplication of masks against artists. Each task emits only the top ``k``
    matches per row.
    """
    popcount = F.aggregate("mask", F.lit(0), lambda acc, word: acc + F.bit_count(word))
    eligible = artists.filter(popcount >= min_shared)
    top_artists = top_per_key(eligible, ["mask"], _ranking_order()[1:], k, "n")
    top_artists, metrics = materialize_observing(
        top_artists, artists=F.count("*"), masks=F.count_if(F.col("n") == 1)
    )
    num_row_blocks = F.lit(1 + metrics["masks"] // _MASKS_PER_BLOCK)
    num_col_blocks = F.lit(1 + metrics["artists"] // _ARTISTS_PER_BLOCK)
    probes = top_artists.filter("n = 1").select(
        F.pmod(F.hash("b"), num_row_blocks).alias("row"),
        F.explode(F.sequence(F.lit(0), num_col_blocks - 1)).alias("column"),
        F.col("mask").alias("probe"),
    )
    candidates = top_artists.select(
        F.explode(F.sequence(F.lit(0), num_row_blocks - 1)).alias("row"),
        F.pmod(F.hash("b"), num_col_blocks).alias("column"),
        *artists.columns,
    )

    def select_block_top_k(
        probe_block: pa.Table, candidate_block: pa.Table
    ) -> pa.Table:
        def to_bit_matrix(masks: pa.ChunkedArray) -> np.ndarray:
            words = masks.combine_chunks().flatten().to_numpy().reshape(len(masks), -1)
            return np.unpackbits(words.view(np.uint8), axis=1).astype(np.float32)

        if not (len(probe_block) and len(candidate_block)):
            return pa.table({})
        candidate_block = candidate_block.sort_by(
            [("b_sessions", "ascending"), ("b", "ascending")]
        )
        shared = (
            to_bit_matrix(probe_block["probe"])
            @ to_bit_matrix(candidate_block["mask"]).T
        ).astype(np.int32)
        block_k = min(k, len(candidate_block))
        sort_keys = np.arange(len(candidate_block), dtype=np.int32) - shared * len(
            candidate_block
        )
        candidate_idx = np.argpartition(sort_keys, block_k - 1, axis=1)[
            :, :block_k
        ].ravel()
        probe_idx = np.repeat(np.arange(len(probe_block)), block_k)
        result = candidate_block.select(["b", "b_sessions"]).take(candidate_idx)
        result = result.append_column("mask", probe_block["probe"].take(probe_idx))
        return result.append_column(
            "shared", pa.array(shared[probe_idx, candidate_idx])
        )

    num_partitions = get_shuffle_partitions(artists.sparkSession)
    block_keys = ["row", "column"]
    probes, candidates = (
        df.repartition(num_partitions, *block_keys).groupBy(*block_keys)
        for df in (probes, candidates)
    )
    block_matches = probes.cogroup(candidates).applyInArrow(
        select_block_top_k,
        "b string, b_sessions bigint, mask array<bigint>, shared int",
    )
    matches = block_matches.filter(F.col("shared") >= min_shared)
    return top_per_key(matches, ["mask"], _ranking_order(), k, "n")
