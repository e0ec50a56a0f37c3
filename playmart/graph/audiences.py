"""Find artist pairs with similar audiences using MinHash LSH or an exact similarity join.

The exact join's filters follow Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near
Duplicate Detection" (2008). Its cost is quadratic in the number of artists per listener.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import ratio
from playmart.operators.joins import lookup_join
from playmart.operators.pairs import tiled_pairs, with_group_size
from playmart.plans.star import drop_null_rows
from playmart.session import get_shuffle_partitions
from playmart.sources.scratch import materialize

_TIERS_PER_DOUBLING = 8
_LISTENERS_PER_SLICE = 10_000


def approx_similar_audience_pairs(
    plays: DataFrame,
    threshold: float = 0.3,
    min_listeners: int = 10,
    rows_per_band: int = 3,
    miss_rate: float = 0.01,
) -> DataFrame:
    """Approximate ``similar_audiences`` with LSH. Values are exact, but pairs may be missed.

    Args:
        rows_per_band: hashes per LSH band. Higher values give fewer candidates but need more bands.
        miss_rate: false negative probability for a pair exactly at the threshold.
    """
    audiences = build_audiences(plays, min_listeners)
    candidates = minhash_candidates(
        audiences, threshold, min_listeners, rows_per_band, miss_rate
    )
    smaller_audience = audiences.selectExpr("artist_id AS small", "user_id")
    larger_audience = audiences.selectExpr("artist_id AS large", "user_id")
    probes = lookup_join(candidates, smaller_audience, "small", "inner")
    shared_listeners = lookup_join(
        probes, larger_audience, ["large", "user_id"], "inner"
    )
    pairs = shared_listeners.groupBy("small", "large", "both_sizes").count()
    return pairs.select(
        F.least("small", "large").alias("artist_id"),
        F.greatest("small", "large").alias("other_artist_id"),
        F.col("count").alias("shared_listeners"),
        ratio("count", F.col("both_sizes") - F.col("count")).alias("jaccard"),
    ).filter(F.col("jaccard") >= threshold)


def build_audiences(plays: DataFrame, min_listeners: int) -> DataFrame:
    """Materialize (user_id, artist_id, size) for audiences of at least ``min_listeners``."""
    user_artists = (
        drop_null_rows(plays, "user_id", "artist_id")
        .select("user_id", "artist_id")
        .distinct()
    )
    audiences = with_group_size(user_artists, ["artist_id"]).withColumnRenamed(
        "group_size", "size"
    )
    return materialize(audiences.filter(F.col("size") >= min_listeners))


def minhash_candidates(
    audiences: DataFrame,
    threshold: float,
    min_listeners: int,
    rows_per_band: int,
    miss_rate: float,
) -> DataFrame:
    """Return (small, large, both_sizes) for pairs of ``audiences`` that match in a MinHash band.

    A user who has played every artist would put a fixed fraction of all small audiences into one
    bucket. To avoid this skew, bands determined only by the highest-degree users are dropped. These
    users are at most half of a similar pair's overlap, and extra bands restore the lost recall.
    """
    min_overlap = math.ceil(_min_overlap(2 * min_listeners, threshold) - 1e-9)
    user_degrees = (
        audiences.groupBy("user_id").count().orderBy(F.desc("count"), "user_id")
    )
    hub_users = [row.user_id for row in user_degrees.take(min_overlap // 2)]
    band_match_prob = threshold**rows_per_band * (
        1 - (len(hub_users) / min_overlap) ** rows_per_band
    )
    num_bands = math.ceil(
        math.log(miss_rate) / math.log1p(-min(band_match_prob, 0.999))
    )

    hashes = (F.xxhash64("band", F.lit(row), "user_id") for row in range(rows_per_band))
    min_hash_users = [F.min_by("user_id", hash_col) for hash_col in hashes]
    # Repartition by salted artist key so the exploded bands are pre-aggregated before the shuffle.
    salt = F.pmod(F.xxhash64("user_id"), F.ceil(F.col("size") / _LISTENERS_PER_SLICE))
    buckets = (
        audiences.repartition(
            get_shuffle_partitions(audiences.sparkSession), "artist_id", salt
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("artist_id", "size", "band")
        .agg(F.array(*min_hash_users).alias("firsts"))
        .filter(F.exists("firsts", lambda user: ~user.isin(hub_users)))
        .select(F.xxhash64("band", "firsts").alias("bucket"), "artist_id", "size")
    )
    collisions = with_group_size(materialize(buckets), ["bucket"]).filter(
        "group_size > 1"
    )
    pair_sides = [F.struct(f"{side}.size", f"{side}.artist_id") for side in "ab"]
    small = F.least(*pair_sides)
    large = F.greatest(*pair_sides)
    return (
        tiled_pairs(collisions, ["bucket"], "artist_id")
        .filter(small["size"] / large["size"] >= threshold)
        .select(small["artist_id"], large["artist_id"], small["size"] + large["size"])
        .toDF("small", "large", "both_sizes")
        .distinct()
    )


def similar_audiences(
    plays: DataFrame, threshold: float = 0.3, min_listeners: int = 10
) -> DataFrame:
    """Return all artist pairs whose audiences have a Jaccard index of at least ``threshold``.

    Uses prefix filtering, with listeners ordered by ascending artist count. Each suffix is shorter
    than the required overlap, so similar audiences must intersect in their prefixes, and the
    highest-degree listeners generate no candidates. The remaining overlap is then counted for
    candidates that can still reach the threshold. No pair is missed, and all values are exact.
    """
    # Relax the filter threshold slightly so floating-point error never drops a valid pair.
    relaxed_threshold = threshold * (1 - 1e-9)
    user_artists = (
        drop_null_rows(plays, "user_id", "artist_id")
        .select("user_id", "artist_id")
        .distinct()
    )
    audiences = materialize(
        _with_prefixes(user_artists, relaxed_threshold, min_listeners)
    )
    candidates = _prefix_filter_candidates(
        audiences.filter("in_prefix").drop("in_prefix"), relaxed_threshold
    )

    # Any remaining overlap is in the suffix of the artist whose prefix ends first.
    suffixes = audiences.filter(~F.col("in_prefix")).selectExpr(
        "artist_id AS early", "user_id"
    )
    listeners = audiences.selectExpr("artist_id AS late", "user_id", "true AS heard")
    joined = lookup_join(
        lookup_join(candidates, suffixes, "early"), listeners, ["late", "user_id"]
    )
    overlap = F.col("in_prefixes") + F.count("heard")
    pairs = joined.groupBy("early", "late", "in_prefixes", "both_sizes").agg(
        F.least("early", "late").alias("artist_id"),
        F.greatest("early", "late").alias("other_artist_id"),
        overlap.alias("shared_listeners"),
        ratio(overlap, F.col("both_sizes") - overlap).alias("jaccard"),
    )
    similar_pairs = pairs.filter(F.col("jaccard") >= threshold)
    return similar_pairs.select(
        "artist_id", "other_artist_id", "shared_listeners", "jaccard"
    )


def _min_overlap(total_size: Column | int, threshold: float) -> Column | float:
    """Return the overlap two audiences of this total size need to reach the Jaccard threshold."""
    return total_size * (threshold / (1 + threshold))


def _with_prefixes(
    user_artists: DataFrame, threshold: float, min_listeners: int
) -> DataFrame:
    """Annotate each (user, artist) row with its audience position and prefix membership.

    Listeners are ordered by log-scale tiers of their artist count. This reduces each audience to
    at most a few hundred tier counts, so even the largest never needs a per-listener sort.
    """
    tier = F.floor(F.log2("group_size") * _TIERS_PER_DOUBLING)
    tiered = with_group_size(user_artists, ["user_id"]).withColumn("tier", tier)
    by_artist = Window.partitionBy("artist_id")
    min_other_size = F.greatest(threshold * F.col("size"), F.lit(min_listeners))
    min_overlap = _min_overlap(F.col("size") + min_other_size, threshold)
    in_prefix = F.col("in_prefix")
    tier_stats = (
        tiered.groupBy("artist_id", "tier")
        .count()
        .withColumn("size", F.sum("count").over(by_artist))
        .withColumn("onward", F.sum("count").over(by_artist.orderBy(F.desc("tier"))))
        .filter(F.col("size") >= min_listeners)
        .withColumn("in_prefix", F.col("onward") >= min_overlap)
        .withColumn(
            "suffix",
            F.max(F.when(in_prefix, 0).otherwise(F.col("onward"))).over(by_artist),
        )
        .withColumn(
            "last_tier", F.max(F.when(in_prefix, F.col("tier"))).over(by_artist)
        )
    )
    return lookup_join(tiered, tier_stats, ["artist_id", "tier"], "inner").drop(
        "tier", "count"
    )


def _prefix_filter_candidates(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return pairs with overlapping prefixes that pass the size, positional and suffix filters."""
    a, b = F.col("a"), F.col("b")
    a_ends_first = a["last_tier"] <= b["last_tier"]
    early = F.when(a_ends_first, a).otherwise(b)
    late = F.when(a_ends_first, b).otherwise(a)
    min_overlap = _min_overlap(F.col("both_sizes"), threshold)
    return (
        tiled_pairs(prefixes, ["user_id"], "artist_id")
        .filter(
            F.least(a["size"], b["size"])
            >= threshold * F.greatest(a["size"], b["size"])
        )
        .groupBy(
            early["artist_id"].alias("early"),
            late["artist_id"].alias("late"),
            (a["size"] + b["size"]).alias("both_sizes"),
            early["suffix"].alias("suffix"),
        )
        .agg(
            F.count("*").alias("in_prefixes"),
            F.max(F.least(a["onward"], b["onward"])).alias("room"),
        )
        .filter(F.least("room", F.col("in_prefixes") + F.col("suffix")) >= min_overlap)
    )
