"""Fact-to-dimension joins for ad hoc queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import calendar_fields
from playmart.operators.joins import enrich_with_all, lookup_join, replicate_if_small
from playmart.operators.sizing import BROADCAST_LIMIT_BYTES
from playmart.plans.star import drop_null_rows
from playmart.schemas import SONGPLAYS, USERS
from playmart.session import run_concurrently
from playmart.sources.layouts import bucket_number, split_skewed_buckets
from playmart.sources.warehouse import Warehouse

# Each dimension's join key, followed by its attributes, aliased to avoid column name collisions.
_USER_COLUMNS = ("user_id", "first_name", "last_name", "gender", "level AS user_level")
_SONG_COLUMNS = ("song_id", "title", "year AS song_year", "duration")
_ARTIST_COLUMNS = (
    "artist_id",
    "name AS artist_name",
    "location AS artist_location",
    "latitude AS artist_latitude",
    "longitude AS artist_longitude",
)


def join_dimensions(plays: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Left-join fact rows to each dimension on its first column, handling skewed join keys."""
    return enrich_with_all(plays, dimensions, spread_by=["start_time", "user_id"])


def join_star(
    plays: DataFrame,
    users: DataFrame | None = None,
    songs: DataFrame | None = None,
    artists: DataFrame | None = None,
    calendar: bool = False,
) -> DataFrame:
    """Enrich every songplay with the given dimensions. Null join keys yield null attributes.

    The time dimension has about as many rows as the fact table and depends only on
    ``start_time``, so ``calendar`` derives its columns instead of joining them.
    """
    candidates = (
        (users, _USER_COLUMNS),
        (songs, _SONG_COLUMNS),
        (artists, _ARTIST_COLUMNS),
    )
    dimensions = [df.selectExpr(*exprs) for df, exprs in candidates if df is not None]
    enriched = join_dimensions(plays, *dimensions)
    return enriched.withColumns(calendar_fields("start_time")) if calendar else enriched


def plays_vs_current_level(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Count each user's songplays, in total and on a level other than their current one.

    On tables bucketed by user id, neither the aggregation nor the join shuffles. The fact table
    is pre-aggregated by user and level, so even a skewed bucket is only scanned, never sorted.
    """
    level_counts = plays.groupBy("user_id", F.col("level").alias("played_on")).count()
    joined = users.join(level_counts.hint("merge"), "user_id", "left")
    play_count = F.coalesce("count", F.lit(0))
    is_current_level = F.col("level").eqNullSafe(F.col("played_on"))
    return joined.groupBy("user_id", "level").agg(
        F.sum(play_count).alias("plays"),
        F.sum(F.when(is_current_level, 0).otherwise(play_count)).alias(
            "plays_on_other_level"
        ),
    )


def stored_plays_vs_current_level(warehouse: Warehouse) -> DataFrame:
    """Run ``plays_vs_current_level`` on the stored tables, handling skewed buckets separately.

    Skewed buckets are scanned and aggregated in parallel, so only their counts are shuffled.
    """
    plays = warehouse.table(SONGPLAYS)
    users = warehouse.table(USERS)
    if not (buckets := warehouse.buckets(SONGPLAYS)):
        return plays_vs_current_level(plays, users)
    plays, skewed_plays, skewed_buckets = split_skewed_buckets(plays, buckets)
    if not skewed_buckets:
        return plays_vs_current_level(plays, users)
    is_skewed = bucket_number("user_id", buckets).isin(skewed_buckets)
    unskewed_counts = plays_vs_current_level(plays, users.filter(~is_skewed))
    return unskewed_counts.union(
        plays_vs_current_level(skewed_plays, users.filter(is_skewed))
    )


def artist_totals(
    plays: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return each artist's play count, distinct song count and total seconds played.

    A dimension is broadcast if its measured size is at most ``limit_bytes``. Larger ones use a
    shuffle join, but only against pre-aggregated counts, never individual fact rows.
    """
    durations, names = run_concurrently(
        plays.sparkSession,
        partial(replicate_if_small, songs.select("song_id", "duration"), limit_bytes),
        partial(replicate_if_small, artists.select("artist_id", "name"), limit_bytes),
    )
    song_counts = (
        drop_null_rows(plays, "artist_id").groupBy("artist_id", "song_id").count()
    )
    totals = (
        lookup_join(song_counts, durations, "song_id")
        .groupBy("artist_id")
        .agg(
            F.sum("count").alias("plays"),
            F.count("song_id").alias("songs_played"),
            F.sum(F.col("count") * F.coalesce("duration", F.lit(0.0))).alias("seconds"),
        )
    )
    return lookup_join(totals, names, "artist_id").select(
        "artist_id", "name", "plays", "songs_played", "seconds"
    )
