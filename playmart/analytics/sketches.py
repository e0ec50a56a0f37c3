"""Approximate aggregations that use bounded-size sketches to avoid large shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import to_day, week_start
from playmart.plans.star import filter_plays, drop_null_rows
from playmart.schemas import BIGINT, BINARY, DATE, TEXT, TableSpec, columns

DAILY_AUDIENCES = TableSpec(
    "dwh.artist_audience_daily",
    columns(artist_id=TEXT, play_date=DATE, plays=BIGINT, audience=BINARY),
)

# 2**13 registers give a standard error of 1.1% using at most 8 KiB per sketch.
HLL_PRECISION = 13


def build_daily_audience_sketches(plays: DataFrame) -> DataFrame:
    """Return the play count and a HyperLogLog sketch of listeners per artist and day."""
    return (
        drop_null_rows(plays, "start_time", "user_id", "artist_id")
        .groupBy("artist_id", F.col("start_time").cast("date").alias("play_date"))
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("user_id", HLL_PRECISION).alias("audience"),
        )
    )


def audience_rollup(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to weekly, monthly and all-time plays and listeners per artist.

    Listener counts are approximate.
    """
    periods = F.stack(
        F.lit(3),
        *(F.lit("week"), week_start("play_date")),
        *(F.lit("month"), F.trunc("play_date", "month")),
        *(F.lit("all"), F.lit(None).cast("date")),
    )
    return (
        daily_sketches.select("*", periods.alias("period", "period_start"))
        .groupBy("artist_id", "period", "period_start")
        .agg(
            F.sum("plays").alias("plays"),
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("listeners"),
        )
    )


def session_quantiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return the session count and approximate p50, p90 and p99 duration by start week.

    Each percentile is an observed duration with a relative rank error of at most ``rank_error``.
    """
    sessions = (
        drop_null_rows(events, "userid", "sessionid", "ts")
        .groupBy("userid", "sessionid")
        .agg(
            week_start(to_day(F.min("ts"))).alias("week_start"),
            F.try_subtract(F.max("ts"), F.min("ts")).alias("length"),
        )
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "length", [p / 100 for p in percentiles], int(1 / rank_error)
    )
    return sessions.groupBy("week_start").agg(
        F.count("*").alias("sessions"),
        *[
            quantiles[index].alias(f"p{percent}_ms")
            for index, percent in enumerate(percentiles)
        ],
    )


def find_heavy_hitter_tracks(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find tracks with at least ``min_share`` of all plays, including those not in the catalog.

    Map-side aggregation reduces each track to one row per task before the shuffle, even for hot
    keys. This is cheap enough that ``estimated_plays`` is an exact count.
    """
    counts = filter_plays(events, "artist", "song").groupBy("artist", "song").count()
    total_plays = counts.agg(F.sum("count")).scalar()
    tracks = counts.select(
        "artist",
        "song",
        F.col("count").alias("estimated_plays"),
        total_plays.alias("total_plays"),
    )
    return tracks.filter(F.col("estimated_plays") / F.col("total_plays") >= min_share)
