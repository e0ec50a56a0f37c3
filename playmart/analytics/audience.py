"""Audience metrics by user, location, time and device."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div, ratio
from playmart.functions.text import device_of
from playmart.functions.times import calendar_fields, week_start
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import rank_by_count
from playmart.plans.adhoc import join_dimensions
from playmart.plans.star import PAID, drop_null_rows


def _is_paid() -> Column:
    return F.col("level") == PAID


def _listener_count() -> Column:
    return F.count_distinct("user_id").alias("listeners")


def paid_users_by_city(plays: DataFrame) -> DataFrame:
    """Rank cities by the number of users with a paid play there. Ties share a rank."""
    city_counts = (
        drop_null_rows(plays, "user_id", "location")
        .groupBy(F.col("location").alias("city"), "user_id")
        .agg(F.max(_is_paid()).alias("paid"))
        .groupBy("city")
        .agg(F.count("*").alias("listeners"), F.count_if("paid").alias("paid_users"))
        .withColumn("paid_share", ratio("paid_users", "listeners"))
    )
    ranked = rank_by_count(city_counts, "paid_users", "city_rank")
    return ranked.withColumn("city_rank", F.col("city_rank").cast("int"))


def plays_by_weekday_hour(plays: DataFrame) -> DataFrame:
    """Count plays, paid plays and listeners for all 168 hours of the week. Sunday is weekday 0."""
    calendar = calendar_fields("start_time")
    counts = (
        drop_null_rows(plays, "start_time")
        .groupBy(calendar["weekday"].alias("weekday"), calendar["hour"].alias("hour"))
        .agg(
            F.count("*").alias("plays"),
            F.count_if(_is_paid()).alias("paid_plays"),
            _listener_count(),
        )
    )
    hour_spine = plays.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) AS weekday", "int(id % 24) AS hour"
    )
    # Safe to broadcast: both sides have at most 168 rows.
    return hour_spine.join(F.broadcast(counts), ["weekday", "hour"], "left").fillna(0)


def plays_by_device(plays: DataFrame) -> DataFrame:
    """Return plays, listeners and share of weekly plays per week and device type."""
    # User agents have low cardinality and can be long, so aggregate before parsing them.
    agent_counts = (
        drop_null_rows(plays, "start_time")
        .groupBy(week_start("start_time").alias("week_start"), "user_id", "user_agent")
        .count()
    )
    device_counts = agent_counts.groupBy(
        "week_start", device_of("user_agent").alias("device")
    ).agg(F.sum("count").alias("plays"), _listener_count())
    weekly_totals = agent_counts.groupBy("week_start").agg(
        F.sum("count").alias("week_plays")
    )
    joined = lookup_join(device_counts, weekly_totals, "week_start")
    return joined.select(
        *device_counts.columns, ratio("plays", "week_plays").alias("share")
    )


def listening_cube(plays: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Build a cube of plays and listeners by level, gender and release decade.

    ``rolled_up`` is the grouping ID bitmask (level = 4, gender = 2, decade = 1), which
    distinguishes subtotals from null values. The fact table is pre-aggregated to a few rows per
    user before the cube expands each row into eight grouping sets.
    """
    year = F.col("year")
    decades = songs.select(
        "song_id", F.when(year > 0, year - year % 10).alias("decade")
    )
    user_counts = (
        join_dimensions(plays, decades).groupBy("user_id", "level", "decade").count()
    )
    cube = (
        lookup_join(user_counts, users.select("user_id", "gender"), "user_id")
        .cube("level", "gender", "decade")
        .agg(
            F.grouping_id().alias("rolled_up"),
            F.sum("count").alias("plays"),
            _listener_count(),
        )
    )
    return cube.select(
        F.col("rolled_up").cast("int"),
        "level",
        "gender",
        "decade",
        "plays",
        "listeners",
    )


def artist_origin_grid(
    plays: DataFrame, artists: DataFrame, degrees: int = 5
) -> DataFrame:
    """Count artists, plays and listeners per grid cell, based on artist location.

    Artists with missing or out-of-range coordinates are grouped into the null cell.
    """
    in_bounds = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    cell_cols = {
        f"cell_{axis}": F.when(
            in_bounds, floor_div(F.floor(axis), degrees) * degrees
        ).cast("int")
        for axis in ("latitude", "longitude")
    }
    artist_cells = artists.withColumns(cell_cols).select("artist_id", *cell_cols)
    play_counts = (
        join_dimensions(drop_null_rows(plays, "artist_id"), artist_cells)
        .groupBy(*cell_cols)
        .agg(F.count("*").alias("plays"), _listener_count())
    )
    artist_counts = artist_cells.groupBy(*cell_cols).agg(F.count("*").alias("artists"))
    return lookup_join(artist_counts, play_counts, list(cell_cols)).fillna(
        0, ["plays", "listeners"]
    )


def listening_profiles(plays: DataFrame) -> DataFrame:
    """Summarize each user's play activity, distinct songs and artists, and most played artist.

    Grouping sets count each user's plays by day, by song and by artist in a single pass. Those
    counts are then aggregated into one row per user.
    """
    user_plays = drop_null_rows(plays, "user_id").withColumn(
        "day", F.col("start_time").cast("date")
    )
    dims = ["day", "song_id", "artist_id"]
    counts = user_plays.groupingSets(
        [["user_id", dim] for dim in dims], "user_id", *dims
    ).agg(
        F.count("*").alias("plays"),
        F.count_if(_is_paid()).alias("paid"),
        F.min("start_time").alias("first"),
        F.max("start_time").alias("last"),
        (F.grouping("day") == 0).alias("by_day"),
    )
    sort_key = F.struct((-F.col("plays")).alias("minus_plays"), "artist_id")
    top_artist = F.min(F.when(F.col("artist_id").isNotNull(), sort_key))
    return counts.groupBy("user_id").agg(
        F.sum(F.when(F.col("by_day"), F.col("plays"))).alias("plays"),
        ratio(F.sum("paid"), F.sum("plays")).alias("paid_share"),
        F.count("day").alias("active_days"),
        F.count("song_id").alias("songs"),
        F.count("artist_id").alias("artists"),
        F.min("first").alias("first_play"),
        F.max("last").alias("last_play"),
        top_artist["artist_id"].alias("top_artist_id"),
        F.coalesce(-top_artist["minus_plays"], F.lit(0)).alias("top_artist_plays"),
    )
