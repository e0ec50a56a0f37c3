"""Song and artist rankings by play count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import ratio
from playmart.functions.times import week_start
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_per_key
from playmart.plans.star import drop_null_rows


def weekly_song_chart(
    plays: DataFrame, songs: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return each week's most played songs, with their rank in the previous week's chart."""
    counts = (
        drop_null_rows(plays, "start_time", "song_id")
        .groupBy(week_start("start_time").alias("week_start"), "song_id")
        .agg(
            F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
        )
    )
    sort_order = [F.desc("plays"), F.desc("listeners"), F.asc("song_id")]
    chart = top_per_key(counts, ["week_start"], sort_order, top_n, "chart_rank")
    song_window = Window.partitionBy("song_id").orderBy(F.unix_date("week_start"))
    previous_rank = (
        F.max("chart_rank")
        .over(song_window.rangeBetween(-7, -7))
        .alias("previous_rank")
    )
    return chart.join(songs.select("song_id", "title"), "song_id", "left").select(
        "week_start",
        "song_id",
        "title",
        "plays",
        "listeners",
        "chart_rank",
        previous_rank,
    )


def top_artists_by_city(
    plays: DataFrame, artists: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the most played artists in each city.

    ``lift`` is the artist's share of the city's plays divided by their share of all plays.
    """
    counts = (
        drop_null_rows(plays, "location", "artist_id")
        .groupBy(F.col("location").alias("city"), "artist_id")
        .agg(F.count("*").alias("plays"))
    )
    top = top_per_key(
        counts, ["city"], [F.desc("plays"), F.asc("artist_id")], top_n, "artist_rank"
    )
    for key, total_col in (("city", "city_plays"), ("artist_id", "artist_plays")):
        top = lookup_join(
            top, counts.groupBy(key).agg(F.sum("plays").alias(total_col)), key
        )
    total_plays = counts.agg(F.sum("plays")).scalar()
    lift = ratio("plays", "city_plays") / ratio("artist_plays", total_plays)
    return lookup_join(top, artists.select("artist_id", "name"), "artist_id").select(
        "city", "artist_id", "name", "plays", "artist_rank", lift.alias("lift")
    )
