"""Impute missing release years in the song catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join

EARLIEST_YEAR, LATEST_YEAR = 1900, 2100


def predict_release_years(songs: DataFrame, prior_weight: float = 0.1) -> DataFrame:
    """Return each song's known year, if in the valid range, and a leave-one-out prediction.

    The prediction is the artist's mean year, smoothed towards the catalog mean with a
    pseudo-count of ``prior_weight``. Both means exclude the song's own year to avoid target
    leakage, so the error on known years is a fair estimate of the error on missing ones.
    Predictions are null if the catalog has no valid years.
    """
    valid_year = F.when(
        F.col("year").between(EARLIEST_YEAR, LATEST_YEAR), F.col("year")
    )
    song_years = songs.select("song_id", "artist_id", valid_year.alias("known_year"))
    totals = F.struct(
        F.sum("known_year").alias("years"), F.count("known_year").alias("songs")
    )
    artist_totals = song_years.groupBy("artist_id").agg(totals.alias("artist"))

    def leave_one_out_mean(stats: Column, prior_mean: Column) -> Column:
        year_sum = F.coalesce(
            stats["years"] - F.coalesce("known_year", F.lit(0)), F.lit(0)
        )
        song_count = F.coalesce(
            stats["songs"] - F.isnotnull("known_year").cast("int"), F.lit(0)
        )
        return (year_sum + prior_weight * prior_mean) / (song_count + prior_weight)

    catalog_mean = leave_one_out_mean(
        F.col("catalog"), F.lit((EARLIEST_YEAR + LATEST_YEAR) / 2)
    )
    predicted = leave_one_out_mean(
        F.when(F.isnotnull("artist_id"), F.col("artist")), catalog_mean
    )
    return (
        lookup_join(song_years, artist_totals, "artist_id")
        .withColumn("catalog", song_years.agg(totals).scalar())
        .withColumn("predicted_year", F.when(F.col("catalog.songs") > 0, predicted))
        .select("song_id", "known_year", "predicted_year")
    )
