"""Query entry points that run the models on a dataset directory.

Models that predict future outcomes run as backtests, training up to a cutoff within the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.times import datetime_to_ms
from playmart.learning import (
    embeddings,
    forecast,
    propensity,
    recommend,
    release_year,
    segments,
)
from playmart.plans import star
from playmart.plans.queries import staged_songplays
from playmart.sources.dataset import Dataset

CUTOFF = datetime(2024, 12, 30)
FORECAST_START = datetime(2025, 1, 6)


def recommend_artists(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten unplayed artists to each listener, based on plays before ``cutoff``."""
    data = Dataset(spark, data_dir)
    history = data.events.filter(F.col("ts") < datetime_to_ms(cutoff))
    return recommend.recommend_artists(star.songplays(history, data.songs))


def predict_listener_lapse(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    training_days: Sequence[int] = propensity.TRAINING_DAYS,
) -> DataFrame:
    """Predict each recent listener's churn probability for the two weeks from ``cutoff``."""
    return propensity.churn_probabilities(
        Dataset(spark, data_dir).events, cutoff, training_days
    )


def predict_upgrade(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    training_days: Sequence[int] = propensity.TRAINING_DAYS,
) -> DataFrame:
    """Predict each free-tier listener's upgrade probability for the two weeks from ``cutoff``."""
    return propensity.upgrade_probabilities(
        Dataset(spark, data_dir).events, cutoff, training_days
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day they listen."""
    return segments.listener_segments(Dataset(spark, data_dir).events)


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Return forecast and actual hourly play counts for the week beginning at ``start``."""
    return forecast.forecast_week(Dataset(spark, data_dir).events, start)


def predict_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the release year of every song."""
    return release_year.predict_release_years(
        star.songs(Dataset(spark, data_dir).songs)
    )


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train song embeddings from the order of plays within sessions."""
    return embeddings.song_embeddings(staged_songplays(Dataset(spark, data_dir)))
