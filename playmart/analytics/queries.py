"""Query entry points that run the listening reports against a directory of raw input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import (
    audience,
    charts,
    engagement,
    sequences,
    sessions,
    sketches,
)
from playmart.plans import star
from playmart.plans.queries import joinable_songplays, staged_songplays
from playmart.sources.dataset import Dataset
from playmart.sources.warehouse import scratch_warehouse


def paid_users_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by paid user count."""
    return audience.paid_users_by_city(staged_songplays(Dataset(spark, data_dir)))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners for each hour of the week."""
    return audience.plays_by_weekday_hour(staged_songplays(Dataset(spark, data_dir)))


def plays_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly plays and listeners by device type."""
    return audience.plays_by_device(staged_songplays(Dataset(spark, data_dir)))


def listening_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of plays and listeners by level, gender and release decade."""
    dataset = Dataset(spark, data_dir)
    users = star.users(dataset.events)
    songs = star.songs(dataset.songs)
    return audience.listening_cube(joinable_songplays(dataset), users, songs)


def artist_origin_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artists, plays and listeners by artist location on a five-degree grid."""
    dataset = Dataset(spark, data_dir)
    return audience.artist_origin_grid(
        joinable_songplays(dataset), star.artists(dataset.songs)
    )


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's play activity, distinct songs and artists, and most played artist."""
    return audience.listening_profiles(staged_songplays(Dataset(spark, data_dir)))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most played songs of each week."""
    dataset = Dataset(spark, data_dir)
    return charts.weekly_song_chart(
        staged_songplays(dataset), star.songs(dataset.songs)
    )


def top_artists_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists in each city."""
    dataset = Dataset(spark, data_dir)
    return charts.top_artists_by_city(
        staged_songplays(dataset), star.artists(dataset.songs)
    )


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skip rate and mean completion ratio per track."""
    return sequences.skip_rates(Dataset(spark, data_dir).events)


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent next songs for each song."""
    return sequences.next_songs(staged_songplays(Dataset(spark, data_dir)))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range, event counts and exit page of each session."""
    return sessions.session_summaries(Dataset(spark, data_dir).events)


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays per hour."""
    return sessions.peak_concurrency(Dataset(spark, data_dir).events)


def shared_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with overlapping sessions in different cities."""
    return sessions.shared_accounts(Dataset(spark, data_dir).events)


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling daily, weekly and monthly active user counts by day."""
    return engagement.rolling_active_users(Dataset(spark, data_dir).events)


def cohort_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listener retention per sign-up cohort."""
    return engagement.weekly_retention(Dataset(spark, data_dir).events)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the free-to-paid conversion funnel."""
    return engagement.upgrade_funnel(Dataset(spark, data_dir).events)


def paid_base_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily opening, new, upgraded, downgraded and closing paid user counts."""
    return engagement.paid_base(Dataset(spark, data_dir).events)


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's longest streak of active days and longest inactivity gap."""
    return engagement.listening_streaks(Dataset(spark, data_dir).events)


def approx_audience_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly, monthly and all-time listeners per artist from stored daily sketches."""
    daily_sketches = sketches.build_daily_audience_sketches(
        staged_songplays(Dataset(spark, data_dir))
    )
    with scratch_warehouse(spark) as warehouse:
        warehouse.replace(sketches.DAILY_AUDIENCES, daily_sketches)
        return sketches.audience_rollup(warehouse.table(sketches.DAILY_AUDIENCES))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration per week."""
    return sketches.session_quantiles(Dataset(spark, data_dir).events)


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks that account for at least 0.2% of all plays."""
    return sketches.find_heavy_hitter_tracks(Dataset(spark, data_dir).events)
