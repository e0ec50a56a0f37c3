"""Intermediate results of the star schema build and the reports, over an input data directory.

When a stored table differs from what is expected, use these to find the step where it diverges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.numbers import truncating_div
from playmart.functions.times import calendar_fields, to_time
from playmart.operators.columns import conform_to_schema
from playmart.operators.joins import enrich
from playmart.plans import reports, star
from playmart.plans.queries import staged_songplays
from playmart.schemas import TEXT, WHOLE_DECIMAL, columns
from playmart.sources.dataset import Dataset

# Filters and projections


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the staged events to plays."""
    return star.filter_plays(Dataset(spark, data_dir).events)


def filter_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the staged events to plays with a user id, the input to the users dimension."""
    return star.filter_plays(Dataset(spark, data_dir).events, "userid")


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song records with a non-null id; empty-string ids are kept."""
    return star.song_records(Dataset(spark, data_dir).songs)


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the catalog's artist columns, renamed to match the dimension."""
    return star.artist_records(Dataset(spark, data_dir).songs)


def project_alias_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's start time and derive calendar fields from it in the same projection."""
    fields = [
        value.alias(name) for name, value in calendar_fields("start_time").items()
    ]
    return Dataset(spark, data_dir).events.select(
        to_time("ts").alias("start_time"), *fields
    )


def assignment_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each event's session id to text and its length to a whole number, as an insert would."""
    values = Dataset(spark, data_dir).events.select("sessionid", "length")
    return conform_to_schema(
        values,
        columns(session_id=TEXT, duration=WHOLE_DECIMAL),
        ["session_id", "duration"],
    )


# Fact table and users dimension


def join_plays_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged plays, including duplicates, to the ids of each matching catalog entry."""
    data = Dataset(spark, data_dir)
    matched = star.match_plays(data.events, data.songs)
    return matched.select(
        "ts", "userid", "sessionid", *star.TRACK_KEYS, "song_id", "artist_id"
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the matched plays, treating nulls as equal."""
    return staged_songplays(Dataset(spark, data_dir))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songplays with their surrogate keys, before they are written."""
    data = Dataset(spark, data_dir)
    return star.fact(data.events, data.songs).drop("wild_ts")


def window_latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's plays with both their own level and that of the user's latest play."""
    events = Dataset(spark, data_dir).events
    latest_levels = star.users(events).selectExpr(
        "user_id AS userid", "level AS latest_level"
    )
    plays = star.filter_plays(events, "userid").select("userid", "ts", "level")
    return enrich(plays, latest_levels, ["userid"], spread_by=["ts"])


# From epoch milliseconds to the time dimension


def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event's ``ts`` to a timestamp."""
    return Dataset(spark, data_dir).events.select(
        "ts", to_time("ts").alias("start_time")
    )


def _calendar_field(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    timestamps = epoch_ms_to_timestamp(spark, data_dir)
    return timestamps.select(
        "start_time", calendar_fields("start_time")[name].alias(name)
    )


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's hour (0 to 23)."""
    return _calendar_field(spark, data_dir, "hour")


def extract_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's day of the month."""
    return _calendar_field(spark, data_dir, "day")


def extract_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's ISO week."""
    return _calendar_field(spark, data_dir, "week")


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's month (1 to 12)."""
    return _calendar_field(spark, data_dir, "month")


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's calendar year."""
    return _calendar_field(spark, data_dir, "year")


def extract_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's weekday (0 for Sunday)."""
    return _calendar_field(spark, data_dir, "weekday")


# Report aggregations over the fact table


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid plays per city, unsorted; the null city has a count of 0."""
    return reports.paid_play_counts(staged_songplays(Dataset(spark, data_dir)))


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the paid play counts per city in descending order, as in the report."""
    return reports.sort_by_count_desc(group_count(spark, data_dir))


def global_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the total paid plays that have a city and the number of those cities."""
    return reports.city_totals(group_count(spark, data_dir))


def integer_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid play and city totals with their truncated quotient, plays per city."""
    quotient = truncating_div(F.col("paid_plays"), F.col("cities"))
    return global_sum_count(spark, data_dir).withColumn("plays_per_city", quotient)
