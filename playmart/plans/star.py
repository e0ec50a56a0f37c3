"""Pure transformations from staging rows to the star schema's fact and dimension rows.

Each dimension has a ``_compat`` variant for row-level validation of a migration against a legacy
warehouse. These variants deliberately reproduce its quirks: duplicate keys, whole-number
durations and coordinates, song titles as artist names, and the day in the month column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import (
    HOUR_MS,
    calendar_fields,
    floor_to,
    valid_ms_or_null,
    to_ms,
    to_time,
)
from playmart.operators.codes import (
    EMPTY_CODEBOOK,
    SAMPLE_FRACTION,
    Codebook,
    most_frequent_rows,
    should_dictionary_encode,
)
from playmart.operators.joins import enrich, hot_keys, lookup_join
from playmart.operators.numbering import with_dense_ids
from playmart.operators.ranking import asc_nulls_last, first_per_key
from playmart.schemas import WHOLE_DECIMAL

PLAY_PAGE = "NextSong"
PAID = "paid"
FREE = "free"

# The log has no song id, so these three columns form the join key to the catalog.
TRACK_KEYS = ["song", "artist", "length"]
_USER_TIME_KEYS = ["ts", "userid"]


def is_play() -> Column:
    return F.col("page") == PLAY_PAGE


def filter_plays(events: DataFrame, *required: str) -> DataFrame:
    """Return the play events that are non-null in every ``required`` column."""
    return drop_null_rows(events.filter(is_play()), *required)


def drop_null_rows(rows: DataFrame, *required: str) -> DataFrame:
    """Drop rows with a null in ``required``. Unlike ``dropna``, this is pushed down to Parquet."""
    return rows.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in required) or "true"
    )


def catalog_tracks(catalog: DataFrame) -> DataFrame:
    """Project the catalog to the log's column names: song, artist, length, song_id, artist_id."""
    return catalog.select(
        F.col("title").alias("song"),
        F.col("artist_name").alias("artist"),
        F.col("duration").alias("length"),
        "song_id",
        "artist_id",
    )


def join_tracks(
    events: DataFrame, tracks: DataFrame, how: str, at_most: DataFrame | None = None
) -> DataFrame:
    """Join plays to ``tracks`` on ``TRACK_KEYS``. Null keys never match.

    The catalog grows with the service, so it is broadcast only while it is small enough. Otherwise
    it is shuffled, and the skewed keys of popular songs are salted across many tasks.
    """
    plays = (
        filter_plays(events, *TRACK_KEYS) if how == "inner" else filter_plays(events)
    )
    tracks = drop_null_rows(tracks, *TRACK_KEYS)
    return enrich(
        plays, tracks, TRACK_KEYS, how, spread_by=["ts", "userid"], at_most=at_most
    )


def match_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join plays to the catalog on exact title, artist and duration to add song and artist ids.

    Unmatched plays are dropped. The catalog is deduplicated first, so duplicate entries cannot
    fan out a popular song's plays.
    """
    tracks = catalog_tracks(catalog)
    return join_tracks(events, tracks.distinct(), "inner", at_most=tracks)


def unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the plays that ``match_plays`` drops."""
    tracks = catalog_tracks(catalog).select(*TRACK_KEYS)
    return join_tracks(events, tracks.distinct(), "left_anti", at_most=tracks)


def matched_songplays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Project matched plays to the fact table's columns, keeping duplicates.

    Values outside the timestamp range are kept in ``wild_ts`` so those plays remain distinct.
    """
    return match_plays(events, catalog).select(
        to_time("ts").alias("start_time"),
        F.col("userid").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionid").cast("string").alias("session_id"),
        "location",
        F.col("useragent").alias("user_agent"),
        F.when(valid_ms_or_null("ts").isNull(), F.col("ts")).alias("wild_ts"),
    )


def play_sample(events: DataFrame) -> DataFrame:
    """Sample the plays, keeping the values whose frequencies determine the fact table's shuffle."""
    sample = filter_plays(events).sample(SAMPLE_FRACTION, seed=0)
    return sample.select(
        F.xxhash64(*TRACK_KEYS).alias("track"),
        F.xxhash64(*_USER_TIME_KEYS).alias("moment"),
        "location",
        F.col("useragent").alias("user_agent"),
    )


def build_play_codebook(
    events: DataFrame, catalog: DataFrame, sample: DataFrame | None = None
) -> Codebook:
    """Build a dictionary encoding of frequent songs, cities and user agents, if the log is large.

    Args:
        sample: the log's stored ``play_sample``, read instead of the log.
    """
    if not should_dictionary_encode(events):
        return EMPTY_CODEBOOK
    sample = play_sample(events) if sample is None else sample
    top_tracks = most_frequent_rows(sample.select("track"))
    is_top_track = F.xxhash64(*TRACK_KEYS) == F.col("track")
    top_entries = catalog_tracks(catalog).join(
        F.broadcast(top_tracks), is_top_track, "left_semi"
    )
    return Codebook.of(
        top_entries.select("song_id", "artist_id"),
        sample.select("location"),
        sample.select("user_agent"),
    )


def songplays(
    events: DataFrame, catalog: DataFrame, codes: Codebook = EMPTY_CODEBOOK
) -> DataFrame:
    """Return deduplicated fact rows without surrogate keys, each with its level at play time."""
    return codes.through(matched_songplays(events, catalog), DataFrame.distinct).drop(
        "wild_ts"
    )


def fact(
    events: DataFrame,
    catalog: DataFrame,
    by_session: bool = False,
    codes: Codebook = EMPTY_CODEBOOK,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Build the fact table: songplays with ids from 0, plus ``wild_ts``, stored as a hidden column.

    Args:
        by_session: cluster rows by session and hour. These plays share most of their values, so
            they compress far better when adjacent. This changes which play gets which id.
        codes: from ``build_play_codebook``; reduces shuffle size without changing rows or ids.
        sample: the log's stored ``play_sample``, which saves a scan of the log.
    """
    plays = matched_songplays(events, catalog)
    # Id assignment deduplicates each play in one task, so remove heavy duplication up front.
    plays = plays.distinct() if _has_heavy_duplication(events, sample) else plays
    cluster_key = _session_hour_hash() if by_session else None
    return with_dense_ids(plays, "songplay_id", together=cluster_key, codes=codes)


def _has_heavy_duplication(events: DataFrame, sample: DataFrame | None) -> bool:
    if sample is None:
        rows = filter_plays(events)
        user_time_hash = F.xxhash64(*_USER_TIME_KEYS)
        fraction = 1.0
    else:
        rows = sample
        user_time_hash = F.col("moment")
        fraction = SAMPLE_FRACTION
    _salt_counts, has_hot_keys = hot_keys(
        rows, user_time_hash, user_time_hash, sampled_at=fraction
    )
    return has_hot_keys


def _session_hour_hash() -> Column:
    user = F.col("user_id")
    session = F.col("session_id")
    hour = floor_to(to_ms("start_time"), HOUR_MS)
    all_not_null = user.isNotNull() & session.isNotNull() & hour.isNotNull()
    return F.when(all_not_null, F.xxhash64(user, session, hour))


def user_versions(events: DataFrame) -> DataFrame:
    """Return each user's distinct name, gender and level combinations with their latest play time.

    A null timestamp counts as the latest, so ``latest_ts`` is null if any play has one. This
    hash aggregation reduces the log to a few rows per user before any sort.
    """
    versions = filter_plays(events, "userid").groupBy(
        F.col("userid").alias("user_id"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "gender",
        "level",
    )
    return versions.agg(
        F.when(F.every(F.col("ts").isNotNull()), F.max("ts")).alias("latest_ts")
    )


def latest_versions(versions: DataFrame, *last_resort: Column) -> DataFrame:
    """Return each user's latest version. The result is independent of how the input is grouped."""
    tiebreakers = asc_nulls_last("level", "first_name", "last_name", "gender")
    order = [F.desc_nulls_first("latest_ts"), *tiebreakers, *last_resort]
    return first_per_key(versions, ["user_id"], order)


def users(events: DataFrame) -> DataFrame:
    """Return one row per user with any plays, as of their latest play, including ``latest_ts``."""
    return latest_versions(user_versions(events))


def users_compat(events: DataFrame) -> DataFrame:
    """Return one row per user, name and gender in the plays, each with the user's latest level."""
    versions = user_versions(events)
    identities = versions.select(
        "user_id", "first_name", "last_name", "gender"
    ).distinct()
    return lookup_join(
        identities, latest_versions(versions).select("user_id", "level"), "user_id"
    )


def song_records(catalog: DataFrame) -> DataFrame:
    """Select the song columns from catalog rows with a non-null song id."""
    return drop_null_rows(catalog, "song_id").select(
        "song_id", "title", "artist_id", "year", "duration"
    )


def songs(catalog: DataFrame) -> DataFrame:
    """Deduplicate by song id. Records have no update time, so keep the first in ascending order."""
    order = asc_nulls_last("title", "artist_id", "year", "duration")
    return first_per_key(song_records(catalog), ["song_id"], order)


def songs_compat(catalog: DataFrame) -> DataFrame:
    """Return the distinct song records, rounding durations only after deduplication."""
    records = song_records(catalog).distinct()
    return records.withColumn("duration", F.col("duration").try_cast(WHOLE_DECIMAL))


def artist_records(catalog: DataFrame, name_from: str = "artist_name") -> DataFrame:
    """Select the artist columns from catalog rows with a non-null artist id."""
    return drop_null_rows(catalog, "artist_id").select(
        "artist_id",
        F.col(name_from).alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def artists(catalog: DataFrame) -> DataFrame:
    """Deduplicate by artist id, keeping the first record in ascending order."""
    order = asc_nulls_last("name", "location", "latitude", "longitude")
    return first_per_key(artist_records(catalog), ["artist_id"], order)


def artists_compat(catalog: DataFrame) -> DataFrame:
    """Return distinct artist records, with song titles as names and whole-degree coordinates."""
    rounded_coords = {
        name: F.col(name).try_cast(WHOLE_DECIMAL) for name in ("latitude", "longitude")
    }
    return (
        artist_records(catalog, name_from="title")
        .withColumns(rounded_coords)
        .distinct()
    )


def time(plays: DataFrame) -> DataFrame:
    """Derive calendar fields for each distinct start time in the fact table."""
    return (
        plays.select("start_time").distinct().withColumns(calendar_fields("start_time"))
    )


def time_compat(plays: DataFrame) -> DataFrame:
    """Build the time dimension with the day of the month in its month column."""
    return time(plays).withColumn("month", F.col("day"))
