"""Reports on plays dropped or fanned out by the exact catalog join, and on recoverable matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import fold
from playmart.functions.times import to_day
from playmart.operators.joins import lookup_join
from playmart.plans import star
from playmart.plans.star import TRACK_KEYS

_NORMALIZED_KEYS = ["folded_song", "folded_artist"]


def daily_reconciliation(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reconcile daily row counts between staging and the fact table.

    On every row, staged_rows - non_plays - unmatched + extra_matches - merged = songplays.
    Duplicate catalog rows are pre-aggregated to a count, so they are reported without join fan-out.
    """
    day = to_day("ts").alias("event_date")
    staged_counts = events.groupBy(day).agg(
        F.count("*").alias("staged_rows"), F.count_if(star.is_play()).alias("plays")
    )
    catalog_counts = (
        star.catalog_tracks(catalog)
        .groupBy(*TRACK_KEYS, "song_id", "artist_id")
        .count()
    )
    is_matched = F.col("count").isNotNull().alias("matched")
    dedup_keys = [
        "ts",
        "userid",
        "level",
        "song_id",
        "artist_id",
        "sessionid",
        "location",
        "useragent",
    ]
    match_counts = (
        star.join_tracks(events, catalog_counts, "left")
        .groupBy(is_matched, *dedup_keys)
        .agg(F.sum(F.coalesce("count", F.lit(1))).alias("rows"))
        .groupBy(day)
        .agg(
            F.sum(F.when(~F.col("matched"), F.col("rows"))).alias("unmatched"),
            F.sum(F.when(F.col("matched"), F.col("rows"))).alias("joined"),
            F.count_if("matched").alias("songplays"),
        )
    )
    daily_counts = lookup_join(staged_counts, match_counts, "event_date").fillna(0)
    return daily_counts.select(
        "event_date",
        "staged_rows",
        (F.col("staged_rows") - F.col("plays")).alias("non_plays"),
        "unmatched",
        (F.col("joined") - F.col("plays") + F.col("unmatched")).alias("extra_matches"),
        (F.col("joined") - F.col("songplays")).alias("merged"),
        "songplays",
    )


def unmatched_reasons(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each unmatched track with its mismatch reason, play count and listener count."""
    unmatched_tracks = (
        star.unmatched_plays(events, catalog)
        .groupBy(*TRACK_KEYS)
        .agg(
            F.count("*").alias("events"), F.count_distinct("userid").alias("listeners")
        )
    )
    catalog_keys = _with_normalized_keys(star.catalog_tracks(catalog))
    # The join keys that must match the catalog for each reason to apply, most specific first.
    keys_by_reason = {
        "duration_differs": ["song", "artist"],
        "spelling_differs": _NORMALIZED_KEYS,
        "unknown_song": ["folded_artist"],
    }
    flagged = _with_normalized_keys(unmatched_tracks)
    reason = F.when(
        F.isnull("song") | F.isnull("artist") | F.isnull("length"), "missing_field"
    )
    for name, keys in keys_by_reason.items():
        flagged = lookup_join(
            flagged,
            catalog_keys.select(*keys).distinct().withColumn(name, F.lit(True)),
            keys,
        )
        reason = reason.when(F.col(name), name)
    reason = reason.otherwise("unknown_artist").alias("reason")
    return flagged.select(*TRACK_KEYS, reason, "events", "listeners")


def find_fuzzy_matches(
    events: DataFrame, catalog: DataFrame, tolerance: float = 2.0
) -> DataFrame:
    """Find the closest song for each unmatched track, ignoring case and surrounding spaces.

    Candidates may differ in duration by up to ``tolerance`` seconds. Durations are binned at that
    width for the join, so a title recorded at many lengths joins only to the nearby ones.
    """
    unmatched_tracks = (
        star.unmatched_plays(star.drop_null_rows(events, *TRACK_KEYS), catalog)
        .groupBy(*TRACK_KEYS)
        .agg(F.count("*").alias("events"))
    )
    bin_id = F.floor(F.col("length") / (tolerance * 1.001)).cast("double")
    probes = _with_normalized_keys(unmatched_tracks).withColumn(
        "band", F.explode(F.array(bin_id - 1, bin_id, bin_id + 1))
    )
    candidates = _with_normalized_keys(
        star.drop_null_rows(star.catalog_tracks(catalog), "song_id")
    ).select(
        *_NORMALIZED_KEYS,
        bin_id.alias("band"),
        F.col("length").alias("duration"),
        "song_id",
    )
    duration_gap = F.abs(F.col("duration") - F.col("length"))
    best_match = F.min(F.struct(duration_gap.alias("gap"), "song_id"))
    return (
        probes.join(candidates.distinct(), [*_NORMALIZED_KEYS, "band"])
        .filter(duration_gap <= tolerance)
        .groupBy(*TRACK_KEYS)
        .agg(
            best_match["song_id"].alias("song_id"),
            best_match["gap"].alias("duration_gap"),
            F.count_distinct("song_id").alias("candidates"),
            F.max("events").alias("events"),
        )
    )


def _with_normalized_keys(tracks: DataFrame) -> DataFrame:
    return tracks.withColumns(
        {"folded_song": fold("song"), "folded_artist": fold("artist")}
    )
