"""Play sequence analysis within sessions: skips and song or artist transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import ratio
from playmart.functions.times import HOUR_MS, SECOND_MS, to_ms
from playmart.operators.ordered import with_window_columns
from playmart.operators.ranking import top_per_key
from playmart.plans.star import TRACK_KEYS, filter_plays, drop_null_rows

SESSION_KEYS = ["user_id", "session_id"]


def skip_rates(events: DataFrame, skip_seconds: float = 30) -> DataFrame:
    """Compute the skip rate and mean completion ratio per track.

    The log has no play end times, so the gap to the session's next play is used as a proxy.
    A play counts as a skip if that gap is shorter than both ``skip_seconds`` and the song length.
    """
    session_keys = ["userid", "sessionid"]
    plays = (
        filter_plays(events, *session_keys, "ts")
        .select(*session_keys, "ts", *TRACK_KEYS)
        .distinct()
    )
    with_next_ts = with_window_columns(
        plays, session_keys, "ts", HOUR_MS, following={"next_ts": "ts"}
    )
    eligible_plays = drop_null_rows(with_next_ts, "next_ts", "song", "artist").filter(
        F.col("length") > 0
    )
    gap = (F.col("next_ts").cast("decimal(20,0)") - F.col("ts")).cast(
        "double"
    ) / SECOND_MS
    skip_count = F.count_if((gap < skip_seconds) & (gap < F.col("length")))
    return eligible_plays.groupBy("artist", "song").agg(
        F.count("*").alias("judged_plays"),
        skip_count.alias("skips"),
        ratio(skip_count, F.count("*")).alias("skip_rate"),
        F.avg(F.least(gap / F.col("length"), F.lit(1.0))).alias("heard_share"),
    )


def session_steps(plays: DataFrame, item_col: str) -> DataFrame:
    """Each session as rows of (user_id, session_id, ts, item), the smallest item per instant."""
    return (
        _timestamped_items(plays, item_col)
        .groupBy(*SESSION_KEYS, "ts")
        .agg(F.min("item").alias("item"))
    )


def _timestamped_items(plays: DataFrame, item_col: str) -> DataFrame:
    valid_plays = drop_null_rows(plays, *SESSION_KEYS, "start_time", item_col)
    return valid_plays.select(
        *SESSION_KEYS, to_ms("start_time").alias("ts"), F.col(item_col).alias("item")
    )


def count_transitions(plays: DataFrame, item_col: str) -> DataFrame:
    """Count direct transitions between different values of ``item_col`` within sessions.

    Returns the columns source, target and moves.
    """
    transitions = _extract_transitions(session_steps(plays, item_col))
    return transitions.groupBy("source", "target").agg(F.count("*").alias("moves"))


def _extract_transitions(steps: DataFrame) -> DataFrame:
    min_item = F.min("item").alias("item")
    return (
        with_window_columns(
            steps,
            SESSION_KEYS,
            "ts",
            HOUR_MS,
            previous={"source": "item"},
            merged=[min_item],
        )
        .filter(F.col("source") != F.col("item"))
        .select("source", F.col("item").alias("target"))
    )


def build_adjacency_edges(
    plays: DataFrame, item_col: str, mirrored: bool = True, has_repeats: bool = True
) -> DataFrame:
    """Build (source, target, weight) edges counting how often two items are played consecutively.

    Pairing only adjacent plays, rather than all plays in a session, bounds the graph size by the
    play count. If ``mirrored``, each edge appears in both directions; otherwise it appears once,
    with the smaller item as its source. ``has_repeats`` deduplicates plays first at the cost of
    an extra shuffle; it does not affect the result.
    """
    steps = (
        session_steps(plays, item_col)
        if has_repeats
        else _timestamped_items(plays, item_col)
    )
    endpoints = F.least("source", "target"), F.greatest("source", "target")
    edges = (
        _extract_transitions(steps)
        .groupBy(*endpoints)
        .count()
        .toDF("source", "target", "weight")
    )
    return symmetrize_edges(edges) if mirrored else edges


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (source, target, weight) edge in both directions."""
    endpoints = F.stack(F.lit(2), "source", "target", "target", "source")
    return edges.select(endpoints.alias("source", "target"), "weight")


def next_songs(plays: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each song's most frequent next songs, with their share of its outgoing transitions."""
    counts = count_transitions(plays, "song_id")
    top = top_per_key(
        counts, ["source"], [F.desc("moves"), F.asc("target")], top_n, "next_rank"
    )
    totals = counts.groupBy("source").agg(F.sum("moves").alias("all_moves"))
    return top.join(totals, "source").select(
        F.col("source").alias("song_id"),
        F.col("target").alias("next_song_id"),
        "moves",
        ratio("moves", "all_moves").alias("share"),
        "next_rank",
    )
