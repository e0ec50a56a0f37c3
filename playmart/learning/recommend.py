"""Recommend unplayed artists based on each listener's affinity for artist communities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.graph.communities import build_artist_edges, louvain_communities
from playmart.operators.joins import enrich, lookup_join
from playmart.operators.ordered import with_window_columns
from playmart.operators.ranking import top_per_key
from playmart.plans.star import drop_null_rows
from playmart.sources.scratch import materialize

_TIE_SPREAD = 2**20


def recommend_artists(
    plays: DataFrame, top_k: int = 10, smoothing: float = 5.0
) -> DataFrame:
    """Return the ``top_k`` unplayed artists that each user is most likely to play.

    Artist communities (``scene``) are detected from all users' sessions. The score is the
    probability that the user picks the artist's community, times the artist's share of its
    listeners. That probability is estimated from the artists the user has played there, plus
    ``smoothing`` pseudo-counts distributed by overall popularity.

    The result is the exact top-k without a user-artist cross join. Rankings within a community
    are the same for everyone, so a user who has played n of its artists needs only the first
    n + ``top_k`` chart entries. Artists from unplayed communities follow the overall chart.
    """
    history = materialize(
        drop_null_rows(plays, "user_id", "artist_id").select(
            "user_id", "session_id", "start_time", "artist_id"
        )
    )
    communities = louvain_communities(build_artist_edges(history)).toDF(
        "artist_id", "scene"
    )
    # Each artist is ranked in two charts: their community's and the overall chart, keyed by "".
    community_chart = F.concat(F.lit("#"), F.coalesce("scene", "artist_id"))
    user_artists = history.select("user_id", "artist_id").distinct()
    played = materialize(
        enrich(user_artists, communities, ["artist_id"], spread_by=["user_id"])
    )
    entries = played.withColumn("chart", F.explode(F.array(community_chart, F.lit(""))))
    charts = materialize(_build_artist_charts(entries))

    artist_counts = entries.groupBy("user_id", "chart").agg(F.count("*").alias("known"))
    candidates = _join_top_chart_entries(
        artist_counts, charts, depth=F.col("known") + top_k
    )
    affinity = F.when(F.col("chart") == "", 0.0).otherwise(
        F.col("known") * F.col("chart_share")
    )
    scored = (
        candidates.groupBy("user_id", "artist_id")
        .agg(F.max(affinity + smoothing * F.col("overall_share")).alias("weight"))
        .join(played, ["user_id", "artist_id"], "left_anti")
    )
    top = top_per_key(
        scored, ["user_id"], [F.desc("weight"), F.asc("artist_id")], top_k, "rec_rank"
    )
    score = (F.col("weight") / (F.col("known") + smoothing)).alias("score")
    user_totals = artist_counts.filter(F.col("chart") == "")
    return top.join(user_totals, "user_id").select(
        "user_id", "rec_rank", "artist_id", score
    )


def _join_top_chart_entries(
    user_charts: DataFrame, charts: DataFrame, depth: Column
) -> DataFrame:
    """Join each (user_id, chart) row to the top ``depth`` entries of its chart.

    Ranks are bucketed by their square root to form the join key. This keeps buckets small and
    limits the number per user, even for a user who has played every artist.
    """
    user_buckets = user_charts.withColumn(
        "page", F.explode(F.sequence(F.lit(1), F.floor(F.sqrt(depth))))
    )
    chart_buckets = charts.withColumn("page", F.floor(F.sqrt("place")))
    joined = enrich(
        user_buckets, chart_buckets, ["chart", "page"], "inner", spread_by=["user_id"]
    )
    return joined.filter(F.col("place") <= depth)


def _build_artist_charts(entries: DataFrame) -> DataFrame:
    """Rank each chart's artists by listener count, with per-chart and overall listener shares."""
    counts = entries.groupBy("chart", "artist_id").agg(F.count("*").alias("listeners"))
    # Most artists tie at low listener counts, so salt the sort key with a hash to avoid skew.
    salt = F.pmod(F.xxhash64("artist_id"), F.lit(_TIE_SPREAD))
    sort_key = salt - F.col("listeners") * _TIE_SPREAD
    salted = counts.withColumns({"position": sort_key, "one": F.lit(1)})
    ranked = with_window_columns(
        salted, ["chart"], "position", _TIE_SPREAD // 64, running={"through": "one"}
    )
    tie_rank = F.row_number().over(
        Window.partitionBy("chart", "position").orderBy("artist_id")
    )

    totals = counts.groupBy("chart").agg(F.sum("listeners").alias("total"))
    overall_total = totals.filter(F.col("chart") == "").select("total").scalar()
    return lookup_join(ranked, totals, "chart").select(
        "chart",
        "artist_id",
        (F.col("through") - tie_rank + 1).alias("place"),
        (F.col("listeners") / F.col("total")).alias("chart_share"),
        (F.col("listeners") / overall_total).alias("overall_share"),
    )
