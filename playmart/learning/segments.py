"""Segment listeners by the time of day they listen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div
from playmart.functions.times import DAY_MS
from playmart.plans.star import filter_plays
from playmart.sources.scratch import materialize

DAY_PARTS = ("night", "morning", "afternoon", "evening")

Centroids = list[list[float]]


def day_part_shares(events: DataFrame) -> DataFrame:
    """Return the share of each user's plays in each six-hour period of the UTC day."""
    plays = filter_plays(events, "userid", "ts").select(
        F.col("userid").alias("user_id"), "ts"
    )
    day_part = F.pmod(
        floor_div(F.col("ts"), DAY_MS // len(DAY_PARTS)), F.lit(len(DAY_PARTS))
    )
    shares = [
        F.avg((day_part == i).cast("int")).alias(name)
        for i, name in enumerate(DAY_PARTS)
    ]
    return plays.distinct().groupBy("user_id").agg(*shares)


def listener_segments(
    events: DataFrame, tolerance: float = 0.005, max_iterations: int = 1000
) -> DataFrame:
    """Return each user's day-part shares, k-means segment and distance to its centroid.

    Clusters are initialized from each user's busiest day part, so the result is deterministic
    and never worse than that baseline; ``ml.KMeans`` does not accept initial centroids. Each
    iteration is one aggregation into four rows. It converges when the fraction of users closer
    to another centroid than to their own is at most ``tolerance``, and raises ``RuntimeError``
    if that takes more than ``max_iterations``.
    """
    users = materialize(day_part_shares(events))
    previous = [[float(part == axis) for axis in DAY_PARTS] for part in DAY_PARTS]
    centroids, _ = _update_centroids(users, previous, previous)
    for _ in range(max_iterations):
        updated, reassigned_share = _update_centroids(users, centroids, previous)
        if reassigned_share <= tolerance:
            break
        previous, centroids = centroids, updated
    else:
        raise RuntimeError(
            f"the segments did not settle in {max_iterations} iterations"
        )
    distance = F.sqrt(F.get(_squared_distances(centroids), "segment"))
    return users.withColumn("segment", _nearest_centroid(previous)).withColumn(
        "distance", distance
    )


def _update_centroids(
    users: DataFrame, centroids: Centroids, previous: Centroids
) -> tuple[Centroids, float]:
    """Return updated centroids and the share of users reassigned relative to ``previous``."""
    farthest = F.max(F.array(F.array_min(_squared_distances(centroids)), *DAY_PARTS))
    clusters = (
        users.groupBy(_nearest_centroid(centroids).alias("segment"))
        .agg(
            F.array(*map(F.avg, DAY_PARTS)).alias("mean"),
            F.count("*").alias("users"),
            F.count_if(
                _nearest_centroid(centroids) != _nearest_centroid(previous)
            ).alias("moved"),
            farthest.alias("farthest"),
        )
        .collect()
    )
    if not clusters:
        return centroids, 0.0
    means = {row.segment: row.mean for row in clusters}
    # Reseed empty clusters at the user farthest from their centroid, if that distance is nonzero.
    max_squared_distance, *outlier = max(row.farthest for row in clusters)
    updated = [
        means.get(segment, outlier if max_squared_distance > 1e-12 else centroid)
        for segment, centroid in enumerate(centroids)
    ]
    return updated, sum(row.moved for row in clusters) / sum(
        row.users for row in clusters
    )


def _squared_distances(centroids: Centroids) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({part} - {coord!r}D, 2)" for part, coord in zip(DAY_PARTS, centroid)
        )
        for centroid in centroids
    ]
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
