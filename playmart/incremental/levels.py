"""Each user's subscription level history, as a type 2 slowly changing dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div
from playmart.functions.times import DAY_MS, HOUR_MS, to_day, to_ms, to_time
from playmart.incremental.ledger import Ledger
from playmart.operators.joins import enrich, lookup_join, except_distinct
from playmart.operators.ordered import with_window_columns
from playmart.plans.star import filter_plays, drop_null_rows
from playmart.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    TEXT,
    TIMESTAMP,
    TableSpec,
    columns,
)
from playmart.sources.scratch import materialize, temporary_folder
from playmart.sources.warehouse import Warehouse

LEVEL_HISTORY = TableSpec(
    "dwh.user_level_periods",
    columns(
        user_id=BIGINT,
        period_no=INT,
        level=TEXT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BOOLEAN,
        shard=BIGINT,
    ),
    partitioned_by="shard",
)
LEVEL_OBSERVATIONS = TableSpec(
    "dwh.user_levels_ledger",
    columns(user_id=BIGINT, ts=BIGINT, level=TEXT, play_date=DATE),
    partitioned_by="play_date",
)
# Summary of the observations: roughly one row per user per day.
LEVEL_CHANGE_POINTS = TableSpec(
    "dwh.user_level_turns",
    columns(user_id=BIGINT, ts=BIGINT, level=TEXT, shard=BIGINT),
    partitioned_by="shard",
)


def find_change_points(observations: DataFrame) -> DataFrame:
    """Return the (user_id, ts, level) observations that can start a period, one per user and ts.

    Keeps each user's first observation of the day and any level changes within that day. If a
    timestamp has several levels, the smallest is used. Observations are reduced per hour first,
    so that no task has to sort a full day for a skewed user.
    """
    for width_ms in (HOUR_MS, DAY_MS):
        observations = observations.withColumn("span", floor_div(F.col("ts"), width_ms))
        window = Window.partitionBy("user_id", "span").orderBy("ts", "level")
        for column in ("ts", "level"):
            is_duplicate = F.lag(column).over(window).eqNullSafe(F.col(column))
            observations = observations.withColumn("repeats", is_duplicate).filter(
                "NOT repeats"
            )
    return observations.select("user_id", "ts", "level")


def build_level_periods(points: DataFrame) -> DataFrame:
    """Build each user's consecutive level periods from the output of ``find_change_points``."""
    lagged = with_window_columns(
        points, ["user_id"], "ts", DAY_MS, previous={"before": "level"}
    )
    starts = lagged.filter(~F.col("level").eqNullSafe(F.col("before")))
    periods = with_window_columns(
        starts.select("user_id", "ts", "level", F.lit(1).alias("one")),
        ["user_id"],
        "ts",
        DAY_MS,
        following={"next_ts": "ts"},
        running={"period_no": "one"},
    )
    return periods.select(
        "user_id",
        F.col("period_no").cast("int"),
        "level",
        to_time("ts").alias("valid_from"),
        to_time("next_ts").alias("valid_to"),
        F.col("next_ts").isNull().alias("is_current"),
    )


def merge_level_history(
    warehouse: Warehouse, events: DataFrame, shards: int = 16
) -> None:
    """Merge a batch of events into the level history table, creating it if needed.

    All observations are retained, because a late-arriving play can split a period and only
    subsequent plays show where the previous level resumes. Only the batch's dates are reread;
    other dates use their stored change points. Shards with no changed periods are not rewritten.
    An existing table keeps the number of ``shards`` it was created with.
    """
    plays = filter_plays(events, "userid", "level").select(
        F.col("userid").alias("user_id"), "ts", "level", to_day("ts").alias("play_date")
    )
    ledger = Ledger(warehouse, LEVEL_OBSERVATIONS)
    ledger.record(drop_null_rows(plays, "play_date").distinct())
    history = warehouse.partitioned(LEVEL_HISTORY)
    points_table = warehouse.partitioned(LEVEL_CHANGE_POINTS)
    layout = {"shards": points_table.note().get("shards", shards)}
    shard = F.pmod(F.xxhash64("user_id"), F.lit(layout["shards"]))
    if changes := ledger.news_since(history.note()):
        with temporary_folder(warehouse.spark, "levels") as folder:
            earliest_per_user = changes.rows.groupBy("user_id").agg(
                F.min("ts").alias("since")
            )
            affected_users = materialize(earliest_per_user, folder)
            observations = _filter_affected_observations(
                ledger.read(changes.days), affected_users
            )
            # Change points are append-only here. Redundant ones are harmless once ties are resolved.
            new_points = find_change_points(observations).union(
                _resolve_level_ties(observations)
            )
            points_table.write(new_points.withColumn("shard", shard), note=layout)

            affected_shards = points_table.partitions_in(
                affected_users.withColumn("shard", shard)
            )
            existing = lookup_join(
                history.read(affected_shards), affected_users, "user_id"
            )
            points = materialize(
                _rebuild_change_points(
                    existing,
                    _filter_affected_observations(
                        points_table.read(affected_shards), affected_users
                    ),
                ),
                folder,
            )
            periods = materialize(
                build_level_periods(points).withColumn("shard", shard), folder
            )
            old_periods = existing.filter("since IS NOT NULL").drop("since")
            changed_shards = history.partitions_in(
                except_distinct(periods, old_periods)
            )
            merged = existing.filter("since IS NULL").drop("since").unionByName(periods)
            history.write(
                merged.filter(history.within(changed_shards)),
                changed_shards,
                changes.note,
            )
    ledger.compact()
    if fragmented_shards := points_table.splintered():
        compacted = find_change_points(points_table.read(fragmented_shards))
        points_table.write(
            compacted.withColumn("shard", shard), fragmented_shards, layout
        )


def _filter_affected_observations(
    observations: DataFrame, affected_users: DataFrame
) -> DataFrame:
    """Keep each affected user's observations at or after their earliest new observation."""
    return enrich(
        observations, affected_users, ["user_id"], "inner", spread_by=["ts"]
    ).filter("ts >= since")


def _resolve_level_ties(observations: DataFrame) -> DataFrame:
    """Return the smallest level for each (user_id, ts) that has conflicting levels."""
    level_aggs = F.min("level").alias("level"), F.max("level").alias("other")
    return (
        observations.groupBy("user_id", "ts")
        .agg(*level_aggs)
        .filter("level <> other")
        .drop("other")
    )


def _rebuild_change_points(periods: DataFrame, recent_points: DataFrame) -> DataFrame:
    """Combine affected users' period starts before ``since`` with their recent change points."""
    starts = periods.select(
        "user_id", to_ms("valid_from").alias("ts"), "level", "since"
    )
    points = starts.filter("ts < since").unionByName(
        recent_points.select(*starts.columns)
    )
    return points.groupBy("user_id", "ts").agg(F.min("level").alias("level"))
