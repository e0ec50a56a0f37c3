"""Streaming event-time counts that include late data and ignore duplicates."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div
from playmart.functions.times import DAY_MS, HOUR_MS, floor_to, to_day, to_ms, to_time
from playmart.incremental.fact import (
    SONGPLAYS_BY_DAY,
    dated_songplays,
    get_play_probe_keys,
)
from playmart.incremental.ledger import Ledger, shift_days
from playmart.operators.ranking import asc_nulls_last, top_per_key
from playmart.plans.star import PAID, TRACK_KEYS, filter_plays, drop_null_rows
from playmart.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP, TableSpec, columns
from playmart.sources.warehouse import Warehouse
from playmart.streaming.live_table import LiveTable
from playmart.streaming.star import SONGPLAY_INPUTS

PAID_PLAYS_HOURLY = TableSpec(
    "dwh.paid_plays_hourly",
    columns(hour_start=TIMESTAMP, city=TEXT, listener_count=BIGINT, play_date=DATE),
    partitioned_by="play_date",
)
PAID_PLAYS_SEEN = replace(SONGPLAYS_BY_DAY, name="dwh.paid_plays_hourly_ledger")

# Not partitioned: it has only a few dozen rows per day at any scale.
TRENDING = TableSpec(
    "dwh.trending",
    columns(
        window_start=TIMESTAMP, trend_rank=INT, artist=TEXT, song=TEXT, listeners=BIGINT
    ),
)
TRENDING_LISTENERS = TableSpec(
    "dwh.trending_ledger",
    columns(slot=BIGINT, artist=TEXT, song=TEXT, userid=BIGINT, day=DATE),
    partitioned_by="day",
)


class PaidPlaysHourly(LiveTable):
    """Hourly counts of paid songplays per city."""

    def __init__(self, warehouse: Warehouse, catalog: DataFrame):
        super().__init__(warehouse)
        self.catalog = catalog
        self.ledger = Ledger(self.warehouse, PAID_PLAYS_SEEN)
        self.counts = self.warehouse.partitioned(PAID_PLAYS_HOURLY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        plays = filter_plays(stream, *TRACK_KEYS, "ts", "location")
        return plays.filter(F.col("level") == PAID).select(*SONGPLAY_INPUTS)

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        self.ledger.add(
            dated_songplays(batch, self.catalog), get_play_probe_keys(batch)
        )
        if changes := self.ledger.news_since(self.counts.note()):
            hour_start = to_time(floor_to(to_ms("start_time"), HOUR_MS))
            increments = changes.rows.select(
                hour_start, "location", F.lit(1), "play_date"
            )
            combined_df = self.counts.read(changes.days).union(increments)
            hourly_groups = combined_df.groupBy("hour_start", "city", "play_date")
            totals = hourly_groups.agg(F.sum("listener_count").alias("listener_count"))
            self.counts.write(totals, changes.days, changes.note)
        self.ledger.compact()

    def read(self) -> DataFrame:
        return self.counts.read().drop("play_date")


class TrendingTracks(LiveTable):
    """Top tracks by distinct listeners over 24-hour windows that slide by ``slide_hours``.

    Listener-track pairs are stored per slot (one slide interval) rather than per window. Windows
    affected by a batch are recomputed from their slots.
    """

    def __init__(self, warehouse: Warehouse, size: int = 10, slide_hours: int = 6):
        if slide_hours < 1 or 24 % slide_hours:
            raise ValueError("the slide must divide the day")
        super().__init__(warehouse)
        self.size = size
        self.slide_ms = slide_hours * HOUR_MS
        self.ledger = Ledger(self.warehouse, TRENDING_LISTENERS)
        self.warehouse.create_tables([TRENDING])

    def prepare(self, stream: DataFrame) -> DataFrame:
        slot = floor_div(F.col("ts"), self.slide_ms).alias("slot")
        day = to_day("ts").alias("day")
        plays = filter_plays(stream, "userid", "ts", "artist", "song")
        return drop_null_rows(
            plays.select(slot, "artist", "song", "userid", day), "day"
        )

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        self.ledger.record(batch.distinct(), order=["artist", "song", "userid", "slot"])
        if changes := self.ledger.news_since(self.warehouse.note(TRENDING)):
            # A window is stored under its start day and can extend into the next day.
            days = changes.days | shift_days(changes.days, -1)
            top_tracks = self._top_tracks(self.ledger.read(days | shift_days(days, 1)))
            is_affected = self.ledger.table.within(
                days, F.col("window_start").cast("date")
            )
            merged_df = (
                self.read()
                .filter(~is_affected)
                .unionByName(top_tracks.filter(is_affected))
            )
            self.warehouse.replace(
                TRENDING, merged_df.hint("rebalance"), note=changes.note
            )
        self.ledger.compact()

    def read(self) -> DataFrame:
        return self.warehouse.table(TRENDING)

    def _top_tracks(self, listens: DataFrame) -> DataFrame:
        # Each slot counts only in windows that exclude the listener's previous slot for the track.
        # This counts each listener once per window without a per-window distinct count.
        num_slots = DAY_MS // self.slide_ms
        prev_slot = F.lag("slot").over(
            Window.partitionBy("artist", "song", "userid").orderBy("slot")
        )
        window_ranges = listens.withColumn(
            "first", F.greatest(prev_slot + 1, F.col("slot") - num_slots + 1)
        )
        # Aggregate a day's windows in one row so artist and song are shuffled once for all of them.
        days = F.sequence(
            floor_div(F.col("first"), num_slots), floor_div(F.col("slot"), num_slots)
        )
        start_slots = [F.col("day") * num_slots + offset for offset in range(num_slots)]
        count_exprs = [
            F.count_if(start.between(F.col("first"), F.col("slot")))
            for start in start_slots
        ]
        counts = (
            window_ranges.filter(F.col("first") <= F.col("slot"))
            .withColumn("day", F.explode(days))
            .groupBy("day", "artist", "song")
            .agg(F.array(*count_exprs).alias("windows"))
            .select(
                "day",
                "artist",
                "song",
                F.posexplode("windows").alias("nth", "listeners"),
            )
            .filter("listeners > 0")
            .withColumn("start", F.col("day") * num_slots + F.col("nth"))
            .drop("day", "nth")
        )
        order = [F.desc("listeners"), *asc_nulls_last("artist", "song")]
        top_tracks = top_per_key(counts, ["start"], order, self.size, "trend_rank")
        window_start = to_time(F.col("start") * self.slide_ms)
        return top_tracks.withColumn("window_start", window_start).drop("start")
