"""Predefined queries that run the streaming jobs over an input data folder.

Each replays its input in several micro-batches and returns the final stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.queries import unpack_log
from playmart.sources.dataset import Dataset
from playmart.sources.json_records import read_lines
from playmart.sources.warehouse import scratch_warehouse
from playmart.streaming.adverts import AdvertUpgrades
from playmart.streaming.counters import PaidPlaysHourly, TrendingTracks
from playmart.streaming.star import (
    SONGPLAY_INPUTS,
    USER_INPUTS,
    LiveSongplays,
    LiveUsers,
    LogIngest,
)
