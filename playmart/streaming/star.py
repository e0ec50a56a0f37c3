"""Streaming updates to the staging table, the fact table and the user dimension."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.incremental.fact import (
    SONGPLAYS_BY_DAY,
    dated_songplays,
    get_play_probe_keys,
)
from playmart.incremental.ledger import Ledger
from playmart.operators.joins import replicate_if_small
from playmart.plans import star
from playmart.plans.load import log_records, sorted_out
from playmart.schemas import (
    BIGINT,
    PLAY_COLUMNS,
    STAGING_EVENTS,
    USERS,
    TableSpec,
    columns,
)
from playmart.sources.scratch import materialize, temporary_folder
from playmart.sources.warehouse import Warehouse
from playmart.streaming.live_table import LiveTable

LIVE_SONGPLAYS = replace(SONGPLAYS_BY_DAY, name="dwh.live_songplays")

LIVE_USERS = TableSpec(
    "dwh.live_users",
    StructType([*USERS.stored_schema, *columns(shard=BIGINT)]),
    key="user_id",
    partitioned_by="shard",
    current_rows=star.latest_versions,
)

# Log columns required to build songplay and user records.
_PLAY_INPUTS = ["page", "ts", "userid", "level"]
SONGPLAY_INPUTS = [
    *_PLAY_INPUTS,
    *star.TRACK_KEYS,
    "sessionid",
    "location",
    "useragent",
]
USER_INPUTS = [*_PLAY_INPUTS, "firstname", "lastname", "gender"]


class LogIngest(LiveTable):
    """Ingests raw log lines into the staging table and quarantines invalid records.

    The input stream is ``sources.json_records.read_lines(spark.readStream, landing_folder)``.
    """

    def __init__(self, warehouse: Warehouse, json_paths: Sequence[str]):
        super().__init__(warehouse)
        self.json_paths = json_paths
        self.warehouse.create_tables([STAGING_EVENTS])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("file_path", "raw_text")

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        parsed_batch = log_records(batch, self.json_paths)
        with sorted_out(self.warehouse, parsed_batch) as (valid_rows, invalid_rows):
            self.warehouse.insert(
                parsed_batch.quarantine, invalid_rows, batch=batch_name
            )
            self.warehouse.insert(parsed_batch.table, valid_rows, batch=batch_name)

    def read(self) -> DataFrame:
        return self.warehouse.table(STAGING_EVENTS)


class LiveSongplays(LiveTable):
    """Joins streamed plays to a static song catalog and appends only new songplays."""

    def __init__(self, warehouse: Warehouse, catalog: DataFrame):
        super().__init__(warehouse)
        self.catalog = catalog
        self.ledger = Ledger(self.warehouse, LIVE_SONGPLAYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return star.filter_plays(stream, *star.TRACK_KEYS).select(*SONGPLAY_INPUTS)

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        self.ledger.add(
            dated_songplays(batch, self.catalog), get_play_probe_keys(batch)
        )
        self.ledger.compact()

    def read(self) -> DataFrame:
        return self.ledger.read().select(*PLAY_COLUMNS)


class LiveUsers(LiveTable):
    """Upserts each user's record from their latest play. A batch writes only changed users.

    New rows supersede old ones, and a shard is compacted only after many batches have fragmented
    it. An existing table keeps the number of ``shards`` it was created with.
    """

    def __init__(self, warehouse: Warehouse, shards: int = 16):
        super().__init__(warehouse)
        self.table = self.warehouse.partitioned(LIVE_USERS)
        self.shards = self.table.note().get("shards", shards)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return star.filter_plays(stream, "userid").select(*USER_INPUTS)

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        shard = F.pmod(F.xxhash64("user_id"), F.lit(self.shards))
        metadata = {"shards": self.shards}
        with temporary_folder(self.warehouse.spark, "users") as folder:
            incoming_df = materialize(
                star.user_versions(batch).withColumn("shard", shard), folder
            )
            user_ids = replicate_if_small(incoming_df.select("user_id"))
            # A superseded row is never the latest version, so there is no need to deduplicate first.
            existing_df = self.table.read_with_superseded(
                self.table.partitions_in(incoming_df)
            )
            matched_df = existing_df.join(user_ids, "user_id", "left_semi").withColumn(
                "is_new", F.lit(False)
            )
            combined_df = matched_df.unionByName(
                incoming_df.withColumn("is_new", F.lit(True))
            )
            self.table.write(
                star.latest_versions(combined_df, F.asc("is_new")).filter("is_new"),
                note=metadata,
            )
        if fragmented_shards := self.table.splintered():
            self.table.write(
                self.table.read(fragmented_shards), fragmented_shards, metadata
            )

    def read(self) -> DataFrame:
        return self.table.read().select(*USERS.column_names)
