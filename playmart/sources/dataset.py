"""Access to the directory of Parquet input tables used by the built-in queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmart.schemas import (
    BIGINT,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    TEXT,
    TIMESTAMP,
    columns,
)
from playmart.sources.warehouse import Warehouse

LOG_LINES_SCHEMA = columns(
    file_path=TEXT, line_no=BIGINT, arrived_at=TIMESTAMP, line=TEXT
)
SONG_FILES_SCHEMA = columns(file_path=TEXT, arrived_at=TIMESTAMP, body=TEXT)
LOG_JSONPATHS_SCHEMA = columns(ordinal=BIGINT, json_path=TEXT)


@dataclass
class Dataset:
    """The event log and song catalog, stored as ``<folder>/<name>.parquet``.

    Each has three inputs: the staged history, a typed incremental batch, and a raw JSON archive.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def events(self) -> DataFrame:
        return self._read("staging_events", STAGING_EVENTS.schema)

    @cached_property
    def songs(self) -> DataFrame:
        return self._read("staging_songs", STAGING_SONGS.schema)

    @cached_property
    def incoming_events(self) -> DataFrame:
        return self._read("incoming_events", STAGING_EVENTS.schema)

    @cached_property
    def incoming_songs(self) -> DataFrame:
        return self._read("incoming_songs", STAGING_SONGS.schema)

    @cached_property
    def log_records(self) -> DataFrame:
        """Raw log lines: file_path, line_no, arrived_at, raw_text."""
        return self._read("log_lines", LOG_LINES_SCHEMA).withColumnRenamed(
            "line", "raw_text"
        )

    @cached_property
    def song_records(self) -> DataFrame:
        """Raw catalog files: file_path, arrived_at, raw_text."""
        return self._read("song_files", SONG_FILES_SCHEMA).withColumnRenamed(
            "body", "raw_text"
        )

    @cached_property
    def json_paths(self) -> list[str]:
        """The event log's JSONPath expressions, one per staging column."""
        rows = self._read("log_jsonpaths", LOG_JSONPATHS_SCHEMA).collect()
        return [path for _ordinal, path in sorted(rows)]

    def mount_staging(self, warehouse: Warehouse) -> None:
        """Mount the staged history as the warehouse's staging tables, without copying data."""
        for spec in STAGING_TABLES:
            warehouse.mount(spec, self._path(spec.table_name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
