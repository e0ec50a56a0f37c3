"""Warehouse table definitions: two staging tables, one fact table and four dimensions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
WHOLE_DECIMAL = DecimalType(18, 0)
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

SCHEMA_NAMES = ("staging", "dwh")


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    Attributes:
        name: the qualified name, ``schema.table``.
        schema: the columns exposed to readers.
        key: the primary key. It is not enforced; ``playmart.quality.keys`` validates it.
        placed_by: the bucketing column, used when the table is bucketed.
        partitioned_by: the partition column, for tables that are updated by partition.
        filed_by: the timestamp column used to partition each write by day, so that an append
            reads only the affected days. Bucketing replaces these daily partitions.
        packed_by: wide columns with repeated values. Each task clusters rows by these columns
            before repartitioning by day, to improve shuffle and file compression.
        counts_up: whether the key is a generated surrogate key, whose high-water mark is saved
            with each write.
        hidden: internal columns that are stored but not registered in the catalog.
        current_rows: a transform that filters out superseded rows, for partitioned tables that
            retain them.
    """

    name: str
    schema: StructType
    key: str | None = None
    placed_by: str | None = None
    partitioned_by: str | None = None
    filed_by: str | None = None
    counts_up: bool = False
    hidden: StructType = field(default_factory=StructType)
    current_rows: Callable[[DataFrame], DataFrame] | None = None
    packed_by: tuple[str, ...] = ()

    @property
    def table_name(self) -> str:
        return self.name.split(".")[1]

    @property
    def column_names(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def column_ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in self.schema)

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.schema, *self.hidden])


STAGING_EVENTS = TableSpec(
    "staging.staging_events",
    columns(
        artist=TEXT,
        auth=TEXT,
        firstname=TEXT,
        gender=TEXT,
        iteminsession=INT,
        lastname=TEXT,
        length=DOUBLE,
        level=TEXT,
        location=TEXT,
        method=TEXT,
        page=TEXT,
        registration=WHOLE_DECIMAL,
        sessionid=BIGINT,
        song=TEXT,
        status=INT,
        ts=BIGINT,
        useragent=TEXT,
        userid=BIGINT,
    ),
)

STAGING_SONGS = TableSpec(
    "staging.staging_songs",
    columns(
        num_songs=INT,
        artist_id=TEXT,
        artist_latitude=DOUBLE,
        artist_longitude=DOUBLE,
        artist_location=TEXT,
        artist_name=TEXT,
        song_id=TEXT,
        title=TEXT,
        duration=DOUBLE,
        year=INT,
    ),
)

PLAY_SCHEMA = columns(
    start_time=TIMESTAMP,
    user_id=BIGINT,
    level=TEXT,
    song_id=TEXT,
    artist_id=TEXT,
    session_id=TEXT,
    location=TEXT,
    user_agent=TEXT,
)
PLAY_COLUMNS = PLAY_SCHEMA.fieldNames()

# The deduplication key for plays. wild_ts holds times outside the supported timestamp range.
PLAY_IDENTITY_SCHEMA = StructType([*PLAY_SCHEMA, *columns(wild_ts=BIGINT)])

SONGPLAYS = TableSpec(
    "dwh.songplays",
    StructType([*columns(songplay_id=BIGINT), *PLAY_SCHEMA]),
    key="songplay_id",
    placed_by="user_id",
    filed_by="start_time",
    counts_up=True,
    hidden=columns(wild_ts=BIGINT),
    packed_by=("user_agent", "location", "user_id", "session_id"),
)

# latest_ts is the event time of the row's source play. A merge only applies newer records.
USERS = TableSpec(
    "dwh.users",
    columns(user_id=BIGINT, first_name=TEXT, last_name=TEXT, gender=TEXT, level=TEXT),
    key="user_id",
    placed_by="user_id",
    hidden=columns(latest_ts=BIGINT),
)

SONGS = TableSpec(
    "dwh.songs",
    columns(song_id=TEXT, title=TEXT, artist_id=TEXT, year=INT, duration=DOUBLE),
    key="song_id",
)

ARTISTS = TableSpec(
    "dwh.artists",
    columns(
        artist_id=TEXT, name=TEXT, location=TEXT, latitude=DOUBLE, longitude=DOUBLE
    ),
    key="artist_id",
)

TIME = TableSpec(
    "dwh.time",
    columns(
        start_time=TIMESTAMP,
        hour=INT,
        day=INT,
        week=INT,
        month=INT,
        year=INT,
        weekday=INT,
    ),
    key="start_time",
    filed_by="start_time",
)

# Compatibility mode stores durations and coordinates as whole numbers.
SONGS_COMPAT = TableSpec(
    "dwh.songs",
    columns(song_id=TEXT, title=TEXT, artist_id=TEXT, year=INT, duration=WHOLE_DECIMAL),
    key="song_id",
)

ARTISTS_COMPAT = TableSpec(
    "dwh.artists",
    columns(
        artist_id=TEXT,
        name=TEXT,
        location=TEXT,
        latitude=WHOLE_DECIMAL,
        longitude=WHOLE_DECIMAL,
    ),
    key="artist_id",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
CORE_TABLES = STAGING_TABLES + STAR_TABLES

REJECT_SCHEMA = columns(file_path=TEXT, reason=TEXT, column_name=TEXT, raw_text=TEXT)
REJECTED_EVENTS = TableSpec("staging.rejected_events", REJECT_SCHEMA)
REJECTED_SONGS = TableSpec("staging.rejected_songs", REJECT_SCHEMA)
