"""Incremental fact table loads: new batches, late-arriving plays and late-arriving songs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart import schemas
from playmart.functions.times import to_time
from playmart.incremental.ledger import unseen
from playmart.operators.codes import (
    EMPTY_CODEBOOK,
    SAMPLE_FRACTION,
    Codebook,
    should_dictionary_encode,
)
from playmart.operators.joins import prefilter_by_keys, except_distinct
from playmart.operators.numbering import with_dense_ids
from playmart.plans import star
from playmart.plans.build import is_compat
from playmart.schemas import DATE, PLAY_IDENTITY_SCHEMA, TableSpec, columns
from playmart.sources.scratch import materialize, temporary_folder
from playmart.sources.tables import Partition
from playmart.sources.warehouse import Warehouse

SONGPLAYS_BY_DAY = TableSpec(
    "dwh.songplays_by_day",
    StructType([*PLAY_IDENTITY_SCHEMA, *columns(play_date=DATE)]),
    partitioned_by="play_date",
)

UNMATCHED_PLAYS = TableSpec("staging.unmatched_plays", schemas.STAGING_EVENTS.schema)


def append_songplays(
    warehouse: Warehouse, plays: DataFrame, is_stored: bool = False
) -> int:
    """Append new ``star.matched_songplays`` rows to the fact table and return the first new id.

    Only the dates covered by the batch are read, and ids continue from the table's recorded
    maximum. The append is atomic, so a failure leaves neither a partial batch nor a gap in the
    ids. The time dimension, if it exists, is extended first.

    Args:
        is_stored: whether ``plays`` is already materialized and needs no temporary copy.
    """
    last_id = warehouse.last_key(schemas.SONGPLAYS)
    first_id = 0 if last_id is None else last_id + 1
    with temporary_folder(warehouse.spark, "append") as folder:
        batch = plays.select(*PLAY_IDENTITY_SCHEMA.fieldNames())
        batch = batch if is_stored else materialize(batch, folder)
        if warehouse.exists(schemas.TIME):
            extend_time_dimension(warehouse, batch)
        existing = _find_duplicate_candidates(warehouse, schemas.SONGPLAYS, batch)
        codebook = _build_batch_codebook(batch)
        new_plays = materialize(except_distinct(batch, existing, codebook), folder)
        numbered = with_dense_ids(new_plays, "songplay_id", first_id, codes=codebook)
        warehouse.insert(schemas.SONGPLAYS, numbered, codes=codebook)
    return first_id


def extend_time_dimension(warehouse: Warehouse, plays: DataFrame) -> None:
    """Insert the start times of ``plays`` that are missing from the time dimension."""
    build_time = star.time_compat if is_compat(warehouse, schemas.TIME) else star.time
    existing = _find_duplicate_candidates(warehouse, schemas.TIME, plays)
    warehouse.insert(
        schemas.TIME, build_time(except_distinct(plays.select("start_time"), existing))
    )


def park_unmatched(warehouse: Warehouse, events: DataFrame, catalog: DataFrame) -> None:
    """Stage plays with no match in ``catalog`` for backfill, in case their songs arrive later.

    Staging a play twice is safe, since appends to the fact table are deduplicated.
    """
    warehouse.insert(UNMATCHED_PLAYS, star.unmatched_plays(events, catalog))


def backfill(
    warehouse: Warehouse, delivery: DataFrame, along: DataFrame | None = None
) -> DataFrame:
    """Move pending plays that match a catalog ``delivery`` into the fact table and return them.

    Plays are removed from the unmatched table only after the append, so a failure in between
    loses no data. ``along`` holds other matched plays to include in the same append. If it is
    omitted, the recovered plays are materialized once for both the append and the result, and
    stay in scratch space until the application ends.
    """
    pending = warehouse.table(UNMATCHED_PLAYS)
    recovered = star.matched_songplays(pending, delivery)
    if along is None:
        recovered = materialize(recovered)
        append_songplays(warehouse, recovered, is_stored=True)
    else:
        append_songplays(warehouse, recovered.union(along))
    still_unmatched = star.unmatched_plays(pending, delivery)
    warehouse.replace(
        UNMATCHED_PLAYS, still_unmatched, note=warehouse.note(UNMATCHED_PLAYS)
    )
    return recovered.distinct().drop("wild_ts")


def dated_songplays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return matched plays, including duplicates, with the ``play_date`` partition column."""
    return _with_play_date(star.matched_songplays(events, catalog))


def get_play_probe_keys(events: DataFrame) -> DataFrame:
    """Return each play's time and user as probe keys for ``dated_songplays``, without a join."""
    plays = star.filter_plays(events)
    return _with_play_date(
        plays.select(
            to_time("ts").alias("start_time"), F.col("userid").alias("user_id")
        )
    )


def restate_days(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> set[Partition]:
    """Rewrite and return the daily fact partitions that gain new songplays from ``events``.

    Each affected partition is rewritten to a single new folder. Other partitions are untouched.
    """
    table = warehouse.partitioned(SONGPLAYS_BY_DAY)
    plays = dated_songplays(events, catalog)
    if not table.folders():
        table.write(plays.distinct())
        return table.partitions()
    with temporary_folder(warehouse.spark, "restate") as folder:
        new_plays = materialize(
            unseen(table, plays, get_play_probe_keys(events)), folder
        )
        partitions = table.partitions_in(new_plays)
        if partitions:
            table.write(
                table.read(partitions).unionByName(new_plays), replacing=partitions
            )
    return partitions


def _with_play_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("play_date", F.col("start_time").cast("date"))


def _build_batch_codebook(batch: DataFrame) -> Codebook:
    if not should_dictionary_encode(batch):
        return EMPTY_CODEBOOK
    sample = batch.sample(SAMPLE_FRACTION, seed=0)
    return Codebook.of(
        *map(sample.select, (["song_id", "artist_id"], "location", "user_agent"))
    )


def _find_duplicate_candidates(
    warehouse: Warehouse, spec: TableSpec, batch: DataFrame
) -> DataFrame:
    """Return existing rows that may duplicate rows in ``batch``, without shuffling the table.

    Reads only the batch's dates and prefilters on its start times. False positives are possible.
    """
    return prefilter_by_keys(
        warehouse.on_days_of(spec, batch), batch.select("start_time")
    )
