"""Daily incremental load: apply a batch of events and catalog records to the star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from playmart.incremental.dimensions import upsert_catalog, upsert_users
from playmart.incremental.fact import UNMATCHED_PLAYS, backfill, park_unmatched
from playmart.plans import star
from playmart.plans.etl import RawSources
from playmart.plans.load import all_sorted_out
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from playmart.session import run_concurrently
from playmart.sources.warehouse import Warehouse


def apply_raw_batch(
    warehouse: Warehouse, batch_id: str, sources: RawSources, strict: bool = False
) -> None:
    """Run ``apply_incremental_batch`` on raw JSON files, quarantining invalid records."""
    deliveries = sources.deliveries(warehouse.spark)
    with all_sorted_out(warehouse, deliveries, strict) as splits:
        typed_dfs = []
        for delivery, (valid, invalid) in zip(deliveries, splits):
            warehouse.insert(delivery.quarantine, invalid, batch=batch_id)
            typed_dfs.append(valid.read(warehouse.spark, delivery.table))
        apply_incremental_batch(warehouse, batch_id, *typed_dfs)


def apply_incremental_batch(
    warehouse: Warehouse, batch_id: str, events: DataFrame, catalog: DataFrame
) -> None:
    """Update the staging tables, the four dimensions and the fact table from a typed batch.

    Unmatched plays from earlier batches are retried against the new catalog records.
    Dimensions are written before the fact table, so readers never see an orphaned songplay.
    To recover from an interrupted run, rerun it with the same ``batch_id``.
    """
    spark = warehouse.spark
    _ensure_unmatched_plays_staged(warehouse)
    run_concurrently(
        spark,
        partial(warehouse.insert, STAGING_EVENTS, events, batch=batch_id),
        partial(warehouse.insert, STAGING_SONGS, catalog, batch=batch_id),
        partial(upsert_users, warehouse, events),
        partial(upsert_catalog, warehouse, catalog),
    )
    full_catalog = warehouse.table(STAGING_SONGS)
    backfill(warehouse, catalog, along=star.matched_songplays(events, full_catalog))
    park_unmatched(warehouse, events, full_catalog)


def _ensure_unmatched_plays_staged(warehouse: Warehouse) -> None:
    """Rebuild the unmatched plays table from staging, once per rebuild of the fact table."""
    fact_version = warehouse.version(SONGPLAYS)
    if warehouse.note(UNMATCHED_PLAYS).get("fact_version") != fact_version:
        staging_dfs = warehouse.table(STAGING_EVENTS), warehouse.table(STAGING_SONGS)
        metadata = {"fact_version": fact_version}
        warehouse.replace(
            UNMATCHED_PLAYS, star.unmatched_plays(*staging_dfs), note=metadata
        )
