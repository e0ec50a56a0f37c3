"""Upserts for the user, song and artist dimensions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.plans import star
from playmart.plans.build import is_compat
from playmart.schemas import ARTISTS, SONGS, USERS, TableSpec
from playmart.session import run_concurrently
from playmart.sources.warehouse import Warehouse


def upsert_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert users from a batch of events and return every user with its ``change`` type.

    Each existing row keeps its play timestamp, so existing and incoming rows are ranked by the
    same rule. The result matches a full rebuild without reading the event history.
    """
    _require_unique_keys(warehouse, USERS)
    before = warehouse.table_with_hidden(USERS)
    merged = star.latest_versions(before.unionByName(star.user_versions(events)))
    warehouse.replace(USERS, merged, buckets=warehouse.buckets(USERS))
    return with_change_type(warehouse.table(USERS), before, USERS)


def upsert_catalog(
    warehouse: Warehouse, delivery: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert catalog records into songs and artists, and return both with a ``change`` column.

    An incoming record overwrites the entire row with the same id. No rows are deleted.
    """
    songs, artists = run_concurrently(
        warehouse.spark,
        partial(_upsert, warehouse, SONGS, star.songs(delivery)),
        partial(_upsert, warehouse, ARTISTS, star.artists(delivery)),
    )
    return songs, artists


def with_change_type(after: DataFrame, before: DataFrame, spec: TableSpec) -> DataFrame:
    """Mark each dimension row as inserted, updated or unchanged relative to ``before``."""
    values = F.struct(*[name for name in spec.column_names if name != spec.key])
    joined = after.join(
        before.select(spec.key, values.alias("_before")), spec.key, "left"
    )
    change_type = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(F.col("_before").eqNullSafe(values), "unchanged")
        .otherwise("updated")
    )
    return joined.select(*spec.column_names, change_type.alias("change"))


def _upsert(warehouse: Warehouse, spec: TableSpec, delivered: DataFrame) -> DataFrame:
    _require_unique_keys(warehouse, spec)
    before = warehouse.table(spec)
    warehouse.replace(
        spec, before.join(delivered, spec.key, "left_anti").unionByName(delivered)
    )
    return with_change_type(warehouse.table(spec), before, spec)


def _require_unique_keys(warehouse: Warehouse, spec: TableSpec) -> None:
    if is_compat(warehouse, spec):
        raise ValueError(
            f"{spec.name} was built in compatibility mode, so its keys may repeat"
        )
