"""Erasure of user data from every table that contains it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import parse_number
from playmart.functions.times import datetime_to_ms
from playmart.maintenance.tables import ALL_TABLES, require_no_pending_batches
from playmart.operators.joins import enrich, except_distinct
from playmart.operators.sizing import broadcast_budget_bytes, total_bytes
from playmart.schemas import BIGINT, REJECTED_EVENTS, SONGPLAYS, TIME, USERS, TableSpec
from playmart.session import run_concurrently
from playmart.sources.scratch import materialize_observing, temporary_folder
from playmart.sources.warehouse import Warehouse

_USER_COLUMNS = ("user_id", "userid")


@dataclass(frozen=True)
class _KeyList:
    """Materialized keys to delete, in column ``_key``, with size flags observed during the write."""

    rows: DataFrame
    is_empty: bool
    fits: bool

    @classmethod
    def store(cls, df: DataFrame, folder: str) -> _KeyList:
        keys_df = df.toDF("_key")
        rows, metrics = materialize_observing(
            keys_df, folder, rows=F.count("*"), bytes=total_bytes(keys_df)
        )
        return cls(
            rows,
            is_empty=metrics["rows"] == 0,
            fits=metrics["bytes"] <= broadcast_budget_bytes(rows),
        )


def find_dormant_users(events: DataFrame, since: datetime) -> DataFrame:
    """Return the ``user_id`` of each user in the log with no event at or after ``since``."""
    last_activity_df = (
        events.filter("userid IS NOT NULL")
        .groupBy("userid")
        .agg(F.max("ts").alias("ts"))
    )
    is_dormant = F.col("ts").isNull() | (F.col("ts") < datetime_to_ms(since))
    return last_activity_df.filter(is_dormant).select(F.col("userid").alias("user_id"))


def erase_users(
    warehouse: Warehouse, users: DataFrame, log_key: str = "userId"
) -> list[str]:
    """Erase each ``user_id`` in ``users`` and return the folders that may still contain their data.

    Deletes their rows from staging, the star schema, and every ledger and live table, along with
    time dimension rows that no songplay references. Rows without a user, the remaining ids, and
    anonymous aggregates are unchanged. Tables and partitions with no matches are not rewritten.
    The job is idempotent and must be rerun if interrupted. Concurrent writers are not supported.

    Replaced files are deleted if this ``warehouse`` instance wrote them. The library never deletes
    files from earlier runs: **erasure is complete only once the returned folders are deleted.**
    Raw logs, mounted files and published releases are out of scope and left untouched.

    Args:
        users: the users to erase, in any number; nulls and duplicates are ignored.
        log_key: the JSON key that holds the user id in a quarantined log record.
    """
    user_tables = [
        (t, F.col(c)) for t in ALL_TABLES for c in _USER_COLUMNS if c in t.column_names
    ]
    user_tables.append((REJECTED_EVENTS, _extract_user_id(log_key)))
    affected_tables = [*(spec for spec, _ in user_tables), TIME]
    require_no_pending_batches(warehouse, *affected_tables)
    with temporary_folder(warehouse.spark, "erasure") as folder:
        user_ids = users.select(F.col("user_id").cast("bigint")).filter(
            "user_id IS NOT NULL"
        )
        user_ids = _KeyList.store(user_ids.distinct(), folder)
        jobs = {
            spec.name: partial(_delete_by_keys, warehouse, spec, key, user_ids)
            for spec, key in user_tables
        }
        # Delete from the dimensions last, so readers never see an orphaned songplay.
        dimension_jobs = jobs.pop(USERS.name), partial(
            _delete_unused_times, warehouse, folder
        )
        run_concurrently(warehouse.spark, *jobs.values())
        run_concurrently(warehouse.spark, *dimension_jobs)
    warehouse.prune(*affected_tables)
    return warehouse.leftovers(*affected_tables) + warehouse.abandoned_drafts()


def _extract_user_id(log_key: str) -> Column:
    """Extract the id after a record's last ``log_key``, ignoring case, even from malformed JSON."""
    pattern = rf'(?i)"\Q{log_key}\E"\s*:\s*"?\s*([-+.\de]+)'
    matches = F.regexp_extract_all("raw_text", F.lit(pattern))
    return parse_number(F.try_element_at(matches, F.lit(-1)), BIGINT)


def _delete_unused_times(warehouse: Warehouse, folder: str) -> None:
    if warehouse.exists(TIME) and warehouse.exists(SONGPLAYS):
        unused_df = except_distinct(
            warehouse.table(TIME).select("start_time"), warehouse.table(SONGPLAYS)
        )
        time_keys = _KeyList.store(unused_df, folder)
        _delete_by_keys(
            warehouse, TIME, F.col("start_time"), time_keys, are_its_own=True
        )


def _delete_by_keys(
    warehouse: Warehouse,
    spec: TableSpec,
    key: Column,
    listed: _KeyList,
    are_its_own: bool = False,
) -> None:
    """Delete any rows whose ``key`` is in ``listed``.

    Args:
        are_its_own: whether the keys came from this table, so the match check can be skipped.
    """
    if listed.is_empty or not warehouse.exists(spec):
        return

    def filter_by_keys(df: DataFrame, how: str) -> DataFrame:
        keyed_df = df.withColumn("_key", key)
        return enrich(keyed_df, listed.rows, ["_key"], how, spread_by=df.columns).drop(
            "_key"
        )

    if spec.partitioned_by:
        table = warehouse.partitioned(spec)
        if affected_partitions := table.partitions_in(
            filter_by_keys(table.read_with_superseded(), "left_semi")
        ):
            table.rewrite(
                filter_by_keys(table.read(affected_partitions), "left_anti"),
                affected_partitions,
            )
        return
    existing_df = warehouse.table_with_hidden(spec)
    # take stops at the first split with a match, whereas isEmpty would open every split.
    if are_its_own or filter_by_keys(existing_df, "left_semi").select(F.lit(1)).take(1):
        # A broadcast join preserves the day or bucket layout, so no repartition is needed.
        repartition_fn = (lambda df: df) if listed.fits else None
        warehouse.rewrite(
            spec, filter_by_keys(existing_df, "left_anti"), repartition_fn
        )
