"""Maintenance jobs as standalone queries, each of which populates its own scratch warehouse."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.incremental.event_log import EVENTS_BY_DAY, append_daily_batches
from playmart.maintenance.compaction import compact_table, get_file_stats
from playmart.maintenance.erasure import find_dormant_users, erase_users
from playmart.operators.joins import lookup_join
from playmart.plans import load
from playmart.plans.build import StarBuild
from playmart.sources.dataset import Dataset
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse, scratch_warehouse

ACTIVE_SINCE = datetime(2024, 12, 16)


def user_erasure(
    spark: SparkSession, data_dir: str, since: datetime = ACTIVE_SINCE
) -> DataFrame:
    """Erase dormant users from a warehouse and report the number of rows deleted per table."""
    dataset = Dataset(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        load.replace_staging_tables(warehouse, dataset.events, dataset.songs)
        StarBuild(warehouse).run()
        before_df = materialize(
            _count_rows_and_users(warehouse).select(
                "table_name", F.col("rows").alias("earlier")
            )
        )
        erase_users(
            warehouse,
            find_dormant_users(warehouse.table(schemas.STAGING_EVENTS), since),
        )
        after_df = _count_rows_and_users(warehouse)
    return before_df.join(after_df, "table_name").selectExpr(
        "table_name",
        "earlier AS rows_before",
        "earlier - rows AS rows_erased",
        "rows AS rows_after",
        "users AS users_after",
    )


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log in daily batches, compact it, and report row and file counts per date."""
    dataset = Dataset(spark, data_dir)
    events_df = load.log_records(dataset.log_records, dataset.json_paths).parsed.filter(
        "reason IS NULL"
    )
    with scratch_warehouse(spark) as warehouse:
        append_daily_batches(warehouse, events_df)
        before_df = materialize(get_file_stats(warehouse, EVENTS_BY_DAY))
        compact_table(warehouse, EVENTS_BY_DAY)
        after_df = get_file_stats(warehouse, EVENTS_BY_DAY)
        compacted_df = warehouse.partitioned(EVENTS_BY_DAY).read()
    daily_counts_df = compacted_df.groupBy("event_date").agg(
        F.count("*").alias("row_count"), F.count_distinct("userid").alias("users")
    )
    date_expr = "date(part) AS event_date"
    before_df = before_df.selectExpr(
        date_expr, "folders AS deliveries", "files AS files_before"
    )
    after_df = after_df.selectExpr(date_expr, "files AS files_after")
    return lookup_join(
        lookup_join(daily_counts_df, before_df, "event_date"), after_df, "event_date"
    )


def _count_rows_and_users(warehouse: Warehouse) -> DataFrame:
    """Count the rows and distinct users in the four core tables affected by erasure."""
    user_counts = [
        (schemas.STAGING_EVENTS, F.count_distinct("userid")),
        (schemas.SONGPLAYS, F.count_distinct("user_id")),
        (schemas.USERS, F.count_distinct("user_id")),
        (schemas.TIME, F.lit(None).cast("bigint")),
    ]
    count_dfs = [
        warehouse.table(t).agg(F.lit(t.table_name), F.count("*"), n)
        for t, n in user_counts
    ]
    return reduce(DataFrame.union, count_dfs).toDF("table_name", "rows", "users")
