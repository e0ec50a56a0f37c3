"""Incrementally maintained report of paid plays by city."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.incremental.fact import (
    SONGPLAYS_BY_DAY,
    dated_songplays,
    get_play_probe_keys,
)
from playmart.incremental.ledger import Ledger
from playmart.plans.reports import paid_play_counts
from playmart.plans.star import PAID
from playmart.schemas import BIGINT, TEXT, TableSpec, columns
from playmart.sources.warehouse import Warehouse

CITY_REPORT = TableSpec("dwh.city_report", columns(city=TEXT, listener_count=BIGINT))
CITY_REPORT_LEDGER = replace(SONGPLAYS_BY_DAY, name="dwh.city_report_ledger")


def refresh_city_report(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> None:
    """Update the report with the paid songplays in ``events`` that have not been counted yet."""
    warehouse.create_tables([CITY_REPORT])
    paid_events = events.filter(F.col("level") == PAID)
    ledger = Ledger(warehouse, CITY_REPORT_LEDGER)
    ledger.add(dated_songplays(paid_events, catalog), get_play_probe_keys(paid_events))
    if changes := ledger.news_since(warehouse.note(CITY_REPORT)):
        combined = warehouse.table(CITY_REPORT).unionByName(
            paid_play_counts(changes.rows)
        )
        merged = combined.groupBy("city").agg(
            F.sum("listener_count").alias("listener_count")
        )
        warehouse.replace(CITY_REPORT, merged, note=changes.note)
    ledger.compact()
