"""The typed event log, partitioned by date so that range queries avoid a full scan of staging."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions.times import datetime_to_ms, to_day
from playmart.schemas import DATE, STAGING_EVENTS, TableSpec, columns
from playmart.sources.scratch import temporary_folder
from playmart.sources.warehouse import Warehouse

EVENTS_BY_DAY = TableSpec(
    "staging.events_by_day",
    StructType([*STAGING_EVENTS.schema, *columns(event_date=DATE)]),
    partitioned_by="event_date",
)


def append_batch(warehouse: Warehouse, events: DataFrame) -> None:
    """Atomically append ``events`` as new files, partitioned by UTC date.

    Timestamps that are null or outside the years 1 to 9999 go to the null partition, so that
    invalid values do not each create a partition.
    """
    is_valid_ts = F.col("ts").between(
        datetime_to_ms(datetime.min), datetime_to_ms(datetime.max)
    )
    dated_events = events.withColumn("event_date", F.when(is_valid_ts, to_day("ts")))
    warehouse.partitioned(EVENTS_BY_DAY).write(dated_events)


def append_daily_batches(warehouse: Warehouse, events: DataFrame) -> None:
    """Append a backlog of events as one batch per ``arrived_at`` date.

    ``events`` is computed once, and each batch then reads only its own partition.
    """
    arrivals = events.select(
        *STAGING_EVENTS.column_names, F.to_date("arrived_at").alias("arrived")
    )
    with temporary_folder(warehouse.spark, "deliveries") as folder:
        arrivals.write.partitionBy("arrived").parquet(folder)
        staged = warehouse.spark.read.schema(arrivals.schema).parquet(folder)
        for (day,) in staged.select("arrived").distinct().orderBy("arrived").collect():
            append_batch(warehouse, staged.filter(F.col("arrived").eqNullSafe(day)))
