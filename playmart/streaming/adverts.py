"""Attribution of upgrades to the adverts that the user heard within a lookback window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.analytics.engagement import SUBMIT_UPGRADE_PAGE
from playmart.analytics.sessions import ADVERT_PAGE
from playmart.functions.numbers import floor_div
from playmart.functions.times import DAY_MS, HOUR_MS, to_day, to_time
from playmart.incremental.ledger import Ledger, shift_days
from playmart.plans.star import drop_null_rows
from playmart.schemas import BIGINT, DATE, TEXT, TIMESTAMP, TableSpec, columns
from playmart.sources.warehouse import Warehouse
from playmart.streaming.live_table import LiveTable

ADVERT_UPGRADES = TableSpec(
    "dwh.advert_upgrades",
    columns(
        user_id=BIGINT,
        upgrade_time=TIMESTAMP,
        advert_time=TIMESTAMP,
        lead_ms=BIGINT,
        day=DATE,
    ),
    partitioned_by="day",
)
REQUESTS = TableSpec(
    "dwh.advert_upgrades_ledger",
    columns(user_id=BIGINT, ts=BIGINT, page=TEXT, day=DATE),
    partitioned_by="day",
)


def attribute_upgrades_to_adverts(requests: DataFrame, lookback_ms: int) -> DataFrame:
    """Left join each upgrade to the user's adverts in the preceding ``lookback_ms``.

    This is a range join on time bins of that length. Each advert is replicated to its own bin and
    the next, so upgrades are compared only with nearby adverts and hot keys are spread over tasks.
    """
    requests = requests.distinct()
    time_bin = floor_div(F.col("ts"), lookback_ms)
    upgrades = requests.filter(F.col("page") == SUBMIT_UPGRADE_PAGE).withColumn(
        "slot", time_bin
    )
    adverts = requests.filter(F.col("page") == ADVERT_PAGE).select(
        F.col("user_id").alias("heard_by"),
        F.col("ts").alias("heard_at"),
        F.explode(F.array(time_bin, time_bin + 1)).alias("offered_to"),
    )
    lead_ms = F.col("ts") - F.col("heard_at")
    join_condition = [
        F.col("user_id") == F.col("heard_by"),
        F.col("slot") == F.col("offered_to"),
        lead_ms.between(0, lookback_ms),
    ]
    return upgrades.join(adverts, join_condition, "left").select(
        "user_id",
        to_time("ts").alias("upgrade_time"),
        to_time("heard_at").alias("advert_time"),
        lead_ms.alias("lead_ms"),
        "day",
    )


class AdvertUpgrades(LiveTable):
    """Attributions partitioned by upgrade day. A late advert replaces a null attribution."""

    def __init__(self, warehouse: Warehouse, lookback_ms: int = HOUR_MS):
        if not 0 < lookback_ms <= DAY_MS:
            raise ValueError("the lookback must be positive and at most a day")
        super().__init__(warehouse)
        self.lookback_ms = lookback_ms
        self.ledger = Ledger(self.warehouse, REQUESTS)
        self.links = self.warehouse.partitioned(ADVERT_UPGRADES)

    def prepare(self, stream: DataFrame) -> DataFrame:
        filtered_df = stream.filter(
            F.col("page").isin(ADVERT_PAGE, SUBMIT_UPGRADE_PAGE)
        )
        requests = filtered_df.select(
            F.col("userid").alias("user_id"), "ts", "page", to_day("ts").alias("day")
        )
        return drop_null_rows(requests, "user_id", "day")

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        self.ledger.record(batch.distinct())
        if changes := self.ledger.news_since(self.links.note()):
            # A new advert can match the next day's upgrades; recomputing a day needs the prior day.
            days = changes.days | shift_days(changes.days, 1)
            attributions = attribute_upgrades_to_adverts(
                self.ledger.read(days | shift_days(days, -1)), self.lookback_ms
            )
            self.links.write(
                attributions.filter(self.links.within(days)), days, changes.note
            )
        self.ledger.compact()

    def read(self) -> DataFrame:
        return self.links.read().drop("day")
