"""Build the two city reports and export them to CSV."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import truncating_div
from playmart.plans.star import PAID
from playmart.schemas import SONGPLAYS
from playmart.session import run_concurrently
from playmart.sources.csv_files import export_csv
from playmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ReportsFailed(RuntimeError):
    """Raised when reports fail to export; ``errors`` maps each report name to its exception."""

    def __init__(self, errors: dict[str, Exception]):
        super().__init__(f"reports failed: {', '.join(errors)}")
        self.errors = errors


def paid_play_counts(plays: DataFrame) -> DataFrame:
    """Count paid songplays per city. The result is unordered.

    Despite its name, ``listener_count`` counts plays; see ``analytics.audience`` for user
    counts. Paid plays without a location appear as a null city with a count of 0.
    """
    paid_plays = plays.filter(F.col("level") == PAID)
    by_city = paid_plays.groupBy(F.col("location").alias("city"))
    return by_city.agg(F.count("location").alias("listener_count"))


def sort_by_count_desc(counts: DataFrame) -> DataFrame:
    """Sort by count descending, breaking ties by city name so that exports are deterministic."""
    return counts.orderBy(F.desc("listener_count"), F.asc_nulls_last("city"))


def city_totals(counts: DataFrame) -> DataFrame:
    """Return one row with the total ``paid_plays`` and the number of non-null ``cities``."""
    return counts.agg(
        F.sum("listener_count").alias("paid_plays"), F.count("city").alias("cities")
    )


def paid_plays_by_city(plays: DataFrame) -> DataFrame:
    """Return paid songplay counts per city in descending order."""
    return sort_by_count_desc(paid_play_counts(plays))


def avg_plays_per_city(plays: DataFrame) -> DataFrame:
    """Return one row with the truncated average of paid songplays per city; null if no cities."""
    average = truncating_div(F.col("paid_plays"), F.col("cities"))
    return city_totals(paid_play_counts(plays)).select(
        average.alias("avg_play_each_city")
    )


REPORTS = {
    "paid_plays_by_city": paid_plays_by_city,
    "avg_plays_per_city": avg_plays_per_city,
}


def export_reports(
    warehouse: Warehouse, folder: str, reports=REPORTS
) -> dict[str, str]:
    """Export each report on the fact table to ``folder/<name>.csv``; return the paths by name.

    A failed report does not stop the others. ``ReportsFailed`` is raised once all have run.
    """
    plays = warehouse.table(SONGPLAYS)
    paths = {name: f"{folder}/{name}.csv" for name in reports}
    errors: dict[str, Exception] = {}

    def export_report(name: str) -> None:
        try:
            export_csv(reports[name](plays), paths[name])
        except Exception as error:
            log.exception("report %s failed", name)
            errors[name] = error

    run_concurrently(
        warehouse.spark, *[partial(export_report, name) for name in reports]
    )
    if errors:
        raise ReportsFailed(errors)
    return paths
