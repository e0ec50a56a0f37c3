"""End-to-end ETL jobs, from raw files to the star schema and its reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from playmart.plans.build import StarBuild
from playmart.plans.load import (
    StagingBatch,
    read_catalog_files,
    load_staging,
    read_log_files,
)
from playmart.plans.reports import export_reports
from playmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RawSources:
    """Raw JSON locations, and the JSON paths that map log fields to staging columns.

    Set ``multiline`` if log objects may span multiple lines or share a line.
    """

    log_folder: str
    json_paths: Sequence[str]
    catalog_folder: str
    multiline: bool = False

    def deliveries(self, spark: SparkSession) -> tuple[StagingBatch, StagingBatch]:
        return (
            read_log_files(spark, self.log_folder, self.json_paths, self.multiline),
            read_catalog_files(spark, self.catalog_folder),
        )


def load_raw(warehouse: Warehouse, sources: RawSources, strict: bool = False) -> None:
    """Overwrite both staging tables from the raw files."""
    load_staging(warehouse, *sources.deliveries(warehouse.spark), strict=strict)


def full_refresh(
    warehouse: Warehouse,
    sources: RawSources,
    *,
    strict: bool = False,
    compat: bool = False,
    buckets: int | None = None,
) -> None:
    """Load the staging tables and rebuild the star schema from them.

    Every table is fully overwritten, so reruns never duplicate rows, even after an interruption.
    """
    load_raw(warehouse, sources, strict)
    StarBuild(warehouse, compat, buckets).run()


def rebuild_and_report(
    warehouse: Warehouse, sources: RawSources, report_folder: str, **options
) -> dict[str, str]:
    """Reset the warehouse, run ``full_refresh`` with ``options``, and export both reports."""
    warehouse.reset()
    full_refresh(warehouse, sources, **options)
    return export_reports(warehouse, report_folder)
