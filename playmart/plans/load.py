"""Load raw JSON into the staging tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.schemas import TableSpec
from playmart.session import run_concurrently
from playmart.sources.json_records import parse_records, read_documents, read_lines
from playmart.sources.json_streams import read_objects
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import StagedWrite, Warehouse


class BadRecord(ValueError):
    """Raised when a strict load finds a record that does not conform to the table schema."""


@dataclass(frozen=True)
class StagingBatch:
    """Parsed records, with a target table for valid rows and a quarantine table for rejects."""

    parsed: DataFrame
    table: TableSpec
    quarantine: TableSpec


def log_records(records: DataFrame, json_paths: Sequence[str]) -> StagingBatch:
    """Parse log records, mapping ``json_paths`` to the staging columns by position."""
    parsed = parse_records(records, schemas.STAGING_EVENTS.schema, json_paths)
    return StagingBatch(parsed, schemas.STAGING_EVENTS, schemas.REJECTED_EVENTS)


def read_log_files(
    spark: SparkSession, folder: str, json_paths: Sequence[str], multiline: bool = False
) -> StagingBatch:
    """Read activity logs recursively from ``folder``: JSON Lines, or any layout if multiline."""
    records = (
        read_objects(spark, folder) if multiline else read_lines(spark.read, folder)
    )
    return log_records(records, json_paths)


def read_catalog_files(spark: SparkSession, folder: str) -> StagingBatch:
    """Read the song catalog: one JSON object per file, with keys matching the staging columns."""
    parsed = parse_records(read_documents(spark, folder), schemas.STAGING_SONGS.schema)
    return StagingBatch(parsed, schemas.STAGING_SONGS, schemas.REJECTED_SONGS)


@contextmanager
def sorted_out(
    warehouse: Warehouse, delivery: StagingBatch
) -> Iterator[tuple[StagedWrite, StagedWrite]]:
    """Split a batch into staged writes of valid and rejected records, parsing it only once."""
    is_valid = F.col("reason").isNull()
    error_cols = {
        name: F.when(~is_valid, F.col(name)) for name in ("file_path", "raw_text")
    }
    with warehouse.split(
        delivery.parsed.withColumns(error_cols), is_valid
    ) as staged_writes:
        yield staged_writes


@contextmanager
def all_sorted_out(
    warehouse: Warehouse, deliveries: Sequence[StagingBatch], strict: bool = False
) -> Iterator[list[tuple[StagedWrite, StagedWrite]]]:
    """Run ``sorted_out`` on batches concurrently. ``strict`` raises on the first bad record."""
    with ExitStack() as stack:
        jobs = [
            partial(stack.enter_context, sorted_out(warehouse, batch))
            for batch in deliveries
        ]
        staged_writes = run_concurrently(warehouse.spark, *jobs)
        for batch, (_valid, rejected) in zip(deliveries, staged_writes):
            if strict and (
                record := rejected.read(warehouse.spark, batch.quarantine).first()
            ):
                detail = (
                    f" in column {record.column_name}" if record.column_name else ""
                )
                raise BadRecord(
                    f"{record.reason}{detail} of {record.file_path}: {record.raw_text}"
                )
        yield staged_writes


def load_staging(
    warehouse: Warehouse, *deliveries: StagingBatch, strict: bool = False
) -> None:
    """Overwrite each batch's staging and quarantine tables, keeping the raw text of rejects.

    With ``strict``, a bad record in any batch raises ``BadRecord`` and no table is modified.
    """
    with all_sorted_out(warehouse, deliveries, strict) as staged_writes:
        for batch, (valid, rejected) in zip(deliveries, staged_writes):
            warehouse.replace(batch.quarantine, rejected)
            warehouse.replace(batch.table, valid)


def load_numbered_log(
    warehouse: Warehouse, folder: str, json_paths: Sequence[str], strict: bool = False
) -> DataFrame:
    """Load log files of any layout, and return the loaded rows with file_path and record_no."""
    batch = read_log_files(warehouse.spark, folder, json_paths, multiline=True)
    is_valid = F.col("reason").isNull()
    parsed = materialize(
        batch.parsed.withColumn("raw_text", F.when(~is_valid, F.col("raw_text")))
    )
    load_staging(warehouse, replace(batch, parsed=parsed), strict=strict)
    return parsed.filter(is_valid).select(
        "file_path", "record_no", *batch.table.column_names
    )


def replace_staging_tables(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> None:
    """Overwrite both staging tables with already typed DataFrames."""
    warehouse.create_schemas()
    run_concurrently(
        warehouse.spark,
        partial(warehouse.replace, schemas.STAGING_EVENTS, events),
        partial(warehouse.replace, schemas.STAGING_SONGS, catalog),
    )
