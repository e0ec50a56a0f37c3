"""Standalone queries that run each reader, writer and catalog operation on an input folder.

Each isolates one step of the warehouse jobs for inspection or benchmarking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.plans import load, reports, star
from playmart.plans.queries import staged_songplays, unpack_catalog, unpack_log
from playmart.quality.raw import parse_log_lines
from playmart.sources import csv_files
from playmart.sources.dataset import Dataset
from playmart.sources.json_records import NOT_AN_OBJECT
from playmart.sources.scratch import materialize, create_scratch_folder
from playmart.sources.warehouse import Warehouse, scratch_warehouse


def _select_valid_rows(batch: load.StagingBatch) -> DataFrame:
    return batch.parsed.filter(F.col("reason").isNull()).select(
        *batch.table.column_names
    )


def _describe_tables(warehouse: Warehouse, step: str) -> DataFrame:
    return materialize(warehouse.describe().select(F.lit(step).alias("step"), "*"))


def load_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log files as typed rows, mapping columns by their JSON paths."""
    dataset = Dataset(spark, data_dir)
    return _select_valid_rows(
        load.read_log_files(spark, unpack_log(dataset), dataset.json_paths)
    )


def load_json_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw catalog files as typed rows, matching JSON keys to columns by name."""
    return _select_valid_rows(
        load.read_catalog_files(spark, unpack_catalog(Dataset(spark, data_dir)))
    )


def load_coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw log object to the schema and report the first column that failed to cast."""
    dataset = Dataset(spark, data_dir)
    spec = schemas.STAGING_EVENTS
    parsed_df = parse_log_lines(dataset.log_records, dataset.json_paths)
    objects_df = parsed_df.filter(~F.col("reason").eqNullSafe(NOT_AN_OBJECT))
    return objects_df.select("file_path", "line_no", "column_name", *spec.column_names)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the song catalog and query it by unqualified table name in the staging schema."""
    with scratch_warehouse(spark) as warehouse:
        warehouse.replace(schemas.STAGING_SONGS, Dataset(spark, data_dir).songs)
        return warehouse.sql("SELECT * FROM staging_songs", schema="staging")


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs table after two inserts, the second with a partial column list."""
    dataset = Dataset(spark, data_dir)
    spec = schemas.SONGS
    with scratch_warehouse(spark) as warehouse:
        warehouse.insert(spec, star.song_records(dataset.songs), spec.column_names)
        titles_df = star.song_records(dataset.incoming_songs).select("title", "song_id")
        warehouse.insert(spec, titles_df, ["title", "song_id"])
        return warehouse.table(spec)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the city report to a single CSV file and read it back with each record's position."""
    report_df = reports.paid_plays_by_city(staged_songplays(Dataset(spark, data_dir)))
    path = f"{create_scratch_folder(spark, 'reports')}/report.csv"
    csv_files.export_csv(report_df, path)
    return csv_files.read_csv(spark, path, report_df.schema)


def schema_create_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables after rerunning creation of populated schemas, and after dropping them."""
    dataset = Dataset(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        load.replace_staging_tables(warehouse, dataset.events, dataset.songs)
        warehouse.create_schemas()
        created_df = _describe_tables(warehouse, "created")
        warehouse.drop_schemas()
        return created_df.union(_describe_tables(warehouse, "dropped"))


def table_create_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables after creating missing ones, and after dropping the star schema tables."""
    dataset = Dataset(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        load.replace_staging_tables(warehouse, dataset.events, dataset.songs)
        warehouse.create_tables()
        created_df = _describe_tables(warehouse, "created")
        warehouse.drop_tables(schemas.STAR_TABLES)
        return created_df.union(_describe_tables(warehouse, "dropped"))
