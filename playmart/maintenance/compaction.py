"""Compaction of the small files that incremental loads leave in a table."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.maintenance.tables import require_no_pending_batches
from playmart.operators.joins import lookup_join
from playmart.schemas import BIGINT, TEXT, TableSpec, columns
from playmart.sources import layouts
from playmart.sources.tables import NULL_PARTITION, Partition, create_empty_df
from playmart.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 2**20


def get_file_stats(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return the file count, size and folder count per partition, without opening any file.

    ``part`` is the day, shard or bucket as a string, or null if the table has none of these.
    """
    files_df = create_empty_df(warehouse.spark, columns(path=TEXT, length=BIGINT))
    if folders := warehouse.folders(spec):
        reader = warehouse.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(folders)
    file_partition, _row_partition = _partition_columns(spec, warehouse.buckets(spec))
    return files_df.groupBy(file_partition.cast("string").alias("part")).agg(
        F.count("*").alias("files"),
        F.sum("length").alias("bytes"),
        F.count_distinct(F.regexp_replace("path", "[^/]*$", "")).alias("folders"),
    )


def compact_table(
    warehouse: Warehouse, spec: TableSpec, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact each partition or bucket to at most ``ceil(size / target_bytes)`` files.

    Rows and layout are preserved, and the new files become visible only once all are written. In a
    partitioned table, only partitions with too many files are rewritten. Any other table has a
    single catalog location, so it is fully rewritten if any part of it needs compaction. Mounted
    files are externally managed and left untouched. Concurrent writers are not supported.

    Replaced files are deleted if this ``warehouse`` instance wrote them. Unreferenced folders from
    earlier runs are returned for a retention job to clean up.
    """
    if target_bytes < 1:
        raise ValueError("target_bytes must be positive")
    require_no_pending_batches(warehouse, spec)
    file_stats = (
        []
        if "mounted" in warehouse.note(spec)
        else get_file_stats(warehouse, spec).collect()
    )
    target_counts = {
        p.part: min(p.files, math.ceil(p.bytes / target_bytes)) for p in file_stats
    }
    to_compact = {
        p.part: target_counts[p.part]
        for p in file_stats
        if p.files > target_counts[p.part]
    }
    _file_partition, row_partition = _partition_columns(spec, warehouse.buckets(spec))
    if to_compact and spec.partitioned_by:
        table = warehouse.partitioned(spec)
        table.rewrite(
            table.read(to_compact),
            to_compact,
            partial(_repartition_for_files, row_partition, to_compact),
        )
    elif to_compact:
        rows = warehouse.table_with_hidden(spec)
        warehouse.rewrite(
            spec, rows, partial(_repartition_for_files, row_partition, target_counts)
        )
    warehouse.prune(spec)
    return warehouse.leftovers(spec)


def _partition_columns(spec: TableSpec, buckets: int | None) -> tuple[Column, Column]:
    """Return expressions that derive the partition from a file's ``path`` and from a row."""
    path_partition = F.nullif(
        F.regexp_extract("path", "=([^/=]*)/[^/]*$", 1), F.lit(NULL_PARTITION)
    )
    if spec.partitioned_by:
        return path_partition, F.col(spec.partitioned_by)
    if buckets:
        return layouts.extract_bucket_number("path"), layouts.bucket_number(
            spec.placed_by, buckets
        )
    if spec.filed_by:
        return path_partition, layouts.day_number(spec)
    return F.lit(None), F.lit(None)


def _repartition_for_files(
    part: Column, files: Mapping[Partition, int], rows: DataFrame
) -> DataFrame:
    """Distribute each partition's rows evenly over as many tasks as its count in ``files``."""
    *task_offsets, num_tasks = accumulate(files.values(), initial=0)
    partitions = pa.array(list(files), pa.string())
    task_ranges = pa.table(
        {"_part": partitions, "_first": task_offsets, "_files": list(files.values())}
    )
    # The input file and block offset distinguish duplicate rows and are stable across task retries.
    salt = F.xxhash64(*rows.columns, F.input_file_name(), F.input_file_block_start())
    salted_df = rows.withColumns({"_part": part.cast("string"), "_spread": salt})
    assigned_df = lookup_join(
        salted_df, F.broadcast(rows.sparkSession.createDataFrame(task_ranges)), "_part"
    )
    task_id = F.col("_first") + F.pmod("_spread", "_files")
    return assigned_df.repartitionById(num_tasks, task_id.cast("int")).select(
        *rows.columns
    )
