"""Distributed listing and reading of directory trees that contain many small files."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.sizing import choose_task_count
from playmart.sources.files import HadoopFileSystem
from playmart.sources.scratch import materialize_observing, create_scratch_folder

_FOLDERS_PER_TASK = 1_000
_FILES_PER_TASK = 50_000
_BATCH_NAMES = 10_000
_BATCH_BYTES = 4 * 2**20


def tasks_can_open(spark: SparkSession, folder: str) -> bool:
    """Check if Arrow can open ``folder``; it supports fewer stores and credentials than Spark."""
    try:
        fs, root = pyarrow.fs.FileSystem.from_uri(
            HadoopFileSystem(spark, folder).arrow_uri(folder)
        )
        return fs.get_file_info(root).type == pyarrow.fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def read_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Read files under ``folder`` as (path, content), skipping hidden and empty ones like Spark.

    Spark's readers collect every file status on the driver before any task starts. Here the
    listing is itself a DataFrame, which is repartitioned across the reading tasks.
    """
    hadoop_fs = HadoopFileSystem(spark, folder)
    root_uri = hadoop_fs.arrow_uri(folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(root_uri)
        is_local = isinstance(fs, pyarrow.fs.LocalFileSystem)
        open_file = (
            partial(open, mode="rb", buffering=0) if is_local else fs.open_input_file
        )
        rows, buffered_bytes = [], 0
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with open_file(root + name) as file:
                if content := file.read():
                    rows.append({"name": name, "content": content})
                    buffered_bytes += len(content)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    names_df, file_count = _list_tree(spark, root_uri)
    # Range-partition by path so that each task touches few folders, regardless of tree size.
    df = names_df.repartitionByRange(
        choose_task_count(spark, file_count, _FILES_PER_TASK), "name"
    )
    files_df = df.sortWithinPartitions("name").mapInArrow(
        read_files, "name string, content binary"
    )
    return files_df.select(
        F.concat(F.lit(hadoop_fs.absolute(folder)), "name").alias("path"), "content"
    )


def _list_tree(spark: SparkSession, root_uri: str) -> tuple[DataFrame, int]:
    """Return relative file paths (``name``) and the file count, using one job per tree level."""

    def list_entries(
        fs: pyarrow.fs.FileSystem, path: str
    ) -> Iterator[tuple[str, bool]]:
        if isinstance(fs, pyarrow.fs.LocalFileSystem):
            # Use scandir because Arrow would stat every file and hold all the results in memory.
            with os.scandir(path) as entries:
                yield from (
                    (e.name, e.is_file()) for e in entries if e.is_file() or e.is_dir()
                )
            return
        for entry in fs.get_file_info(pyarrow.fs.FileSelector(path)):
            if entry.is_file or entry.type == pyarrow.fs.FileType.Directory:
                yield entry.base_name, entry.is_file

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(root_uri)
        for parent in (name for batch in batches for name in batch["name"].to_pylist()):
            for chunk in batched(list_entries(fs, root + parent), _BATCH_NAMES):
                rows = [
                    {"name": f"{parent}/{name}", "is_file": is_file}
                    for name, is_file in chunk
                ]
                yield pa.RecordBatch.from_pylist(rows)

    is_file = F.col("is_file")
    is_hidden = F.substring_index("name", "/", -1).rlike(
        r"\A\.|\A_[^=]*\z|\._COPYING_\z"
    )
    metrics = {"files": F.count_if(is_file), "folders": F.count_if(~is_file)}
    scratch_path = create_scratch_folder(spark, "listing")
    level_dfs = []
    file_count = 0
    folders_df = spark.range(1, numPartitions=1).select(F.lit("").alias("name"))
    while True:
        entries_df = folders_df.mapInArrow(
            list_folders, "name string, is_file boolean"
        ).filter(~is_hidden)
        entries_df, counts = materialize_observing(entries_df, scratch_path, **metrics)
        level_dfs.append(entries_df.filter(is_file).select("name"))
        file_count += counts["files"]
        if not counts["folders"]:
            return reduce(DataFrame.union, level_dfs), file_count
        num_tasks = min(
            counts["folders"],
            choose_task_count(spark, counts["folders"], _FOLDERS_PER_TASK),
        )
        folders_df = entries_df.filter(~is_file).select("name").repartition(num_tasks)
