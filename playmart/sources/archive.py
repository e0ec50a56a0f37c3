"""Unpack archived raw data into landing directories so that a load can be replayed."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.sources.files import HadoopFileSystem

_SAFE_PATH_PATTERN = r"\A(\p{Alnum}[\w-]{0,99}/){0,8}\p{Alnum}[\w-]{0,99}\.json\z"


def unpack_lines(records: DataFrame, output_dir: str, lines_per_file: int = 0) -> str:
    """Write ``raw_text`` as newline-delimited files under ``output_dir``, without a shuffle.

    Lines are independent, so they are not regrouped into their original files. Each task writes
    one file, or rolls over to a new one every ``lines_per_file`` lines if that is set.
    """
    writer = records.select("raw_text").write.option(
        "maxRecordsPerFile", lines_per_file
    )
    writer.text(f"{output_dir}/unpacked", lineSep="\n")
    return output_dir


def unpack_documents(records: DataFrame, output_dir: str) -> str:
    """Write each (file_path, raw_text) record to its own file under an empty ``output_dir``.

    Spark's writers do not support custom file names, so the tasks write the files directly.
    """
    spark = records.sparkSession
    fs = HadoopFileSystem(spark, output_dir)
    fs.make_empty_folder(output_dir)
    root_uri = fs.arrow_uri(output_dir)

    def write_in_place(path: str, content: bytes) -> None:
        # Task attempts write identical bytes without O_TRUNC, so a late attempt cannot lose data.
        with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as output:
            output.write(content)
            if os.fstat(output.fileno()).st_size > len(content):
                output.truncate()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = pyarrow.fs.FileSystem.from_uri(root_uri)
        is_local = isinstance(arrow_fs, pyarrow.fs.LocalFileSystem)
        attempt_id, last_parent = uuid.uuid4().hex, None
        for batch in batches:
            for name, text in zip(*batch.to_pydict().values()):
                path = f"{root}/{name}"
                parent = path.rsplit("/", 1)[0]
                if parent != last_parent:
                    arrow_fs.create_dir(last_parent := parent)
                if is_local:
                    write_in_place(path, text.encode())
                    continue
                # Readers skip dotfiles, so a failed task attempt never exposes a partial record.
                with arrow_fs.open_output_stream(
                    f"{parent}/.{attempt_id}", compression=None
                ) as output:
                    output.write(text.encode())
                arrow_fs.move(f"{parent}/.{attempt_id}", path)
            yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})

    documents = records.select(
        _sanitize_path(F.col("file_path")).alias("name"), "raw_text"
    )
    # File creation is serialized per directory, so range-partition by path to reduce contention.
    partitioned = documents.repartitionByRange(
        spark.sparkContext.defaultParallelism, "name"
    )
    # Create files one directory at a time, in the order they will be read.
    ordered = partitioned.sortWithinPartitions("name")
    ordered.mapInArrow(write_files, "files bigint").write.format("noop").mode(
        "append"
    ).save()
    return output_dir


def _sanitize_path(path: Column) -> Column:
    """Return ``path`` if it is safe, otherwise a name derived from its hash.

    Paths come from untrusted data and could escape the output directory, be hidden from Spark's
    readers, or be invalid on the file system.
    """
    hashed = F.concat(F.lit("renamed.d/"), F.sha2(path, 256), F.lit(".json"))
    return F.when(path.rlike(_SAFE_PATH_PATTERN), path).otherwise(hashed)
