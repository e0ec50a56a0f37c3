"""Read concatenated JSON, where objects may span multiple lines or share a line.

Files are split into byte ranges that tasks stream independently. This works because a newline
never occurs inside a JSON string, and two adjacent objects with no comma between them cannot be
nested. The first such object boundary after a newline is therefore a split point that the tasks
on both sides agree on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.session import get_shuffle_partitions
from playmart.sources.scratch import materialize
from playmart.sources.task_files import open_file, ship_package

_TO_NEXT_BRACE = re.compile(rb'(?:[^"{}]++|"(?:[^"\\\n]++|\\.)*+"?+)*+[{}]')
_BLOCK_BYTES = 2**20
_RANGE_RECORD_SCHEMA = "file_path string, start bigint, number bigint, raw_text string"


def read_objects(
    spark: SparkSession, folder: str, range_bytes: int = 64 * 2**20
) -> DataFrame:
    """Read the objects in uncompressed files under ``folder`` as (file_path, record_no, raw_text).

    ``record_no`` is the object's 1-based position in its file. Truncated objects and text between
    objects get a null ``record_no``. A file with no newlines is streamed by a single task.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    range_starts = F.explode(F.sequence(F.lit(0), F.col("length"), F.lit(range_bytes)))
    ranges_df = files_df.select("_metadata.file_path", range_starts.alias("start"))

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_range(
                byte_range["file_path"], byte_range["start"], range_bytes
            )

    ship_package(spark)
    repartitioned_df = ranges_df.repartition(get_shuffle_partitions(spark))
    records_df = materialize(
        repartitioned_df.mapInArrow(read_ranges, _RANGE_RECORD_SCHEMA)
    )
    counts_df = records_df.groupBy("file_path", "start").agg(
        F.count("number").alias("objects")
    )
    cumsum = F.sum("objects").over(Window.partitionBy("file_path").orderBy("start"))
    offsets_df = counts_df.select(
        "file_path", "start", (cumsum - F.col("objects")).alias("earlier")
    )
    joined_df = lookup_join(records_df, offsets_df, ["file_path", "start"])
    return joined_df.selectExpr(
        "file_path", "earlier + number AS record_no", "raw_text"
    )


def _read_range(path: str, start: int, size: int) -> Iterator[pa.RecordBatch]:
    with open_file(path) as source:
        begin, count = _find_range_boundary(source, start, start + size), 0
        end = (
            begin
            if begin == source.size()
            else _find_range_boundary(source, start + size, source.size())
        )
        for records in batched(_pieces(source, begin, end), 4096):
            numbers = [
                (count := count + 1) if is_complete else None
                for is_complete, _ in records
            ]
            columns = {
                "file_path": [path] * len(records),
                "start": [start] * len(records),
                "number": pa.array(numbers, pa.int64()),
                "raw_text": [text.decode(errors="replace") for _, text in records],
            }
            yield pa.record_batch(columns)


def _split_at_braces(source: pa.NativeFile, start: int, stop: int) -> Iterator[bytes]:
    """Yield byte chunks split after each unquoted brace. ``start`` must be outside any string."""
    remainder = b""
    while start < stop:
        block = source.read_at(
            min(max(_BLOCK_BYTES, len(remainder)), stop - start), start
        )
        if not block:
            raise EOFError("the file shrank while it was read")
        data = remainder + block
        position = 0
        start = start + len(block)
        while match := _TO_NEXT_BRACE.match(data, position):
            yield match[0]
            position = match.end()
        remainder = data[position:]
    # Append a space so that a truncated string ending in a brace does not close an object.
    yield remainder + b" "


def _find_range_boundary(source: pa.NativeFile, start: int, stop: int) -> int:
    """Return the offset of the first object boundary after the range's first newline, or EOF."""
    if start == 0:
        return 0
    for position in range(start, min(stop, source.size()), _BLOCK_BYTES):
        newline_index = source.read_at(
            min(_BLOCK_BYTES, stop - position), position
        ).find(b"\n")
        if newline_index >= 0:
            break
    else:
        return source.size()
    position = position + newline_index
    after_closing_brace = False
    for chunk in _split_at_braces(source, position, source.size()):
        if after_closing_brace and chunk.strip() == b"{":
            return position
        position = position + len(chunk)
        after_closing_brace = chunk.endswith(b"}")
    return source.size()


def _pieces(
    source: pa.NativeFile, start: int, stop: int
) -> Iterator[tuple[bool, bytes]]:
    """Yield (is_complete, bytes) for each object or text fragment between two range boundaries."""
    buffer, depth = [], 0
    for chunk in _split_at_braces(source, start, stop):
        opens_object = chunk.endswith(b"{")
        # A brace where no JSON value is allowed starts a new record, even if the last is unclosed.
        if opens_object and not (
            depth and chunk[:-1].rstrip().endswith((b":", b",", b"["))
        ):
            if fragment := b"".join([*buffer, chunk[:-1]]).strip():
                yield False, fragment
            buffer, depth = [b"{"], 1
            continue
        buffer.append(chunk)
        if opens_object:
            depth += 1
        elif depth and chunk.endswith(b"}") and not (depth := depth - 1):
            yield True, b"".join(buffer)
            buffer = []
    if fragment := b"".join(buffer).strip():
        yield False, fragment
