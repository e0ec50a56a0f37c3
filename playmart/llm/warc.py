"""Parse WARC records (ISO 28500), and read and write folders of WARC files with Spark."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.task_files import create_file, task_file_name
from playmart.llm.tasks import SLICE_BYTES, map_batches
from playmart.sources.files import HadoopFileSystem
from playmart.sources.task_files import open_file

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")

Fields = list[tuple[str, str]]


class MalformedRecordError(ValueError):
    """Raised when data is not a valid WARC record or HTTP message."""


@dataclass(frozen=True)
class Record:
    """A WARC record: ordered header fields (excluding Content-Length) and a content block."""

    fields: Fields
    block: bytes
    version: str = "WARC/1.1"

    @classmethod
    def parse(cls, data: bytes) -> Record:
        version, fields, body = split_message(data)
        length = _block_length(version, fields)
        if len(body) < length or body[length:].strip():
            raise MalformedRecordError(f"the block is not {length} bytes long")
        headers = [
            (name, value) for name, value in fields if name.lower() != "content-length"
        ]
        return cls(headers, body[:length], version)

    def __getitem__(self, name: str) -> str | None:
        return self._values.get(name.lower())

    @cached_property
    def _values(self) -> dict[str, str]:
        return first_field_values(self.fields)

    def to_bytes(self) -> bytes:
        fields = [*self.fields, ("Content-Length", len(self.block))]
        header = "".join(f"{name}: {value}\r\n" for name, value in fields)
        return b"%s\r\n%s\r\n%s\r\n\r\n" % (
            self.version.encode(),
            header.encode(),
            self.block,
        )


def split_message(data: bytes) -> tuple[str, Fields, bytes]:
    """Split a WARC record or HTTP message into its start line, header fields and body."""
    if not (header_end := _HEADER_END.search(data)):
        raise MalformedRecordError("the head does not end")
    header = _HEADER_FOLD.sub(" ", data[: header_end.start()].decode(errors="replace"))
    start_line, *lines = header.replace("\r", "").split("\n")
    split_lines = (line.partition(":") for line in lines)
    fields = [
        (name.strip(), value.strip()) for name, colon, value in split_lines if colon
    ]
    return start_line, fields, data[header_end.end() :]


def first_field_values(fields: Fields) -> dict[str, str]:
    """Map each lowercased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def compute_digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def is_digest_mismatch(digest: str | None, data: bytes) -> bool:
    """Return whether a declared Base32 or hex digest fails to match ``data``.

    A missing digest or an unsupported algorithm does not count as a mismatch.
    """
    algorithm, _, expected = (
        (digest or "").lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    if expected == actual.hex():
        return False
    return expected.rstrip("=") != base64.b32encode(actual).decode().lower().rstrip("=")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read plain or gzipped ``*.warc*`` files under ``folder`` as (file, record_no, record) rows.

    Files are streamed, so only individual records need to fit in memory. A corrupt or truncated
    file yields the records before the error followed by one null record, without failing the job.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.warc*"}
    files_df = spark.read.format("binaryFile").options(**options).load(folder)
    paths_df = files_df.select(F.col("_metadata.file_path").alias("path"))
    return map_batches(
        paths_df, _read_files, "file string, record_no bigint, record binary"
    )


def write_warc(
    df: DataFrame,
    folder: str,
    *,
    record: str = "record",
    suffix: str = ".warc.gz",
    file_bytes: int = 2**30,
) -> DataFrame:
    """Write the non-null records into the new or empty ``folder``, without a shuffle.

    Each record is a separate gzip member, which allows random access. Once all files are complete,
    an index of (file, offset, length) is written as Parquet to ``folder/index`` and returned.
    """
    fs = HadoopFileSystem(df.sparkSession, folder)
    fs.make_empty_folder(folder)
    records_df = df.select(F.col(record).alias("record")).filter("record IS NOT NULL")
    write_partition = partial(_write_files, fs.arrow_uri(folder), suffix, file_bytes)
    index_df = map_batches(
        records_df, write_partition, "file string, offset bigint, length bigint"
    )
    index_df.write.parquet(f"{folder}/index")
    return df.sparkSession.read.schema(index_df.schema).parquet(f"{folder}/index")


def _block_length(version: str, fields: Fields) -> int:
    length = first_field_values(fields).get("content-length", "")
    if not version.startswith("WARC/") or not re.fullmatch("[0-9]{1,18}", length):
        raise MalformedRecordError("no WARC version or Content-Length")
    return int(length)


def _stream_records(stream: BinaryIO) -> Iterator[bytes]:
    header_lines = []
    for line in stream:
        if line.strip():
            header_lines.append(line)
        elif header_lines:
            chunks = [b"".join([*header_lines, line])]
            # Content-Length may be wrong, so read the block in bounded chunks.
            remaining = _block_length(*split_message(chunks[0])[:2])
            while remaining and (chunk := stream.read(min(remaining, SLICE_BYTES))):
                chunks.append(chunk)
                remaining -= len(chunk)
            if remaining:
                break
            yield b"".join([*chunks, b"\r\n\r\n"])
            header_lines = []
    if header_lines:
        raise MalformedRecordError("the file ends inside a record")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        records, buffered_bytes, n_emitted = [], 0, 0
        for record in _read_file_records(path):
            records.append(record)
            buffered_bytes += len(record or b"")
            if buffered_bytes >= SLICE_BYTES:
                yield _build_record_batch(path, n_emitted, records)
                records, buffered_bytes, n_emitted = [], 0, n_emitted + len(records)
        yield _build_record_batch(path, n_emitted, records)


def _read_file_records(path: str) -> Iterator[bytes | None]:
    with open_file(path) as source:
        is_gzip = source.read_at(2, 0) == b"\x1f\x8b"
        source.seek(0)
        stream = io.BufferedReader(source, SLICE_BYTES)
        try:
            yield from _stream_records(
                gzip.GzipFile(fileobj=stream) if is_gzip else stream
            )
        except (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error):
            yield None


def _build_record_batch(path: str, n_emitted: int, records: list[bytes | None]) -> dict:
    record_numbers = range(n_emitted + 1, n_emitted + len(records) + 1)
    return {
        "file": [path] * len(records),
        "record_no": record_numbers,
        "record": records,
    }


def _write_files(
    folder_uri: str, suffix: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    records = chain.from_iterable(batch["record"] for batch in batches)
    for file_index, first_record in enumerate(records):
        name = task_file_name(file_index, suffix)
        offsets = []
        lengths = []
        with create_file(folder_uri, name) as output:
            for record in chain([first_record], records):
                offsets.append(output.tell())
                lengths.append(output.write(gzip.compress(record.as_py(), 6, mtime=0)))
                if output.tell() >= file_bytes:
                    break
        yield {"file": [name] * len(offsets), "offset": offsets, "length": lengths}
