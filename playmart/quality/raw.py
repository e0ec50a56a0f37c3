"""Pre-load audits of raw input files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.json import key_types
from playmart.functions.text import is_not_blank
from playmart.functions.times import to_time
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import asc_nulls_last, first_per_key
from playmart.operators.sizing import ensure_parallelism
from playmart.schemas import (
    BIGINT,
    STAGING_EVENTS,
    STAGING_SONGS,
    TEXT,
    TableSpec,
    columns,
)
from playmart.sources.json_records import parse_records, split_path
from playmart.sources.scratch import materialize

LOAD_ERRORS = TableSpec(
    "staging.load_errors",
    columns(
        source=TEXT,
        file_path=TEXT,
        line_no=BIGINT,
        reason=TEXT,
        column_name=TEXT,
        raw_text=TEXT,
    ),
)


def parse_log_lines(
    raw_log: DataFrame, json_paths: Sequence[str], keep_blank: bool = False
) -> DataFrame:
    """Parse archived log lines (file_path, line_no, raw_text) the same way a load would."""
    lines = ensure_parallelism(raw_log, "file_path", "line_no")
    return parse_records(lines, STAGING_EVENTS.schema, json_paths, keep_blank)


def find_load_errors(
    raw_log: DataFrame, json_paths: Sequence[str], raw_catalog: DataFrame
) -> DataFrame:
    """Return each record that would fail a strict load, with its location and first invalid column.

    Both inputs contain file_path and raw_text; ``raw_log`` also contains line_no.
    """
    events = parse_log_lines(raw_log, json_paths).withColumn("source", F.lit("log"))
    songs = parse_records(
        ensure_parallelism(raw_catalog, "file_path"), STAGING_SONGS.schema
    ).withColumns({"source": F.lit("catalog"), "line_no": F.lit(1)})
    error_cols = LOAD_ERRORS.column_names
    return (
        events.select(*error_cols)
        .union(songs.select(*error_cols))
        .filter(F.col("reason").isNotNull())
    )


def audit_log_files(
    raw_log: DataFrame, json_paths: Sequence[str], late_hours: int = 48
) -> DataFrame:
    """Count blank, invalid, loadable and late lines per log file, and map duplicates to originals.

    ``raw_log`` contains file_path, line_no, arrived_at and raw_text. Files with the same text at
    the same line numbers are duplicates, and the earliest to arrive is the original.
    """
    is_valid = F.col("reason").isNull()
    is_blank = ~is_not_blank(F.col("raw_text"))
    is_late = to_time("ts") < F.col("arrived_at") - F.make_dt_interval(
        hours=F.lit(late_hours)
    )
    file_stats = materialize(
        parse_log_lines(raw_log, json_paths, keep_blank=True)
        .withColumn("hash", F.sha2(F.concat_ws(":", "line_no", "raw_text"), 256))
        .groupBy("file_path")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_blank).alias("blank_lines"),
            F.count_if(~is_blank & ~is_valid).alias("bad_lines"),
            F.count_if(is_valid).alias("loaded_lines"),
            F.count_if(is_valid & is_late).alias("late_lines"),
            F.min("arrived_at").alias("arrived_at"),
            _file_fingerprint(F.col("hash")).alias("fingerprint"),
        )
    )
    originals = first_per_key(
        file_stats, ["fingerprint"], asc_nulls_last("arrived_at", "file_path")
    )
    original_paths = originals.select(
        "fingerprint", F.col("file_path").alias("original")
    )
    return (
        lookup_join(file_stats, original_paths, "fingerprint")
        .withColumn("copy_of", F.nullif("original", "file_path"))
        .drop("arrived_at", "fingerprint", "original")
    )


def _file_fingerprint(line_hash: Column) -> Column:
    """Compute a 180-bit file digest by summing chunks of the hex hashes of its numbered lines.

    Sums are order-independent, so each task aggregates its own part and no file is ever collected.
    """
    chunks = [
        F.conv(F.substring(line_hash, start, 15), 16, 10) for start in (1, 16, 31)
    ]
    return F.concat_ws("-", *[F.sum(chunk.cast("decimal(28,0)")) for chunk in chunks])


def detect_schema_drift(raw_log: DataFrame, json_paths: Sequence[str]) -> DataFrame:
    """Report the top-level keys and value types in the raw log, and whether they are loaded."""
    # Nearly all lines in a file share a few schemas, so aggregate by schema before exploding keys.
    lines = ensure_parallelism(raw_log, "file_path", "line_no")
    schema_counts = lines.groupBy(
        "file_path", key_types(F.col("raw_text")).alias("shape")
    ).agg(F.count("*").alias("lines"), F.min("arrived_at").alias("arrived_at"))
    return (
        schema_counts.select("*", F.inline(F.array_distinct("shape")))
        .groupBy("json_key", "json_type")
        .agg(
            F.sum("lines").alias("lines"),
            F.count_distinct("file_path").alias("files"),
            F.min("arrived_at").alias("first_seen"),
            F.col("json_key")
            .isin([split_path(path)[0] for path in json_paths])
            .alias("mapped"),
        )
    )
