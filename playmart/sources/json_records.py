"""Parse JSON files into typed rows, validating every record against a declared schema.

Files are read as text and parsed in the query, rather than with ``spark.read.json``, because
that reader turns a quoted number into null and cannot report which column made a record invalid.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType
from pyspark.sql.streaming import DataStreamReader

from playmart.functions.json import bind, values_as_text
from playmart.functions.numbers import parse_number
from playmart.functions.text import is_not_blank
from playmart.operators.sizing import estimate_bytes
from playmart.sources.files import HadoopFileSystem
from playmart.sources.scratch import create_scratch_folder
from playmart.sources.small_files import read_tree, tasks_can_open

NOT_AN_OBJECT = "not_an_object"
BAD_VALUE = "bad_value"

_KEY_STEP = r"""\['([^']*)'\]|\["([^"]*)"\]|\.([^.\[\]*]+)"""
_INNER_STEP = r"\['[^']+'\]|\.[^.\[\]*]+|\[\d+\]"
_PATH = re.compile(rf"\$(?:{_KEY_STEP})((?:{_INNER_STEP})*)")


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read ``folder`` recursively, returning one (file_path, raw_text) record per line."""
    lines_df = reader.options(recursiveFileLookup=True, lineSep="\n").text(folder)
    return lines_df.select("_metadata.file_path", F.col("value").alias("raw_text"))


def read_documents(
    spark: SparkSession, folder: str, most_files: int = 250_000
) -> DataFrame:
    """Read ``folder`` recursively, returning one (file_path, raw_text) record per file.

    Tasks list and read the files. If they cannot open the file system, this falls back to Spark's
    reader, which holds the full listing on the driver. In that case, a tree with more than
    ``most_files`` files is read in batches of subfolders, each compacted to scratch Parquet files.
    """
    if tasks_can_open(spark, folder):
        return _as_records(read_tree(spark, folder))
    path_groups = HadoopFileSystem(spark, folder).in_groups(folder, most_files)
    first_group = next(path_groups, [folder])
    if first_group == [folder]:
        return _read_whole_files(spark, first_group)
    scratch_path = create_scratch_folder(spark, "documents")
    for paths in chain([first_group], path_groups):
        _read_whole_files(spark, paths).write.mode("append").parquet(scratch_path)
    return spark.read.schema("file_path string, raw_text string").parquet(scratch_path)


def _read_whole_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    # For very small files, binaryFile is several times faster than the whole-file text reader.
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escaped_paths)
    )
    # Spark assigns 32 files per task however small they are; target about 1 MiB per task instead.
    num_tasks = max(estimate_bytes(df) // 2**20, spark.sparkContext.defaultParallelism)
    return _as_records(df.coalesce(num_tasks))


def _as_records(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.col("path").alias("file_path"),
        F.col("content").cast("string").alias("raw_text"),
    )


def read_path_list(spark: SparkSession, path: str) -> list[str]:
    """Read the JSON paths from a file of the form ``{"jsonpaths": ["$['artist']", ...]}``."""
    return json.loads(HadoopFileSystem(spark, path).read_text(path))["jsonpaths"]


def split_path(path: str) -> tuple[str, str]:
    """Split a JSON path into its top-level key and subpath: ``$['a'].b[0]`` gives a and .b[0]."""
    match = _PATH.fullmatch(path.strip())
    if not match:
        raise ValueError(f"{path!r} is not the path of one value")
    *key_groups, subpath = match.groups()
    return next(key for key in key_groups if key is not None), subpath


def resolve_column_sources(
    schema: StructType, paths: Sequence[str] | None
) -> list[tuple[str, str]]:
    """Return each column's (key, subpath), by position in ``paths`` or else by column name."""
    if paths is None:
        return [(name, "") for name in schema.fieldNames()]
    if len(paths) != len(schema):
        raise ValueError(
            f"{len(schema)} columns need as many paths, but got {len(paths)}"
        )
    return [split_path(path) for path in paths]


def extract_texts(
    record: Column, schema: StructType, paths: Sequence[str] | None
) -> Column:
    """Extract column values as a struct of strings, or null if ``record`` is not one JSON object.

    Key matching is exact and case-sensitive. Missing keys and JSON nulls become null, strings
    are unquoted, and all other values are returned as JSON text.
    """
    return values_as_text(
        record, dict(zip(schema.fieldNames(), resolve_column_sources(schema, paths)))
    )


def coerce_types(raw_values: Column, schema: StructType) -> Column:
    """Cast a struct of strings to the declared types and append ``reason`` and ``column_name``.

    Blank values become null in non-string columns. Other values that fail to cast also become
    null, and ``column_name`` reports the first such column.
    """
    cast_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    cast_exprs = [
        (
            parse_number(raw_values[field.name], field.dataType).alias(field.name)
            if _is_numeric(field)
            else raw_values[field.name].try_cast(field.dataType).alias(field.name)
        )
        for field in cast_fields
    ]

    def validate_casts(typed: Column) -> Column:
        cast_errors = [
            F.when(
                typed[field.name].isNull() & is_not_blank(raw_values[field.name]),
                field.name,
            )
            for field in cast_fields
        ]
        bad_column = F.coalesce(*cast_errors, F.lit(None).cast("string"))
        reason = F.when(raw_values.isNull(), NOT_AN_OBJECT).when(
            bad_column.isNotNull(), BAD_VALUE
        )
        columns = [
            (typed if c in cast_fields else raw_values)[c.name].alias(c.name)
            for c in schema
        ]
        return F.struct(
            *columns, reason.alias("reason"), bad_column.alias("column_name")
        )

    return bind(F.struct(*cast_exprs), validate_casts)


def parse_records(
    raw_df: DataFrame,
    schema: StructType,
    paths: Sequence[str] | None = None,
    keep_blank: bool = False,
) -> DataFrame:
    """Parse ``raw_text`` and append the typed columns, ``reason`` and ``column_name``.

    ``reason`` is null for a valid record, ``not_an_object`` if the text is not exactly one
    JSON object, and ``bad_value`` if the value for ``column_name`` cannot be cast to its type.
    Whitespace-only records are dropped, or validated like any other if ``keep_blank`` is set.
    """
    raw_values = extract_texts(F.col("raw_text"), schema, paths)
    parsed_struct = bind(raw_values, lambda values: coerce_types(values, schema))
    filtered_df = (
        raw_df if keep_blank else raw_df.filter(is_not_blank(F.col("raw_text")))
    )
    # The generator blocks predicate pushdown, so each record is parsed only once.
    return filtered_df.select("*", F.inline_outer(F.array(parsed_struct)))


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)
