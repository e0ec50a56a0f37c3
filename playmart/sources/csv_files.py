"""Read and write spreadsheet-compatible CSV: header row, comma delimiters and doubled quotes."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from playmart.sources.files import HadoopFileSystem
from playmart.sources.scratch import temporary_folder

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` in row order to a single CSV file at ``path``, overwriting any existing file.

    Rows are sorted and written in parallel before the part files are concatenated, so a failed
    query leaves the existing file intact. Concatenation runs on the driver, which suits small
    reports; use ``export_csv_parts`` for larger results.
    """
    spark = df.sparkSession
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    with temporary_folder(spark, "export") as temp_dir:
        _writer(df).csv(temp_dir)
        fs = HadoopFileSystem(spark, temp_dir)
        fs.write_text(f"{temp_dir}/header", header.getvalue())
        fs.concatenate([f"{temp_dir}/header", *fs.parts(temp_dir)], path)


def export_csv_parts(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` in parallel to ``output_dir``, which must not exist yet.

    Each part file includes the header, and part numbers follow the row order.
    """
    _writer(df).csv(output_dir, header=True)


def _writer(df: DataFrame) -> DataFrameWriter:
    # In single-column output, an unquoted null would be a blank line, which readers skip.
    null_value = '""' if len(df.columns) == 1 else ""
    return df.write.options(nullValue=null_value, **_CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported CSV file, adding the 1-based row number as ``record_no``."""
    string_schema = StructType(
        [StructField(column.name, StringType()) for column in schema]
    )
    # An unquoted empty field is null and a quoted one is an empty string. The reader only
    # distinguishes them if nullValue is set to a non-empty sentinel.
    reader = spark.read.options(
        header=True, multiLine=True, nullValue="\0null\0", **_CSV_OPTIONS
    )
    raw_df = reader.schema(string_schema).csv(path)
    typed_cols = [
        F.col(column.name).try_cast(column.dataType).alias(column.name)
        for column in schema
    ]
    # A multiLine file is read as a single partition, so the generated IDs are consecutive.
    return raw_df.select(
        *typed_cols, (F.monotonically_increasing_id() + 1).alias("record_no")
    )
