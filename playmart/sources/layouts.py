"""Day-partitioned and bucketed file layouts, with partition and bucket pruning on read."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from playmart.operators.codes import EMPTY_CODEBOOK, Codebook
from playmart.operators.sizing import estimate_bytes
from playmart.schemas import INT, TableSpec
from playmart.sources.files import HadoopFileSystem
from playmart.sources.tables import NULL_PARTITION, Repartitioner, create_empty_df

# The partition column. Bucketed tables store it as a regular data column instead.
DAY_COLUMN = "epoch_day"

# Captures the bucket ID that Spark's writer puts in the file name.
_BUCKET_FILE_PATTERN = r"_(\d+)\.c\d+[^/]*$"


def day_number(spec: TableSpec) -> Column:
    """Return a row's partition date as days since 1970-01-01."""
    return F.unix_date(F.col(spec.filed_by).cast("date"))


def bucket_number(key: str, buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to a row."""
    return F.pmod(F.hash(key), F.lit(buckets))


def arranged(
    rows: DataFrame,
    spec: TableSpec,
    buckets: int | None,
    deal: Repartitioner | None = None,
    codes: Codebook = EMPTY_CODEBOOK,
) -> DataFrame:
    """Repartition rows for writing. Rebalancing avoids small files and splits skewed partitions."""
    if spec.filed_by:
        rows = rows.withColumn(DAY_COLUMN, day_number(spec))
    if deal:
        return deal(rows)
    if buckets:
        bucket_df = rows.withColumn("_bucket", bucket_number(spec.placed_by, buckets))
        return codes.through(
            bucket_df, lambda df: df.hint("rebalance", "_bucket")
        ).drop("_bucket")
    if spec.filed_by and codes.tables:
        return codes.through(rows, lambda df: df.hint("rebalance", DAY_COLUMN))
    if spec.filed_by and spec.packed_by:
        # Spark optimizes away a sort directly below a rebalance; the drop separates the two.
        rows = rows.withColumn("_order", _hash_sort_key([DAY_COLUMN, *spec.packed_by]))
        rows = rows.sortWithinPartitions("_order").drop("_order")
    return rows.hint("rebalance", DAY_COLUMN) if spec.filed_by else rows


def _hash_sort_key(column_names: Sequence[str]) -> Column:
    """Pack bits of each column's hash into one bigint, which sorts far faster than the columns."""
    bits = 63 // len(column_names)
    sort_key = F.lit(0).cast("bigint")
    for name in column_names:
        sort_key = F.shiftleft(sort_key, bits) + F.xxhash64(name).bitwiseAND(
            2**bits - 1
        )
    return sort_key


def is_in_days(day: Column, days: Sequence[int | None]) -> Column:
    """Return whether ``day`` is in ``days``, treating null as equal to None."""
    is_listed = day.isin([epoch_day for epoch_day in days if epoch_day is not None])
    return is_listed | day.isNull() if None in days else is_listed


def read_days(
    spark: SparkSession,
    files: HadoopFileSystem,
    spec: TableSpec,
    writes: Sequence[str],
    days: Sequence[int | None],
) -> DataFrame:
    """Read the rows for ``days`` from the folders listed in ``writes``."""
    partition_names = {
        f"{DAY_COLUMN}={NULL_PARTITION if day is None else day}" for day in days
    }
    paths = [
        f"{folder}/{name}"
        for folder in writes
        for name in files.names(folder)
        if name in partition_names or name.startswith("part-")
    ]
    if not paths:
        return create_empty_df(spark, spec.stored_schema)
    schema = StructType([*spec.stored_schema, StructField(DAY_COLUMN, INT)])
    df = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
    # Only plain-column filters are pushed down to row groups; only bucket files store DAY_COLUMN.
    return df.filter(
        is_in_days(F.col(DAY_COLUMN), [*days, None])
        & is_in_days(day_number(spec), days)
    ).drop(DAY_COLUMN)


def split_skewed_buckets(
    table: DataFrame, buckets: int
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Split a bucketed table into (non-skewed rows, skewed rows, skewed bucket IDs).

    Each bucket is read by a single task. A bucket larger than both twice the mean size and the
    session's skewed partition threshold is read as plain files instead, to parallelize the scan.
    """
    spark = table.sparkSession
    setting = spark.conf.get(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    )
    threshold = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        setting
    )
    total_bytes = estimate_bytes(table)
    skewed_ids = []
    paths = (
        [unquote(path) for path in table.inputFiles()]
        if total_bytes > threshold
        else []
    )
    if paths:
        files_df = spark.read.format("binaryFile").load(paths)
        sizes_df = (
            files_df.groupBy(extract_bucket_number("path"))
            .sum("length")
            .toDF("bucket", "bytes")
        )
        max_bytes = max(threshold, 2 * total_bytes / buckets)
        skewed_ids = [
            row.bucket for row in sizes_df.filter(F.col("bytes") > max_bytes).collect()
        ]
    if not skewed_ids:
        return table, create_empty_df(spark, table.schema), skewed_ids
    is_skewed = extract_bucket_number("_metadata.file_name").isin(skewed_ids)
    return (
        table.filter(~is_skewed),
        spark.read.schema(table.schema).parquet(*paths).filter(is_skewed),
        skewed_ids,
    )


def extract_bucket_number(path: str) -> Column:
    return F.regexp_extract(path, _BUCKET_FILE_PATTERN, 1).try_cast("int")
