"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded slices of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from playmart.llm.arrays import offsets_from_lengths, run_offsets
from playmart.session import get_shuffle_partitions
from playmart.sources.task_files import ship_package

SLICE_BYTES = 2 * 2**20
BATCH_BYTES = 8 * 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def add_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Mapping[str, object]],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to ``inputs`` as Arrow arrays.

    Only the input columns are sent to the Python worker. Each call receives a slice of rows whose
    first input totals at most ``slice_size`` bytes or list elements, or a single oversized row.
    """
    _prepare_session(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_by_size(_lengths(columns[0]), slice_size):
                outputs = compute(*(column[row_slice] for column in columns))
                yield pa.RecordBatch.from_pydict(
                    outputs, arrow_schema
                ).to_struct_array()
            # Workers are reused across tasks, and Arrow would otherwise retain unused memory.
            pa.default_memory_pool().release_unused()

    # Marked nondeterministic only so that filter pushdown on the result won't duplicate the call.
    udf = F.arrow_udf(compute_slices, result_type).asNondeterministic()
    result_col = temp_column_name(df)
    new_cols = {name: F.col(result_col)[name] for name in arrow_schema.names}
    return (
        df.withColumn(result_col, udf(F.struct(*inputs)))
        .withColumns(new_cols)
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping[str, object]]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(outputs, arrow_schema)
            for outputs in compute(batches)
        )

    return df.mapInArrow(compute_batches, schema)


def map_tiles(
    df: DataFrame,
    sort_keys: Sequence[Column | str],
    compute: Callable[[pa.RecordBatch, np.ndarray], Mapping[str, object]],
    schema: str,
    slice_weight: int,
) -> DataFrame:
    """Partition rows by ``tile``, sort each tile by ``sort_keys``, and apply ``compute``.

    The caller must limit the tile size. Most tiles are small, so each call receives as many
    complete tiles as fit in a total ``weight`` of ``slice_weight``, along with their row offsets.
    """

    def compute_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Mapping[str, object]]:
        for batch in _align_batches_to_tiles(batches):
            tile_offsets = run_offsets(batch["tile"].to_numpy())
            weights = np.diff(
                offsets_from_lengths(batch["weight"].to_numpy())[tile_offsets]
            )
            for tile_slice in slice_by_size(weights, slice_weight):
                offsets = tile_offsets[tile_slice.start : tile_slice.stop + 1]
                yield compute(batch[offsets[0] : offsets[-1]], offsets - offsets[0])

    # Fix the partition count: the input is small, so AQE would coalesce it into too few tasks.
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), "tile")
    return map_batches(
        partitioned_df.sortWithinPartitions("tile", *sort_keys), compute_tiles, schema
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_size`` bytes in ``column``, or a single row."""
    for batch in batches:
        for row_slice in slice_by_size(_lengths(batch[column]), max_size):
            yield batch[row_slice]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices that total at most ``max_size`` or hold a single oversized item."""
    offsets, start = offsets_from_lengths(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return "_" + max(df.columns, key=len).replace("`", "_").replace(".", "_")


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless already configured.

    With Spark's default, both the JVM and the Python worker hold 64 MB off-heap for every task,
    which has no benefit when batches are processed one slice at a time.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _lengths(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer each batch's last tile, since it may continue in the next batch."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_tile_start = run_offsets(batch["tile"].to_numpy())[-2]
        yield batch[:last_tile_start]
        pending = batch[last_tile_start:]
    if pending is not None:
        yield pending
