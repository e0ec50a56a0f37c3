"""Dictionary encoding of frequent strings to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.sizing import estimate_bytes, broadcast_budget_bytes
from playmart.session import run_concurrently
from playmart.sources.scratch import materialize

SAMPLE_FRACTION = 0.1
# Below this input file size, finding the frequent values costs more than encoding them saves.
_WORTHWHILE_BYTES = 8 * 2**20
_MAX_VALUE_BYTES = 256
_MAX_CODES = 2**17


@dataclass(frozen=True)
class Codebook:
    """Small lookup tables that map string columns to an integer code in the last column.

    Shuffle compression sees a few hundred rows at a time, so it misses most repeated values. The
    codebook's contents affect only shuffle size: values without a code are shuffled unencoded.
    """

    tables: Sequence[DataFrame] = ()

    @classmethod
    def of(cls, *samples: DataFrame) -> Codebook:
        """Build a codebook from the ``most_frequent_rows`` of each sample."""
        code = F.monotonically_increasing_id()
        # Materialize the codes so they are stable across tasks and retries.
        jobs = [
            partial(materialize, most_frequent_rows(s).withColumn("_code", code))
            for s in samples
        ]
        return cls(run_concurrently(samples[0].sparkSession, *jobs))

    def through(
        self, df: DataFrame, shuffle_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Encode ``df``, apply ``shuffle_fn``, and decode the result.

        ``shuffle_fn`` may deduplicate rows or repartition by columns that are not in the codebook.
        """
        dictionaries = [
            (t, t.columns[:-1], f"_code{n}") for n, t in enumerate(self.tables)
        ]
        encoded_df = df
        for table, value_cols, code_col in dictionaries:
            fallback_cols = {
                name: F.when(F.col(code_col).isNull(), F.col(name))
                for name in value_cols
            }
            encoded_df = encoded_df.join(
                F.broadcast(table.toDF(*value_cols, code_col)), value_cols, "left"
            )
            encoded_df = encoded_df.withColumns(fallback_cols)
        shuffled_df = shuffle_fn(encoded_df)
        for table, value_cols, code_col in dictionaries:
            lookup_df = table.toDF(
                *[f"_listed_{name}" for name in value_cols], code_col
            )
            decoded_cols = {
                name: F.coalesce(f"_listed_{name}", name) for name in value_cols
            }
            shuffled_df = shuffled_df.join(
                F.broadcast(lookup_df), code_col, "left"
            ).withColumns(decoded_cols)
        return shuffled_df.select(*df.columns)


EMPTY_CODEBOOK = Codebook()


def should_dictionary_encode(df: DataFrame) -> bool:
    """Return whether broadcasts are enabled and ``df`` is large enough to benefit from encoding."""
    return broadcast_budget_bytes(df) > 0 and estimate_bytes(df) >= _WORTHWHILE_BYTES


def most_frequent_rows(df: DataFrame) -> DataFrame:
    """Return the most frequent distinct short rows without nulls, up to the broadcast budget."""
    max_rows = min(
        _MAX_CODES, int(broadcast_budget_bytes(df) // (2 * _MAX_VALUE_BYTES))
    )
    row_bytes = sum(F.octet_length(F.col(name).cast("string")) for name in df.columns)
    counts_df = df.filter(row_bytes <= _MAX_VALUE_BYTES).groupBy(*df.columns).count()
    return counts_df.orderBy(F.desc("count")).limit(max(max_rows, 0)).drop("count")
