"""Alignment of DataFrame columns with a target schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_to_schema(
    df: DataFrame, schema: StructType, columns: Sequence[str] | None = None
) -> DataFrame:
    """Reorder and cast the columns of ``df`` to match ``schema``, like a SQL INSERT.

    Without ``columns``, columns are matched by name and all must be present. With it, the i-th
    input column maps to the i-th listed column, and unlisted columns are filled with nulls.
    """
    if columns is None:
        source_types = {column.name: column.dataType for column in df.schema}
        mismatched_cols = [
            column
            for column in schema
            if source_types.get(column.name) != column.dataType
        ]
        casts = {
            column.name: F.col(column.name).cast(column.dataType)
            for column in mismatched_cols
        }
        return df.withColumns(casts).selectExpr(
            *[f"`{column.name}`" for column in schema]
        )
    unknown = sorted(set(columns) - set(schema.fieldNames()))
    if unknown:
        raise ValueError(f"the table has no column named {', '.join(unknown)}")
    if len(set(columns)) != len(columns) or len(columns) != len(df.columns):
        raise ValueError(
            f"expected {len(df.columns)} different columns, got {list(columns)}"
        )
    null_cols = {
        name: F.lit(None) for name in schema.fieldNames() if name not in columns
    }
    return conform_to_schema(df.toDF(*columns).withColumns(null_cols), schema)
