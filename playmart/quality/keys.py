"""Checks for the star schema's primary and foreign key constraints, which Parquet cannot enforce.

Every check aggregates by key first, so a hot key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from playmart.schemas import SONGPLAYS, STAR_TABLES

# (child table, key column shared with the parent, parent table)
RELATIONSHIPS = (
    ("songplays", "user_id", "users"),
    ("songplays", "song_id", "songs"),
    ("songplays", "artist_id", "artists"),
    ("songplays", "start_time", "time"),
    ("songs", "artist_id", "artists"),
)

_KEYS = {spec.table_name: spec.key for spec in STAR_TABLES}

Tables = Mapping[str, DataFrame]


def primary_key_report(tables: Tables) -> DataFrame:
    """Count the rows, null keys and duplicate keys in each given star schema table."""
    reports = []
    for name, table in tables.items():
        key = F.col(_KEYS[name])
        report = table.groupBy(key).count()
        report = report.agg(
            F.lit(name).alias("table_name"),
            _sum_or_zero(F.col("count")).alias("row_count"),
            _sum_or_zero(F.when(key.isNull(), F.col("count"))).alias("null_keys"),
            F.count_if(key.isNotNull() & (F.col("count") > 1)).alias("duplicate_keys"),
        )
        reports.append(report)
    return reduce(DataFrame.union, reports)


def generated_key_report(plays: DataFrame) -> DataFrame:
    """Return the ``primary_key_report`` for the fact and time tables from matched ``plays``.

    Their keys are unique by construction, so neither table needs to be built.
    """
    counts_by_time = plays.distinct().groupBy("start_time", "wild_ts").count()
    return counts_by_time.selectExpr(
        """stack(2, 'songplays', coalesce(sum(count), 0L), 0L, 0L,
                    'time', count(*), count_if(start_time IS NULL AND wild_ts IS NULL), 0L)
           AS (table_name, row_count, null_keys, duplicate_keys)"""
    )


def foreign_key_report(children: Tables, parents: Tables) -> DataFrame:
    """Count the child rows, null foreign keys, and orphaned rows and keys per relationship."""
    key = F.col("key")
    child_rows = F.col("child_rows")
    is_orphan = key.isNotNull() & (F.col("parent_rows") == 0)
    reports = [
        _count_rows_per_key(children[child], parents[parent], column).agg(
            F.lit(f"{child}.{column}").alias("relationship"),
            _sum_or_zero(child_rows).alias("child_rows"),
            _sum_or_zero(F.when(key.isNull(), child_rows)).alias("null_refs"),
            _sum_or_zero(F.when(is_orphan, child_rows)).alias("orphans"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
        for child, column, parent in RELATIONSHIPS
    ]
    return reduce(DataFrame.union, reports)


def star_key_stats(tables: Tables) -> DataFrame:
    """Count each star schema table's rows, distinct keys and keys referenced by the fact table.

    The fact table is scanned once: each row is exploded into its five keys, which are aggregated
    with the dimension keys in one step. Integer keys are packed into bitmaps of 64 adjacent values.
    """
    fact = tables[SONGPLAYS.table_name]
    table_names = list(_KEYS)

    def build_key_entry(name: str, is_stored: bool) -> Column:
        word, bit = _bitmap_word_and_bit(_KEYS[name], fact, tables[name])
        keys = [
            (
                word if table == name else F.lit(None).cast(fact.schema[key].dataType)
            ).alias(key)
            for table, key in _KEYS.items()
        ]
        table_index = F.lit(table_names.index(name)).alias("place")
        return F.struct(
            table_index, *keys, bit.alias("bit"), F.lit(is_stored).alias("is_stored")
        )

    entries = [
        fact.select(
            F.inline(F.array(*[build_key_entry(n, tables[n] is fact) for n in _KEYS]))
        )
    ]
    for name in _KEYS.keys() - {SONGPLAYS.table_name}:
        entries.append(
            tables[name]
            .select(build_key_entry(name, True).alias("entry"))
            .select("entry.*")
        )
    bitmaps = (
        reduce(DataFrame.union, entries)
        .groupBy("place", *_KEYS.values())
        .agg(
            F.count_if("is_stored").alias("rows"),
            F.expr("bit_or(if(is_stored, bit, 0))").alias("stored"),
            F.expr("bit_or(if(is_stored, 0, bit))").alias("used"),
        )
    )

    def summarize_table(name: str) -> Column:
        def sum_for_table(expr: str) -> Column:
            return _sum_or_zero(
                F.when(F.col("place") == table_names.index(name), F.expr(expr))
            )

        referenced_keys = sum_for_table("bit_count(stored & used)")
        return F.struct(
            F.lit(name).alias("table_name"),
            sum_for_table("rows").alias("row_count"),
            sum_for_table("bit_count(stored)").alias("distinct_keys"),
            F.when(F.lit(name != SONGPLAYS.table_name), referenced_keys).alias(
                "referenced_keys"
            ),
        )

    return bitmaps.agg(F.array(*map(summarize_table, _KEYS)).alias("rows")).select(
        F.inline("rows")
    )


def _bitmap_word_and_bit(name: str, *tables: DataFrame) -> tuple[Column, Column]:
    """Return the bitmap bucket and bit mask for a key column of ``tables``. Nulls set no bit."""
    key = F.col(name)
    presence_bit = F.col(name).isNotNull().cast("bigint")
    if not all(
        isinstance(table.schema[name].dataType, IntegralType) for table in tables
    ):
        return key, presence_bit
    position = F.coalesce(key.bitwiseAND(63).cast("int"), F.lit(0))
    return F.shiftright(key, 6), F.call_function("shiftleft", presence_bit, position)


def _count_rows_per_key(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    key = F.col(column).alias("key")
    combined = child.select(key, F.lit(True).alias("is_child")).union(
        parent.select(key, F.lit(False))
    )
    return combined.groupBy("key").agg(
        F.count_if("is_child").alias("child_rows"),
        F.count_if(~F.col("is_child")).alias("parent_rows"),
    )


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
