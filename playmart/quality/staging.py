"""Data quality checks for staging tables: column profiles, catalog conflicts and sequence gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

from playmart.operators.joins import lookup_join
from playmart.operators.ordered import with_window_columns
from playmart.plans import star

_ITEMS_PER_SLICE = 2**16


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null, blank and exact distinct counts, and top value frequency.

    All columns are profiled in one scan by unpivoting them into (column, value) pairs, which
    are partially aggregated before the shuffle.
    """
    cells = F.array(
        *[_typed_cell(index, column) for index, column in enumerate(df.schema)]
    )
    counts = (
        df.select(F.inline(cells)).groupBy("place", "text", "whole", "real").count()
    )
    # Add a zero-count placeholder per column so that an empty table still reports every column.
    indices = df.sparkSession.range(len(df.columns), numPartitions=1)
    placeholders = indices.select(
        F.col("id").cast("int").alias("place"), F.lit(0).alias("count")
    )
    is_null = F.col("text").isNull() & F.col("whole").isNull() & F.col("real").isNull()

    def count_when(condition: Column) -> Column:
        return F.when(condition, F.col("count")).otherwise(0)

    profile = (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            F.get(F.lit(df.columns), "place").alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(count_when(is_null)).alias("nulls"),
            F.sum(count_when(F.trim("text") == "")).alias("blanks"),
            F.count_if(~is_null).alias("distinct_values"),
            F.max(count_when(~is_null)).alias("top_value_rows"),
        )
    )
    return profile.drop("place")


def _typed_cell(index: int, column: StructField) -> Column:
    """Wrap a value in a struct with one field per type, so that numbers compare numerically."""
    field_types = {"text": "string", "whole": "bigint", "real": "double"}
    if isinstance(column.dataType, IntegralType):
        target_field = "whole"
    elif isinstance(column.dataType, (DoubleType, FloatType)):
        target_field = "real"
    else:
        target_field = "text"
    fields = [
        (F.col(column.name) if name == target_field else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in field_types.items()
    ]
    return F.struct(F.lit(index).alias("place"), *fields)


def find_catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Find IDs with conflicting records, and song IDs whose plays fan out in the fact table.

    For the kinds ``song_values`` and ``artist_values``, ``variants`` is the number of distinct
    records. For ``shared_match_key``, it is the maximum number of fact rows per play.
    """

    def aggregate_conflicts(
        kind: str, df: DataFrame, key: str, variants: Column
    ) -> DataFrame:
        grouped = df.groupBy(F.lit(kind).alias("kind"), F.col(key).alias("id"))
        return grouped.agg(variants.alias("variants")).filter(F.col("variants") > 1)

    tracks = star.drop_null_rows(
        star.catalog_tracks(catalog), *star.TRACK_KEYS
    ).distinct()
    duplicate_keys = tracks.groupBy(*star.TRACK_KEYS).count().filter(F.col("count") > 1)
    ambiguous = lookup_join(
        star.drop_null_rows(tracks, "song_id"), duplicate_keys, star.TRACK_KEYS, "inner"
    )
    songs = star.song_records(catalog).distinct()
    artists = star.artist_records(catalog).distinct()
    return (
        aggregate_conflicts("song_values", songs, "song_id", F.count("*"))
        .union(aggregate_conflicts("artist_values", artists, "artist_id", F.count("*")))
        .union(
            aggregate_conflicts(
                "shared_match_key", ambiguous, "song_id", F.max("count")
            )
        )
    )


def sequence_gaps(events: DataFrame) -> DataFrame:
    """Find gaps in each session's ``iteminsession`` sequence, which indicate missing events."""
    items = star.drop_null_rows(events, "userid", "sessionid", "iteminsession").select(
        F.col("userid").alias("user_id"),
        "sessionid",
        F.col("iteminsession").cast("bigint").alias("item"),
    )
    session_keys = ["user_id", "sessionid"]
    lagged = with_window_columns(
        items.distinct(),
        session_keys,
        "item",
        _ITEMS_PER_SLICE,
        previous={"before": "item"},
    )
    gaps = lagged.select(
        *session_keys,
        (F.col("before") + 1).cast("int").alias("first_missing"),
        (F.col("item") - 1).cast("int").alias("last_missing"),
        (F.col("item") - F.col("before") - 1).alias("missing"),
    )
    return gaps.filter(F.col("missing") > 0)
