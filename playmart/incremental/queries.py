"""Query entry points that run the incremental jobs on a dataset directory.

Each query loads its initial state from the staging data into a temporary warehouse, applies the
incoming batch, and returns a result based on the updated tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.incremental import dimensions, fact
from playmart.incremental.city_report import CITY_REPORT, refresh_city_report
from playmart.incremental.levels import LEVEL_HISTORY, merge_level_history
from playmart.incremental.refresh import apply_incremental_batch
from playmart.operators.joins import lookup_join
from playmart.plans import load, star
from playmart.plans.build import StarBuild, store_fact
from playmart.quality.keys import star_key_stats
from playmart.session import run_concurrently
from playmart.sources.dataset import Dataset
from playmart.sources.warehouse import scratch_warehouse


def fact_append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming batch and return the fact table, with new rows flagged ``appended``."""
    data = Dataset(spark, data_dir)
    batch = star.matched_songplays(
        data.incoming_events, data.songs.union(data.incoming_songs)
    )
    with scratch_warehouse(spark) as warehouse:
        store_fact(warehouse, data.events, data.songs)
        first_new_id = fact.append_songplays(warehouse, batch)
        songplays = warehouse.table(schemas.SONGPLAYS)
    return songplays.withColumn("appended", F.col("songplay_id") >= first_new_id)


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming batch and return each user with their change type."""
    data = Dataset(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        warehouse.replace(schemas.USERS, star.users(data.events))
        return dimensions.upsert_users(warehouse, data.incoming_events)


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming catalog and return each song and its artist with their change types."""
    data = Dataset(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        run_concurrently(
            spark,
            partial(warehouse.replace, schemas.SONGS, star.songs(data.songs)),
            partial(warehouse.replace, schemas.ARTISTS, star.artists(data.songs)),
        )
        songs, artists = dimensions.upsert_catalog(warehouse, data.incoming_songs)
    artist_lookup = artists.selectExpr(
        "artist_id",
        "name AS artist_name",
        "location AS artist_location",
        "change AS artist_change",
    )
    return lookup_join(songs, artist_lookup, "artist_id").select(
        *schemas.SONGS.column_names,
        "artist_name",
        "artist_location",
        F.col("change").alias("song_change"),
        "artist_change",
    )


def late_catalog_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songplays backfilled by matching earlier plays to late-arriving songs."""
    data = Dataset(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        run_concurrently(
            spark,
            partial(store_fact, warehouse, data.events, data.songs),
            partial(fact.park_unmatched, warehouse, data.events, data.songs),
        )
        return fact.backfill(warehouse, data.incoming_songs)


def fact_restate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fact row counts before and after a batch, flagging the rewritten days."""
    data = Dataset(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        fact.restate_days(warehouse, data.events, data.songs)
        before = warehouse.table(fact.SONGPLAYS_BY_DAY)
        rewritten_dates = fact.restate_days(warehouse, data.incoming_events, data.songs)
        after = warehouse.table(fact.SONGPLAYS_BY_DAY)
    combined = before.select("play_date", F.lit(False).alias("is_after")).union(
        after.select("play_date", F.lit(True))
    )
    date_key = F.coalesce(F.col("play_date").cast("string"), F.lit(""))
    return combined.groupBy("play_date").agg(
        F.count_if(~F.col("is_after")).alias("rows_before"),
        F.count_if("is_after").alias("rows_after"),
        date_key.isin([date or "" for date in rewritten_dates]).alias("rewritten"),
    )


def city_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city report counts before and after applying the incoming batch."""
    data = Dataset(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        refresh_city_report(warehouse, data.events, data.songs)
        before = warehouse.table(CITY_REPORT).withColumnRenamed(
            "listener_count", "previous"
        )
        refresh_city_report(warehouse, data.incoming_events, data.songs)
        after = warehouse.table(CITY_REPORT)
    previous_count = F.coalesce("previous", F.lit(0))
    return lookup_join(after, before, "city").select(
        "city",
        previous_count.alias("previous_count"),
        (F.col("listener_count") - previous_count).alias("added"),
        "listener_count",
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming batch and return each user's subscription level history (SCD Type 2)."""
    data = Dataset(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        merge_level_history(warehouse, data.events)
        merge_level_history(warehouse, data.incoming_events)
        history = warehouse.table(LEVEL_HISTORY)
    return history.withColumnRenamed("period_no", "version").drop("shard")


def etl_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the incoming batch to the star schema and return row and key counts per table."""
    data = Dataset(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        load.replace_staging_tables(warehouse, data.events, data.songs)
        StarBuild(warehouse).run()
        apply_incremental_batch(
            warehouse, "incoming", data.incoming_events, data.incoming_songs
        )
        return star_key_stats(
            {spec.table_name: warehouse.table(spec) for spec in schemas.STAR_TABLES}
        )
