"""Query entry points that run the warehouse jobs against a dataset folder.

Each takes ``(spark, data_dir)``; see ``sources.dataset`` for the folder layout. Jobs that write
tables use a scratch warehouse and read their results back from it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators.sizing import estimate_bytes, can_broadcast
from playmart.plans import adhoc, etl, load, reports, star
from playmart.plans.build import StarBuild, bucket_count
from playmart.plans.releases import Release, ReleaseBuild, open_release
from playmart.quality.keys import star_key_stats
from playmart.schemas import BIGINT, TEXT, TableSpec, columns
from playmart.session import run_concurrently
from playmart.sources.archive import unpack_documents, unpack_lines
from playmart.sources.csv_files import read_csv
from playmart.sources.dataset import Dataset
from playmart.sources.scratch import materialize, create_scratch_folder
from playmart.sources.warehouse import scratch_warehouse

_LARGE_LOG_BYTES = 2**29


def staged_songplays(data: Dataset) -> DataFrame:
    """Build songplays from the dataset's staging data."""
    return star.songplays(data.events, data.songs)


def joinable_songplays(data: Dataset) -> DataFrame:
    """Build the same rows as ``staged_songplays``, optimized for dimension joins.

    Joining to a large dimension scans the plays several times, so they are materialized if the
    log or catalog is large. All columns are needed, so frequent strings are dictionary-encoded
    for the shuffle.
    """
    plays = star.songplays(
        data.events, data.songs, star.build_play_codebook(data.events, data.songs)
    )
    is_small = estimate_bytes(data.events) <= _LARGE_LOG_BYTES and can_broadcast(
        data.songs
    )
    return plays if is_small else materialize(plays)


def unpack_log(data: Dataset, lines_per_file: int = 0) -> str:
    """Unpack the raw log into files in a scratch folder and return its path."""
    return unpack_lines(
        data.log_records, create_scratch_folder(data.spark, "log"), lines_per_file
    )


def unpack_catalog(data: Dataset) -> str:
    """Unpack the raw catalog into a tree of small files in a scratch folder and return its path."""
    return unpack_documents(
        data.song_records, create_scratch_folder(data.spark, "catalog")
    )


def _unpack_raw_sources(data: Dataset) -> etl.RawSources:
    jobs = (
        partial(unpack_log, data),
        lambda: data.json_paths,
        partial(unpack_catalog, data),
    )
    return etl.RawSources(*run_concurrently(data.spark, *jobs))


def _round_trip_table(spec: TableSpec, rows: DataFrame) -> DataFrame:
    with scratch_warehouse(rows.sparkSession) as warehouse:
        warehouse.replace(spec, rows)
        return warehouse.table(spec)


def _read_reports(
    spark: SparkSession, paths: dict[str, str]
) -> tuple[DataFrame, DataFrame]:
    return (
        read_csv(
            spark,
            paths["paid_plays_by_city"],
            columns(city=TEXT, listener_count=BIGINT),
        ),
        read_csv(
            spark, paths["avg_plays_per_city"], columns(avg_play_each_city=BIGINT)
        ),
    )


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging data, reset the warehouse, and list the resulting empty tables."""
    data = Dataset(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        load.replace_staging_tables(warehouse, data.events, data.songs)
        warehouse.reset()
        return warehouse.describe()


def load_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log files and return the events staging table."""
    data = Dataset(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        load.load_staging(
            warehouse, load.read_log_files(spark, unpack_log(data), data.json_paths)
        )
        return warehouse.table(schemas.STAGING_EVENTS)


def load_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw catalog files and return the songs staging table."""
    data = Dataset(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        load.load_staging(
            warehouse, load.read_catalog_files(spark, unpack_catalog(data))
        )
        return warehouse.table(schemas.STAGING_SONGS)


def etl_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files, build the star schema, and return the stored fact table."""
    with scratch_warehouse(spark) as warehouse:
        etl.full_refresh(warehouse, _unpack_raw_sources(Dataset(spark, data_dir)))
        return warehouse.table(schemas.SONGPLAYS)


def star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from staging data and return row and key counts per stored table."""
    with scratch_warehouse(spark) as warehouse:
        Dataset(spark, data_dir).mount_staging(warehouse)
        StarBuild(warehouse).run()
        return star_key_stats(
            {spec.table_name: warehouse.table(spec) for spec in schemas.STAR_TABLES}
        )


def star_publish_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table stats three readers see as a release with the next batch is published.

    The first reads while the build is incomplete, the second opens its release at that point but
    reads after the publish, and the third opens its release after the publish.
    """
    data = Dataset(spark, data_dir)
    location = create_scratch_folder(spark, "releases")

    def get_release_stats(reader: str, release: Release) -> DataFrame:
        release_no = F.lit(release.number).alias("release_no")
        return star_key_stats(release.tables()).select(
            F.lit(reader).alias("reader"),
            "table_name",
            release_no,
            "row_count",
            "distinct_keys",
        )

    ReleaseBuild(location, data.events, data.songs).publish()
    updated_inputs = data.events.union(data.incoming_events), data.songs.union(
        data.incoming_songs
    )
    ReleaseBuild(location, *updated_inputs).write("songplays", "users")
    stats_before = materialize(
        get_release_stats("after_stop", open_release(spark, location))
    )
    pinned_release = open_release(spark, location)
    ReleaseBuild(location, *updated_inputs, resume=True).publish()
    stats_after = get_release_stats("after_publish", open_release(spark, location))
    return stats_before.union(get_release_stats("overlapping", pinned_release)).union(
        stats_after
    )


def report_paid_plays_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid play counts per city in descending order."""
    return reports.paid_plays_by_city(staged_songplays(Dataset(spark, data_dir)))


def report_avg_plays_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of paid plays per city, truncated to an integer."""
    return reports.avg_plays_per_city(staged_songplays(Dataset(spark, data_dir)))


def reports_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both reports from the stored fact table and return the records of both CSV files."""
    data = Dataset(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        warehouse.replace(schemas.SONGPLAYS, star.fact(data.events, data.songs))
        paths = reports.export_reports(
            warehouse, create_scratch_folder(spark, "reports")
        )
    cities, average = _read_reports(spark, paths)
    city_records = cities.select(
        F.lit(1).alias("report_no"),
        F.coalesce("city", F.lit("")).alias("city"),
        F.col("listener_count").alias("value"),
        "record_no",
    )
    return city_records.union(
        average.select(F.lit(2), F.lit(""), "avg_play_each_city", "record_no")
    )


def raw_files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset, load, build and export; return the city report with the average as an extra column."""
    sources = _unpack_raw_sources(Dataset(spark, data_dir))
    with scratch_warehouse(spark) as warehouse:
        paths = etl.rebuild_and_report(
            warehouse, sources, create_scratch_folder(spark, "reports")
        )
    cities, average = _read_reports(spark, paths)
    average_col = (
        average.select("avg_play_each_city").scalar().alias("avg_play_each_city")
    )
    return cities.select("city", "listener_count", average_col)


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and read back the fact table."""
    data = Dataset(spark, data_dir)
    return _round_trip_table(schemas.SONGPLAYS, star.fact(data.events, data.songs))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and read back the user dimension."""
    return _round_trip_table(schemas.USERS, star.users(Dataset(spark, data_dir).events))


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and read back the song dimension."""
    return _round_trip_table(schemas.SONGS, star.songs(Dataset(spark, data_dir).songs))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and read back the artist dimension."""
    return _round_trip_table(
        schemas.ARTISTS, star.artists(Dataset(spark, data_dir).songs)
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and read back the time dimension."""
    return _round_trip_table(
        schemas.TIME, star.time(staged_songplays(Dataset(spark, data_dir)))
    )


def dim_users_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy user dimension, in which a renamed user has multiple rows."""
    return star.users_compat(Dataset(spark, data_dir).events)


def dim_songs_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy song dimension, with duplicate ids and durations rounded to seconds."""
    return star.songs_compat(Dataset(spark, data_dir).songs)


def dim_artists_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy artist dimension, with song titles as names and whole-degree coordinates."""
    return star.artists_compat(Dataset(spark, data_dir).songs)


def dim_time_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy time dimension, with the day in the month column."""
    return star.time_compat(staged_songplays(Dataset(spark, data_dir)))


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every songplay with the attributes of all four dimensions."""
    data = Dataset(spark, data_dir)
    return adhoc.join_star(
        joinable_songplays(data),
        users=star.users(data.events),
        songs=star.songs(data.songs),
        artists=star.artists(data.songs),
        calendar=True,
    )


def layout_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact and users tables bucketed by user id, and join them without a shuffle."""
    data = Dataset(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        write_bucketed = partial(warehouse.replace, buckets=bucket_count(data.events))
        run_concurrently(
            spark,
            partial(
                write_bucketed, schemas.SONGPLAYS, star.fact(data.events, data.songs)
            ),
            partial(write_bucketed, schemas.USERS, star.users(data.events)),
        )
        return adhoc.stored_plays_vs_current_level(warehouse)


def layout_replicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays and play time per artist, broadcasting dimensions that are small enough."""
    data = Dataset(spark, data_dir)
    return adhoc.artist_totals(
        staged_songplays(data), star.songs(data.songs), star.artists(data.songs)
    )
