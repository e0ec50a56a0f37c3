"""Data quality checks as predefined queries over an input data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators.sizing import choose_task_count
from playmart.plans import star
from playmart.plans.queries import staged_songplays
from playmart.quality import compare, keys, matching, raw, staging
from playmart.sources.dataset import Dataset
from playmart.sources.scratch import materialize_observing
from playmart.sources.warehouse import scratch_warehouse


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys in the star schema as a legacy warehouse builds it."""
    data = Dataset(spark, data_dir)
    user_identities = star.filter_plays(data.events, "userid").selectExpr(
        "userid AS user_id", "firstname", "lastname", "gender"
    )
    dimensions = {
        "users": user_identities.distinct(),
        "songs": star.songs_compat(data.songs),
        "artists": star.artists_compat(data.songs),
    }
    generated_report = keys.generated_key_report(
        star.matched_songplays(data.events, data.songs)
    )
    return generated_report.union(keys.primary_key_report(dimensions))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the incoming batch for null and orphaned foreign keys against the staged history."""
    data = Dataset(spark, data_dir)
    children = {
        "songplays": star.songplays(
            data.incoming_events, data.songs.union(data.incoming_songs)
        ),
        "songs": star.song_records(data.incoming_songs)
        .select("song_id", "artist_id")
        .distinct(),
    }
    # Only the parent keys are needed, so skip the cost of deduplicating the dimensions.
    parents = {
        "users": star.filter_plays(data.events).select(
            F.col("userid").alias("user_id")
        ),
        "songs": data.songs,
        "artists": data.songs,
        "time": star.matched_songplays(data.events, data.songs),
    }
    return keys.foreign_key_report(children, parents)


def compat_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each dimension differs from its legacy warehouse equivalent."""
    data = Dataset(spark, data_dir)
    start_times = staged_songplays(data).select("start_time").distinct()
    start_times, metrics = materialize_observing(start_times, rows=F.count("*"))
    # Both time tables aggregate these rows and reuse this shuffle into partitions of bounded size.
    plays = start_times.repartition(
        choose_task_count(spark, metrics["rows"]), "start_time"
    )
    comparisons = (
        (schemas.USERS, star.users(data.events), star.users_compat(data.events)),
        (schemas.SONGS, star.songs(data.songs), star.songs_compat(data.songs)),
        (schemas.ARTISTS, star.artists(data.songs), star.artists_compat(data.songs)),
        (schemas.TIME, star.time(plays), star.time_compat(plays)),
    )
    summaries = [
        compare.difference_summary(
            current.select(*spec.column_names), legacy, spec.key
        ).select(F.lit(spec.table_name).alias("table_name"), "*")
        for spec, current, legacy in comparisons
    ]
    return reduce(DataFrame.union, summaries)


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw records that would fail a strict load to an error table and return it."""
    data = Dataset(spark, data_dir)
    errors = raw.find_load_errors(data.log_records, data.json_paths, data.song_records)
    with scratch_warehouse(spark) as warehouse:
        warehouse.replace(raw.LOAD_ERRORS, errors)
        return warehouse.table(raw.LOAD_ERRORS)


def load_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed log file's loadable and late lines, and whether it is a duplicate."""
    data = Dataset(spark, data_dir)
    return raw.audit_log_files(data.log_records, data.json_paths)


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types in the raw log, and whether they map to a staging column."""
    data = Dataset(spark, data_dir)
    return raw.detect_schema_drift(data.log_records, data.json_paths)


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, distinct values and skew of every staging column."""
    data = Dataset(spark, data_dir)
    events_profile, songs_profile = (
        staging.profile_columns(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in (
            ("staging_events", data.events),
            ("staging_songs", data.songs),
        )
    )
    return events_profile.union(songs_profile)


def fact_reconciliation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staged events with the fact table by day."""
    data = Dataset(spark, data_dir)
    return matching.daily_reconciliation(data.events, data.songs)


def unmatched_play_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the played tracks that have no catalog match, with the reason for each."""
    data = Dataset(spark, data_dir)
    return matching.unmatched_reasons(data.events, data.songs)


def tolerant_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unmatched tracks that fuzzy matching would recover."""
    data = Dataset(spark, data_dir)
    return matching.find_fuzzy_matches(data.events, data.songs)


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog ids whose records conflict or cause a play to be double-counted."""
    return staging.find_catalog_conflicts(Dataset(spark, data_dir).songs)


def session_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing events from gaps in each session's request sequence numbers."""
    return staging.sequence_gaps(Dataset(spark, data_dir).events)
