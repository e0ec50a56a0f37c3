"""Tests for user erasure and compaction, using synthetic users and log records."""

import math
from itertools import count
from unittest import mock

import pyarrow.parquet as pq
import pytest

from playmart import cli, schemas
from playmart.functions.times import DAY_MS
from playmart.incremental.event_log import EVENTS_BY_DAY, append_batch
from playmart.incremental.fact import UNMATCHED_PLAYS, append_songplays, park_unmatched
from playmart.maintenance.compaction import compact_table, get_file_stats
from playmart.maintenance.erasure import find_dormant_users, erase_users
from playmart.operators.joins import enrich
from playmart.plans import load, star
from playmart.plans.build import StarBuild
from playmart.streaming.star import LIVE_USERS, LiveUsers
from tests.helpers import (
    NO_BROADCASTS,
    data_files,
    reopen_warehouse,
    collect_sorted,
    count_rows_read,
    settings,
    stop_at_rename,
)
from tests.made_up import (
    MONDAY,
    MONDAY_MS,
    event,
    make_events_df,
    make_song,
    make_songs_df,
)

TUESDAY_MS = MONDAY_MS + DAY_MS
EVENTS = [
    event(1),
    event(1, TUESDAY_MS),
    event(1, None),
    event(1, song="Unlisted"),
    event(2),
    event(2),
    event(2, song="Unlisted"),
    event(None, MONDAY_MS + 5),
]


def ids(spark, *user_ids):
    return make_events_df(spark, map(event, user_ids)).selectExpr("userid AS user_id")


def build_warehouse(warehouse, **options):
    staging_dfs = make_events_df(warehouse.spark, EVENTS), make_songs_df(
        warehouse.spark, [make_song()]
    )
    load.replace_staging_tables(warehouse, *staging_dfs)
    StarBuild(warehouse, **options).run()
    park_unmatched(warehouse, *staging_dfs)


def files_with_user(warehouse, user_id):
    return {
        path
        for path in data_files(warehouse.location)
        for row in pq.ParquetFile(path).read().to_pylist()
        if user_id in (row.get("userid"), row.get("user_id"))
    }


def all_paths_under(paths, directories):
    return all(f"file:{path}".startswith(tuple(directories)) for path in paths)


def count_files_by_partition(warehouse, spec):
    return dict(get_file_stats(warehouse, spec).select("part", "files").collect())


def apply_batch(job, *events):
    job.apply(job.prepare(make_events_df(job.warehouse.spark, events)), "batch")


def test_user_is_dormant_without_events_on_or_after_cutoff(spark):
    events = [
        event(1, MONDAY_MS - 1),
        event(2, page="Home"),
        event(3, None),
        event(None, 0),
    ]
    assert collect_sorted(
        find_dormant_users(make_events_df(spark, events), MONDAY)
    ) == [(1,), (3,)]


@pytest.mark.parametrize("buckets", [None, 2])
def test_erasure_deletes_only_target_user_rows_from_all_files(
    spark, warehouse, buckets
):
    build_warehouse(warehouse, buckets=buckets)
    expected_plays = collect_sorted(
        warehouse.table(schemas.SONGPLAYS).filter("NOT user_id <=> 1")
    )
    assert erase_users(warehouse, ids(spark, 1, 1, None, 99)) == []
    assert not files_with_user(warehouse, 1)
    assert collect_sorted(warehouse.table(schemas.SONGPLAYS)) == expected_plays
    row_counts = {
        spec.table_name: warehouse.table(spec).count() for spec in schemas.CORE_TABLES
    }
    assert (row_counts["staging_events"], row_counts["users"], row_counts["time"]) == (
        4,
        1,
        2,
    )
    assert collect_sorted(warehouse.table(UNMATCHED_PLAYS).select("userid")) == [(2,)]
    assert (
        warehouse.buckets(schemas.SONGPLAYS)
        == warehouse.buckets(schemas.USERS)
        == buckets
    )

    files = data_files(warehouse.location)
    erase_users(warehouse, ids(spark, 1))
    assert data_files(warehouse.location) == files


def test_erasure_skips_existence_check_on_time_dimension(spark, warehouse):
    build_warehouse(warehouse)
    with mock.patch("playmart.maintenance.erasure.enrich", wraps=enrich) as enrich_spy:
        erase_users(warehouse, ids(spark, 1))
    time_join_types = [
        call.args[3]
        for call in enrich_spy.call_args_list
        if "weekday" in call.args[0].columns
    ]
    assert time_join_types == ["left_anti"]


def test_erasure_existence_check_stops_at_first_match(spark, warehouse):
    events = make_events_df(spark, [event(n % 2, n) for n in range(800)])
    warehouse.replace(schemas.STAGING_EVENTS, events.repartition(8))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert (
            800
            < count_rows_read(spark, lambda: erase_users(warehouse, ids(spark, 1)))
            < 1200
        )
    assert warehouse.table(schemas.STAGING_EVENTS).count() == 400


@pytest.mark.parametrize("session", [{}, NO_BROADCASTS])
def test_erasure_deletes_orphaned_null_time_and_skips_unaffected_tables(
    spark, warehouse, session
):
    build_warehouse(warehouse)
    files = data_files(warehouse.location)
    time_version = warehouse.version(schemas.TIME)
    with settings(spark, session):
        erase_users(warehouse, ids(spark))
        erase_users(warehouse, ids(spark, None, 99))
        assert data_files(warehouse.location) == files
        # User 1 has a play with the same timestamp, so its time dimension row is retained.
        erase_users(warehouse, ids(spark, 2, 2))
        assert not files_with_user(warehouse, 2)
        assert warehouse.version(schemas.TIME) == time_version
        erase_users(warehouse, ids(spark, 1))
    plays = warehouse.table(schemas.SONGPLAYS)
    assert collect_sorted(plays.select("user_id")) == [(None,)]
    assert collect_sorted(warehouse.table(schemas.TIME)) == collect_sorted(
        star.time(plays)
    )


def test_erased_keys_are_not_reused_and_erased_batches_are_not_reloaded(
    spark, warehouse
):
    plays = make_events_df(spark, [event(1), event(1, TUESDAY_MS)])
    warehouse.replace(
        schemas.SONGPLAYS, star.fact(plays, make_songs_df(spark, [make_song()]))
    )
    warehouse.insert(schemas.STAGING_EVENTS, plays, batch="monday")
    erase_users(warehouse, ids(spark, 1))
    warehouse.insert(schemas.STAGING_EVENTS, plays, batch="monday")
    assert warehouse.table(schemas.STAGING_EVENTS).isEmpty()
    assert warehouse.last_key(schemas.SONGPLAYS) == 1


def test_erasure_deletes_quarantined_records_with_matching_user_id(spark, warehouse):
    # Deliberately malformed records.
    erased = ['{"userId":"7","ts":"soon"}', '{"USERID": 0.7e1, "song": "Cut']
    retained = ["plain text", '{"userId":"","ts":[]}', '{"userId":"77","ts":"soon"}']
    records = [("log.json", "bad_value", "ts", text) for text in erased + retained]
    quarantine = schemas.REJECTED_EVENTS
    warehouse.replace(quarantine, spark.createDataFrame(records, quarantine.schema))
    erase_users(warehouse, ids(spark, 7))
    assert (
        sorted(row.raw_text for row in warehouse.table(quarantine).collect())
        == retained
    )


@pytest.mark.parametrize("step", [2, 4])
def test_rerun_completes_interrupted_erasure(spark, warehouse, step):
    build_warehouse(warehouse)
    with stop_at_rename(step) as interrupted:
        erase_users(warehouse, ids(spark, 1))
    reopened = reopen_warehouse(warehouse)
    stale_dirs = erase_users(reopened, ids(spark, 1))
    assert interrupted and all_paths_under(files_with_user(reopened, 1), stale_dirs)
    tables = (schemas.STAGING_EVENTS, schemas.SONGPLAYS, schemas.USERS, schemas.TIME)
    assert [reopened.table(spec).count() for spec in tables] == [4, 2, 1, 2]


def test_mounted_files_are_not_modified(spark, warehouse, tmp_path):
    make_events_df(spark, EVENTS).repartition(2).write.parquet(str(tmp_path / "input"))
    files = data_files(tmp_path / "input")
    warehouse.mount(schemas.STAGING_EVENTS, str(tmp_path / "input"))
    compact_table(warehouse, schemas.STAGING_EVENTS)
    assert not data_files(warehouse.location)
    erase_users(warehouse, ids(spark, 1))
    assert warehouse.table(schemas.STAGING_EVENTS).count() == 4
    assert data_files(tmp_path / "input") == files


def test_compaction_rewrites_only_fragmented_partitions_and_is_crash_safe(
    spark, warehouse
):
    append_batch(
        warehouse,
        make_events_df(spark, [event(), event(1, TUESDAY_MS), event(1, None)]),
    )
    append_batch(warehouse, make_events_df(spark, [event(), event(2, 2**60)]))
    rows = collect_sorted(warehouse.table(EVENTS_BY_DAY))
    files_before = data_files(warehouse.location)
    assert count_files_by_partition(warehouse, EVENTS_BY_DAY) == {
        "2024-12-30": 2,
        "2024-12-31": 1,
        None: 2,
    }
    for step in count(1):
        with stop_at_rename(step) as interrupted:
            assert compact_table(warehouse, EVENTS_BY_DAY) == []
        assert collect_sorted(warehouse.table(EVENTS_BY_DAY)) == rows
        if not interrupted:
            break
    files_after = data_files(warehouse.location)
    assert len(files_after) == 3
    assert files_after.keys() & files_before.keys() == {
        path for path in files_before if "=2024-12-31" in path
    }


def test_compaction_splits_large_partition_evenly_by_target_file_size(spark, warehouse):
    for user in range(4):
        events = [event(user, MONDAY_MS + n) for n in range(200)]
        append_batch(warehouse, make_events_df(spark, events))
    partition_bytes = get_file_stats(warehouse, EVENTS_BY_DAY).first().bytes
    compact_table(warehouse, EVENTS_BY_DAY, math.ceil(partition_bytes / 2))
    row_counts = [
        pq.read_metadata(path).num_rows for path in data_files(warehouse.location)
    ]
    assert len(row_counts) == 2 and sum(row_counts) == 800 and min(row_counts) > 300


@pytest.mark.parametrize("buckets", [None, 2])
def test_compaction_preserves_fact_table_rows_and_layout(spark, warehouse, buckets):
    events = make_events_df(spark, EVENTS)
    catalog = make_songs_df(spark, [make_song()])
    warehouse.replace(schemas.SONGPLAYS, star.fact(events, catalog), buckets=buckets)
    batch = star.matched_songplays(
        make_events_df(spark, [event(1, MONDAY_MS + 9)]), catalog
    )
    append_songplays(warehouse, batch)
    rows = collect_sorted(warehouse.table(schemas.SONGPLAYS))
    file_counts = count_files_by_partition(warehouse, schemas.SONGPLAYS)
    compact_table(warehouse, schemas.SONGPLAYS)
    assert (
        count_files_by_partition(warehouse, schemas.SONGPLAYS)
        == dict.fromkeys(file_counts, 1)
        != file_counts
    )
    assert append_songplays(warehouse, batch) == len(rows)
    assert collect_sorted(warehouse.table(schemas.SONGPLAYS)) == rows


def test_compaction_drops_superseded_rows(warehouse):
    users = LiveUsers(warehouse, shards=1)
    apply_batch(users, event(1, level="free"), event(2))
    apply_batch(users, event(1, TUESDAY_MS))
    assert len(compact_table(warehouse, LIVE_USERS)) == 2
    stored = users.table.read_with_superseded().select("user_id", "level")
    assert (
        collect_sorted(stored) == [(1, "paid"), (2, "paid")]
        and LiveUsers(warehouse).shards == 1
    )


def test_cli_reports_stale_directories_without_deleting(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)
    for user in (1, 2):
        warehouse.insert(schemas.STAGING_EVENTS, make_events_df(spark, [event(user)]))
    ids(spark, 1).write.parquet(str(tmp_path / "users"))
    files = data_files(warehouse.location)
    cli_args = ["--warehouse", warehouse.location, "--prefix", warehouse.prefix]
    assert cli.main(["compact", "staging.staging_events", *cli_args]) == 0
    assert count_files_by_partition(warehouse, schemas.STAGING_EVENTS) == {None: 1}
    assert cli.main(["compact", "dwh.users", *cli_args]) == 1
    assert cli.main(["erase", "--users", str(tmp_path / "users"), *cli_args]) == 1
    assert collect_sorted(warehouse.table(schemas.STAGING_EVENTS).select("userid")) == [
        (2,)
    ]
    assert files.items() <= data_files(warehouse.location).items()
