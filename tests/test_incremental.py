"""Idempotency and crash recovery tests. Parity with a full SQL recompute is tested elsewhere."""

from itertools import count
from unittest import mock

import pytest
from pyspark.sql import functions as F

from playmart import StarBuild, Warehouse, schemas
from playmart.incremental import dimensions, fact
from playmart.incremental.city_report import CITY_REPORT, refresh_city_report
from playmart.incremental.levels import LEVEL_HISTORY, merge_level_history
from playmart.incremental.refresh import apply_incremental_batch
from playmart.plans import star
from playmart.plans.adhoc import stored_plays_vs_current_level
from playmart.plans.load import replace_staging_tables
from playmart.quality.keys import foreign_key_report
from playmart.schemas import BIGINT, DATE, TableSpec, columns
from playmart.sources.dataset import Dataset
from playmart.sources.tables import partition_of
from tests.helpers import (
    assert_same_rows,
    data_files,
    executed_plan,
    reopen_warehouse,
    collect_sorted,
    stop_at_rename,
    unreadable,
)
from tests.made_up import (
    DAY_MS,
    MONDAY_MS,
    event,
    make_events_df,
    make_song,
    make_songs_df,
    write_dataset,
)

SEEN = TableSpec("dwh.seen", columns(id=BIGINT, day=DATE), partitioned_by="day")


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    days = [MONDAY_MS + day * DAY_MS for day in range(3)]
    history = [
        event(1, days[0]),
        event(2, days[1]),
        event(3, None),
        event(2, days[0], song="Beta"),
    ]
    batch = [event(1, days[0]), event(1, days[1] + 1, level="free"), event(4, days[2])]
    data_dir = write_dataset(
        tmp_path_factory.mktemp("deliveries"),
        staging_events=history,
        staging_songs=[make_song()],
        incoming_events=batch,
        incoming_songs=[make_song(year=1999), make_song("S2", "Beta", "A2")],
    )
    return Dataset(spark, data_dir)


def build_star(warehouse, data):
    replace_staging_tables(warehouse, data.events, data.songs)
    StarBuild(warehouse).run()


def store_fact(warehouse, data):
    warehouse.replace(schemas.SONGPLAYS, star.fact(data.events, data.songs))
    fact.park_unmatched(warehouse, data.events, data.songs)


def append_batch(warehouse, data):
    plays_df = star.matched_songplays(data.incoming_events, data.songs)
    return fact.append_songplays(warehouse, plays_df)


def store_dimensions(warehouse, data):
    warehouse.replace(schemas.USERS, star.users(data.events))
    warehouse.replace(schemas.SONGS, star.songs(data.songs))
    warehouse.replace(schemas.ARTISTS, star.artists(data.songs))


# Job name -> (initial load function, incremental load function, target tables).
JOBS = {
    "append": (
        store_fact,
        append_batch,
        [schemas.SONGPLAYS],
    ),
    "backfill": (
        store_fact,
        lambda w, d: fact.backfill(w, d.incoming_songs),
        [schemas.SONGPLAYS, fact.UNMATCHED_PLAYS],
    ),
    "users": (
        store_dimensions,
        lambda w, d: dimensions.upsert_users(w, d.incoming_events),
        [schemas.USERS],
    ),
    "catalog": (
        store_dimensions,
        lambda w, d: dimensions.upsert_catalog(w, d.incoming_songs),
        [schemas.SONGS, schemas.ARTISTS],
    ),
    "restate": (
        lambda w, d: fact.restate_days(w, d.events, d.songs),
        lambda w, d: fact.restate_days(w, d.incoming_events, d.songs),
        [fact.SONGPLAYS_BY_DAY],
    ),
    "city_report": (
        lambda w, d: refresh_city_report(w, d.events, d.songs),
        lambda w, d: refresh_city_report(w, d.incoming_events, d.songs),
        [CITY_REPORT],
    ),
    "levels": (
        lambda w, d: merge_level_history(w, d.events),
        lambda w, d: merge_level_history(w, d.incoming_events),
        [LEVEL_HISTORY],
    ),
    "whole_delivery": (
        build_star,
        lambda w, d: apply_incremental_batch(
            w, "next", d.incoming_events, d.incoming_songs
        ),
        schemas.CORE_TABLES,
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_job_recovers_from_crashes_and_is_idempotent(
    spark, warehouse, tmp_path, data, job
):
    initialize, apply_batch, specs = JOBS[job]

    def collect_tables(target_warehouse):
        return [collect_sorted(target_warehouse.table(spec)) for spec in specs]

    initialize(warehouse, data)
    before = collect_tables(warehouse)
    apply_batch(warehouse, data)
    expected = collect_tables(warehouse)
    assert all(old != new for old, new in zip(before, expected))

    retry_warehouse = Warehouse(spark, str(tmp_path / "troubled"), warehouse.prefix)
    initialize(reopen_warehouse(retry_warehouse), data)
    for step in count(1):
        with stop_at_rename(step) as failed_renames:
            apply_batch(reopen_warehouse(retry_warehouse), data)
        if not failed_renames:
            break
    assert step > 1
    assert collect_tables(retry_warehouse) == expected
    apply_batch(retry_warehouse, data)
    assert collect_tables(retry_warehouse) == expected


def test_append_preserves_existing_rows_and_files(warehouse, data):
    store_fact(warehouse, data)
    files = data_files(warehouse.location)
    rows = collect_sorted(warehouse.table(schemas.SONGPLAYS))
    assert append_batch(warehouse, data) == 3
    after = collect_sorted(warehouse.table(schemas.SONGPLAYS))
    assert after[:3] == rows and [row[0] for row in after] == [0, 1, 2, 3, 4]
    assert files.items() <= data_files(warehouse.location).items()


def test_backfill_returns_plays_without_recomputing_join(warehouse, data):
    store_fact(warehouse, data)
    with mock.patch.object(
        fact, "materialize", wraps=fact.materialize
    ) as materialize_spy:
        backfilled_df = fact.backfill(warehouse, data.incoming_songs)
    with unreadable(data_files(warehouse.location)):
        assert collect_sorted(backfilled_df) and "Join" not in executed_plan(
            backfilled_df
        )
    # One call for the backfilled plays and one for the subset missing from the fact table.
    assert materialize_spy.call_count == 2


def test_backfill_deduplicates_and_keeps_nulls_and_out_of_range_timestamps(
    spark, warehouse
):
    null_event = event(None, None, level=None, sessionid=None, location=None)
    late_events = [event(), null_event, event(2, 2**62), event(2, 2**62 + 1)] * 2
    events_df = make_events_df(
        spark, [*late_events, event(3, song=None), event(4, song="Unlisted")]
    )
    warehouse.create_tables([schemas.SONGPLAYS])
    fact.park_unmatched(warehouse, events_df, make_songs_df(spark, []))
    songs_df = make_songs_df(
        spark, [make_song(), make_song(), make_song(None), make_song("S3", None)]
    )

    backfilled_df = fact.backfill(warehouse, songs_df)
    expected = [(user, song_id) for user in (1, 2, 2, None) for song_id in ("S1", None)]
    assert_same_rows(
        collect_sorted(backfilled_df.select("user_id", "song_id")), expected
    )
    assert collect_sorted(fact.backfill(warehouse, songs_df)) == []
    assert collect_sorted(
        warehouse.table(schemas.SONGPLAYS).drop("songplay_id")
    ) == collect_sorted(backfilled_df)
    assert collect_sorted(warehouse.table(fact.UNMATCHED_PLAYS).select("userid")) == [
        (3,),
        (4,),
    ]


def test_append_prunes_unaffected_day_partitions(spark, warehouse, data):
    history = [event(1, MONDAY_MS + day * DAY_MS) for day in range(5)] + [
        event(1, None)
    ]
    replace_staging_tables(warehouse, make_events_df(spark, history), data.songs)
    StarBuild(warehouse).run()
    batch_df = make_events_df(
        spark, [history[3], event(2, history[3]["ts"]), event(2, 1_700_000_000)]
    )
    affected_partition = f"/epoch_day={MONDAY_MS // DAY_MS + 3}/"
    other_files = [
        p
        for p in data_files(warehouse.location)
        if "epoch_day" in p and affected_partition not in p
    ]
    with unreadable(other_files):
        apply_incremental_batch(warehouse, "next", batch_df, data.incoming_songs)
    assert len(other_files) == 10
    assert [
        row[0] for row in collect_sorted(warehouse.table(schemas.SONGPLAYS))
    ] == list(range(8))
    assert warehouse.table(schemas.TIME).count() == 7
    append_dirs = {
        p.split("/")[-3] for p in data_files(f"{warehouse.location}/dwh/songplays")
    }
    assert len(append_dirs) == 2


@pytest.mark.parametrize("buckets", [None, 2])
def test_append_distinguishes_plays_with_out_of_range_timestamps(
    spark, warehouse, data, buckets
):
    nanosecond_events = [event(1, MONDAY_MS * 10**6 + n) for n in range(3)]
    initial_df, batch_df = (
        make_events_df(spark, rows)
        for rows in (nanosecond_events[:2], nanosecond_events)
    )
    warehouse.replace(
        schemas.SONGPLAYS, star.fact(initial_df, data.songs), buckets=buckets
    )
    assert (
        fact.append_songplays(warehouse, star.matched_songplays(batch_df, data.songs))
        == 2
    )
    assert [row[:2] for row in collect_sorted(warehouse.table(schemas.SONGPLAYS))] == [
        (n, None) for n in range(3)
    ]


def test_incremental_batch_preserves_bucketing_by_user(warehouse, data):
    replace_staging_tables(warehouse, data.events, data.songs)
    StarBuild(warehouse, buckets=4).run()
    apply_incremental_batch(
        warehouse, "next", data.incoming_events, data.incoming_songs
    )
    joined_df = stored_plays_vs_current_level(warehouse)
    assert "Exchange" not in executed_plan(joined_df)
    assert sum(row.plays for row in joined_df.collect()) == 6


def test_restate_days_rewrites_only_partitions_with_new_rows(warehouse, data):
    table = warehouse.partitioned(fact.SONGPLAYS_BY_DAY)
    fact.restate_days(warehouse, data.events, data.songs)
    before = set(table.folders())
    rewritten = fact.restate_days(warehouse, data.incoming_events, data.songs)
    assert rewritten == {"2024-12-31", "2025-01-01"}
    assert set(map(partition_of, before & set(table.folders()))) == {"2024-12-30", None}
    assert len(table.folders()) == len(table.partitions()) == 4
    assert fact.restate_days(warehouse, data.incoming_events, data.songs) == set()


def test_late_event_does_not_overwrite_newer_user_record(spark, warehouse):
    warehouse.replace(
        schemas.USERS, star.users(make_events_df(spark, [event(1, 10), event(2, 10)]))
    )
    batch = [event(1, 9, level="free"), event(2, 11, level="free"), event(3, 1)]
    merged_df = dimensions.upsert_users(warehouse, make_events_df(spark, batch))
    assert collect_sorted(merged_df.select("user_id", "level", "change")) == [
        (1, "paid", "unchanged"),
        (2, "free", "updated"),
        (3, "paid", "inserted"),
    ]


def test_upsert_rejects_dimensions_built_in_compatibility_mode(warehouse, data):
    replace_staging_tables(warehouse, data.events, data.songs)
    StarBuild(warehouse, compat=True).write("users")
    with pytest.raises(ValueError, match="compatibility mode"):
        dimensions.upsert_users(warehouse, data.incoming_events)


def test_late_event_splits_existing_level_period(spark, warehouse):
    merge_level_history(
        warehouse, make_events_df(spark, [event(1, 0), event(1, 5 * DAY_MS)])
    )
    merge_level_history(
        warehouse, make_events_df(spark, [event(1, 2 * DAY_MS, level="free")])
    )
    day_cols = F.day("valid_from"), F.day("valid_to")
    assert collect_sorted(
        warehouse.table(LEVEL_HISTORY).select("period_no", "level", *day_cols)
    ) == [
        (1, "paid", 1, 3),
        (2, "free", 3, 6),
        (3, "paid", 6, None),
    ]


def test_late_event_with_tied_timestamp_can_remove_level_period(spark, warehouse):
    merge_level_history(
        warehouse, make_events_df(spark, [event(1, 0, level="free"), event(1, 9)])
    )
    merge_level_history(
        warehouse, make_events_df(spark, [event(1, t, level="free") for t in (5, 9)])
    )
    assert collect_sorted(
        warehouse.table(LEVEL_HISTORY).select("level", "is_current")
    ) == [("free", True)]


def test_late_event_reads_and_rewrites_only_its_day_and_shard(spark, warehouse):
    rows = [
        event(user, MONDAY_MS + day * DAY_MS) for user in range(20) for day in range(3)
    ]
    merge_level_history(warehouse, make_events_df(spark, rows), shards=4)
    history = warehouse.partitioned(LEVEL_HISTORY)
    folders, shard = (
        set(history.folders()),
        history.read().filter("user_id = 1").first().shard,
    )
    with unreadable(
        path for path in data_files(warehouse.location) if f"={shard}/" not in path
    ):
        merge_level_history(
            warehouse, make_events_df(spark, [event(1, 5, level="free")])
        )
    assert [partition_of(folder) for folder in folders - set(history.folders())] == [
        str(shard)
    ]
    assert collect_sorted(
        history.read().filter("user_id = 1").select("period_no", "level")
    ) == [
        (1, "free"),
        (2, "paid"),
    ]
    folders = history.folders()
    merge_level_history(
        warehouse, make_events_df(spark, [event(2, MONDAY_MS + 9 * DAY_MS)])
    )
    assert history.folders() == folders and history.read().count() == 21


def test_next_refresh_includes_counts_from_interrupted_batch(spark, warehouse, data):
    refresh_city_report(warehouse, make_events_df(spark, [event(1)]), data.songs)
    with stop_at_rename(2) as failed_renames:
        refresh_city_report(warehouse, make_events_df(spark, [event(2)]), data.songs)
    assert "/city_report/" in failed_renames[0]
    refresh_city_report(
        reopen_warehouse(warehouse), make_events_df(spark, [event(3)]), data.songs
    )
    assert collect_sorted(warehouse.table(CITY_REPORT)) == [("A, X", 3)]


def test_report_is_rebuilt_from_ledger_after_drop_but_not_after_reset(
    spark, warehouse, data
):
    refresh_city_report(warehouse, make_events_df(spark, [event(1)]), data.songs)
    warehouse.drop_tables([CITY_REPORT])
    refresh_city_report(warehouse, make_events_df(spark, [event(2)]), data.songs)
    assert collect_sorted(warehouse.table(CITY_REPORT)) == [("A, X", 2)]
    reopen_warehouse(warehouse).reset()
    refresh_city_report(warehouse, make_events_df(spark, [event(2)]), data.songs)
    assert collect_sorted(warehouse.table(CITY_REPORT)) == [("A, X", 1)]


def test_incremental_batch_preserves_referential_integrity(warehouse, data):
    build_star(warehouse, data)
    apply_incremental_batch(
        warehouse, "next", data.incoming_events, data.incoming_songs
    )
    tables = {spec.table_name: warehouse.table(spec) for spec in schemas.STAR_TABLES}
    assert tables["songplays"].count() == 6
    assert {row.orphans for row in foreign_key_report(tables, tables).collect()} == {0}


def test_unmatched_plays_from_before_rebuild_are_not_backfilled(warehouse, data):
    empty_df = data.events.limit(0)
    build_star(warehouse, data)
    apply_incremental_batch(warehouse, "first", empty_df, data.songs)
    replace_staging_tables(warehouse, empty_df, data.songs)
    StarBuild(warehouse).run()
    apply_incremental_batch(warehouse, "second", empty_df, data.incoming_songs)
    assert warehouse.table(schemas.SONGPLAYS).count() == 0
