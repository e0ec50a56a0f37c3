"""Tests for stream restarts and late data. Stream/batch parity is also tested against SQL."""

from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from playmart.schemas import REJECTED_EVENTS, STAGING_EVENTS
from playmart.sources.json_records import read_lines
from playmart.streaming import sql
from playmart.streaming.adverts import AdvertUpgrades
from playmart.streaming.star import LiveUsers, LogIngest
from tests.helpers import (
    data_files,
    reopen_warehouse,
    collect_sorted,
    stop_at_rename,
    unreadable,
)
from tests.made_up import DAY_MS, JSON_PATHS, event, make_events_df, to_log_line


def run_with_restarts(start_query) -> int:
    """Restart a query until it completes, failing it before its first rename, then after each one."""
    for attempt in count():
        with stop_at_rename(1 + (attempt + 1) // 2) as interrupted:
            try:
                start_query().awaitTermination()
            except StreamingQueryException:
                if not interrupted:
                    raise
        if not interrupted:
            return attempt


def apply_batches(job, spark, *batches):
    for batch_id, rows in enumerate(batches):
        job.apply(job.prepare(make_events_df(spark, rows)), str(batch_id))
    return job.read()


def test_ingest_processes_each_file_exactly_once(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing/2025/01"
    landing_dir.mkdir(parents=True)
    stream_df = read_lines(spark.readStream, str(tmp_path / "landing"))

    def start_query():
        return LogIngest(reopen_warehouse(warehouse), JSON_PATHS).start(
            stream_df, str(tmp_path / "progress")
        )

    # The second line is deliberately corrupted.
    log_text = to_log_line(event(1)) + "\n{cut\n\n" + to_log_line(event(2))
    (landing_dir / "sent.json").write_text(log_text)
    start_query().awaitTermination()
    (landing_dir / "resent.json").write_text(log_text)
    assert run_with_restarts(start_query) > 1
    start_query().awaitTermination()
    assert collect_sorted(warehouse.table(STAGING_EVENTS).select("userid")) == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]
    assert (
        collect_sorted(warehouse.table(REJECTED_EVENTS).select("raw_text"))
        == [("{cut",)] * 2
    )


def test_two_streams_can_append_to_same_staging_table(spark, warehouse, tmp_path):
    for user_id in (1, 2):
        (tmp_path / f"landing{user_id}").mkdir()
        (tmp_path / f"landing{user_id}/log.json").write_text(
            to_log_line(event(user_id))
        )
        stream_df = read_lines(spark.readStream, str(tmp_path / f"landing{user_id}"))
        job = LogIngest(warehouse, JSON_PATHS)
        job.start(stream_df, str(tmp_path / f"progress{user_id}")).awaitTermination()
    assert collect_sorted(job.read().select("userid")) == [(1,), (2,)]


def test_running_stream_ingests_new_files(spark, warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    job = LogIngest(warehouse, JSON_PATHS)
    stream_df = read_lines(spark.readStream, str(tmp_path / "landing"))
    query = job.start(
        stream_df, str(tmp_path / "progress"), interval="100 milliseconds"
    )
    try:
        for user_id in (1, 2):
            (tmp_path / "upload").write_text(to_log_line(event(user_id)))
            (tmp_path / "upload").rename(tmp_path / f"landing/{user_id}.json")
            # The first call may only wait for a trigger that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.read().count() == user_id
    finally:
        query.stop()


def test_late_advert_from_previous_day_replaces_null_attribution(spark, warehouse):
    job = AdvertUpgrades(warehouse)
    upgrade = event(1, DAY_MS, page="SubmitUpgrade")
    assert collect_sorted(apply_batches(job, spark, [upgrade]).select("lead_ms")) == [
        (None,)
    ]
    adverts = [
        event(1, DAY_MS - lead_ms, page="Advert") for lead_ms in (3_600_000, 3_600_001)
    ]
    assert collect_sorted(apply_batches(job, spark, adverts).select("lead_ms")) == [
        (3_600_000,)
    ]


def test_user_upsert_skips_stale_events(spark, warehouse):
    users = LiveUsers(warehouse)
    apply_batches(users, spark, [event(user_id, 10) for user_id in range(40)])
    folders_before = set(users.table.folders())
    apply_batches(users, spark, [event(1, 9, level="free"), event(2, 10)])
    assert set(users.table.folders()) == folders_before
    shard = users.table.read().filter("user_id = 1").first().shard
    with unreadable(
        path for path in data_files(warehouse.location) if f"={shard}/" not in path
    ):
        apply_batches(users, spark, [event(1, 11, level="free")])
    assert folders_before < set(users.table.folders())
    assert users.table.read_with_superseded().count() == 41
    for current_df in (users.read(), warehouse.sql("SELECT * FROM live_users")):
        assert collect_sorted(current_df.groupBy("level").count()) == [
            ("free", 1),
            ("paid", 39),
        ]


def test_latest_user_record_is_chosen_by_event_time_not_write_order(spark, warehouse):
    users = LiveUsers(warehouse, shards=1)
    apply_batches(users, spark, [event(1, 9, level="free")])
    stale_df = users.table.read()
    apply_batches(users, spark, [event(1, 10)])
    users.table.write(stale_df, note=users.table.note())
    assert collect_sorted(users.read().select("user_id", "level")) == [(1, "paid")]


def test_fragmented_user_shard_is_compacted(spark, warehouse, monkeypatch):
    users = LiveUsers(warehouse, shards=1)
    monkeypatch.setattr(users.table, "splintered", partial(users.table.splintered, 2))
    apply_batches(users, spark, *[[event(1, ts, level=str(ts))] for ts in range(3)])
    assert collect_sorted(users.table.read_with_superseded().select("level")) == [
        ("2",)
    ]
