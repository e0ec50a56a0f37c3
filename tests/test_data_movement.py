"""Tests that jobs minimize shuffles, storage and file listing without changing results."""

import json
import re
from itertools import groupby
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.analytics.sequences import build_adjacency_edges
from playmart.maintenance.erasure import erase_users
from playmart.operators.joins import enrich, enrich_with_all, prefilter_by_keys
from playmart.operators.numbering import with_dense_ids
from playmart.plans import star
from playmart.plans.queries import etl_full_refresh, raw_files_to_reports
from playmart.plans.releases import ReleaseBuild
from playmart.quality.compare import difference_summary, compare_row_counts
from playmart.quality.keys import star_key_stats
from playmart.sources import layouts
from playmart.sources.files import HadoopFileSystem
from playmart.sources.json_records import read_documents
from playmart.sources.queries import load_json_auto
from playmart.streaming.counters import TrendingTracks
from tests.helpers import data_files, executed_plan, collect_sorted, settings
from tests.made_up import (
    MONDAY,
    MONDAY_MS,
    event,
    make_events_df,
    make_play,
    make_plays_df,
    make_clustered_plays,
    make_song,
    make_songs_df,
    write_dataset,
)


def test_compare_row_counts_bounds_rows_per_task(spark):
    counts_df = compare_row_counts(
        spark.range(1000), spark.range(500, 1500), task_rows=50
    )
    assert counts_df.rdd.getNumPartitions() >= 40
    assert collect_sorted(counts_df) == [
        (n, int(n < 1000), int(n >= 500)) for n in range(1500)
    ]


@pytest.mark.parametrize("chosen", [None, "snappy"])
def test_release_uses_zstd_unless_session_sets_codec(spark, tmp_path, chosen):
    tables = make_events_df(spark, [event()]), make_songs_df(spark, [make_song()])
    with settings(
        spark, {"spark.sql.parquet.compression.codec": chosen} if chosen else {}
    ):
        ReleaseBuild(tmp_path.as_uri(), *tables).write("songs")
    columns = [
        pq.read_metadata(path).row_group(0).column(0) for path in data_files(tmp_path)
    ]
    assert {column.compression.lower() for column in columns} == {chosen or "zstd"}


def test_key_stats_bucket_adjacent_ids_and_return_exact_counts(spark):
    ids = [None, None, -(2**63), -65, -64, -1, -1, 0, 63, 63, 64, 2**63 - 1]
    plays_df = make_plays_df(spark, [make_play(n, 1, 0, "A", "S") for n in ids])
    fact_df = plays_df.withColumn("songplay_id", plays_df.user_id)
    users_df = spark.createDataFrame(
        [(None,), (-1,), (1,), (63,), (63,)], "user_id bigint"
    )
    other_dimensions = {
        "songs": plays_df,
        "artists": plays_df.limit(0),
        "time": plays_df,
    }
    stats_df = star_key_stats(
        {"songplays": fact_df, "users": users_df} | other_dimensions
    )
    assert "shiftright(songplay_id" in executed_plan(stats_df)
    assert collect_sorted(stats_df) == [
        ("artists", 0, 0, 0),
        ("songplays", 12, 8, None),
        ("songs", 12, 1, 1),
        ("time", 12, 1, 1),
        ("users", 5, 3, 2),
    ]


def test_with_dense_ids_deduplicates_rows(spark):
    df = spark.range(300).selectExpr("nullif(id % 50, 0) AS a", "string(id % 2) AS b")
    actual = collect_sorted(with_dense_ids(df, "id", shard_bits=2))
    assert [row[0] for row in actual] == list(range(50))
    assert actual == collect_sorted(with_dense_ids(df.distinct(), "id", shard_bits=2))


def test_stored_fact_is_clustered_by_user_agent(spark, warehouse):
    events = [event(n, MONDAY_MS + n, useragent=f"Player/{n % 3}") for n in range(300)]
    fact_df = star.fact(
        make_events_df(spark, events), make_songs_df(spark, [make_song()])
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        warehouse.replace(schemas.SONGPLAYS, fact_df)
    (path,) = data_files(warehouse.location)
    user_agents = pq.ParquetFile(path).read()["user_agent"].to_pylist()
    assert [len(list(run)) for _, run in groupby(user_agents)] == [100, 100, 100]


def test_adjacency_edges_need_fewer_shuffles_for_distinct_plays(spark):
    tied_plays = [make_play(0, 0, 1, "A", "A-first"), make_play(0, 0, 1, "z", "z-last")]
    plays_df = make_plays_df(spark, make_clustered_plays(0)[:200] + tied_plays)
    baseline_df = build_adjacency_edges(plays_df, "song_id")
    optimized_df = build_adjacency_edges(plays_df, "song_id", has_repeats=False)
    assert executed_plan(optimized_df).count("Exchange") < executed_plan(
        baseline_df
    ).count("Exchange")
    actual = collect_sorted(optimized_df)
    assert actual == collect_sorted(baseline_df)
    assert {row[0] for row in actual} & {"A-first", "z-last"} == {"A-first"}


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_enrich_broadcasts_hot_keys_of_large_table(spark, how):
    df = spark.range(20_000).selectExpr(
        "nullif(if(id % 10 = 0, id, id % 7), 3) AS key", "id"
    )
    lookup_df = spark.range(2, 4000).selectExpr("id div 2 AS key", "id AS value")
    joined_df = enrich(df, lookup_df, ["key"], how, spread_by=["id"], limit_bytes=8000)
    plan_lines = executed_plan(joined_df).splitlines()
    assert any(
        "BroadcastHashJoin" in line and "_lookup_key" in line for line in plan_lines
    )
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))


@pytest.fixture
def raw_dir(tmp_path):
    """Write one raw play and its song, and make driver-side recursive file listing fail."""
    file_metadata = {"file_path": "a/b/c.json", "arrived_at": MONDAY}
    log = [file_metadata | {"line_no": 1, "line": json.dumps(event())}]
    catalog = [file_metadata | {"body": json.dumps(make_song())}]
    with mock.patch.object(HadoopFileSystem, "in_groups", side_effect=AssertionError):
        yield write_dataset(tmp_path, log_lines=log, song_files=catalog)


def test_full_refresh_lists_catalog_files_on_executors(spark, raw_dir):
    assert collect_sorted(
        etl_full_refresh(spark, raw_dir).select("songplay_id", "song_id")
    ) == [(0, "S1")]


def test_executor_file_listing_matches_spark_reader(spark, tmp_path):
    visible_files = ["top.json", "a/1.json", "a/b/c/2.json", "b[1]/no 3.json"]
    for name in [*visible_files, "a/.draft", "_logs/4.json", "a/5.json._COPYING_"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    (tmp_path / "a/empty.json").touch()
    actual_df = read_documents(spark, str(tmp_path)).select("raw_text")
    assert not any(path.endswith(".json") for path in actual_df.inputFiles())
    with mock.patch("playmart.sources.json_records.tasks_can_open", return_value=False):
        fallback_df = read_documents(spark, str(tmp_path), most_files=5).select(
            "raw_text"
        )
    assert (
        collect_sorted(actual_df)
        == collect_sorted(fallback_df)
        == [(name,) for name in sorted(visible_files)]
    )


def test_enrich_with_all_broadcasts_hot_keys_of_large_dimension(spark):
    df = spark.range(20_000).selectExpr(
        "nullif(if(id % 10 = 0, id, id % 7), 3) AS key", "id"
    )
    dimension_df = spark.range(1, 2000).selectExpr("id AS key", "string(id) AS title")
    joined_df = enrich_with_all(df, [dimension_df], spread_by=["id"], limit_bytes=8000)
    plan_lines = executed_plan(joined_df).splitlines()
    assert any(
        "BroadcastHashJoin" in line and "_lookup_key" in line for line in plan_lines
    )
    assert collect_sorted(joined_df) == collect_sorted(
        df.join(dimension_df, "key", "left")
    )


def test_erasure_does_not_reshuffle_remaining_plays(spark, warehouse):
    events_df = make_events_df(spark, [event(1), event(2)])
    warehouse.replace(
        schemas.SONGPLAYS, star.fact(events_df, make_songs_df(spark, [make_song()]))
    )
    plans, original_arranged = [], layouts.arranged

    def capture_plan(*args):
        plans.append(executed_plan(original_arranged(*args)))
        return original_arranged(*args)

    with mock.patch.object(layouts, "arranged", capture_plan):
        erase_users(warehouse, spark.range(1, 2).toDF("user_id"))
    assert len(plans) == 1 and "hashpartitioning" not in plans[0]
    assert collect_sorted(warehouse.table(schemas.SONGPLAYS).select("user_id")) == [
        (2,)
    ]


def test_raw_files_to_reports_lists_catalog_files_on_executors(spark, raw_dir):
    assert collect_sorted(raw_files_to_reports(spark, raw_dir)) == [("A, X", 1, 1)]


def test_trending_listeners_are_stored_sorted_by_track(spark, warehouse):
    events_df = make_events_df(
        spark, [event(n, song=f"Track {n % 3}") for n in range(90)]
    )
    job = TrendingTracks(warehouse)
    job.apply(job.prepare(events_df), "first")
    (path,) = data_files(job.ledger.table.path)
    titles = pq.ParquetFile(path).read()["song"].to_pylist()
    assert titles == sorted(titles) and len(titles) == 90
    assert collect_sorted(job.read().select("listeners")) == [(30,)] * 12


def test_load_json_auto_lists_catalog_files_on_executors(spark, raw_dir):
    assert collect_sorted(
        load_json_auto(spark, raw_dir).select("song_id", "duration")
    ) == [("S1", 200.5)]


def test_prefilter_above_broadcast_limit_drops_most_rows_without_false_negatives(spark):
    df = spark.range(40_000).selectExpr("nullif(id, 0) AS at")
    keys_df = spark.range(0, 40_000, 20).selectExpr("nullif(id, 0) AS at")
    actual = collect_sorted(prefilter_by_keys(df, keys_df, limit_bytes=16_000))
    assert (
        set(collect_sorted(keys_df)) <= set(actual)
        and len(actual) == len(set(actual)) < 4000
    )


def test_difference_summary_bounds_rows_per_task_when_counting_affected_keys(spark):
    left_df = spark.range(1000).selectExpr("nullif(id, 0) AS key", "0 AS value")
    right_df = spark.range(1000).selectExpr(
        "nullif(id, 0) AS key", "int(id < 900) AS value"
    )
    summary_df = difference_summary(left_df, right_df, "key", task_rows=50)
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), (\w+)", executed_plan(summary_df)
    )
    assert shuffles == [("40", "REPARTITION_BY_NUM")] * 2
    assert collect_sorted(summary_df) == [(100, 900, 900, 899)]


def test_each_task_reads_contiguous_range_of_files(spark, tmp_path):
    names = [f"{folder}/{n:02d}.json" for folder in "abcd" for n in range(30)]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    actual_df = read_documents(spark, str(tmp_path)).select(
        "raw_text", F.spark_partition_id()
    )
    texts, partition_ids = zip(*actual_df.collect())
    assert list(texts) == names and len(set(partition_ids)) > 1
