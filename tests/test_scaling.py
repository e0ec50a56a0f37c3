"""Tests for physical plans and skew handling when one key holds a third of the rows."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.analytics import queries as analytics
from playmart.operators.columns import conform_to_schema
from playmart.operators.joins import enrich, enrich_with_all, hot_keys, lookup_join
from playmart.operators.ordered import with_window_columns
from playmart.operators.sizing import estimate_bytes
from playmart.plans import adhoc, star, steps
from playmart.plans import queries as plans
from playmart.quality import queries as quality
from playmart.sources.dataset import Dataset
from playmart.sources.layouts import split_skewed_buckets
from tests.helpers import (
    NO_BROADCASTS,
    assert_same_rows,
    data_files,
    executed_plan,
    collect_sorted,
    settings,
    unreadable,
)
from tests.made_up import event, make_events_df

STATIC_PLAN_SETTINGS = NO_BROADCASTS | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}
TINY_PARTITIONS = NO_BROADCASTS | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.shuffle.partitions": "24",
}


@pytest.fixture
def skewed(spark):
    return spark.range(120_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


def largest_partition_share(df):
    row_counts = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    fact_df = skewed.selectExpr("if(id % 5 = 0, NULL, key) AS key", "id")
    lookup_df = spark.range(4000).selectExpr("id div 2 AS key", "id AS value")
    salted_df = enrich(
        fact_df, lookup_df, ["key"], how, spread_by=["id"], limit_bytes=0
    )
    assert "_salt" in executed_plan(salted_df.limit(1))
    assert collect_sorted(salted_df) == collect_sorted(
        fact_df.join(lookup_df, "key", how)
    )


def test_salting_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(120_000).selectExpr("id AS key")
    with settings(spark, STATIC_PLAN_SETTINGS):
        salt_counts, has_duplicates = hot_keys(skewed, F.col("key"), F.col("id"))
        assert list(salt_counts) == [0] and not has_duplicates
        assert (
            largest_partition_share(lookup_join(skewed, lookup_df, "key", "inner"))
            > 1 / 3
        )
        assert (
            largest_partition_share(
                enrich(skewed, lookup_df, ["key"], "inner", spread_by=["id"])
            )
            < 1 / 8
        )


def test_salting_distributes_duplicate_rows_across_partitions(spark, skewed):
    duplicates_df = skewed.select("key")
    lookup_df = spark.range(120_000).selectExpr("id AS key")
    with settings(spark, STATIC_PLAN_SETTINGS):
        joined_df = enrich(
            duplicates_df, lookup_df, ["key"], "inner", spread_by=["key"]
        )
        assert largest_partition_share(joined_df) < 1 / 6
        assert collect_sorted(joined_df) == collect_sorted(duplicates_df)


def test_aqe_skew_join_applies_to_aggregated_lookup(spark, skewed):
    with settings(spark, TINY_PARTITIONS):
        assert "skew=true" in executed_plan(
            lookup_join(skewed, skewed.groupBy("key").count(), "key")
        )


def test_lookup_is_broadcast_only_if_measured_size_is_within_limit(spark, skewed):
    # The optimizer estimates 20 bytes per string; these strings are 1,000 bytes each.
    lookup_df = spark.range(1000).selectExpr("id AS key", "repeat('x', 1000) AS text")
    fact_df = skewed.limit(9)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "0"}):
        under_limit_plan, over_limit_plan = (
            executed_plan(
                enrich(fact_df, lookup_df, ["key"], spread_by=["id"], limit_bytes=limit)
            )
            for limit in (2_000_000, 500_000)
        )
    assert (
        "SortMergeJoin" in over_limit_plan and "SortMergeJoin" not in under_limit_plan
    )


@pytest.mark.parametrize("hot", [False, True])
def test_large_highly_compressed_catalog_is_not_broadcast(spark, tmp_path, hot):
    join_key_exprs = (
        "repeat('la', 8000) AS title",
        "'Ann' AS artist_name",
        "double(id) AS duration",
    )
    catalog_df = spark.range(10_000).selectExpr(
        *join_key_exprs, "string(id) AS song_id", "'A' AS artist_id"
    )
    catalog_df.write.parquet(str(tmp_path / "catalog"))
    catalog_df = spark.read.parquet(str(tmp_path / "catalog"))
    assert estimate_bytes(catalog_df) < 2**20
    plays = [
        event(user_id, song="la" * 8000, length=1.0)
        for user_id in range(600 if hot else 1)
    ]
    plan = executed_plan(
        star.match_plays(make_events_df(spark, plays), catalog_df).select("song_id")
    )
    assert "SortMergeJoin" in plan and not re.search(
        "BroadcastHashJoin.*_lookup_", plan
    )


def test_hot_key_detection_runs_once_for_all_large_dimensions(spark, skewed):
    fact_df = skewed.withColumn("other", F.expr("if(id % 3 = 1, 7, id)"))
    dim_dfs = [
        spark.range(9).selectExpr(f"id AS {k}", f"-id AS of_{k}")
        for k in ("key", "other")
    ]
    with mock.patch(
        "playmart.operators.joins.hot_keys", wraps=hot_keys
    ) as hot_keys_spy:
        joined_df = enrich_with_all(fact_df, dim_dfs, spread_by=["id"], limit_bytes=0)
    expected_df = fact_df.join(dim_dfs[0], "key", "left").join(
        dim_dfs[1], "other", "left"
    )
    assert hot_keys_spy.call_count == 1
    assert collect_sorted(joined_df) == collect_sorted(
        expected_df.select(*joined_df.columns)
    )


def test_skewed_bucket_is_scanned_by_multiple_tasks(spark, warehouse, skewed):
    plays_df = skewed.selectExpr("id", "key", "if(id % 2 = 0, 'paid', 'free')")
    users_df = spark.range(1000).selectExpr("id", "'paid'")
    with settings(spark, TINY_PARTITIONS):
        for spec, df in ((schemas.SONGPLAYS, plays_df), (schemas.USERS, users_df)):
            column_names = list(dict.fromkeys([spec.key, "user_id", "level"]))
            warehouse.replace(
                spec, conform_to_schema(df, spec.schema, column_names), buckets=12
            )
        regular_df, hot_df, _ = split_skewed_buckets(
            warehouse.table(schemas.SONGPLAYS), 12
        )
        assert largest_partition_share(hot_df.filter("user_id = 0")) <= 1 / 2
        hot_files = hot_df.select("_metadata.file_path").distinct().collect()
        with unreadable(path.removeprefix("file:") for (path,) in hot_files):
            assert regular_df.filter("user_id + 0 = 0").count() == 0
        actual = collect_sorted(adhoc.stored_plays_vs_current_level(warehouse))
    assert actual[:3] == [
        (0, "paid", 40_000, 20_000),
        (1, "paid", 1, 1),
        (2, "paid", 1, 0),
    ]
    assert len(actual) == 1000 and sum(row[2] for row in actual) == 40_666


@pytest.mark.parametrize(
    ("query", "column", "scans"),
    [(quality.check_primary_keys, "userid", 2), (plans.star_build, "", 5)],
)
def test_key_checks_avoid_redundant_scans(spark, sample_dir, query, column, scans):
    plan = executed_plan(query(spark, sample_dir))
    assert len(re.findall(rf"FileScan parquet [^]]*{column}", plan)) == scans


def test_window_over_hot_key_is_split_across_tasks(spark, skewed):
    with settings(spark, STATIC_PLAN_SETTINGS):
        windowed_df = with_window_columns(
            skewed, ["key"], "id", 1000, previous={"before": "id"}
        )
        assert largest_partition_share(windowed_df.filter("before IS NOT NULL")) < 1 / 8


def test_skewed_bucket_is_written_by_multiple_tasks(spark, warehouse, skewed):
    spec = schemas.TableSpec("dwh.hot", skewed.schema, placed_by="key")
    with settings(spark, TINY_PARTITIONS):
        warehouse.replace(spec, skewed, buckets=4)
    rows_per_file_df = warehouse.table(spec).groupBy(F.input_file_name()).count()
    assert len(data_files(warehouse.location)) > 4
    assert max(row[1] for row in rows_per_file_df.collect()) < 120_000 / 8


def test_fact_table_is_deterministic_after_shuffle_output_loss(spark, awkward_dir):
    with settings(spark, NO_BROADCASTS):
        fact_df = steps.surrogate_key(spark, awkward_dir)
        rows_before = set(fact_df.collect())
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert set(fact_df.collect()) == rows_before


def test_bucketed_join_avoids_shuffle(spark, sample_dir):
    plan = executed_plan(plans.layout_bucketed(spark, sample_dir))
    assert "Join" in plan and "Exchange" not in plan


def test_artist_totals_match_when_dimensions_exceed_broadcast_limit(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    tables = (
        plans.staged_songplays(dataset),
        star.songs(dataset.songs),
        star.artists(dataset.songs),
    )
    broadcast_df = adhoc.artist_totals(*tables)
    shuffled_df = adhoc.artist_totals(*tables, limit_bytes=10)
    assert "SortMergeJoin" not in executed_plan(broadcast_df)
    assert "SortMergeJoin" in executed_plan(shuffled_df)
    assert_same_rows(collect_sorted(shuffled_df), collect_sorted(broadcast_df))


def test_report_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = executed_plan(plans.report_paid_plays_by_city(spark, sample_dir))
    assert "EqualTo(page,NextSong)" in plan and "EqualTo(level,paid)" in plan
    assert "firstname" not in plan


@pytest.mark.parametrize(
    "query",
    [
        steps.surrogate_key,
        analytics.next_song_transitions,
        analytics.paid_users_by_city,
        analytics.plays_by_device,
        analytics.shared_account_detection,
        analytics.song_skip_rates,
        analytics.user_listening_profile,
        quality.session_sequence_gaps,
    ],
)
def test_branching_plans_scan_event_log_once(spark, sample_dir, query):
    plan = executed_plan(query(spark, sample_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*userid", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query", [analytics.weekly_song_chart, analytics.next_song_transitions]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, sample_dir, query):
    plan = executed_plan(query(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* (100|3), Partial", plan)
