"""Tests that dictionary-encoding frequent strings reduces shuffle size without changing results."""

import random
from unittest import mock

import pytest

from playmart import schemas
from playmart.incremental.queries import fact_append_batch, late_catalog_backfill
from playmart.maintenance.queries import user_erasure
from playmart.operators.codes import Codebook
from playmart.plans import star
from playmart.plans.build import store_fact
from playmart.plans.queries import join_star
from playmart.sources.dataset import Dataset
from tests.helpers import executed_plan, collect_sorted, count_rows_read
from tests.made_up import MONDAY_MS, event, make_song, write_dataset


def force_encoding():
    return mock.patch("playmart.operators.codes._WORTHWHILE_BYTES", 0)


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory):
    """Write plays whose synthetic user agents repeat too rarely for shuffle compression to help."""
    rng = random.Random(0)
    user_agents = [rng.randbytes(120).hex() for _ in range(300)]
    plays = [
        event(n % 50, MONDAY_MS + n, useragent=rng.choice(user_agents))
        for n in range(20_000)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("wordy"),
        staging_events=[*plays[:12_000], event(98, song="Beta"), event(99, 0)],
        incoming_events=plays[8_000:],
        staging_songs=[make_song()],
        incoming_songs=[make_song("S2", "Beta")],
    )


def run_and_measure_shuffle(spark, query, data_dir):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    return (
        collect_sorted(query(spark, data_dir)),
        get_shuffle_write_bytes() - bytes_before,
    )


def assert_encoding_halves_shuffle_bytes(spark, query, data_dir):
    expected, unencoded_bytes = run_and_measure_shuffle(spark, query, data_dir)
    with force_encoding():
        actual, encoded_bytes = run_and_measure_shuffle(spark, query, data_dir)
    assert actual and actual == expected
    assert encoded_bytes < unencoded_bytes / 2


def test_codebook_round_trips_known_unknown_long_and_null_values(spark):
    values = [
        ("a", "b"),
        ("a", None),
        (None, None),
        ("", ""),
        ("ab", ""),
        ("x" * 999, "b"),
    ]
    df = spark.createDataFrame(values * 3, "song string, artist string")
    codebook = Codebook.of(df.filter("NOT song <=> 'ab'"))
    assert collect_sorted(codebook.tables[0].select("song", "artist")) == [
        ("", ""),
        ("a", "b"),
    ]
    assert collect_sorted(
        codebook.through(df, lambda encoded_df: encoded_df.repartition(3))
    ) == collect_sorted(df)
    assert collect_sorted(
        codebook.through(df, lambda encoded_df: encoded_df.distinct())
    ) == collect_sorted(df.distinct())


@pytest.mark.parametrize("buckets", [None, 3])
def test_encoding_preserves_stored_fact_rows_and_ids(
    spark, warehouse, awkward_dir, buckets
):
    data = Dataset(spark, awkward_dir)
    with force_encoding():
        store_fact(warehouse, data.events, data.songs, buckets=buckets)
    stored_df = warehouse.table_with_hidden(schemas.SONGPLAYS)
    assert collect_sorted(stored_df) == collect_sorted(
        star.fact(data.events, data.songs)
    )


def test_store_fact_scans_events_once_to_plan_and_once_to_build(
    spark, warehouse, wordy_dir
):
    data = Dataset(spark, wordy_dir)
    with force_encoding():
        rows_read = count_rows_read(
            spark, lambda: store_fact(warehouse, data.events, data.songs)
        )
    assert 2 <= rows_read / data.events.count() < 3


@pytest.mark.parametrize("repeated", [None, event(), event(None, None)])
def test_shared_sample_detects_skew_from_duplicate_plays(
    spark, warehouse, tmp_path, repeated
):
    events = [event(n, n) for n in range(16_000)] + (
        [repeated] * 4000 if repeated else []
    )
    data = Dataset(
        spark,
        write_dataset(tmp_path, staging_events=events, staging_songs=[make_song()]),
    )
    dense_ids_patch = mock.patch.object(
        star, "with_dense_ids", wraps=star.with_dense_ids
    )
    with force_encoding(), dense_ids_patch as dense_ids_spy:
        store_fact(warehouse, data.events, data.songs)
    plan_lines = executed_plan(dense_ids_spy.call_args.args[0]).splitlines()
    assert any(
        "Aggregate" in line and "user_id" in line for line in plan_lines
    ) == bool(repeated)
    assert warehouse.table(schemas.SONGPLAYS).count() == 16_000 + bool(repeated)


def test_log_without_plays_produces_empty_fact(spark, warehouse, empty_dir):
    data = Dataset(spark, empty_dir)
    with force_encoding():
        store_fact(warehouse, data.events, data.songs)
    assert warehouse.table(schemas.SONGPLAYS).isEmpty()


def test_encoding_reduces_backfill_shuffle(spark, wordy_dir):
    assert_encoding_halves_shuffle_bytes(spark, late_catalog_backfill, wordy_dir)


def test_encoding_reduces_star_join_shuffle(spark, wordy_dir):
    assert_encoding_halves_shuffle_bytes(spark, join_star, wordy_dir)


def test_encoding_reduces_user_erasure_shuffle(spark, wordy_dir):
    assert_encoding_halves_shuffle_bytes(spark, user_erasure, wordy_dir)


def test_encoding_reduces_append_shuffle_and_preserves_ids(spark, wordy_dir):
    assert_encoding_halves_shuffle_bytes(spark, fact_append_batch, wordy_dir)
