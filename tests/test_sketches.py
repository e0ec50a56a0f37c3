"""Tests comparing sketch estimates with exact values."""

from collections import defaultdict

import pytest

from playmart.analytics import queries, sketches, sql
from tests.helpers import collect_sorted, run_sql, to_tuples


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_audience_estimates_are_within_tolerance(spark, data_dir):
    exact = {
        row[:4]: row[4] for row in to_tuples(run_sql(sql.EXACT_AUDIENCES, data_dir))
    }
    estimated = {
        row[:4]: row[4]
        for row in collect_sorted(queries.approx_audience_rollup(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - listeners) <= 0.05 * listeners
        for key, listeners in exact.items()
    )


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    plays_df = spark.range(600_000).selectExpr(
        "id % 400000 AS user_id",
        "'A' AS artist_id",
        "make_timestamp_ntz(2025, 1, 6 + id div 300000, 0, 0, 0) AS start_time",
    )
    daily_sketches_df = sketches.build_daily_audience_sketches(plays_df)
    assert all(len(row.audience) < 9000 for row in daily_sketches_df.collect())
    for row in sketches.audience_rollup(daily_sketches_df).collect():
        assert (row.plays, row.listeners) == (600_000, pytest.approx(400_000, rel=0.05))


def test_session_quantiles_are_observed_lengths_within_rank_tolerance(spark, data_dir):
    lengths_by_week = defaultdict(list)
    for week, length in to_tuples(run_sql(sql.SESSION_LENGTHS, data_dir)):
        lengths_by_week[week].append(length)
    actual = collect_sorted(queries.approx_session_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (week, len(lengths)) for week, lengths in lengths_by_week.items()
    )
    for week, session_count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in lengths_by_week[week]
            assert (
                sum(x <= estimate for x in lengths_by_week[week])
                >= (quantile - 0.002) * session_count - 1
            )
            assert (
                sum(x < estimate for x in lengths_by_week[week])
                <= (quantile + 0.002) * session_count + 1
            )
