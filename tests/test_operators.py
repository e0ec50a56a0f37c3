import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join, except_distinct
from playmart.operators.numbering import with_dense_ids
from playmart.operators.ordered import with_window_columns
from playmart.operators.pairs import tiled_pairs, with_group_size
from playmart.operators.ranking import asc_nulls_last, first_per_key, rank_by_count
from tests.helpers import assert_same_rows, collect_sorted, settings


def test_ids_are_dense_and_do_not_depend_on_order_or_partitioning(spark):
    df = spark.range(200_000).selectExpr(
        "nullif(id % 7, 0) AS a", "string(id div 7) AS b"
    )
    rows_with_ids = collect_sorted(with_dense_ids(df, "id", seed=10, step=3))
    assert [row[0] for row in rows_with_ids] == list(range(10, 600_010, 3))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted(with_dense_ids(df.orderBy(F.desc("b")), "id", 10, 3))
            == rows_with_ids
        )


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
def test_lag_lead_and_running_total_match_brute_force_at_any_slice_width(
    spark, slice_width
):
    rng = random.Random(2)
    positions = [(rng.choice("aab"), rng.randrange(-60, 60)) for _ in range(150)] + [
        ("c", 0)
    ]
    rows = [(key, pos, f"{key}{pos}", rng.randrange(-3, 9)) for key, pos in positions]
    result = with_window_columns(
        spark.createDataFrame(rows, "key string, at int, label string, weight int"),
        ["key"],
        "at",
        slice_width,
        previous={"before": "label"},
        following={"after": "at"},
        running={"total": "weight"},
    )

    def compute_expected(key, pos):
        earlier = [other for k, other in positions if k == key and other < pos]
        later = [other for k, other in positions if k == key and other > pos]
        total = sum(row[3] for row in rows if row[0] == key and row[1] <= pos)
        return (
            f"{key}{max(earlier)}" if earlier else None,
            min(later, default=None),
            total,
        )

    actual = collect_sorted(
        result.select("key", "at", "label", "weight", "before", "after", "total")
    )
    assert_same_rows(actual, [(*row, *compute_expected(*row[:2])) for row in rows])


@pytest.mark.parametrize("tile", [1, 4, 100])
def test_tiled_pairs_emits_each_pair_once_per_group(spark, tile):
    groups = {"big": range(23), "pair": (3, 40), "alone": (5,)}
    rows = [(group, member) for group, members in groups.items() for member in members]
    members = with_group_size(spark.createDataFrame(rows, "g string, id int"), ["g"])
    actual = collect_sorted(
        tiled_pairs(members, ["g"], "id", tile).select("a.id", "b.id")
    )
    assert actual == sorted(
        pair for ids in groups.values() for pair in combinations(ids, 2)
    )


def test_lookup_join_and_except_distinct_are_null_safe(spark):
    df = spark.createDataFrame([(None, 1), (0, 2), (5, None)], "key int, value int")
    lookup_df = spark.createDataFrame(
        [(None, "none"), (0, "zero")], "key int, name string"
    )
    actual = collect_sorted(lookup_join(df, lookup_df, "key"))
    assert actual == [(0, 2, "zero"), (5, None, None), (None, 1, "none")]
    assert collect_sorted(
        except_distinct(df, df.filter("key IS NULL OR value IS NULL"))
    ) == [(0, 2)]


def test_strings_sort_by_code_point_with_nulls_last(spark):
    rows = [(1, None), (1, "\U0001f3b5"), (1, "～"), (2, "a"), (2, "Z"), (3, None)]
    result = first_per_key(
        spark.createDataFrame(rows, "k int, v string"), ["k"], asc_nulls_last("v")
    )
    assert collect_sorted(result) == [(1, "～"), (2, "Z"), (3, None)]


def test_equal_counts_share_a_rank(spark):
    counts = spark.createDataFrame([(5,), (9,), (5,), (0,)], "n bigint")
    assert collect_sorted(rank_by_count(counts, "n", "rank")) == [
        (0, 4),
        (5, 2),
        (5, 2),
        (9, 1),
    ]
