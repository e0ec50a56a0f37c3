"""Compare queries that have a SQL equivalent with DuckDB on sample, edge-case and empty data."""

import pytest
from playmart.graph import queries as graph
from playmart.graph import sql as graph_sql
from playmart.graph.audiences import similar_audiences
from playmart.incremental import queries as incremental
from playmart.incremental import sql as incremental_sql
from playmart.maintenance import queries as maintenance
from playmart.maintenance import sql as maintenance_sql
from playmart.plans import queries as plans
from playmart.plans import sql as plans_sql
from playmart.plans import steps
from playmart.sources.dataset import Dataset
from tests.helpers import (
    NO_BROADCASTS,
    assert_matches_sql,
    collect_sorted,
    run_sql,
    settings,
    to_tuples,
)


def exact_similar_audiences(spark, data_dir):
    return similar_audiences(plans.staged_songplays(Dataset(spark, data_dir)))


# These queries also return a songplay_id surrogate key, assigned in no particular row order.
SURROGATE_KEY_CASES = [
    (plans.fact_songplays, plans_sql.SONGPLAYS),
    (plans.etl_full_refresh, plans_sql.RAW_SONGPLAYS),
    (incremental.fact_append_batch, incremental_sql.APPENDED_FACT),
    (steps.surrogate_key, plans_sql.SONGPLAYS),
]


def parametrize_queries(cases):
    return pytest.mark.parametrize(
        ("query", "sql"), cases, ids=[q.__name__ for q, _ in cases]
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, spark):
    """Yield each dataset path; edge-case data disables broadcast joins to mimic a large catalog."""
    with settings(spark, NO_BROADCASTS if request.param == "awkward" else {}):
        yield request.getfixturevalue(f"{request.param}_dir")


@parametrize_queries(SURROGATE_KEY_CASES)
def test_query_matches_sql_and_surrogate_keys_are_contiguous(
    spark, data_dir, query, sql
):
    result = query(spark, data_dir)
    assert_matches_sql(result.drop("songplay_id"), sql, data_dir)
    ids = sorted(row.songplay_id for row in result.select("songplay_id").collect())
    assert ids == list(range(len(ids)))


def test_compaction_preserves_rows_in_one_file_per_date(spark, data_dir):
    result = maintenance.warehouse_compaction(spark, data_dir)
    counts = result.drop("files_before", "files_after")
    assert_matches_sql(counts, maintenance_sql.DELIVERED_DAYS, data_dir)
    assert all(
        r.files_before >= r.deliveries >= r.files_after == 1 for r in result.collect()
    )


def test_approx_similar_audiences_has_full_precision_and_90_percent_recall(
    spark, data_dir
):
    actual = collect_sorted(graph.approx_similar_audiences(spark, data_dir))
    expected = set(to_tuples(run_sql(graph_sql.SIMILAR_AUDIENCES, data_dir)))
    assert len(actual) == len(expected.intersection(actual)) >= 0.9 * len(expected)
