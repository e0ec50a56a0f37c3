import pytest

from playmart.llm import queries, sql
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (queries.document_duplicates, sql.DOCUMENT_DUPLICATES),
        (queries.embedding_duplicates, sql.EMBEDDING_DUPLICATES),
    ],
    ids=["benchmark_overlap", "document_duplicates", "embedding_duplicates"],
)
def test_query_matches_sql(spark, sample_dir, query, expected):
    assert_matches_sql(query(spark, sample_dir), expected, sample_dir)
