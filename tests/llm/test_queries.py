import pytest

from quotemill.llm import queries, sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (queries.embedding_duplicates, sql.EMBEDDING_DUPLICATES),
        (queries.line_duplicates, sql.LINE_DUPLICATES),
    ],
    ids=["contamination", "embeddings", "lines"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), sample_dir, statement)
