"""Test the corpus queries against DuckDB where a SQL equivalent exists, and on empty tables."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyloom.llm import queries
from tallyloom.llm.statements import get_sql_statement
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    queries.document_duplicates,
    queries.embedding_duplicates,
    queries.archived_pages,
]
QUERIES_WITHOUT_SQL = [
    queries.documents_without_repeats,
    queries.document_licenses,
    queries.source_mixture,
    queries.document_languages,
    queries.packed_documents,
    queries.document_likelihoods,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(small_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents.parquet", "embeddings.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_tables}/{name}").empty_table(), output_dir / name
        )
    return str(output_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), tables, get_sql_statement(query.__name__))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
