"""Compare full query results with DuckDB on the sample documents plus edge cases."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from copydesk.llm import queries, queries_sql
from tests.llm.support import sort_rows, with_edge_case_rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory, sample_data_dir):
    texts = pq.read_table(f"{sample_data_dir}/documents.parquet")["text"].to_pylist()
    columns = [list(column) for column in zip(*with_edge_case_rows(texts))]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table(columns, ["doc_id", "text"]), corpus_dir / "documents.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(sql)
        actual = query(spark, folder)
        assert actual.columns == expected.columns
        assert sort_rows(actual.collect()) == sort_rows(expected.fetchall())
