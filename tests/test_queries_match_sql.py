"""Every query with reference SQL must match DuckDB on column names, types and rows."""

import importlib

import pyarrow as pa
import pytest

from copydesk.queries.catalog import all_queries
from tests.support import assert_rows_equal, connect_duckdb


def get_reference_sql(query):
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), None)


QUERIES_WITH_SQL = [
    query for query in all_queries().values() if get_reference_sql(query)
]


def get_column_types(arrow_table):
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in arrow_table.schema
    ]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    actual = query(spark, data_dir).toArrow()
    expected = connect_duckdb(data_dir).sql(get_reference_sql(query)).to_arrow_table()
    assert expected.num_rows > 0
    assert get_column_types(actual) == get_column_types(expected)
    assert_rows_equal(actual, expected)
