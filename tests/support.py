"""Helpers for building small inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa

from copydesk.sources.tables import SCHEMAS


def at(iso_timestamp):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def create_input_df(spark, table_name, rows):
    """Create a DataFrame with an input table's schema from dicts, which may omit columns."""
    return spark.createDataFrame(list(rows), SCHEMAS[table_name])


def result(article_id, section="Sport", published="2018-10-05T10:00:00Z", **fields):
    """Build a synthetic search result."""
    return {
        "id": article_id,
        "sectionName": section,
        "webPublicationDate": published,
        "fields": {"headline": "The goals ", "bodyText": "of the match", **fields},
    }


def make_search_page(fetch_id, results=(), announced=1, **overrides):
    """Build a synthetic landing-table row for one page of search results."""
    return {
        "fetch_id": fetch_id,
        "crawl_id": 1,
        "from_date": "2018-10-3",
        "to_date": "2018-11-3",
        "page_no": 1,
        "fetched_at": at("2019-01-03"),
        "payload": json.dumps(
            {"response": {"pages": announced, "results": list(results)}}
        ),
        **overrides,
    }


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table_name)
    return connection


def _row_sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    arrow_table = df if isinstance(df, pa.Table) else df.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_row_sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual, expected):
    """Assert that rows are equal within floating-point tolerance, ignoring row order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_row_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark, **values):
    """Temporarily override Spark SQL configs. Keys omit ``spark.sql.`` and use ``_`` for dots."""
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    original_values = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def count_shuffled_rows(df, column_type):
    """Count the rows with a ``column_type`` column that were shuffled when ``df`` was collected."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        if (
            node.nodeName() == "Exchange"
            and f":{column_type}" in node.schema().simpleString()
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        return total

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
