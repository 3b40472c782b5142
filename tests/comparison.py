"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from linkrank.sources.crawl import SCHEMAS

Rows = DataFrame | pa.Table


def parametrize_query(query):
    """Parametrize a test so the ``result`` fixture runs ``query`` once per crawl."""
    return pytest.mark.parametrize("query", [query])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a crawl directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            conn.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
                table
            )
        return pa.table(conn.sql(sql))


def collect_tuples(rows: Rows) -> list[tuple]:
    """Collect all rows as tuples, preserving their order."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_by_key(rows: Rows, key: str | Sequence[str], column: str) -> dict:
    """Collect ``column`` into a dict keyed by ``key``, which must be unique."""
    is_single_key = isinstance(key, str)
    selected = collect_tuples(
        rows.select([key, column] if is_single_key else [*key, column])
    )
    values = {row[0] if is_single_key else row[:-1]: row[-1] for row in selected}
    assert len(values) == len(selected), "a key comes twice"
    return values


def collect_by_id(rows: Rows, column: str) -> dict:
    """Collect ``column`` into a dict keyed by ``id``."""
    return collect_by_key(rows, "id", column)


def assert_rows_equal(
    actual: Rows, expected: Iterable[tuple], margin: float = 0.0
) -> None:
    """Assert rows match in any order; float tolerance is 1e-9 relative or ``margin`` absolute."""
    actual_rows = sorted(collect_tuples(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = all(
            _values_match(a, b, margin) for a, b in zip(row, expected_row, strict=True)
        )
        assert matches, f"{row} instead of {expected_row}"


def assert_matches_sql(
    actual: pa.Table,
    data_dir: str,
    sql: str,
    ignore: Sequence[str] = (),
    margin: float = 0.0,
) -> None:
    """Assert the schema and rows match a DuckDB query, skipping values in ``ignore`` columns."""
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(
        actual.drop_columns(ignore),
        collect_tuples(expected.drop_columns(ignore)),
        margin,
    )


def _values_match(a: object, b: object, margin: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=margin)
    return a == b


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so floating-point error does not misalign rows."""
    exact = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row
        if type(v) is not float
    ]
    return repr(exact), [value for value in row if type(value) is float]
