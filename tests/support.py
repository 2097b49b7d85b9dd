"""Test helpers for writing input tables and comparing results."""

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyline.plans import cluster_sql, ingest_sql, live_sql, rating_sql, scoring_sql
from tallyline.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "array<struct<id: int>>": pa.list_(pa.struct([("id", pa.int32())])),
}


def add_rows(data_dir, table_name, rows):
    """Append a Parquet file to a table. Missing values are null; missing IDs use the 1-based row number."""
    columns = [column.split(" ", 1) for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    rows_with_ids = [
        {schema.names[0]: row_number, **row} for row_number, row in enumerate(rows, 1)
    ]
    path = Path(data_dir, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows_with_ids, schema), path / "_pending")
    (path / "_pending").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir, **rows):
    """Write all twelve input tables, leaving unspecified tables empty."""
    for table_name in SCHEMAS:
        add_rows(data_dir, table_name, rows.get(table_name, []))
    return str(data_dir)


def get_reference_sql(query_name):
    """Return the reference DuckDB SQL for a query, or None if it has none."""
    modules = (cluster_sql, ingest_sql, live_sql, rating_sql, scoring_sql)
    statements = (getattr(module, query_name.upper(), None) for module in modules)
    return next(filter(None, statements), None)


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        result = conn.sql(statement)
        return result.columns, result.fetchall()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    values = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    ]
    return _sort_rows(zip(*values))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df, data_dir, statement):
    """Assert that ``df`` matches the SQL result on the columns the statement returns."""
    columns, expected = run_sql(data_dir, statement)
    assert_same_rows(collect_sorted_rows(df, *columns), expected)


def run_cases_concurrently(request, run_case):
    """Return ``run_case(name)`` futures, keyed by the ``name`` of each selected test using this fixture.

    A query on small tables uses only about one core, so the cases run concurrently.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [item.callspec.params["name"] for item in test_items]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_case, name) for name in names}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_rows(rows):
    def sort_key(value):
        return value is None, round(value, 6) if isinstance(value, float) else value

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])
