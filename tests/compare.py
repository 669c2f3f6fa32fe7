"""Helpers to compare Spark results with each other and with DuckDB, ignoring row order."""

from collections import Counter
from contextlib import contextmanager
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session settings."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def connect(data_dir):
    """Open a DuckDB connection with a view named after each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_glob}')")
    return connection


def run_sql(data_dir, query) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(query).to_arrow_table()


def collect_rows(df, *cols) -> Counter:
    """Collect a small DataFrame as a multiset of tuples, optionally selecting only ``cols``."""
    return Counter(map(_hashable, df.select(*cols or df.columns).collect()))


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    assert _describe_type(actual.schema) == _describe_type(expected.schema)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows, expected_rows = (
        _hashable_rows(table.drop_columns(float_cols)) for table in (actual, expected)
    )
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert not extra and not missing, (
        f"{extra.total()} extra rows, such as {list(extra)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )
    for name in float_cols:
        expected_values = dict(
            zip(expected_rows, expected[name].to_pylist(), strict=True)
        )
        for row, value in zip(actual_rows, actual[name].to_pylist(), strict=True):
            assert _is_close(value, expected_values[row]), (row, name)


def assert_matches_sql(df, data_dir, query):
    assert_same_table(df.toArrow(), run_sql(data_dir, query))


def _is_close(actual, expected):
    return (
        actual is expected
        if None in (actual, expected)
        else isclose(actual, expected, abs_tol=1e-12)
    )


def _hashable_rows(table):
    return [_hashable(row) for row in table.to_pylist()]


def _hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_hashable, value)) if isinstance(value, (list, tuple)) else value


def _describe_type(dtype):
    if isinstance(dtype, (pa.Schema, pa.StructType)):
        return [(field.name, _describe_type(field.type)) for field in dtype]
    return [_describe_type(dtype.value_type)] if pa.types.is_list(dtype) else str(dtype)
