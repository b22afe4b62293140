"""Helpers for building and comparing small test tables."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts and a flat Spark DDL schema. Missing dict keys become nulls."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def read_table_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_tuples(table):
    """Return the rows of a Spark DataFrame or Arrow table as tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    return [
        (
            value is None,
            f"{value + 0.0:.6g}" if isinstance(value, float) else str(value),
        )
        for value in row
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_rows(table, expected):
    """Assert that the table contains exactly the expected rows, ignoring order and floating-point rounding error."""
    actual, expected = sorted(collect_tuples(table), key=_sort_key), sorted(
        map(tuple, expected), key=_sort_key
    )
    mismatches = [
        row_pair
        for row_pair in zip(actual, expected)
        if not all(
            _values_match(*value_pair) for value_pair in zip(*row_pair, strict=True)
        )
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_duckdb_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.register(path.stem, pq.read_table(path))
                connection.execute(
                    f"CREATE TABLE stored_{path.stem} AS FROM {path.stem}"
                )
                connection.unregister(path.stem)
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM stored_{path.stem}"
                )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df, statement, data_dir):
    expected = run_duckdb_sql(statement, data_dir)
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, collect_tuples(expected))


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
