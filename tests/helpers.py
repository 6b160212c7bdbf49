"""Helpers for building test tables and comparing results."""

import math
import re
from contextlib import contextmanager
from datetime import datetime
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybook import schemas
from daybook.sources.files import Folder

_NAME_VALUE_PAIRS_TYPE = "array<struct<name: string, value: string>>"
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,8)": pa.decimal128(18, 8),
    "pairs": pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])),
}

parse_ts = datetime.fromisoformat


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def create_arrow_table(schema, rows):
    fields = re.findall(
        r"(\w+) (\w+(?:\(.*?\))?)", schema.replace(_NAME_VALUE_PAIRS_TYPE, "pairs")
    )
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_rows(path, table_name, rows):
    """Write tuples as one Parquet file with the schema of an input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schemas.SCHEMAS_BY_TABLE[table_name], rows), path)
    return str(path)


def write_tables(folder, **tables):
    """Write every input table to `folder`, leaving unspecified tables empty."""
    for name in schemas.SCHEMAS_BY_TABLE:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_payload(
    payload_id, source, body, *, run="2025-03-03 10:00", feed=1, status=200, landed=None
):
    """Build a payload row for a first-attempt response."""
    return (
        payload_id,
        feed,
        source,
        parse_ts(run),
        1,
        parse_ts(landed or run),
        status,
        body,
        None,
    )


def to_sorted_tuples(result, *columns):
    """Convert a DataFrame or Arrow table to tuples, sorted ignoring float and list values."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(
        *(table[name].to_pylist() for name in columns or table.column_names),
        strict=True,
    )
    return sorted(rows, key=_sort_key)


def run_duckdb_sql(data_dir, sql):
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in schemas.SCHEMAS_BY_TABLE:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    """Assert that two lists of tuples match, ignoring row order and float rounding error."""
    if actual == expected:
        return
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"
    assert len(actual) == len(expected)


@contextmanager
def stop_before_finishing(table_name, expected_exception=Stopped):
    """Inject a crash between a table's data write and its commit, and assert that the job fails."""
    original_add_marker = Folder.add_marker

    def fail_for_table(folder, name):
        if f"/{table_name}/" in folder.uri():
            raise Stopped(f"Stopped at {table_name}")
        original_add_marker(folder, name)

    with mock.patch.object(Folder, "add_marker", fail_for_table):
        with pytest.raises(expected_exception, match=f"Stopped at {table_name}"):
            yield


def _sort_key(row):
    sort_values = [
        value
        for value in row
        if value is not None and not isinstance(value, float | list)
    ]
    return [(type(value).__name__, value) for value in sort_values], [
        value is None for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
