"""Helpers for building small source tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ordermart.schemas import SOURCE_COLUMNS
from ordermart.specifications import with_shared_views

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def arrow_table(columns: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, padding short rows with nulls."""
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=False)) for row in rows], schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows and a flat DDL schema such as ``"id int, name string"``."""
    columns = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(arrow_table(columns, rows), schema)


def write_sources(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all source tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in SOURCE_COLUMNS.items():
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a source table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SOURCE_COLUMNS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the shared views, and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_views(query)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def _sort_key(row: Sequence) -> tuple:
    return tuple(
        (value is not None, round(value, 5) if isinstance(value, float) else value)
        for value in row
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match as multisets, tolerating only floating-point error from summation order."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows should be {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match those of a self-contained DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        expected_schema = list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        assert [
            (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in df.dtypes
        ] == expected_schema
        assert_same_rows(df, expected.fetchall())
