"""Helpers for comparing query results with each other and with their reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from dwellrank.queries import sql
from dwellrank.sources.shop import COLUMNS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in COLUMNS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def sql_rows(
    query_name: str, data_dir: str, columns: str = "*", clauses: str = ""
) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(
            f"SELECT {columns} FROM ({sql.statement(query_name)}) {clauses}"
        ).fetchall()


def _sort_key(row: Sequence) -> tuple:
    exact_key = [repr(value) for value in row if not isinstance(value, float | list)]
    float_key = [
        (math.isnan(value), 0.0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_key, float_key


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicate counts, in any order and within floating-point tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    differences = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _values_match(left, right)
    ]
    assert (
        not differences
    ), f"{len(differences)} of {len(actual)} rows differ, such as {differences[:3]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        cursor = connection.execute(sql.statement(query_name))
        schema = [(column[0], str(column[1])) for column in cursor.description]
        assert result.dtypes == [
            (column, _SPARK_TYPES.get(dtype, dtype.lower())) for column, dtype in schema
        ]
        assert_rows_equal(result, cursor.fetchall())
