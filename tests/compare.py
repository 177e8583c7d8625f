"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each export in `snapshot_dir`."""
    connection = duckdb.connect()
    for path in Path(snapshot_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def _to_arrow(result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else pa.table(result)


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list[str]:
    exact = [repr(value) for value in row if not isinstance(value, float | list | None)]
    return exact + [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [map(_normalize_value, column.to_pylist()) for column in table.columns]
    return list(zip(*columns, strict=True))


def rows(result, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    table = _to_arrow(result)
    records = _to_tuples(table.select(columns) if columns else table)
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def files(table, partitions=None) -> set[str]:
    """Return the paths of the data files containing a table's rows."""
    return {
        path for (path,) in rows(table.read(partitions).selectExpr("input_file_name()"))
    }


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right


def assert_results_equal(actual, expected, ordered: bool = False) -> None:
    """Assert that both results have the same columns and rows, within floating-point tolerance."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual_rows = _to_tuples(actual)
    expected_rows = _to_tuples(expected)
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert _values_equal(left, right), f"{left} != {right}"


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, without truncating filters or schemas."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
