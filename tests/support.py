"""Helpers to write small source datasets and compare results with DuckDB or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.schema import FEEDS, SHOP

Tables = Mapping[str, Sequence[tuple]]

FILE_NAMES = {name: f"shop_{name}" for name in SHOP} | {name: name for name in FEEDS}
_SCHEMAS = {name: table.schema.toNullable() for name, table in SHOP.items()} | FEEDS


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_rows(path: Path, name: str, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(_SCHEMAS[name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_source(
    source_dir: Path, tables: Tables, leave_out: Iterable[str] = ()
) -> str:
    """Write all tables and feeds except ``leave_out``; any missing from ``tables`` are empty."""
    for name in FILE_NAMES.keys() - set(leave_out):
        write_rows(
            source_dir / f"{FILE_NAMES[name]}.parquet", name, tables.get(name, [])
        )
    return str(source_dir)


def source_rows(source: str, name: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{source}/{FILE_NAMES[name]}.parquet"))


def query_duckdb(source: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, registering source Parquet files as views named after their stems."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).to_view(path.stem)
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, with timestamps in UTC."""
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in _as_arrow(result).columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], ordered=False
) -> None:
    """Assert that the rows match ``expected``, comparing floats with a small tolerance."""
    actual_rows = collect_rows(actual)
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_is_close, got, want)
        ), f"{got} is not {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame | pa.Table, source: str, sql: str) -> None:
    """Assert that schema and rows match the SQL result, in order if it has a top-level ORDER BY."""
    actual = _as_arrow(result)
    expected = query_duckdb(source, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_rows(actual, collect_rows(expected), ordered="\nORDER BY" in sql)


def assert_binomial(count: int, trials: int, p: float) -> None:
    assert abs(count - trials * p) <= 5 * math.sqrt(trials * p * (1 - p)) + 5


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalise_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {dtype.value_type}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, normalise_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _is_close(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
