"""Shared test helpers for building small tables and comparing results with DuckDB."""

import io
import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace import schemas
from millrace.sources.files import FileSystemClient
from millrace.sources.tables import Table

EXPORT_SCHEMAS = {
    "user_json_lines": schemas.DROPPED_LINE,
    "country_csv_lines": schemas.DROPPED_LINE,
    "event_messages": schemas.MESSAGE,
    "events_data": schemas.EVENT,
    "user_table": schemas.USER,
    "countries_table": schemas.COUNTRY,
}

NOON = datetime(2026, 1, 14, 12)


def at(minutes: float = 0, days: int = 0) -> datetime:
    """Return a naive UTC timestamp offset from noon on the report date."""
    return NOON + timedelta(days=days, minutes=minutes)


def event(event_id, user_id, event_type, timestamp) -> tuple:
    return event_id, user_id, event_type, timestamp, timestamp and timestamp.date()


def payload(event_id, user_id, event_type, timestamp) -> bytes:
    values = (event_id, user_id, event_type, timestamp and timestamp.isoformat())
    return json.dumps(dict(zip(schemas.EVENT_PAYLOAD.names, values))).encode()


def to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table, treating naive timestamps as UTC."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_export(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write rows as a Parquet export. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in EXPORT_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.pop(name, ()), schema), folder / f"{name}.parquet"
        )
    assert not tables
    return str(folder)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as plain tuples, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""
    actual_counts = Counter(collect_rows(result))
    expected_counts = Counter(expected)
    extra = sorted(
        (actual_counts - expected_counts).elements(), key=_non_float_sort_key
    )
    missing = sorted(
        (expected_counts - actual_counts).elements(), key=_non_float_sort_key
    )
    rows_match = len(extra) == len(missing) and all(
        map(_rows_almost_equal, extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} extra: {extra[:5]}; {len(missing)} missing: {missing[:5]}"


def connect_duckdb(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for name in EXPORT_SCHEMAS:
        connection.read_parquet(f"{export_dir}/{name}.parquet").create_view(name)
    return connection


def query_rows(export_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(export_dir) as connection:
        return collect_rows(connection.sql(sql).to_arrow_table())


def assert_matches_sql(result: DataFrame | pa.Table, export_dir: str, sql: str) -> None:
    with connect_duckdb(export_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert result.schema.names == expected.column_names
    assert_rows_equal(result, collect_rows(expected))


def write_input_file(path: Path, *lines: str | dict) -> None:
    """Write lines to an input file, serializing each dictionary as a line of JSON."""
    path.parent.mkdir(parents=True, exist_ok=True)
    texts = (
        line if isinstance(line, str) else json.dumps(line, default=str)
        for line in lines
    )
    path.write_bytes("".join(f"{text}\n" for text in texts).encode())


def list_data_files(table: Table) -> set[Path]:
    """Return the Parquet files in the table's current version."""
    return set(Path(table.current().folder).rglob("*.parquet"))


@contextmanager
def stopping_after(moves: int) -> Iterator[None]:
    """Simulate a storage outage after `moves` file moves and expect a ConnectionError."""
    original_move = FileSystemClient.move
    remaining_moves = iter(range(moves))

    def move_or_fail(*args) -> None:
        if next(remaining_moves, None) is None:
            raise ConnectionError
        original_move(*args)

    with patch.object(FileSystemClient, "move", move_or_fail), pytest.raises(
        ConnectionError
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_almost_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, abs_tol=1e-9)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
