"""Helpers for building small test tables and comparing results."""

import io
import json
import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from calltide.plans.shared_sql import MESSAGES_CTE
from calltide.sources.tables import TABLE_SCHEMAS

# Daylight saving time starts on this date in the test session's time zone, skipping 02:00-03:00.
MIDNIGHT = datetime(2024, 3, 10)


def at(time_of_day: str, days: int = 0) -> datetime:
    """Return the datetime at ``time_of_day``, ``days`` days after ``MIDNIGHT``.

    Accepts ISO times such as ``"10:05"`` or ``"10:05:00.5"``.
    """
    return datetime.fromisoformat(f"{MIDNIGHT.date()}T{time_of_day}") + timedelta(
        days=days
    )


def make_call(crime_type_name="Theft", time=None, **fields) -> dict:
    return {
        "original_crime_type_name": crime_type_name,
        "call_date_time": time,
        **fields,
    }


def encode_payload(record: dict) -> bytes:
    return json.dumps(record, default=lambda value: value.isoformat()).encode()


def make_message(
    offset: int, value, sent: datetime | None = None, partition: int = 0
) -> dict:
    """Wrap a call record or raw bytes in a message envelope.

    The timestamp defaults to ``offset`` seconds after ``MIDNIGHT``.
    """
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "calls",
        "msg_value": encode_payload(value) if isinstance(value, dict) else value,
        "msg_timestamp": sent or MIDNIGHT + timedelta(seconds=offset),
        "timestamp_type": 0,
    }


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark, name: str, rows: list[dict]):
    """Create a DataFrame with the named input table's schema. Missing fields are null."""
    return spark.createDataFrame(arrow_table(name, rows), TABLE_SCHEMAS[name])


def calls_table(spark, rows: list[dict]):
    return table(spark, "service_calls", rows)


def messages_table(spark, values: list, first_offset: int = 0):
    offset_value_pairs = enumerate(values, first_offset)
    return table(
        spark,
        "call_messages",
        [make_message(offset, value) for offset, value in offset_value_pairs],
    )


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def place_of(call: dict) -> tuple | None:
    """Return a call's ``(city, address)``, or ``None`` if the address is null or blank."""
    return (
        (call["city"], call["address"]) if (call["address"] or "").strip(" ") else None
    )


def uncommit_last_batch(settings) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing the output."""
    last_commit = max(
        Path(settings.checkpoints).glob("*/commits/[0-9]*"),
        key=lambda file: int(file.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def name_of(query) -> str:
    return query.__name__


def plan_of(result) -> str:
    """Return a DataFrame's physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain()
    return stdout.getvalue()


def collect_records(result) -> list[dict]:
    return result.toArrow().to_pylist()


def _order(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _to_sorted_tuples(result: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in result.columns)), key=_order)


def rows(result, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as deterministically sorted tuples."""
    return _to_sorted_tuples((result.select(*columns) if columns else result).toArrow())


def assert_rows(result, expected) -> None:
    """Assert that ``result`` contains exactly the ``expected`` tuples, in any order."""
    _assert_close(rows(result), sorted(map(tuple, expected), key=_order))


def _assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result, statement: str, data_dir: str, extra_columns: bool = False
) -> None:
    """Assert that ``result`` matches the columns, types and rows of ``statement`` in DuckDB."""
    expected = run_duckdb_query(statement, data_dir)
    actual = (
        result.select(*expected.schema.names) if extra_columns else result
    ).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    _assert_close(_to_sorted_tuples(actual), _to_sorted_tuples(expected))


def run_duckdb_query(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def read_archived_calls(data_dir: str) -> list[dict]:
    """Read all archived topic messages and parse their call fields without Spark."""
    return run_duckdb_query(
        f"WITH {MESSAGES_CTE} SELECT * FROM messages", data_dir
    ).to_pylist()
