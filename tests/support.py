"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pageloom.session import unique_name
from pageloom.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create an in-memory DataFrame with the named input table's schema. Missing columns default to null."""
    return spark.createDataFrame(_to_arrow_table(name, rows))


def append_rows(data_dir: Path, name: str, rows: Iterable[dict]) -> None:
    """Append rows to an input table as a single Parquet file. Missing columns default to null."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(name, rows), table_dir / "_writing")
    (table_dir / "_writing").rename(table_dir / f"{unique_name('part')}.parquet")


def read_table_rows(data_dir: str | Path, name: str) -> list[dict]:
    return [
        _normalize_timestamps(row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return [_normalize_timestamps(row.asDict(recursive=True)) for row in df.collect()]


def collect_by_key(df: DataFrame, key: str = "source_key") -> dict:
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def run_sql(statement: str, data_dir: str | Path) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [
            _normalize_timestamps(dict(zip(column_names, row)))
            for row in result.fetchall()
        ]


def assert_same_rows(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert that rows and column order match, ignoring row order and floating-point rounding differences."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert list(row) == list(expected_row)
        within_tolerance = {
            name: value
            for name, value in expected_row.items()
            if _is_close(row[name], value)
        }
        assert {**row, **within_tolerance} == expected_row
    assert len(actual_rows) == len(expected_rows)


def evaluate(spark: SparkSession, expression: str, texts: Iterable[str | None]) -> list:
    """Evaluate a SQL expression for each input string, exposed as the ``text`` column."""
    return [
        row[0]
        for row in spark.createDataFrame(pa.table({"text": list(texts)}))
        .selectExpr(expression)
        .collect()
    ]


class CallRecorder:
    """Records calls made in Python workers by writing one file per call."""

    def __init__(self, base_dir: Path) -> None:
        self.folder = base_dir / unique_name("calls")
        self.folder.mkdir()

    def add(self, entry: object) -> None:
        (self.folder / unique_name("call")).write_text(json.dumps(entry))

    def entries(self) -> list:
        return sorted(json.loads(path.read_text()) for path in self.folder.iterdir())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_chat_request(*messages: tuple[str, str | None]) -> str:
    return json.dumps(
        {"messages": [{"role": role, "content": content} for role, content in messages]}
    )


def make_chat_response(reply: str | None, finish_reason: str = "stop") -> str:
    choice = {
        "index": 0,
        "message": {"role": "assistant", "content": reply},
        "finish_reason": finish_reason,
    }
    return json.dumps(
        {
            "model": "small",
            "choices": [choice],
            "usage": {"prompt_tokens": 7, "completion_tokens": 3},
        }
    )


def _to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = (
        StructType.fromDDL(SCHEMAS[name])
        if isinstance(SCHEMAS[name], str)
        else SCHEMAS[name]
    )
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _normalize_timestamps(row: dict) -> dict:
    timestamps = {
        name: value.astimezone(timezone.utc)
        for name, value in row.items()
        if isinstance(value, datetime)
    }
    return {**row, **timestamps}


def _sort_key(row: dict) -> str:
    return json.dumps(
        [value for value in row.values() if not isinstance(value, float)], default=str
    )


def _is_close(a: object, b: object) -> bool:
    return (
        isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    )
