"""Executor-side call logging for SQL functions, which can return a value but cannot output a second table."""

from __future__ import annotations

import json
import secrets
from collections.abc import Sequence
from contextlib import suppress
from datetime import timedelta
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pageloom.session import unique_name
from pageloom.sources.call_logs import open_payload_log, open_usage_log
from pageloom.sources.files import resolve_arrow_path
from pageloom.sources.workspace import Workspace


class CallLogWriter:
    """Appends complete Parquet files to a workspace's payload and usage logs.

    Every call gets a unique ID, so calls from a retried task are logged again, because they are billed again.
    """

    def __init__(self, workspace: Workspace, caller_id: int | None) -> None:
        self._caller_id = caller_id
        self._logs = [
            (
                *resolve_arrow_path(workspace.spark, log.path),
                to_arrow_schema(StructType.fromDDL(log.schema)),
            )
            for log in (open_payload_log(workspace), open_usage_log(workspace))
        ]

    def append(self, calls: Sequence[dict[str, Any]]) -> None:
        """Log ``LiveModel.call`` results. Each must also include ``endpoint``, ``task`` and ``request_body``."""
        by_date = itemgetter("call_date")
        for date, group in groupby(
            sorted(map(self._record, calls), key=by_date), by_date
        ):
            records = list(group)
            file_name = f"{unique_name('part')}.parquet"
            for file_system, path, schema in self._logs:
                file_system.create_dir(partition_dir := f"{path}/call_date={date}")
                table = pa.Table.from_pylist(records, schema).drop_columns("call_date")
                pq.write_table(
                    table, f"{partition_dir}/_{file_name}", filesystem=file_system
                )
                file_system.move(
                    f"{partition_dir}/_{file_name}", f"{partition_dir}/{file_name}"
                )

    def _record(self, call: dict[str, Any]) -> dict[str, Any]:
        request_id = secrets.randbits(63)
        body = call.get("response_body")
        return call | {
            "request_id": request_id,
            "first_id": request_id,
            "trace_id": request_id,
            "attempt": 1,
            "tried": [call["endpoint"]],
            "caller_id": self._caller_id,
            "logged_at": call["requested_at"]
            + timedelta(milliseconds=call["latency_ms"]),
            "call_date": call["requested_at"].date(),
            "origin": "payload",
            "model_name": get_response_field(body, str, "model"),
            "input_tokens": get_response_field(body, int, "usage", "prompt_tokens"),
            "output_tokens": get_response_field(
                body, int, "usage", "completion_tokens"
            ),
        }


def get_response_field(
    response_body: str | None, expected_type: type, *path: str | int
) -> Any:
    """Return the value at ``path`` in a JSON response, or ``None`` if it is missing or not of ``expected_type``."""
    with suppress(ValueError, LookupError, TypeError):
        value = json.loads(response_body)
        for key in path:
            value = value[key]
        return value if type(value) is expected_type else None
    return None
