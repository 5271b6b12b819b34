"""Streaming queries over usage records.

No watermark drops late records, so deduplication retains every request ID in the on-disk state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pageloom.operators.costs import PRICING_COLUMNS, hourly_spend
from pageloom.operators.traffic import build_rate_limit_alerts
from pageloom.sources.folders import MergeOnReadTable
from pageloom.sources.tables import SCHEMAS
from pageloom.sources.workspace import Workspace
from pageloom.streaming.running import start, build_upsert_writer

IS_TOO_LATE = "logged_at > requested_at + INTERVAL 10 MINUTES"

HOURLY_SCHEMA = """endpoint string, hour_start timestamp, n_calls bigint, n_errors bigint, n_unpriced bigint,
    n_tokens bigint, cost decimal(38,9)"""
ALERT_SCHEMA = "endpoint string, minute_start timestamp, n_requests bigint, n_tokens bigint, breach string"


def hourly_table(workspace: Workspace) -> MergeOnReadTable:
    return workspace.keyed_folder(
        "hourly_usage", StructType.fromDDL(HOURLY_SCHEMA), "endpoint", "hour_start"
    )


def alert_table(workspace: Workspace) -> MergeOnReadTable:
    return workspace.keyed_folder(
        "rate_limit_alerts",
        StructType.fromDDL(ALERT_SCHEMA),
        "endpoint",
        "minute_start",
    )


def read_late_records(workspace: Workspace) -> DataFrame:
    return workspace.spark.read.schema(SCHEMAS["gateway_usage"]).parquet(
        workspace.path("late_records")
    )


def start_hourly_costs(
    usage: DataFrame, prices: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Upsert call, error, token and cost totals per endpoint and hour into ``hourly_table``."""
    calls = _deduplicate_requests(
        usage.select("request_id", "endpoint", "status_code", *PRICING_COLUMNS)
    )
    return start(
        build_upsert_writer(hourly_spend(calls, prices), hourly_table(workspace)),
        workspace,
        "hourly_usage",
        every,
    )


def start_alerts(
    usage: DataFrame,
    endpoints: DataFrame,
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert running totals into ``alert_table`` for each endpoint and minute that exceeds a rate limit."""
    on_time_usage = usage.filter(f"NOT {IS_TOO_LATE}")
    calls = on_time_usage.select(
        "request_id", "requested_at", "endpoint", "input_tokens", "output_tokens"
    )
    alerts = build_rate_limit_alerts(_deduplicate_requests(calls), endpoints)
    return start(
        build_upsert_writer(alerts, alert_table(workspace)),
        workspace,
        "rate_limit_alerts",
        every,
    )


def start_late_records(
    usage: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Deduplicate records logged too late for alerting and append them to the ``late_records`` folder."""
    writer = _deduplicate_requests(usage.filter(IS_TOO_LATE)).writeStream.format(
        "parquet"
    )
    return start(
        writer.option("path", workspace.path("late_records")),
        workspace,
        "late_records",
        every,
    )


def _deduplicate_requests(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["request_id"])
