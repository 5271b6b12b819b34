"""Streaming jobs that process all available files and then stop.

Runs on the same workspace are incremental: a job processes only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.operators import star_schema
from pageloom.schemas import KEYED_DOCUMENT_SCHEMA
from pageloom.sources.star_tables import MergedTables
from pageloom.sources.tables import read_table, stream_table
from pageloom.sources.workspace import Workspace
from pageloom.streaming import audit, pages, usage
from pageloom.streaming.running import await_termination


def stream_staged_pages(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Merge incoming staged files into the star schema tables and return each page's current write."""
    workspace = workspace or Workspace.fresh(spark)
    await_termination(
        pages.start_table_merges(
            stream_table(spark, data_dir, "staged_files"), workspace
        )
    )
    if (tables := MergedTables(workspace)).is_new():
        # No files have arrived yet. Create empty tables so that readers can still query them.
        tables.merge(spark.createDataFrame([], KEYED_DOCUMENT_SCHEMA))
    by_page = workspace.table(star_schema.SECTIONS_TABLE).groupBy("source_key")
    section_counts = by_page.agg(F.expr("int(count(*)) AS n_section_rows"))
    current = workspace.table(star_schema.PAGES_TABLE).join(
        section_counts, "source_key"
    )
    return current.select(
        "source_key",
        "write_id",
        "written_at",
        "url",
        "title",
        "content_type",
        "n_section_rows",
    )


def stream_page_ingest(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Ingest the fetch stream, maintaining each page's latest successful capture and fetch health."""
    workspace = workspace or Workspace.fresh(spark)
    fetches = stream_table(spark, data_dir, "page_fetches")
    await_termination(
        pages.start_captures(fetches, workspace),
        pages.start_fetch_health(fetches, workspace),
    )
    health = pages.health_table(workspace).read()
    captures = pages.capture_table(workspace).read()
    latest = captures.selectExpr(
        "source_key",
        "fetch_id AS good_fetch_id",
        "fetched_at AS captured_at",
        "html_sha256",
    )
    return health.join(latest, "source_key", "left")


def stream_usage_costs(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Track hourly calls, errors, tokens and spend per endpoint as usage records arrive."""
    workspace = workspace or Workspace.fresh(spark)
    records = stream_table(spark, data_dir, "gateway_usage")
    prices = read_table(spark, data_dir, "model_prices")
    await_termination(usage.start_hourly_costs(records, prices, workspace))
    return usage.hourly_table(workspace).read()


def stream_rate_limit_alerts(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Emit one alert per endpoint and minute above a rate limit. Records over ten minutes late go to a side output."""
    workspace = workspace or Workspace.fresh(spark)
    records = stream_table(spark, data_dir, "gateway_usage")
    endpoints = read_table(spark, data_dir, "gateway_endpoints")
    await_termination(
        usage.start_alerts(records, endpoints, workspace),
        usage.start_late_records(records, workspace),
    )
    return usage.alert_table(workspace).read()


def stream_payload_audit(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    dates_agree: bool = False,
) -> DataFrame:
    """Join the usage and payload log streams to build the audit trail incrementally.

    Set ``dates_agree`` if both logs record the same start time for a call. Each batch then reads only its own dates.
    """
    workspace = workspace or Workspace.fresh(spark)
    records, payloads = (
        stream_table(spark, data_dir, name)
        for name in ("gateway_usage", "gateway_payloads")
    )
    await_termination(
        audit.start_payload_audit(records, payloads, workspace, dates_agree=dates_agree)
    )
    return (
        audit.audit_table(workspace)
        .read()
        .selectExpr(
            "* EXCEPT (request_body, response_body, call_date)",
            "bigint(length(request_body)) AS request_chars",
            "bigint(length(response_body)) AS response_chars",
        )
    )
