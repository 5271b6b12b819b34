"""Jobs that audit model usage, cost and endpoint load. Duplicate records are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.operators import costs, traffic, usage
from pageloom.sources.call_logs import publish_usage_table, open_usage_log
from pageloom.sources.tables import read_for_parsing, read_table
from pageloom.sources.workspace import Workspace


def usage_log_append(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Record each call once in the ``model_usage`` table and return totals by date, task and origin.

    Calls missing from the usage log are backfilled from the payload log.
    """
    workspace = workspace or Workspace.fresh(spark)
    usage_records, payloads = _read_tables(
        spark, data_dir, "gateway_usage", "gateway_payloads"
    )
    backfilled = (
        usage.usage_from_payloads(payloads)
        .distinct()
        .join(usage_records, "request_id", "left_anti")
    )
    open_usage_log(workspace).append_missing(
        usage.normalize_usage_records(usage_records).unionByName(backfilled)
    )
    return usage.compute_daily_totals(publish_usage_table(workspace))


def call_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every model call with its caller, model, tokens, latency and cost."""
    return costs.cost_ledger(
        *_read_tables(
            spark, data_dir, "gateway_usage", "gateway_callers", "model_prices"
        )
    )


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of callers, models, requests and responses, and flag calls missing from either log."""
    calls, callers = _read_tables(spark, data_dir, "gateway_usage", "gateway_callers")
    return usage.build_audit_trail(
        calls, read_for_parsing(spark, data_dir, "gateway_payloads"), callers
    )


def usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, errors, tokens and latency by caller and model."""
    return usage.aggregate_by_caller_and_model(
        read_table(spark, data_dir, "gateway_usage")
    )


def cost_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly spend to users and service accounts, using the prices in effect at call time."""
    return costs.monthly_spend(
        *_read_tables(
            spark, data_dir, "gateway_usage", "gateway_callers", "model_prices"
        )
    )


def cost_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extraction and enrichment costs per page."""
    return costs.page_spend(
        *_read_tables(spark, data_dir, "gateway_usage", "model_prices", "page_docs")
    )


def ungoverned_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ungoverned calls: those with unknown callers, unregistered endpoints or unpriced models."""
    reference_tables = _read_tables(
        spark, data_dir, "gateway_callers", "gateway_endpoints", "model_prices"
    )
    return costs.ungoverned_spend(
        read_table(spark, data_dir, "gateway_usage"), *reference_tables
    )


def endpoint_model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes to the model served by each endpoint, which are otherwise invisible to callers."""
    return traffic.find_model_periods(read_table(spark, data_dir, "gateway_usage"))


def rate_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which an endpoint exceeded its request or token rate limit, and the top caller in each."""
    return traffic.find_minutes_over_limit(
        *_read_tables(spark, data_dir, "gateway_usage", "gateway_endpoints")
    )


def rolling_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each endpoint's daily peak load over a sliding 60-second window, which fixed one-minute windows can miss."""
    return traffic.compute_daily_peaks(
        *_read_tables(spark, data_dir, "gateway_usage", "gateway_endpoints")
    )


def fallback_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fallback routes used, how many requests succeeded on fallback, and the time spent on failed attempts."""
    return usage.summarize_route_outcomes(read_table(spark, data_dir, "gateway_usage"))


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which an endpoint had three or more consecutive failed calls."""
    return traffic.find_outages(read_table(spark, data_dir, "gateway_usage"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per endpoint and model over the whole log."""
    return usage.estimate_latency_quantiles(
        read_table(spark, data_dir, "gateway_usage")
    )


def approx_usage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct callers and pages each endpoint served, per week and overall."""
    return usage.estimate_distinct_counts(read_table(spark, data_dir, "gateway_usage"))


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
