"""Model call costs, based on the prices in effect at request time. Monetary amounts are exact decimals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions import times
from pageloom.operators.chat_calls import EXTRACT_PAGE
from pageloom.operators.joins import broadcast_if_small, is_broadcastable
from pageloom.operators.usage import IS_ERROR, TOTAL_TOKENS, deduplicate_calls
from pageloom.session import checkpoint

PRICING_COLUMNS = ("requested_at", "model_name", "input_tokens", "output_tokens")

_N_UNPRICED = "count_if(cost IS NULL) AS n_unpriced"


def price_periods(prices: DataFrame) -> DataFrame:
    """Return each model's prices with non-overlapping validity periods.

    A price that was superseded by a correction has an empty period.
    """
    return prices.selectExpr(
        "model_name AS priced_model",
        "valid_from",
        "lead(valid_from) OVER (PARTITION BY model_name ORDER BY valid_from, price_id) AS valid_until",
        "input_price",
        "output_price",
    )


def with_cost(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Add each call's ``cost``, null where no price applies. Prices are per 1,000 tokens."""
    join_condition = F.expr(
        "model_name = priced_model AND requested_at >= valid_from AND coalesce(requested_at < valid_until, true)"
    )
    cost_expr = "(coalesce(input_tokens, 0) * input_price + coalesce(output_tokens, 0) * output_price) * 0.001"
    periods = price_periods(prices)
    priced = calls.join(
        F.broadcast(periods) if is_broadcastable(prices) else periods,
        join_condition,
        "left",
    )
    return priced.selectExpr(*calls.columns, f"{cost_expr} AS cost")


def cost_ledger(usage: DataFrame, callers: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per call with its caller name and cost."""
    detail_cols = (
        "endpoint",
        "model_name",
        "task",
        "status_code",
        "input_tokens",
        "output_tokens",
        "latency_ms",
    )
    calls = with_cost(
        deduplicate_calls(usage, "requested_at", "caller_id", *detail_cols), prices
    )
    joined = calls.join(
        broadcast_if_small(callers.select("caller_id", "caller_name")),
        "caller_id",
        "left",
    )
    return joined.select(
        "request_id", "requested_at", "caller_id", "caller_name", *detail_cols, "cost"
    )


def monthly_spend(usage: DataFrame, callers: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each caller's spend per UTC month and its share of the monthly total."""
    calls = with_cost(deduplicate_calls(usage, "caller_id", *PRICING_COLUMNS), prices)
    month = F.expr(f"trunc({times.utc_date('requested_at')}, 'month') AS month_start")
    totals = (
        F.expr("count(*) AS n_calls"),
        F.expr(_N_UNPRICED),
        F.expr(f"{_sum_cost('cost')} AS cost"),
    )
    spend = checkpoint(calls.groupBy(month, "caller_id").agg(*totals))
    monthly_totals = spend.groupBy("month_start").agg(F.expr("sum(cost) AS month_cost"))
    return (
        spend.join(monthly_totals, "month_start")
        .join(callers, "caller_id", "left")
        .selectExpr(
            "month_start",
            "caller_id",
            "caller_name",
            "caller_kind",
            "team",
            "n_calls",
            "n_unpriced",
            "cost",
            "try_divide(double(cost), double(month_cost)) AS month_share",
        )
    )


def page_spend(usage: DataFrame, prices: DataFrame, docs: DataFrame) -> DataFrame:
    """Compute each page's extraction and enrichment costs, and flag whether it has a document."""
    page_calls = deduplicate_calls(
        usage.filter("source_key IS NOT NULL"), "source_key", "task", *PRICING_COLUMNS
    )
    calls = with_cost(page_calls, prices).selectExpr(
        "*", f"task <=> '{EXTRACT_PAGE}' AS extracts"
    )
    spend = calls.groupBy("source_key").agg(
        F.expr("count(*) AS n_calls"),
        F.expr(_N_UNPRICED),
        F.expr(f"{_sum_cost('if(extracts, cost, NULL)')} AS extraction_cost"),
        F.expr(f"{_sum_cost('if(extracts, NULL, cost)')} AS enrichment_cost"),
    )
    pages = docs.selectExpr(
        "source_key", "true AS is_extracted", "page_metadata.content_type"
    )
    return spend.join(pages, "source_key", "left").selectExpr(
        "source_key",
        "is_extracted IS NOT NULL AS has_document",
        "content_type",
        *spend.columns[1:],
    )


def ungoverned_spend(
    usage: DataFrame, callers: DataFrame, endpoints: DataFrame, prices: DataFrame
) -> DataFrame:
    """Aggregate calls, tokens and known cost per endpoint and governance gap.

    A gap is an anonymous or unregistered caller, an unregistered endpoint or an unpriced model. A call with
    several gaps is counted under each.
    """
    known_callers = broadcast_if_small(
        callers.selectExpr("caller_id", "true AS caller_is_known")
    )
    known_endpoints = broadcast_if_small(
        endpoints.selectExpr("endpoint", "true AS endpoint_is_known")
    )
    priced = with_cost(usage, prices)
    joined = priced.join(known_callers, "caller_id", "left").join(
        known_endpoints, "endpoint", "left"
    )
    gaps = """array_compact(array(
        CASE WHEN caller_id IS NULL THEN 'anonymous_caller' WHEN caller_is_known IS NULL THEN 'unregistered_caller' END,
        if(endpoint_is_known IS NULL, 'unregistered_endpoint', NULL),
        if(cost IS NULL AND model_name IS NOT NULL, 'unpriced_model', NULL)))"""
    # Most calls have no gap, so deduplicate only those that do.
    per_gap = joined.selectExpr(
        "*", f"{TOTAL_TOKENS} AS tokens", f"explode({gaps}) AS gap"
    )
    deduplicated = deduplicate_calls(
        per_gap, "gap", "endpoint", "requested_at", "tokens", "cost"
    )
    return deduplicated.groupBy("gap", "endpoint").agg(
        F.expr("count(*) AS n_calls"),
        F.expr("sum(tokens) AS n_tokens"),
        F.expr(f"{_sum_cost('cost')} AS cost"),
        F.expr("max(requested_at) AS last_seen_at"),
    )


def hourly_spend(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate calls, errors, tokens and spend per endpoint and UTC hour.

    ``calls`` may be a batch or streaming DataFrame and must already be deduplicated.
    """
    totals = (
        with_cost(calls, prices)
        .groupBy("endpoint", F.window("requested_at", "1 hour"))
        .agg(
            F.expr("count(*) AS n_calls"),
            F.expr(f"count_if({IS_ERROR}) AS n_errors"),
            F.expr(_N_UNPRICED),
            F.expr(f"sum({TOTAL_TOKENS}) AS n_tokens"),
            F.expr(f"{_sum_cost('cost')} AS cost"),
        )
    )
    return totals.selectExpr(
        "endpoint", "window.start AS hour_start", *totals.columns[2:]
    )


def _sum_cost(cost_expr: str) -> str:
    return f"coalesce(sum({cost_expr}), cast(0 AS DECIMAL(38, 9)))"
