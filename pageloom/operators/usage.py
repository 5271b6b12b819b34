"""Usage log processing: record normalization, the audit trail, and aggregates by caller, model and route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions import chat, times
from pageloom.operators.columns import with_columns_evaluated_once
from pageloom.operators.joins import broadcast_if_small

IS_ERROR = "coalesce(status_code >= 400, true)"
TOTAL_TOKENS = "coalesce(input_tokens, 0) + coalesce(output_tokens, 0)"
CALL_DATE = f"{times.utc_date('requested_at')} AS call_date"

# Quantile rank error is at most n / QUANTILE_ACCURACY. Distinct counts have an average relative error of 0.8%.
QUANTILE_ACCURACY = 10_000
SKETCH_BITS = 14


def deduplicate_calls(usage: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id`` and the given columns or expressions, one row per call. Assumes duplicates are exact copies."""
    return usage.selectExpr("request_id", *columns).distinct()


def normalize_usage_records(usage: DataFrame) -> DataFrame:
    """Deduplicate raw usage records and conform them to the usage table schema."""
    return usage.distinct().selectExpr("*", "'usage' AS origin", CALL_DATE)


def usage_from_payloads(payloads: DataFrame) -> DataFrame:
    """Derive usage records from payload records, taking the model and token counts from the response body."""

    def column_or_null(name: str, data_type: str) -> str:
        return (
            name if name in payloads.columns else f"cast(NULL AS {data_type}) AS {name}"
        )

    return with_columns_evaluated_once(
        payloads, response=chat.model_and_usage("response_body")
    ).selectExpr(
        "request_id",
        column_or_null("trace_id", "BIGINT"),
        column_or_null("attempt", "INT"),
        "requested_at",
        "logged_at",
        column_or_null("caller_id", "BIGINT"),
        "endpoint",
        "response.model AS model_name",
        "task",
        "source_key",
        "status_code",
        "response.usage.prompt_tokens AS input_tokens",
        "response.usage.completion_tokens AS output_tokens",
        column_or_null("latency_ms", "BIGINT"),
        "'payload' AS origin",
        CALL_DATE,
    )


def compute_daily_totals(records: DataFrame) -> DataFrame:
    return records.groupBy("call_date", "task", "origin").agg(
        F.expr("count(*) AS n_calls"), *_token_sums()
    )


def build_audit_trail(
    usage: DataFrame, payloads: DataFrame, callers: DataFrame
) -> DataFrame:
    """Return the caller, model, prompt and reply for every call in the usage log or the payload log."""
    common_fields = "struct(requested_at, endpoint, status_code)"
    usage_calls = deduplicate_calls(
        usage, "caller_id", "model_name", f"{common_fields} AS used"
    )
    with_caller_names = usage_calls.join(
        broadcast_if_small(callers.select("caller_id", "caller_name")),
        "caller_id",
        "left",
    )
    payload_calls = deduplicate_calls(
        payloads,
        f"{common_fields} AS sent",
        f"{chat.extract_prompt('request_body')} AS prompt",
        f"{chat.extract_reply('response_body')} AS reply",
    )
    return with_caller_names.join(payload_calls, "request_id", "full").selectExpr(
        "request_id",
        "CASE WHEN sent IS NULL THEN 'usage_only' WHEN used IS NULL THEN 'payload_only' ELSE 'both' END AS coverage",
        "coalesce(used, sent).requested_at AS requested_at",
        "caller_id",
        "caller_name",
        "coalesce(used, sent).endpoint AS endpoint",
        "model_name",
        "coalesce(used, sent).status_code AS status_code",
        "prompt",
        "reply",
    )


def aggregate_by_caller_and_model(usage: DataFrame) -> DataFrame:
    """Aggregate calls, errors, tokens and exact latency percentiles by caller and model.

    Percentiles are computed from a histogram, so even the busiest caller needs only one row per distinct
    millisecond value, regardless of call volume.
    """
    group_keys = ("caller_id", "model_name")
    calls = deduplicate_calls(
        usage, *group_keys, "status_code", "input_tokens", "output_tokens", "latency_ms"
    )
    histogram = calls.groupBy(*group_keys, "latency_ms").agg(
        F.expr("count(*) AS n"),
        F.expr("count(latency_ms) AS n_timed"),
        F.expr(f"count_if({IS_ERROR}) AS n_errors"),
        *_token_sums(),
    )
    cumulative = histogram.selectExpr(
        "*",
        "sum(n_timed) OVER (PARTITION BY caller_id, model_name ORDER BY latency_ms) AS n_as_fast",
        "sum(n_timed) OVER (PARTITION BY caller_id, model_name) AS n_all_timed",
    )
    return cumulative.groupBy(*group_keys).agg(
        F.expr("sum(n) AS n_calls"),
        F.expr("sum(n_errors) AS n_errors"),
        *_token_sums(),
        F.expr(
            "try_divide(sum(double(latency_ms) * n_timed), sum(n_timed)) AS mean_latency_ms"
        ),
        *(
            F.expr(
                f"min(latency_ms) FILTER (WHERE n_as_fast * 100 >= n_all_timed * {p}) AS p{p}_latency_ms"
            )
            for p in (50, 95)
        ),
    )


def summarize_route_outcomes(usage: DataFrame) -> DataFrame:
    """Summarize successful and failed requests and time spent on failed attempts per route (sequence of endpoints tried)."""
    calls = deduplicate_calls(
        usage,
        "trace_id",
        "attempt",
        "endpoint",
        "status_code",
        "coalesce(latency_ms, 0) AS ms",
    )
    # Collect only the hops that make up the route, so memory per trace is bounded by the size of its output row.
    traces = calls.groupBy("trace_id").agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(attempt, request_id, endpoint))).endpoint, '>') AS route"
        ),
        F.expr("max(struct(attempt, request_id, status_code, ms)) AS last_call"),
        F.expr("sum(ms) AS total_ms"),
    )
    return traces.groupBy("route").agg(
        F.expr("count(*) AS n_traces"),
        F.expr("count_if(last_call.status_code <=> 200) AS n_answered"),
        F.expr("count_if(NOT last_call.status_code <=> 200) AS n_failed"),
        F.expr("sum(total_ms - last_call.ms) AS lost_ms"),
    )


def estimate_latency_quantiles(usage: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency of successful calls per endpoint and model, in bounded memory."""
    successful_calls = usage.filter("status_code = 200 AND latency_ms IS NOT NULL")
    grouped = deduplicate_calls(
        successful_calls, "endpoint", "model_name", "latency_ms"
    ).groupBy("endpoint", "model_name")
    estimates = grouped.agg(
        F.expr("count(*) AS n_calls"),
        F.expr(
            f"percentile_approx(latency_ms, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY}) AS q"
        ),
    )
    return estimates.selectExpr(
        "* EXCEPT (q)", "q[0] AS p50_ms", "q[1] AS p95_ms", "q[2] AS p99_ms"
    )


def estimate_distinct_counts(usage: DataFrame) -> DataFrame:
    """Estimate distinct callers and pages per endpoint, by UTC week and overall (period ``all``).

    HyperLogLog sketches ignore duplicates, so the log is scanned once and its rows are never shuffled.
    Weekly sketches are merged to produce the overall counts.
    """
    metric_columns = {"n_callers": "caller_id", "n_pages": "source_key"}
    week = F.expr(f"{times.week_start(times.utc_date('requested_at'))} AS week")
    # Hash keys first, since the sketch would otherwise skip empty strings.
    weekly_sketches = usage.groupBy("endpoint", week).agg(
        *(
            F.expr(
                f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS}) AS {metric}"
            )
            for metric, column in metric_columns.items()
        )
    )
    period_sketches = weekly_sketches.selectExpr(
        "*", "explode(array(string(week), 'all')) AS period"
    )
    return period_sketches.groupBy("endpoint", "period").agg(
        *(
            F.expr(f"hll_sketch_estimate(hll_union_agg({metric})) AS {metric}")
            for metric in metric_columns
        )
    )


def _token_sums() -> list:
    return [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("input_tokens", "output_tokens")
    ]
