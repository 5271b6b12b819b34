"""Endpoint traffic analysis: rate limits, peak load, outages and model changes.

``endpoint`` has low cardinality, so these operators avoid sorting all of an endpoint's calls in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions import times
from pageloom.operators.groups import (
    most_frequent,
    compute_run_segments,
    with_next_run_value,
)
from pageloom.operators.joins import broadcast_if_small
from pageloom.operators.usage import TOTAL_TOKENS, deduplicate_calls

MIN_OUTAGE_FAILURES = 3

_MINUTE_MICROS = 60_000_000


def with_rate_limit_flags(load: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Add ``over_rpm`` and ``over_tpm`` flags from ``n_requests`` and ``n_tokens``. A flag is false if its limit is unset."""
    rate_limits = broadcast_if_small(
        endpoints.select("endpoint", "rpm_limit", "tpm_limit")
    )
    return load.join(rate_limits, "endpoint", "left").selectExpr(
        *load.columns,
        "coalesce(n_requests > rpm_limit, false) AS over_rpm",
        "coalesce(n_tokens > tpm_limit, false) AS over_tpm",
    )


def find_minutes_over_limit(usage: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return the clock minutes in which an endpoint exceeded a rate limit, with the most frequent caller in each."""
    minute_expr = f"{times.floor_to('requested_at', times.MINUTE)} AS minute_start"
    calls = deduplicate_calls(
        usage, "endpoint", minute_expr, "caller_id", f"{TOTAL_TOKENS} AS tokens"
    )
    per_caller = calls.groupBy("endpoint", "minute_start", "caller_id").agg(
        F.expr("count(*) AS n"), F.expr("sum(tokens) AS tokens")
    )
    load = per_caller.groupBy("endpoint", "minute_start").agg(
        F.expr("sum(n) AS n_requests"),
        F.expr("sum(tokens) AS n_tokens"),
        F.expr(f"{most_frequent('caller_id', 'n')} AS top_caller_id"),
    )
    breaches = with_rate_limit_flags(load, endpoints).filter("over_rpm OR over_tpm")
    return breaches.selectExpr("* EXCEPT (top_caller_id)", "top_caller_id")


def build_rate_limit_alerts(calls: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Build one alert per endpoint and clock minute over a rate limit, from deduplicated batch or streaming calls."""
    load = calls.groupBy("endpoint", F.window("requested_at", "1 minute")).agg(
        F.expr("count(*) AS n_requests"), F.expr(f"sum({TOTAL_TOKENS}) AS n_tokens")
    )
    breaches = with_rate_limit_flags(load, endpoints).filter("over_rpm OR over_tpm")
    return breaches.selectExpr(
        "endpoint",
        "window.start AS minute_start",
        "n_requests",
        "n_tokens",
        "CASE WHEN NOT over_tpm THEN 'requests' WHEN NOT over_rpm THEN 'tokens' ELSE 'both' END AS breach",
    )


def compute_daily_peaks(usage: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Compute each endpoint's daily peak load over a trailing 60-second window, and count calls over a rate limit.

    The load at any instant is the previous clock minute's total, plus this minute's arrivals, minus the calls that
    have expired from the window. Each call emits an entry event in its own minute and an exit event in the next, so
    one running sum per minute replaces a sliding window frame, whose cost is quadratic in the request rate.
    """
    calls = deduplicate_calls(
        usage,
        "endpoint",
        "unix_micros(requested_at) AS arrival",
        f"{TOTAL_TOKENS} AS tokens",
    )
    events = calls.selectExpr(
        "endpoint",
        "tokens",
        f"stack(2, arrival, true, arrival + {_MINUTE_MICROS}, false) AS (instant, enters)",
    )
    deltas = events.groupBy("endpoint", "instant").agg(
        F.expr("count_if(enters) AS requests_in"),
        F.expr("count_if(NOT enters) AS requests_out"),
        F.expr("sum(if(enters, tokens, 0)) AS tokens_in"),
        F.expr("sum(if(enters, 0, tokens)) AS tokens_out"),
    )
    minute_window = f"PARTITION BY endpoint, instant - pmod(instant, {_MINUTE_MICROS})"
    load = deltas.selectExpr(
        "endpoint",
        f"{times.utc_date('timestamp_micros(instant)')} AS call_date",
        "requests_in",
        *(
            f"sum({metric}_out) OVER ({minute_window}) + sum({metric}_in - {metric}_out) OVER ({minute_window} ORDER BY instant) AS n_{metric}"
            for metric in ("requests", "tokens")
        ),
    )
    load_at_arrivals = with_rate_limit_flags(load.filter("requests_in > 0"), endpoints)
    return load_at_arrivals.groupBy("endpoint", "call_date").agg(
        F.expr("sum(requests_in) AS n_calls"),
        F.expr("max(n_requests) AS peak_requests"),
        F.expr("max(n_tokens) AS peak_tokens"),
        F.expr("sum(if(over_rpm OR over_tpm, requests_in, 0)) AS n_over_limit"),
    )


def find_outages(
    usage: DataFrame, min_failures: int = MIN_OUTAGE_FAILURES
) -> DataFrame:
    """Find runs of at least ``min_failures`` server errors on an endpoint with no successful call in between."""
    ok_or_server_errors = usage.filter("status_code = 200 OR status_code >= 500")
    calls = deduplicate_calls(
        ok_or_server_errors,
        "endpoint",
        "requested_at",
        "status_code >= 500 AS failed",
        "if(failed, caller_id, NULL) AS victim",
    )
    runs = (
        compute_run_segments(
            calls, "endpoint", ["requested_at", "request_id"], "failed", "victim"
        )
        .groupBy("endpoint", "run_no")
        .agg(
            F.expr("min(first_row).request_id AS first_request_id"),
            F.expr("min(first_row).requested_at AS started_at"),
            F.expr("max(last_row.requested_at) AS last_failure_at"),
            F.expr("sum(if(failed, n_rows, 0)) AS n_failures"),
            F.expr("count(DISTINCT victim) AS n_callers"),
        )
    )
    with_recovery_time = with_next_run_value(
        runs, "endpoint", "started_at", "recovered_at"
    )
    return with_recovery_time.filter(f"n_failures >= {min_failures}").select(
        "endpoint",
        "first_request_id",
        "started_at",
        "last_failure_at",
        "recovered_at",
        "n_failures",
        "n_callers",
    )


def find_model_periods(usage: DataFrame) -> DataFrame:
    """Find runs of consecutive successful calls served by the same model, numbered from 1 per endpoint."""
    successful_calls = usage.filter("status_code = 200 AND model_name IS NOT NULL")
    calls = deduplicate_calls(
        successful_calls, "endpoint", "requested_at", "model_name"
    )
    runs = (
        compute_run_segments(
            calls, "endpoint", ["requested_at", "request_id"], "model_name"
        )
        .groupBy("endpoint", "run_no", "model_name")
        .agg(
            F.expr("min(first_row).requested_at AS served_from"),
            F.expr("sum(n_rows) AS n_calls"),
        )
    )
    return with_next_run_value(
        runs, "endpoint", "served_from", "replaced_at"
    ).selectExpr(
        "endpoint",
        "run_no AS period_no",
        "model_name",
        "served_from",
        "replaced_at",
        "n_calls",
    )
