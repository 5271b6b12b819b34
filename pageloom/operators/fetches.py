"""Operators for fetch attempts, captures (successful fetches) and page version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.operators.groups import (
    get_latest_records,
    compute_run_segments,
    with_next_run_value,
)
from pageloom.session import checkpoint

IS_CAPTURE = "status_code < 400 AND html IS NOT NULL"
FETCH_ORDER = ("fetched_at", "fetch_id")


def filter_captures(fetches_df: DataFrame) -> DataFrame:
    """Keep only successful fetches that returned HTML."""
    return fetches_df.filter(IS_CAPTURE)


def get_latest_fetches(fetches_df: DataFrame, by: str = "source_key") -> DataFrame:
    return get_latest_records(fetches_df, [by], FETCH_ORDER)


def get_latest_captures(fetches_df: DataFrame) -> DataFrame:
    """Return the latest capture for each page, ignoring any later failed fetches."""
    return get_latest_fetches(
        filter_captures(fetches_df).select("source_key", *FETCH_ORDER, "url", "html")
    )


def compute_html_metrics(pages_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Compute the size and SHA-256 hash of each page's HTML."""
    return pages_df.selectExpr(
        *passthrough_columns,
        "bigint(length(html)) AS n_chars",
        "bigint(octet_length(html)) AS n_bytes",
        "sha2(html, 256) AS html_sha256",
    )


def build_version_history(fetches_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive captures with identical HTML.

    Each version is valid until the next one begins.
    """
    # Range partitioning scans its input twice (first to sample it), so checkpoint to read and hash pages only once.
    hashed_df = checkpoint(
        filter_captures(fetches_df).selectExpr(
            "source_key", *FETCH_ORDER, "sha2(html, 256) AS html_sha256"
        )
    )
    versions_df = (
        compute_run_segments(hashed_df, "source_key", FETCH_ORDER, "html_sha256")
        .groupBy("source_key", "run_no", "html_sha256")
        .agg(
            F.expr("min(first_row).fetch_id AS first_fetch_id"),
            F.expr("min(first_row).fetched_at AS valid_from"),
            F.expr("sum(n_rows) AS n_fetches"),
        )
    )
    return with_next_run_value(
        versions_df, "source_key", "valid_from", "valid_to"
    ).selectExpr(
        "source_key",
        "int(run_no) AS version_no",
        "first_fetch_id",
        "valid_from",
        "valid_to",
        "n_fetches",
        "html_sha256",
    )


def summarize_fetch_health(fetches_df: DataFrame) -> DataFrame:
    """Return fetch and failure counts and the latest fetch status per page. Also supports streaming input."""
    attempts_df = fetches_df.selectExpr("*", f"({IS_CAPTURE}) IS NOT TRUE AS failed")
    totals_df = attempts_df.groupBy("source_key").agg(
        F.expr("count(*) AS n_fetches"),
        F.expr("count_if(failed) AS n_failures"),
        F.expr("max(struct(fetched_at, fetch_id, status_code, failed)) AS last_fetch"),
    )
    return totals_df.selectExpr(
        "source_key",
        "n_fetches",
        "n_failures",
        "last_fetch.status_code AS last_status",
        "last_fetch.failed AS is_failing",
    )
