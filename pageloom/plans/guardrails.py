"""Jobs that detect and filter PII and blocked terms in requests and logs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pageloom.functions import chat, prompts, text
from pageloom.operators import guardrails
from pageloom.operators.word_lists import BLOCKED, WordLists
from pageloom.session import materialize, run_concurrently
from pageloom.sources.tables import read_for_parsing, read_table
from pageloom.sources.workspace import Workspace


def detect_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count email addresses, card numbers, phone numbers and IP addresses in every logged prompt and reply."""
    return guardrails.count_pii(read_for_parsing(spark, data_dir, "gateway_payloads"))


def pii_exposure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which callers sent PII to which endpoints, so that leaks can be fixed at the source."""
    usage, callers = (
        read_table(spark, data_dir, name)
        for name in ("gateway_usage", "gateway_callers")
    )
    return guardrails.count_pii_by_caller(
        read_for_parsing(spark, data_dir, "gateway_payloads"), usage, callers
    )


def redact_payload_log(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the payload log to ``redacted_payloads`` with PII masked, and return the redacted messages.

    Unparseable bodies are withheld, and their request IDs are written to the ``withheld_payloads`` table.
    """
    workspace = workspace or Workspace.fresh(spark)
    payloads = read_for_parsing(spark, data_dir, "gateway_payloads")
    redacted = workspace.overwrite_table(
        "redacted_payloads", guardrails.redact_payloads(payloads)
    )
    workspace.overwrite_table(
        "withheld_payloads",
        redacted.selectExpr("request_id", "explode(withheld) AS side"),
    )
    return guardrails.explode_redacted_messages(redacted)


def content_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each logged request as allowed or blocked by the block list, with the reasons."""
    payloads = read_for_parsing(spark, data_dir, "gateway_payloads")
    return guardrails.filter_requests(payloads, _load_block_list(spark, data_dir))


def guarded_requests(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Before enrichment, filter out pages with blocked terms and mask PII in the rest.

    A summarization request for each allowed page is written to the ``guarded_requests`` table. Blocked pages
    are quarantined with the block reason but without their text.
    """
    workspace = workspace or Workspace.fresh(spark)
    docs = read_for_parsing(spark, data_dir, "page_docs")
    decisions = materialize(
        guardrails.apply_page_guardrails(docs, _load_block_list(spark, data_dir))
    )
    allowed = decisions.filter("outgoing_text IS NOT NULL")
    body_expr = chat.request_body(
        "outgoing_text", prompts.summarization_prompt(text.SUMMARY_WORDS)
    )
    requests = allowed.selectExpr(
        "source_key", "decision", f"{body_expr} AS request_body"
    )
    blocked = decisions.filter("decision = 'blocked'").select("source_key", "reason")
    run_concurrently(
        spark,
        partial(workspace.overwrite_table, "guarded_requests", requests),
        partial(workspace.quarantine, "blocked_pages", blocked, *blocked.columns),
    )
    return decisions


def _load_block_list(spark: SparkSession, data_dir: str) -> WordLists:
    return WordLists(read_table(spark, data_dir, "watch_terms"), BLOCKED)
