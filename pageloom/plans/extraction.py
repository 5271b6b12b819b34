"""Jobs for chat model extraction: building requests, calling the model, parsing replies and staging documents.

Jobs that take a ``model`` default to the service at ``spark.pageloom.model.url``, or to a stub if
that is unset. ``spark.pageloom.model.endpoint`` selects the endpoint, and ``build_configured_client`` reads the
settings for the caller, retries, fallback routes and guardrails.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom import flows
from pageloom.functions import chat
from pageloom.functions.sql_text import size_or_zero
from pageloom.operators import (
    chat_calls,
    documents,
    enrichment,
    extraction_audits,
    fetches,
    manifest,
    star_schema,
)
from pageloom.operators.groups import get_latest_records
from pageloom.operators.guardrails import Guardrails
from pageloom.operators.word_lists import BLOCKED, COMPETITOR, ENTITY, TOPIC, WordLists
from pageloom.session import materialize, run_concurrently
from pageloom.sources import models, stand_ins
from pageloom.sources.call_logs import build_configured_client, open_usage_log
from pageloom.sources.models import TIMEOUT_ERROR, LiveModel, Model, RecordedModel
from pageloom.sources.staging import staging_area
from pageloom.sources.tables import read_current_captures, read_for_parsing, read_table
from pageloom.sources.web import RecordedFetcher
from pageloom.sources.workspace import Workspace

DEFAULT_ENDPOINT = "extract-main"


def web_to_tables(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run the full pipeline from page manifest to six output tables, replaying recorded fetches and model responses."""
    return _replay_extraction(spark, data_dir, workspace or Workspace.fresh(spark))


def web_to_enriched(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run ``web_to_tables``, build the wide and enriched tables using word lists, and report on each manifest page."""
    workspace = workspace or Workspace.fresh(spark)
    word_lists = WordLists(
        read_table(spark, data_dir, "watch_terms"), TOPIC, ENTITY, COMPETITOR
    )
    outcomes = _replay_extraction(
        spark, data_dir, workspace, partial(enrichment.enrich, lists=word_lists)
    )
    texts = workspace.table(star_schema.WIDE_TABLE).select("source_key", "full_text")
    loaded = texts.join(
        workspace.table(enrichment.ENRICHED_TABLE), "source_key"
    ).selectExpr(
        "source_key",
        "'loaded' AS outcome",
        "title",
        "content_type",
        "full_text",
        *enrichment.ENRICHMENT_COLUMNS[1:],
    )
    pages = outcomes.select("source_key", "url", "outcome").join(
        loaded, ["source_key", "outcome"], "left"
    )
    return pages.select("source_key", "url", *loaded.columns[1:])


def governed_extraction(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Extract every fetched page with a block list, PII masking, fallback routes, caller attribution and call logging.

    The block list and routes are read from ``data_dir`` unless configured otherwise. Pages that are blocked
    or get no response are quarantined.
    """
    workspace = workspace or Workspace.fresh(spark)
    model = model or models.get_configured_model(spark)
    client = build_configured_client(
        workspace, model or LiveModel(stand_ins.patchy_extractors)
    )
    block_list = client.guard.block_list or WordLists(
        read_table(spark, data_dir, "watch_terms"), BLOCKED
    )
    client = replace(
        client,
        caller_id=models.get_configured_caller(spark, models.SERVICE_CALLER_ID),
        fallbacks=client.fallbacks or read_table(spark, data_dir, "gateway_endpoints"),
        guard=Guardrails(block_list, mask=True),
        is_rehearsal=model is None,
    )
    pages = read_current_captures(spark, data_dir)
    endpoint = models.get_configured_endpoint(spark, DEFAULT_ENDPOINT)
    docs, failures, checks = flows.extract_with_model(
        pages, endpoint, client, staging_area(workspace)
    )
    workspace.quarantine("pages", failures, *failures.columns)

    tried_endpoints = F.expr(
        "sort_array(collect_list(struct(attempt, endpoint))).endpoint AS tried"
    )
    attempts = open_usage_log(workspace).read()
    traces = attempts.groupBy("source_key", "trace_id").agg(
        tried_endpoints, F.expr("max_by(caller_id, attempt) AS caller_id")
    )
    staged = star_schema.pages(docs).select("source_key", "model_endpoint", "title")
    results = checks.join(traces, ["source_key", "trace_id"], "left").join(
        staged, "source_key", "left"
    )
    return results.selectExpr(
        "source_key",
        "if(size(reasons) > 0, 'blocked', if(model_endpoint IS NULL, 'unavailable', 'staged')) AS outcome",
        "reasons",
        "n_masked",
        "coalesce(tried, array()) AS tried",
        "caller_id",
        "model_endpoint",
        "title",
    )


def model_extract_documents(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Extract a structured document from each page's latest HTML using a chat model, and stage the documents.

    Returns each page's outcome with an overview of its document. Failed pages are quarantined, and a rerun
    retries calls that timed out, were throttled or returned a server error.
    """
    workspace = workspace or Workspace.fresh(spark)
    model, endpoint = models.resolve_model_or_stub(
        spark, model, stand_ins.MarkupStubModel(), DEFAULT_ENDPOINT
    )
    pages = read_current_captures(spark, data_dir)
    client = build_configured_client(workspace, model, resend=True)
    docs, failures, _ = flows.extract_with_model(
        pages, endpoint, client, staging_area(workspace)
    )
    workspace.quarantine("pages", failures, *failures.columns)
    staged = documents.document_overview(docs, "source_key", "'staged' AS outcome")
    return staged.unionByName(failures, allowMissingColumns=True)


def build_chat_requests(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write an extraction request for each capture to the ``chat_requests`` table and return the parsed request fields."""
    captures = fetches.filter_captures(
        read_for_parsing(spark, data_dir, "page_fetches")
    )
    request_bodies = captures.selectExpr(
        "fetch_id", "source_key", f"{chat_calls.extraction_body()} AS request_body"
    )
    output_table = (workspace or Workspace.fresh(spark)).overwrite_table(
        "chat_requests", request_bodies
    )
    requests = output_table.withColumn(
        "body", F.from_json("request_body", chat.REQUEST_SCHEMA)
    ).select("fetch_id", "body.*")
    return requests.selectExpr(
        "fetch_id",
        "messages.role AS roles",
        "messages[0].content AS system_message",
        "messages[1].content AS user_message",
        "temperature",
        "max_tokens",
    )


def batch_inference(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Send every logged request body to one endpoint, recording replies, failures and usage.

    A restart sends only the requests that have no stored outcome from that endpoint.
    """
    endpoint = models.get_configured_endpoint(spark, DEFAULT_ENDPOINT)
    payloads = read_table(spark, data_dir, "gateway_payloads")
    requests = payloads.filter("request_body IS NOT NULL").withColumn(
        "endpoint", F.lit(endpoint)
    )
    calls = _resend_logged_requests(
        requests,
        workspace or Workspace.fresh(spark),
        model,
        stand_ins.unreliable_endpoint,
    )
    results = chat_calls.unwrap_responses(
        calls, "trace_id", "status_code", "error", "latency_ms"
    ).selectExpr(
        "trace_id AS request_id",
        f"""CASE
            WHEN status_code = 200 THEN 'ok'
            WHEN status_code IS NOT NULL THEN 'http_error'
            WHEN error = '{TIMEOUT_ERROR}' THEN 'timeout'
            ELSE 'no_response' END AS outcome""",
        "status_code",
        "if(status_code = 200, reply, NULL) AS reply",
        "if(status_code = 200, prompt_tokens, NULL) AS input_tokens",
        "latency_ms",
    )
    skipped = (
        payloads.filter("request_body IS NULL")
        .selectExpr("request_id", "'skipped' AS outcome")
        .distinct()
    )
    return results.unionByName(skipped, allowMissingColumns=True)


def infer_with_fallback(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Send every logged request to its endpoint, retrying failures along that endpoint's fallback route."""
    workspace = workspace or Workspace.fresh(spark)
    routes = read_table(spark, data_dir, "gateway_endpoints")
    requests = read_table(spark, data_dir, "gateway_payloads").fillna(
        {"request_body": ""}
    )
    last_attempts = _resend_logged_requests(
        requests, workspace, model, stand_ins.patchy_endpoints, routes
    )
    return last_attempts.selectExpr(
        "trace_id AS request_id",
        "tried",
        "attempt AS n_attempts",
        "if(status_code = 200, endpoint, NULL) AS answered_by",
    )


def unwrap_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reply text, finish reason and token counts from every logged response."""
    return chat_calls.unwrap_responses(
        read_for_parsing(spark, data_dir, "gateway_payloads")
    ).distinct()


def parse_completions(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    fail_on_reject: bool = False,
) -> DataFrame:
    """Strip code fences from extraction replies, parse them strictly and return a validation result for each.

    Valid documents are written to the ``parsed_replies`` table. Rejected records are quarantined with their
    raw reply, or fail the job if ``fail_on_reject`` is set.
    """
    workspace = workspace or Workspace.fresh(spark)
    replies = _read_extraction_replies(spark, data_dir).filter("reply IS NOT NULL")
    parsed = materialize(chat_calls.parse_replies(replies, fail_on_reject))
    run_concurrently(
        spark,
        partial(
            workspace.overwrite_table,
            "parsed_replies",
            chat_calls.documents_from_replies(parsed),
        ),
        partial(
            workspace.quarantine,
            "replies",
            chat_calls.rejected_replies(parsed),
            "request_id",
        ),
    )
    return parsed.select(
        "request_id", "fenced", "json_text", "verdict", "doc.page_metadata.title"
    )


def reply_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each model's extraction replies are valid, truncated or malformed, and the tokens wasted."""
    return chat_calls.reply_quality(
        read_for_parsing(spark, data_dir, "gateway_payloads")
    )


def extract_and_stage(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Stage each page's latest valid logged reply as its document, and quarantine the invalid replies."""
    workspace = workspace or Workspace.fresh(spark)
    replies = materialize(
        _read_extraction_replies(spark, data_dir).filter(
            "status_code = 200 AND source_key IS NOT NULL"
        )
    )
    docs = chat_calls.documents_from_replies(chat_calls.parse_replies(replies))
    rejects = chat_calls.rejected_replies(
        chat_calls.parse_replies(replies, schema=chat_calls.EMPTY_SCHEMA)
    )
    staging = staging_area(workspace)
    run_concurrently(
        spark,
        partial(
            staging.upsert,
            get_latest_records(docs, ["source_key"], chat_calls.CALL_ORDER),
        ),
        partial(workspace.quarantine, "replies", rejects, "request_id"),
    )
    return star_schema.pages(
        staging.read(), f"{size_or_zero('content_body.sections')} AS n_sections"
    ).selectExpr(
        "source_key",
        "extracted_at",
        "model_endpoint",
        "url AS source_url",
        "title",
        "content_type",
        "n_sections",
    )


def extraction_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tokens, cost and run time of pending extractions on each endpoint, without calling a model."""
    listed_pages = manifest.get_listed_pages(
        read_table(spark, data_dir, "page_manifest")
    )
    page_fetches, *gateway_tables = (
        read_table(spark, data_dir, name)
        for name in (
            "page_fetches",
            "gateway_usage",
            "gateway_endpoints",
            "model_prices",
        )
    )
    states = chat_calls.extraction_states(
        listed_pages,
        page_fetches,
        read_for_parsing(spark, data_dir, "gateway_payloads"),
    )
    return extraction_audits.estimate_budget(states, page_fetches, *gateway_tables)


def document_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every extracted document to its call, caller, cost and capture, and flag pages changed since extraction."""
    lineage_tables = (
        read_table(spark, data_dir, name)
        for name in ("gateway_usage", "model_prices", "page_fetches")
    )
    return extraction_audits.trace_provenance(
        read_for_parsing(spark, data_dir, "gateway_payloads"), *lineage_tables
    )


def model_markup_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-field agreement between each model and the markup rules, to see where rules could replace calls."""
    return extraction_audits.measure_rule_agreement(
        read_for_parsing(spark, data_dir, "gateway_payloads")
    )


def _replay_extraction(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace,
    enrich: flows.Enricher | None = None,
) -> DataFrame:
    return flows.run_extraction(
        read_table(spark, data_dir, "page_manifest"),
        models.get_configured_endpoint(spark, DEFAULT_ENDPOINT),
        workspace,
        RecordedFetcher(read_table(spark, data_dir, "page_fetches")),
        RecordedModel(
            read_table(spark, data_dir, "gateway_payloads").filter(
                chat_calls.IS_EXTRACTION
            )
        ),
        enrich=enrich,
        is_rehearsal=True,
    )


def _resend_logged_requests(
    payloads: DataFrame,
    workspace: Workspace,
    model: Model | None,
    stub_transport: models.Transport,
    routes: DataFrame | None = None,
) -> DataFrame:
    """Resend logged requests. The original request ID becomes the trace ID and is hashed with the endpoint for the new ID."""
    model = model or models.get_configured_model(workspace.spark)
    client = replace(
        build_configured_client(workspace, model or LiveModel(stub_transport)),
        is_rehearsal=model is None,
    )
    id_exprs = (
        "xxhash64(request_id, endpoint) AS request_id",
        "request_id AS trace_id",
    )
    deduplicated = payloads.dropDuplicates(["request_id"])
    return client.call(
        deduplicated.selectExpr(
            *id_exprs, "endpoint", "task", "source_key", "request_body"
        ),
        routes,
    )


def _read_extraction_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads = read_for_parsing(spark, data_dir, "gateway_payloads")
    return chat_calls.with_reply(payloads.filter(chat_calls.IS_EXTRACTION)).distinct()
