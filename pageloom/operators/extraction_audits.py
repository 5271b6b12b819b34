"""Audits of model-based extraction: cost estimates, document provenance and extraction quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions import chat, page_rules, prompts, strict_json, text
from pageloom.functions.sql_text import literal, struct
from pageloom.operators import chat_calls
from pageloom.operators.chat_calls import CALL_ORDER, IS_EXTRACTION, PAGE_MESSAGE
from pageloom.operators.columns import with_columns_evaluated_once
from pageloom.operators.costs import PRICING_COLUMNS, with_cost
from pageloom.operators.fetches import filter_captures
from pageloom.operators.groups import get_latest_records
from pageloom.operators.latency_model import fit_latency
from pageloom.operators.page_fields import extract_fields
from pageloom.operators.usage import deduplicate_calls
from pageloom.schemas import PAGE_CONTENT_SCHEMA, prune_schema

INSTRUCTION_TOKENS = 560
CHARACTERS_PER_TOKEN = 4

# Maps each compared field to its document path and the markup rule that extracts it.
_SCALAR_FIELDS = {
    "title": ("page_metadata.title", page_rules.title()),
    "language": ("page_metadata.language", page_rules.language()),
    "content_type": ("page_metadata.content_type", page_rules.content_type()),
}
_ARRAY_FIELDS = {
    "author_name": ("authors.name", f"{page_rules.authors()}.name"),
    "heading": ("content_body.sections.heading", f"{page_rules.sections()}.heading"),
    "quote_text": ("content_body.quotes.text", f"{page_rules.quotes()}.text"),
    "chapter_title": (
        "ebook_structure.chapters.chapter_title",
        f"{page_rules.ebook_structure()}.chapters.chapter_title",
    ),
    "cta_url": ("calls_to_action.cta_url", f"{page_rules.calls_to_action()}.cta_url"),
    "embed_url": (
        "embedded_media.embed_url",
        f"{page_rules.embedded_media()}.embed_url",
    ),
}


def estimate_budget(
    states_df: DataFrame,
    fetches_df: DataFrame,
    usage_df: DataFrame,
    endpoints_df: DataFrame,
    prices_df: DataFrame,
) -> DataFrame:
    """Estimate tokens, cost and runtime per endpoint for the pending pages in an ``extraction_states`` result.

    Reply lengths and each endpoint's model and latency are derived from past successful calls. Prices are as of
    the latest call. ``serial_minutes`` assumes sequential calls, and ``cap_minutes`` is the lower bound imposed
    by the rate limits. An estimate is null if any of its inputs is unknown.
    """
    prompt_tokens_expr = f"{INSTRUCTION_TOKENS} + ceil(length({PAGE_MESSAGE}) / {CHARACTERS_PER_TOKEN}) AS tokens"
    pending_df = states_df.filter("state != 'done'").join(
        fetches_df.selectExpr("fetch_id", prompt_tokens_expr), "fetch_id", "left"
    )
    totals = pending_df.selectExpr(
        "count(fetch_id) AS n_pages",
        "count_if(fetch_id IS NULL) AS n_unfetched",
        "nvl(sum(tokens), 0) AS input_tokens",
    ).first()
    successful_calls_df = usage_df.filter("status_code = 200")
    replies_df = deduplicate_calls(
        successful_calls_df.filter(f"{IS_EXTRACTION} AND output_tokens IS NOT NULL"),
        "output_tokens",
    )
    n_replies, n_reply_tokens = replies_df.selectExpr(
        "count(*)", "sum(cast(output_tokens AS DECIMAL(19)))"
    ).first()
    output_tokens = (
        totals.n_pages * -(-int(n_reply_tokens) // n_replies) if n_replies else None
    )
    (latest_request_micros,) = usage_df.selectExpr(
        "unix_micros(max(requested_at))"
    ).first()

    models_df = get_latest_records(
        successful_calls_df.select("endpoint", "model_name", *CALL_ORDER).dropna(),
        ["endpoint"],
        CALL_ORDER,
    )
    estimate_inputs = totals.asDict() | {
        "output_tokens": output_tokens,
        "now": latest_request_micros,
    }
    workload_df = endpoints_df.join(models_df, "endpoint", "left").withColumns(
        {name: F.lit(value).cast("bigint") for name, value in estimate_inputs.items()}
    )
    priced_df = with_cost(
        workload_df.withColumn("requested_at", F.timestamp_micros("now")), prices_df
    )
    return priced_df.join(fit_latency(usage_df), "model_name", "left").selectExpr(
        "endpoint",
        "model_name",
        *totals.asDict(),
        "output_tokens",
        "if(output_tokens IS NULL, NULL, cost) AS cost",
        """(n_pages * base_ms + input_tokens * ms_per_input_token + output_tokens * ms_per_output_token) / 60000
           AS serial_minutes""",
        """if(tpm_limit > 0 AND output_tokens IS NULL, NULL, greatest(
               if(rpm_limit > 0, n_pages / rpm_limit, NULL),
               if(tpm_limit > 0, (input_tokens + output_tokens) / tpm_limit, NULL))) AS cap_minutes""",
    )


def trace_provenance(
    payloads_df: DataFrame,
    usage_df: DataFrame,
    prices_df: DataFrame,
    fetches_df: DataFrame,
) -> DataFrame:
    """Trace each page's latest valid reply to its call, cost and source capture, and flag stale captures.

    Prompts are matched to captures by SHA-256 hash to avoid shuffling HTML.
    """
    replies_df = with_columns_evaluated_once(
        _filter_successful_extractions(payloads_df).filter("source_key IS NOT NULL"),
        reply=chat.extract_reply("response_body"),
    )
    valid_replies_df = chat_calls.parse_replies(
        replies_df, schema=chat_calls.EMPTY_SCHEMA
    ).filter("doc IS NOT NULL")
    prompt_hash_expr = f"sha2({chat.extract_prompt('request_body')}, 256) AS asked"
    latest_replies_df = get_latest_records(
        valid_replies_df.selectExpr(
            "source_key", *CALL_ORDER, "endpoint", prompt_hash_expr
        ),
        ["source_key"],
        CALL_ORDER,
    )
    capture_expr = (
        f"struct(fetched_at, fetch_id, sha2({PAGE_MESSAGE}, 256) AS shown) AS capture"
    )
    provenance_df = (
        latest_replies_df.join(
            filter_captures(fetches_df).selectExpr("source_key", capture_expr),
            "source_key",
            "left",
        )
        .groupBy(*latest_replies_df.columns)
        .agg(
            F.expr(
                "max(capture) FILTER (WHERE capture.shown = asked AND capture.fetched_at <= requested_at) AS used"
            ),
            F.expr("max(capture) AS newest"),
        )
    )
    calls_df = with_cost(
        deduplicate_calls(usage_df, "caller_id", *PRICING_COLUMNS), prices_df
    ).drop("requested_at")
    state_expr = """CASE
        WHEN asked IS NULL THEN 'no_prompt'
        WHEN used IS NULL THEN 'no_capture'
        WHEN newest.shown = asked THEN 'current'
        ELSE 'stale' END AS state"""
    call_columns = (
        "request_id",
        "endpoint",
        "requested_at",
        "caller_id",
        "model_name",
        "cost",
    )
    return provenance_df.join(calls_df, "request_id", "left").selectExpr(
        "source_key", *call_columns, "used.fetch_id", "used.fetched_at", state_expr
    )


def measure_rule_agreement(payloads_df: DataFrame) -> DataFrame:
    """Measure agreement between model output and rule-based extraction of the same HTML, per model and field."""
    fields = _SCALAR_FIELDS | _ARRAY_FIELDS
    calls_df = with_columns_evaluated_once(
        _filter_successful_extractions(payloads_df),
        reply=chat.extract_reply("response_body"),
        json_text=chat.strip_code_fence("reply"),
        doc=strict_json.parse_object(
            "json_text",
            prune_schema(PAGE_CONTENT_SCHEMA, *(path for path, _ in fields.values())),
        ),
        parts=f"split({chat.extract_prompt('request_body')}, {literal(prompts.HTML_LABEL)}, 2)",
    )
    is_page_prompt = (
        rf"size(parts) = 2 AND get(parts, 0) RLIKE r'^{prompts.URL_LABEL}[^\n]*\z'"
    )
    pages_df = calls_df.filter(f"doc IS NOT NULL AND {is_page_prompt}").selectExpr(
        "request_id",
        f"{chat.model_and_usage('response_body')}.model AS model_name",
        f"array({', '.join(_normalized_value_set(name, f'doc.{path}') for name, (path, _) in fields.items())}) AS by_model",
        f"substr(get(parts, 0), {len(prompts.URL_LABEL) + 1}) AS url",
        "get(parts, 1) AS html",
    )
    rule_exprs = (
        struct(field=literal(name), found=_normalized_value_set(name, rule))
        for name, (_, rule) in fields.items()
    )
    parsed_df = extract_fields(
        pages_df,
        ["request_id", "model_name", "by_model"],
        by_rules=f"array({', '.join(rule_exprs)})",
    )
    counts_expr = struct(
        field="rules.field",
        n_both="size(array_intersect(said, rules.found))",
        n_model_only="size(array_except(said, rules.found))",
        n_rules_only="size(array_except(rules.found, said))",
    )
    comparison_df = parsed_df.selectExpr(
        "request_id",
        "model_name",
        f"inline(zip_with(by_model, by_rules, (said, rules) -> {counts_expr}))",
    )
    totals_df = (
        comparison_df.distinct()
        .groupBy("model_name", "field")
        .agg(
            F.expr("count(*) AS n_calls"),
            F.expr("count_if(n_model_only + n_rules_only = 0) AS n_equal"),
            *(
                F.sum(name).alias(name)
                for name in ("n_both", "n_model_only", "n_rules_only")
            ),
        )
    )
    return totals_df.selectExpr(
        "*", "try_divide(n_both, n_both + n_model_only + n_rules_only) AS agreement"
    )


def _filter_successful_extractions(payloads_df: DataFrame) -> DataFrame:
    return payloads_df.filter(f"{IS_EXTRACTION} AND status_code = 200")


def _normalized_value_set(field: str, values_expr: str) -> str:
    array_expr = (
        f"array({values_expr})"
        if field in _SCALAR_FIELDS
        else f"coalesce({values_expr}, array())"
    )
    normalized_expr = text.collapse_whitespace("value", r"[\s\xA0]+")
    return f"array_distinct(array_compact(transform({array_expr}, value -> {normalized_expr})))"
