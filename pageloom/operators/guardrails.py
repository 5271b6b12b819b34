"""Guardrails as DataFrame transformations: PII detection, PII masking and block list filtering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from pageloom.functions import chat, pii, strict_json, text
from pageloom.functions.sql_text import let, struct
from pageloom.operators.columns import with_columns_evaluated_once
from pageloom.operators.enrichment import match_page_terms
from pageloom.operators.usage import deduplicate_calls
from pageloom.operators.word_lists import (
    BLOCKED,
    WordLists,
    matched_labels,
    filter_by_list,
)
from pageloom.schemas import STRING, struct_type, struct_array_type
from pageloom.session import materialize

# Request and response body fields retained in a redacted log.
_REQUEST_SCHEMA = struct_type(
    model=STRING,
    messages=chat.VARIANT_MESSAGES_TYPE,
    temperature=DoubleType(),
    max_tokens=IntegerType(),
)
_RESPONSE_SCHEMA = struct_type(
    model=STRING,
    choices=struct_array_type(
        index=IntegerType(),
        message=chat.VARIANT_MESSAGES_TYPE.elementType,
        finish_reason=STRING,
    ),
    usage=chat.USAGE_SCHEMA,
    error=struct_type(code=STRING),
)


@dataclass(frozen=True)
class Guardrails:
    """Block list filtering and PII masking applied before a page is sent to a model."""

    block_list: WordLists | None = None
    mask: bool = False

    def check(self, pages_df: DataFrame, message_expr: str) -> DataFrame:
        """Return the block ``reasons`` per ``source_key`` or, if allowed, the ``message`` to send and ``n_masked``."""
        messages_df = pages_df.selectExpr("source_key", f"{message_expr} AS draft")
        if self.block_list:
            matched_df = self.block_list.with_matches(
                messages_df, text.words("draft"), ["source_key"]
            )
            flagged_df = matched_df.selectExpr(
                "source_key",
                "draft",
                f"{matched_labels(filter_by_list(BLOCKED))} AS reasons",
            )
        else:
            flagged_df = messages_df.selectExpr(
                "*", "cast(array() AS ARRAY<STRING>) AS reasons"
            )
        outgoing_expr = (
            _mask_content("draft")
            if self.mask
            else struct(content="draft", n_masked="0")
        )
        checked_df = with_columns_evaluated_once(
            flagged_df, cleared=f"if(size(reasons) = 0, {outgoing_expr}, NULL)"
        ).selectExpr(
            "source_key", "reasons", "cleared.content AS message", "cleared.n_masked"
        )
        return materialize(checked_df) if self.block_list else checked_df

    def blocked(self, checked_df: DataFrame) -> DataFrame:
        """Return the pages blocked by ``check`` as ``source_key, outcome, reason``."""
        blocked_df = checked_df.filter(
            "size(reasons) > 0" if self.block_list else "false"
        )
        return blocked_df.selectExpr(
            "source_key", "'blocked' AS outcome", "array_join(reasons, ', ') AS reason"
        )


def count_pii(payloads_df: DataFrame) -> DataFrame:
    """Count PII matches by type for each call and side (prompt or reply), skipping null text."""
    texts_df = payloads_df.selectExpr(
        "request_id",
        f"stack(2, 'prompt', {chat.extract_prompt('request_body')}, 'reply', {chat.extract_reply('response_body')}) AS (side, text)",
    )
    scanned_df = with_columns_evaluated_once(
        texts_df.filter("text IS NOT NULL"), scan=pii.mask_and_count("text")
    )
    count_columns = (f"scan.{column}" for column in pii.COUNT_COLUMNS)
    return scanned_df.selectExpr(
        "request_id", "side", *count_columns, f"{pii.total('scan')} > 0 AS has_pii"
    ).distinct()


def count_pii_by_caller(
    payloads_df: DataFrame, usage_df: DataFrame, callers_df: DataFrame
) -> DataFrame:
    """Count requests with PII in any message, per caller and endpoint. Unknown callers are reported as null."""
    all_messages_expr = text.join_non_null(chat.message_texts("request_body"), r"'\n'")
    pii_payloads_df = with_columns_evaluated_once(
        payloads_df, scan=pii.mask_and_count(all_messages_expr)
    ).filter(f"{pii.total('scan')} > 0")
    pii_calls_df = deduplicate_calls(
        pii_payloads_df,
        "endpoint",
        "requested_at",
        *(f"scan.{column}" for column in pii.COUNT_COLUMNS),
    )
    attributed_df = pii_calls_df.join(
        deduplicate_calls(usage_df, "caller_id"), "request_id", "left"
    )
    totals_df = attributed_df.groupBy("caller_id", "endpoint").agg(
        F.expr("count(*) AS n_prompts"),
        *(F.expr(f"sum({column}) AS {column}") for column in pii.COUNT_COLUMNS),
        F.expr("max(requested_at) AS last_sent_at"),
    )
    return totals_df.join(callers_df, "caller_id", "left").select(
        "caller_id", "caller_name", "team", *totals_df.columns[1:]
    )


def redact_payloads(payloads_df: DataFrame) -> DataFrame:
    """Return one record per call with PII masked in every message, plus per-message mask counts for each body.

    Bodies are rebuilt from known fields only, since unknown fields could also contain PII, and each message's
    text parts are concatenated. A body that is not valid JSON cannot be masked safely and is set to null.
    ``withheld`` lists each side that had data dropped: the whole body, a field or a non-text content part.
    """
    body_columns = ("request_body", "response_body")
    parsed_df = with_columns_evaluated_once(
        payloads_df,
        request=strict_json.parse_object("request_body", _REQUEST_SCHEMA),
        response=strict_json.parse_object("response_body", _RESPONSE_SCHEMA),
        sent=f"transform(request.messages, message -> {_mask_content(chat.content_text('message.content'))})",
        received=f"transform(response.choices, choice -> {_mask_content(chat.content_text('choice.message.content'))})",
    )
    request_message_expr = struct(role="message.role", content="sent[i].content")
    response_message_expr = struct(
        role="choice.message.role", content="received[i].content"
    )
    choice_expr = struct(
        index="choice.index",
        message=response_message_expr,
        finish_reason="choice.finish_reason",
    )
    request_expr = struct(
        model="request.model",
        messages=f"transform(request.messages, (message, i) -> {request_message_expr})",
        temperature="request.temperature",
        max_tokens="request.max_tokens",
    )
    response_expr = struct(
        model="response.model",
        choices=f"transform(response.choices, (choice, i) -> {choice_expr})",
        usage="response.usage",
        error="response.error",
    )
    data_loss_exprs = (
        _flag_data_loss("request", _REQUEST_SCHEMA, "request.messages"),
        _flag_data_loss("response", _RESPONSE_SCHEMA, "response.choices.message"),
    )
    return parsed_df.selectExpr(
        *(name for name in payloads_df.columns if name not in body_columns),
        f"if(request IS NULL, NULL, to_json({request_expr})) AS request_body",
        f"if(response IS NULL, NULL, to_json({response_expr})) AS response_body",
        "sent.n_masked AS request_masks",
        "received.n_masked AS response_masks",
        f"array_compact(array({', '.join(data_loss_exprs)})) AS withheld",
    ).distinct()


def explode_redacted_messages(redacted_df: DataFrame) -> DataFrame:
    """Explode the output of ``redact_payloads`` into one row per message."""
    request_messages_expr = (
        f"from_json(request_body, '{chat.REQUEST_SCHEMA.simpleString()}').messages"
    )
    response_messages_expr = f"from_json(response_body, '{chat.RESPONSE_SCHEMA.simpleString()}').choices.message"
    unpivoted_df = redacted_df.selectExpr(
        "request_id",
        f"""stack(2, 'request', {request_messages_expr}, request_masks, 'response', {response_messages_expr}, response_masks)
            AS (side, messages, masks)""",
    )
    return unpivoted_df.selectExpr(
        "*", "posexplode(messages) AS (message_order, message)"
    ).selectExpr(
        "request_id",
        "side",
        "message_order",
        "message.role",
        "message.content AS redacted",
        "masks[message_order] AS n_masked",
    )


def filter_requests(payloads_df: DataFrame, lists: WordLists) -> DataFrame:
    """Classify each request as allowed, blocked or unreadable, and list the labels of any blocked terms."""
    parsed_df = with_columns_evaluated_once(
        payloads_df, texts=chat.message_texts("request_body")
    )
    # Terms never contain an empty token, so appending one to each message prevents matches across messages.
    words_expr = f"flatten(transform(texts, message -> array_append({text.words('message')}, '')))"
    matched_df = lists.with_matches(
        parsed_df.select("request_id", "texts"),
        f"coalesce({words_expr}, array())",
        ["request_id"],
    )
    blocked_matches_expr = filter_by_list(BLOCKED)
    return matched_df.selectExpr(
        "request_id",
        f"""CASE
            WHEN texts IS NULL THEN 'unreadable'
            WHEN size({blocked_matches_expr}) > 0 THEN 'blocked'
            ELSE 'allowed' END AS verdict""",
        f"{matched_labels(blocked_matches_expr)} AS reasons",
        f"size({blocked_matches_expr}) AS n_matches",
    ).distinct()


def apply_page_guardrails(docs: DataFrame, lists: WordLists) -> DataFrame:
    """Classify each page as empty, blocked, masked or clean, and return the text that may be sent to a model."""
    checked_df = with_columns_evaluated_once(
        match_page_terms(docs, lists),
        page_text=text.PAGE_TEXT,
        reason=f"array_min({filter_by_list(BLOCKED)}.label)",
        outgoing_text=f"if(reason IS NULL AND {text.has_words('page_text')}, {pii.mask('page_text')}, NULL)",
    )
    return checked_df.selectExpr(
        "source_key",
        """CASE
            WHEN reason IS NOT NULL THEN 'blocked'
            WHEN outgoing_text IS NULL THEN 'empty'
            WHEN outgoing_text != page_text THEN 'masked'
            ELSE 'clean' END AS decision""",
        "reason",
        "outgoing_text",
    )


def _mask_content(content_expr: str) -> str:
    return let(
        "scan",
        pii.mask_and_count(content_expr),
        struct(content="scan.masked", n_masked=pii.total("scan")),
    )


def _flag_data_loss(side: str, schema: StructType, messages_expr: str) -> str:
    """Build a SQL expression that returns ``side`` if rebuilding its body drops any data, and null otherwise."""
    fields_expr = strict_json.parse_value(f"{side}_body", "MAP<STRING, VARIANT>")
    has_non_text_part = (
        f"exists({chat.content_parts('message.content')}, part -> part IS NULL)"
    )
    return f"""if(
        {side}_body IS NOT NULL AND {side} IS NULL OR {strict_json.has_unknown_fields(fields_expr, schema)}
        OR exists({messages_expr}, message -> {has_non_text_part} AND string(message.content) IS NOT NULL), '{side}', NULL)"""
