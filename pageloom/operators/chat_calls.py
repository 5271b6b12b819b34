"""Build chat requests for pages and parse the responses and replies in a payload log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from pageloom.functions import chat, prompts, strict_json
from pageloom.functions.sql_text import literal, struct
from pageloom.operators.columns import with_columns_evaluated_once
from pageloom.operators.documents import with_lineage
from pageloom.operators.fetches import FETCH_ORDER, filter_captures
from pageloom.operators.groups import get_latest_records
from pageloom.schemas import PAGE_CONTENT_SCHEMA, STRING, struct_type

EXTRACT_PAGE = "extract_page"
IS_EXTRACTION = f"task = '{EXTRACT_PAGE}'"
CALL_ORDER = ("requested_at", "request_id")
PAGE_MESSAGE = prompts.extraction_message("url", "html")

# Parse replies with this schema when only the verdict is needed.
EMPTY_SCHEMA = StructType()


def build_requests(
    df: DataFrame, endpoint: str, task_expr: str, body_expr: str
) -> DataFrame:
    """Build ``ModelClient`` requests from rows with a ``source_key``, using SQL expressions for task and body.

    The request ID is a hash of everything that is sent, so a request is only billed again if the page, the
    instructions or the endpoint changed.
    """
    requests = df.selectExpr(
        f"{literal(endpoint)} AS endpoint",
        f"{task_expr} AS task",
        "source_key",
        f"{body_expr} AS request_body",
    )
    return requests.selectExpr(
        "xxhash64(endpoint, task, source_key, request_body) AS request_id", "*"
    )


def extraction_body(message: str = PAGE_MESSAGE) -> str:
    """Return the SQL expression for an extraction request body. The default message uses ``url`` and ``html``."""
    return chat.request_body(message, literal(prompts.EXTRACTION_INSTRUCTIONS))


def extraction_requests(messages: DataFrame, endpoint: str) -> DataFrame:
    """Build one extraction request for each page with a non-null ``message``."""
    non_null_messages = messages.filter("message IS NOT NULL")
    return build_requests(
        non_null_messages, endpoint, literal(EXTRACT_PAGE), extraction_body("message")
    )


def unwrap_responses(payloads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each response body into its state, reply, finish reason, token counts and error code."""
    # Parse the error field as a variant, since a value of any type marks the response as an error.
    schema = struct_type(
        choices=chat.RESPONSE_SCHEMA["choices"].dataType,
        usage=chat.USAGE_SCHEMA,
        error=VariantType(),
    )
    parsed = with_columns_evaluated_once(
        payloads, response=strict_json.parse_object("response_body", schema)
    )
    error_code = strict_json.cast_variant_leaves(
        "variant_get(response.error, '$.code')", STRING
    )
    classified = parsed.selectExpr(
        "*",
        "get(response.choices, 0) AS choice",
        """CASE
            WHEN response_body IS NULL THEN 'missing'
            WHEN response IS NULL THEN 'not_json'
            WHEN string(response.error) IS NOT NULL THEN 'error'
            WHEN coalesce(array_size(response.choices), 0) = 0 THEN 'no_choice'
            ELSE 'ok' END AS body_state""",
    )
    return classified.selectExpr(
        "request_id",
        *passthrough_cols,
        "body_state",
        "if(body_state = 'ok', choice.message.content, NULL) AS reply",
        "if(body_state = 'ok', choice.finish_reason, NULL) AS finish_reason",
        "response.usage.prompt_tokens",
        "response.usage.completion_tokens",
        f"{error_code} AS error_code",
    )


def with_reply(calls: DataFrame) -> DataFrame:
    """Extract the ``reply`` and drop the request and response bodies."""
    return with_columns_evaluated_once(
        calls, reply=chat.extract_reply("response_body")
    ).drop("request_body", "response_body")


def parse_replies(
    replies: DataFrame,
    fail_on_reject: bool = False,
    schema: StructType = PAGE_CONTENT_SCHEMA,
) -> DataFrame:
    """Add ``fenced``, ``json_text``, ``doc`` and a ``verdict`` of ok, not_object or invalid to each reply.

    With ``fail_on_reject``, the job fails on the first reply that cannot be parsed as a document.
    """
    parsed = with_columns_evaluated_once(
        replies,
        json_text=chat.strip_code_fence("reply"),
        doc=strict_json.parse_object("json_text", schema),
    )
    if fail_on_reject:
        error_message = "concat('The reply to request ', string(request_id), ' is not one JSON object.')"
        parsed = parsed.filter(f"assert_true(doc IS NOT NULL, {error_message}) IS NULL")
    return parsed.selectExpr(
        "*",
        f"{chat.is_fenced('reply')} AS fenced",
        f"""CASE
            WHEN doc IS NOT NULL THEN 'ok'
            WHEN {strict_json.is_value("json_text")} THEN 'not_object'
            ELSE 'invalid' END AS verdict""",
    )


def reply_quality(payloads: DataFrame) -> DataFrame:
    """Count extraction calls that returned HTTP 200 by reply quality, per endpoint and model.

    ``n_usable`` counts replies that produced a document, ``n_unreadable`` response bodies that are missing or
    not a JSON object, ``n_blank`` empty replies, ``n_cut_off`` unusable replies truncated at the output limit,
    and ``n_malformed`` the rest.
    """
    successful_calls = payloads.filter(f"{IS_EXTRACTION} AND status_code = 200")
    responses = with_columns_evaluated_once(
        successful_calls,
        response=strict_json.parse_object("response_body", chat.RESPONSE_SCHEMA),
    )
    replies = responses.selectExpr(
        "*", "get(response.choices, 0).message.content AS reply"
    )
    calls = parse_replies(replies, schema=EMPTY_SCHEMA).selectExpr(
        "request_id",
        "endpoint",
        "response.model AS model_name",
        "coalesce(response.usage.prompt_tokens, 0) + coalesce(response.usage.completion_tokens, 0) AS tokens",
        """CASE
            WHEN doc IS NOT NULL THEN 'usable'
            WHEN response IS NULL THEN 'unreadable'
            WHEN coalesce(reply, '') = '' THEN 'blank'
            WHEN get(response.choices, 0).finish_reason = 'length' THEN 'cut_off'
            ELSE 'malformed' END AS quality""",
    )
    qualities = ("usable", "unreadable", "blank", "cut_off", "malformed")
    return (
        calls.distinct()
        .groupBy("endpoint", "model_name")
        .agg(
            F.expr("count(*) AS n_calls"),
            *(
                F.expr(f"count_if(quality = '{quality}') AS n_{quality}")
                for quality in qualities
            ),
            F.expr("sum(if(quality = 'usable', 0, tokens)) AS wasted_tokens"),
        )
    )


def rejected_replies(parsed: DataFrame) -> DataFrame:
    return parsed.filter("doc IS NULL").selectExpr(
        "request_id",
        "source_key",
        "if(reply IS NULL, 'no_reply', verdict) AS reason",
        "reply",
    )


def documents_from_replies(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the document from each accepted reply, with the request time and endpoint as its lineage."""
    accepted = parsed.filter("doc IS NOT NULL")
    docs = accepted.selectExpr(
        "source_key", *CALL_ORDER, "endpoint", *passthrough_cols, "doc.*"
    )
    return with_lineage(docs, "requested_at", "endpoint").drop("endpoint")


def with_source_url(docs: DataFrame, url: str) -> DataFrame:
    """Overwrite the model-generated ``source_url`` with the known URL, since it is used as a join key."""
    fields = {
        name: f"page_metadata.{name}"
        for name in PAGE_CONTENT_SCHEMA["page_metadata"].dataType.names
    }
    return docs.withColumn(
        "page_metadata", F.expr(struct(**{**fields, "source_url": url}))
    )


def extraction_states(
    listed_pages: DataFrame, fetches: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Return the extraction state of each listed page: done, changed, retry, new or needs_fetch.

    Prompts are compared by SHA-256 to avoid shuffling HTML. Expected and logged prompts are matched with an
    aggregation instead of a join, which avoids skew from pages with very many calls.
    """
    prompt_hash_expr = f"sha2({PAGE_MESSAGE}, 256) AS prompt_hash"
    hashed = filter_captures(fetches).selectExpr(
        "source_key", "url", *FETCH_ORDER, prompt_hash_expr
    )
    pages = listed_pages.join(
        get_latest_records(hashed, ["source_key", "url"], FETCH_ORDER),
        ["source_key", "url"],
        "left",
    )
    expected = pages.selectExpr(
        "source_key", "prompt_hash", "struct(url, fetch_id) AS page"
    )
    calls = payloads.filter(f"{IS_EXTRACTION} AND source_key IS NOT NULL").selectExpr(
        "source_key",
        f"if(status_code = 200, sha2({chat.extract_prompt('request_body')}, 256), NULL) AS prompt_hash",
        "status_code <=> 200 AS answered",
    )
    page_agg = F.expr("max(page) AS page")
    answered_agg = F.expr("max(answered) AS answered")
    combined = expected.unionByName(calls, allowMissingColumns=True)
    per_prompt = combined.groupBy("source_key", "prompt_hash").agg(
        page_agg, answered_agg
    )
    per_page = per_prompt.groupBy("source_key").agg(
        page_agg,
        answered_agg,
        F.expr("bool_or(page IS NOT NULL AND answered) AS is_done"),
    )
    return per_page.filter("page IS NOT NULL").selectExpr(
        "source_key",
        "page.*",
        """CASE
            WHEN page.fetch_id IS NULL THEN 'needs_fetch'
            WHEN is_done THEN 'done'
            WHEN answered THEN 'changed'
            WHEN NOT answered THEN 'retry'
            ELSE 'new' END AS state""",
    )
