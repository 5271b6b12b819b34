"""Model stubs for dry runs with no network access or API cost. None of them uses a real model.

The four stub transports succeed or fail based on a hash, so error handling can be tested deterministically.
The two stub models handle real tasks using markup rules and word lists, and report their own model names.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame

from pageloom.functions import chat, page_rules, prompts, strict_json, text
from pageloom.functions.sql_text import literal, literals, struct
from pageloom.operators import model_enrichment as tasks
from pageloom.operators.columns import with_columns_evaluated_once
from pageloom.operators.enrichment import ENRICHER_NAME, ENTITY_COLUMNS
from pageloom.operators.page_fields import EXTRACTOR_NAME, extract_fields
from pageloom.operators.word_lists import (
    COMPETITOR,
    ENTITY,
    TOPIC,
    WordLists,
    best_label,
    matched_labels,
    filter_by_list,
    matched_phrases_json,
)
from pageloom.sources.models import ChatCall

CHARACTERS_PER_TOKEN = 4
VALUE_PROPOSITION_WORDS = 30


def unreliable_endpoint(call: ChatCall) -> tuple[int, str]:
    """Respond with the body's hash, simulating a timeout, 500 or 429 for about one in eight request bodies."""
    digest = _digest(call.body)
    if digest.startswith("00"):
        raise TimeoutError(call.endpoint)
    if digest.startswith("0"):
        return _build_error_response(500, "server_error")
    if digest.startswith("1"):
        return _build_error_response(429, "rate_limited")
    return _build_success_response(call.body, digest)


def patchy_endpoints(call: ChatCall) -> tuple[int, str]:
    """Simulate a 503 for about 25% of requests, selected independently for each endpoint."""
    digest = _digest(f"{call.endpoint}:{call.trace_id}")
    return (
        _build_error_response(503, "unavailable")
        if digest[0] in "0123"
        else _build_success_response(call.body, digest)
    )


def signing_endpoint(call: ChatCall) -> tuple[int, str]:
    """Respond with the endpoint name and prompt hash, simulating a 500 for about one in sixteen prompts."""
    digest = _digest(prompt := _get_prompt(call))
    return (
        _build_error_response(500, "server_error")
        if digest.startswith("0")
        else _build_success_response(prompt, f"{call.endpoint}:{digest}")
    )


def patchy_extractors(call: ChatCall) -> tuple[int, str]:
    """Respond with a document titled with a hash, or a 503 for about 25% of pages, selected per endpoint."""
    digest = _digest(f"{call.endpoint}:{_get_prompt(call)}")
    document = json.dumps({"page_metadata": {"title": digest}})
    return (
        _build_error_response(503, "unavailable")
        if digest[0] in "0123"
        else _build_success_response(call.body, document)
    )


class MarkupStubModel:
    """Responds to extraction requests with a document extracted using markup rules."""

    def send(self, calls: DataFrame) -> DataFrame:
        prompt_parts = f"split({chat.extract_prompt('request_body')}, {literal(prompts.HTML_LABEL)}, 2)"
        pages = with_columns_evaluated_once(calls, parts=prompt_parts).selectExpr(
            "*",
            f"substr(parts[0], {len(prompts.URL_LABEL) + 1}) AS url",
            "get(parts, 1) AS html",
        )
        document = strict_json.to_json(struct(**page_rules.page_content()))
        return _to_responses(
            extract_fields(pages, calls.columns, reply=document), EXTRACTOR_NAME
        )


@dataclass(frozen=True)
class WordListStubModel:
    """Responds to enrichment and analysis requests using word lists and the text's opening sentences."""

    lists: WordLists

    def send(self, calls: DataFrame) -> DataFrame:
        with_prompts = with_columns_evaluated_once(
            calls, prompt=chat.extract_prompt("request_body")
        )
        search_text = f"if(task IN ({literals([tasks.SUMMARIZE, tasks.VALUE_PROPOSITION])}), NULL, prompt)"
        matched = self.lists.with_matches(
            with_prompts, text.words(search_text), ["request_id"]
        )
        competitors = matched_labels(filter_by_list(COMPETITOR))
        competitor_names = text.join_non_null(competitors, literal(", "))
        reply_exprs = {
            tasks.CLASSIFY: f"{best_label(filter_by_list(TOPIC))}.label",
            tasks.SUMMARIZE: text.summary("prompt"),
            tasks.EXTRACT_ENTITIES: matched_phrases_json(
                f"array({literals(ENTITY_COLUMNS)})", filter_by_list(ENTITY)
            ),
            tasks.LIST_COMPETITORS: f"to_json({struct(competitor=competitors)})",
            tasks.VALUE_PROPOSITION: text.summary("prompt", VALUE_PROPOSITION_WORDS),
            tasks.COMPETITIVE_ANALYSIS: f"concat('Competitors mentioned: ', coalesce({competitor_names}, 'none'), '.')",
        }
        when_clauses = " ".join(
            f"WHEN {literal(task)} THEN {expr}" for task, expr in reply_exprs.items()
        )
        return _to_responses(
            matched.selectExpr(
                *calls.columns, f"CASE task {when_clauses} END AS reply"
            ),
            ENRICHER_NAME,
        )


def _get_prompt(call: ChatCall) -> str:
    return json.loads(call.body)["messages"][-1]["content"]


def _digest(value: str) -> str:
    return sha256(value.encode("utf-8")).hexdigest()


def _build_error_response(status_code: int, error_code: str) -> tuple[int, str]:
    return status_code, json.dumps({"error": {"code": error_code}})


def _build_success_response(input_text: str, reply: str) -> tuple[int, str]:
    choice = {
        "index": 0,
        "message": {"role": "assistant", "content": reply},
        "finish_reason": "stop",
    }
    usage = {
        "prompt_tokens": math.ceil(len(input_text) / CHARACTERS_PER_TOKEN),
        "completion_tokens": math.ceil(len(reply) / CHARACTERS_PER_TOKEN),
    }
    return 200, json.dumps({"model": "stand-in", "choices": [choice], "usage": usage})


def _to_responses(replies: DataFrame, model_name: str) -> DataFrame:
    choice = struct(
        index="0",
        message=struct(role="'assistant'", content="reply"),
        finish_reason="'stop'",
    )
    return replies.selectExpr(
        "* EXCEPT (reply)",
        "now() AS requested_at",
        "200 AS status_code",
        f"to_json({struct(model=literal(model_name), choices=f'array({choice})')}) AS response_body",
        "bigint(NULL) AS latency_ms",
        "string(NULL) AS error",
    )
