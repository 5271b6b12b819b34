"""SQL text functions backed by word lists or a model.

    ai_classify(text, labels)      the best match from an array of labels
    ai_summarize(text, max_words)  a summary, at most 100 words by default
    ai_extract(text, labels)       a JSON object mapping each label to its entities
    ai_query(endpoint, prompt)     a model's response to a free-form prompt
    mask_pii(text)                 the text with PII masked

The functions are session-scoped, and registering them again replaces them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pageloom.functions import chat, pii, prompts, text
from pageloom.functions.sql_text import literal
from pageloom.operators.word_lists import (
    ENTITY,
    TOPIC,
    WordLists,
    best_label,
    filter_by_list,
    matched_phrases_json,
)
from pageloom.sources.call_journal import CallLogWriter, get_response_field
from pageloom.sources.models import LiveModel, get_configured_caller
from pageloom.sources.remote import ROWS_PER_OUTPUT_BATCH
from pageloom.sources.workspace import Workspace

_CLASSIFY_SIGNATURE = "ai_classify(content STRING, labels ARRAY<STRING>)"
_SUMMARIZE_SIGNATURE = (
    f"ai_summarize(content STRING, max_words INT DEFAULT {text.SUMMARY_WORDS})"
)
_EXTRACT_SIGNATURE = "ai_extract(content STRING, labels ARRAY<STRING>)"


def register_text_functions(spark: SparkSession) -> None:
    """Register the functions that depend only on the input text: ``ai_summarize`` and ``mask_pii``."""
    _create_sql_function(
        spark, _SUMMARIZE_SIGNATURE, text.summary("content", "max_words")
    )
    _create_sql_function(spark, "mask_pii(content STRING)", pii.mask("content"))


def register_word_list_functions(lists: WordLists) -> None:
    """Register ``ai_classify`` if the lists include topics, and ``ai_extract`` if they include entities.

    Like the text functions, they are SQL expressions, which Spark inlines and runs without Python.
    """
    spark = lists.terms.sparkSession
    matches = lists.matches(text.words("content"))
    if TOPIC in lists.names:
        _create_sql_function(
            spark,
            _CLASSIFY_SIGNATURE,
            f"{best_label(filter_by_list(TOPIC, matches), 'labels')}.label",
        )
    if ENTITY in lists.names:
        _create_sql_function(
            spark,
            _EXTRACT_SIGNATURE,
            matched_phrases_json("labels", filter_by_list(ENTITY, matches)),
        )


def register_query_function(
    spark: SparkSession,
    model: LiveModel,
    workspace: Workspace | None = None,
    caller_id: int | None = None,
) -> None:
    """Register ``ai_query``. A null prompt skips the call, and a failed call returns null.

    Every call is written to the usage and payload logs of the workspace, which defaults to a new one. The caller
    is read from ``spark.pageloom.model.caller`` at registration time, falling back to ``caller_id``.
    """
    log_writer = CallLogWriter(
        workspace or Workspace.fresh(spark), get_configured_caller(spark, caller_id)
    )

    def call_model(
        task: str, endpoint: str | None, instructions: str | None, content: str | None
    ) -> dict:
        if None in (endpoint, instructions, content):
            return {}
        messages = [{"role": "system", "content": instructions}] if instructions else []
        messages.append({"role": "user", "content": content})
        body = json.dumps(
            {
                "messages": messages,
                "temperature": chat.TEMPERATURE,
                "max_tokens": chat.MAX_TOKENS,
            }
        )
        return {
            "task": task,
            "endpoint": endpoint,
            "request_body": body,
            **model.call(None, endpoint, body),
        }

    def ai_call(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        with ThreadPoolExecutor(model.concurrency.calls_per_task) as pool:
            for columns in batches:
                for offset in range(0, len(columns[0]), ROWS_PER_OUTPUT_BATCH):
                    arguments = (
                        column.slice(offset, ROWS_PER_OUTPUT_BATCH).to_pylist()
                        for column in columns
                    )
                    calls = list(pool.map(call_model, *arguments))
                    log_writer.append([call for call in calls if call])
                    yield pa.array(map(_extract_response_content, calls), pa.string())

    # Spark would inline a deterministic UDF into a filter on its result, calling the model twice.
    spark.udf.register("ai_call", F.arrow_udf(ai_call, "string").asNondeterministic())
    _create_sql_function(
        spark,
        "ai_query(endpoint STRING, prompt STRING)",
        "ai_call('query', endpoint, '', prompt)",
    )


def register_model_functions(
    spark: SparkSession,
    model: LiveModel,
    endpoint: str,
    workspace: Workspace | None = None,
    caller_id: int | None = None,
) -> None:
    """Register all four model-backed ``ai_`` functions with shared logging. The three fixed tasks use ``endpoint``."""
    register_query_function(spark, model, workspace, caller_id)
    tasks = {
        "classify": (_CLASSIFY_SIGNATURE, prompts.classification_prompt("labels")),
        "summarize": (_SUMMARIZE_SIGNATURE, prompts.summarization_prompt("max_words")),
        "extract_entities": (
            _EXTRACT_SIGNATURE,
            prompts.entity_extraction_prompt("labels"),
        ),
    }
    for task, (signature, instructions) in tasks.items():
        _create_sql_function(
            spark,
            signature,
            f"ai_call('{task}', {literal(endpoint)}, {instructions}, content)",
        )


def _create_sql_function(spark: SparkSession, signature: str, expression: str) -> None:
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS STRING RETURN {expression}"
    )


def _extract_response_content(call: dict) -> str | None:
    if call.get("status_code") != 200:
        return None
    return get_response_field(
        call["response_body"], str, "choices", 0, "message", "content"
    )
