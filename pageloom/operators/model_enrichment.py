"""Chat model enrichment: build the requests for each page and parse the replies."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions import chat, prompts, strict_json, text
from pageloom.functions.sql_text import literal, literals, struct
from pageloom.operators.chat_calls import build_requests
from pageloom.operators.columns import with_columns_evaluated_once
from pageloom.operators.enrichment import ENTITY_COLUMNS, PAGE_COLUMNS

CLASSIFY = "classify"
SUMMARIZE = "summarize"
EXTRACT_ENTITIES = "extract_entities"
LIST_COMPETITORS = "list_competitors"
VALUE_PROPOSITION = "value_proposition"
COMPETITIVE_ANALYSIS = "competitive_analysis"

HAS_WORDS = f"{text.has_words(text.PAGE_TEXT)} AS has_words"

ANALYSIS_TASKS = {
    VALUE_PROPOSITION: literal(prompts.VALUE_PROPOSITION_PROMPT),
    COMPETITIVE_ANALYSIS: literal(prompts.COMPETITIVE_ANALYSIS_PROMPT),
}


def build_enrichment_tasks(topics: Sequence[str]) -> dict[str, str]:
    """Map each enrichment task to the SQL expression for its prompt."""
    return {
        CLASSIFY: prompts.classification_prompt(_string_array(topics)),
        SUMMARIZE: prompts.summarization_prompt(text.SUMMARY_WORDS),
        EXTRACT_ENTITIES: prompts.entity_extraction_prompt(
            _string_array(ENTITY_COLUMNS)
        ),
        LIST_COMPETITORS: literal(prompts.COMPETITORS_PROMPT),
    }


def build_page_requests(
    messages: DataFrame, endpoint: str, tasks: Mapping[str, str]
) -> DataFrame:
    """Build one request per task for each page with a non-null ``message``."""
    task_structs = ", ".join(
        struct(task=literal(task), instructions=instructions)
        for task, instructions in tasks.items()
    )
    page_tasks = messages.filter("message IS NOT NULL").selectExpr(
        "source_key", "message", f"inline(array({task_structs}))"
    )
    return build_requests(
        page_tasks, endpoint, "task", chat.request_body("message", "instructions")
    )


def join_page_replies(
    docs: DataFrame, calls: DataFrame, tasks: Iterable[str], *extra_columns: str
) -> DataFrame:
    """Join each page to the responding model and one reply column per task, null for missing or failed calls."""
    successful_calls = calls.filter("status_code = 200")
    responses = with_columns_evaluated_once(
        successful_calls,
        response=strict_json.parse_object("response_body", chat.RESPONSE_SCHEMA),
    )
    reply_expr = "get(response.choices, 0).message.content"
    page_replies = responses.groupBy("source_key").agg(
        F.expr("max(coalesce(response.model, endpoint)) AS enriched_by"),
        *(
            F.expr(f"max({reply_expr}) FILTER (WHERE task = {literal(task)}) AS {task}")
            for task in tasks
        ),
    )
    return docs.selectExpr(*PAGE_COLUMNS, *extra_columns).join(
        page_replies, "source_key", "left"
    )


def build_enriched_table(page_replies: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Build the enriched table from pages with replies and ``HAS_WORDS``, in the schema of keyword-based enrichment.

    A missing reply yields null. A malformed reply yields no topic and no entities.
    """
    topic_expr = f"get(filter({_string_array(topics)}, topic -> {text.words('topic')} = {text.words(CLASSIFY)}), 0)"
    entity_expr = f"concat(entry.key, ':', {text.join_non_null(text.words('name'))})"
    return page_replies.selectExpr(
        f"* EXCEPT (has_words, {', '.join(build_enrichment_tasks(topics))})",
        f"{topic_expr} AS topic",
        f"{text.collapse_whitespace(SUMMARIZE)} AS summary",
        f"{_extract_names(EXTRACT_ENTITIES, entity_expr)} AS entities",
        f"{_extract_names(LIST_COMPETITORS, text.collapse_whitespace('name'))} AS competitors",
    )


def _string_array(values: Iterable[str]) -> str:
    return f"cast(array({literals(values)}) AS ARRAY<STRING>)"


def _extract_names(reply_column: str, format_expr: str) -> str:
    """Build SQL for the sorted distinct names in a JSON reply mapping labels to arrays, formatted by ``format_expr``."""
    names_by_label = strict_json.parse_value(
        chat.strip_code_fence(reply_column), "MAP<STRING, ARRAY<STRING>>"
    )
    entries = f"filter(map_entries({names_by_label}), entry -> entry.value IS NOT NULL)"
    names = f"flatten(transform({entries}, entry -> transform(entry.value, name -> {format_expr})))"
    distinct_names = (
        f"coalesce(sort_array(array_distinct(array_compact({names}))), array())"
    )
    return f"if(has_words AND {reply_column} IS NULL, NULL, {distinct_names})"
