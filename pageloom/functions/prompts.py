"""LLM prompts. The extraction instructions are generated from the document schema."""

from __future__ import annotations

import json

from pyspark.sql.types import ArrayType, DataType, StructType

from pageloom.functions.sql_text import literal
from pageloom.schemas import CONTENT_TYPES, MEDIA_TYPES, PAGE_CONTENT_SCHEMA

# Section labels in the extraction message, also used to recognize logged prompts.
URL_LABEL = "Source URL: "
HTML_LABEL = "\n\nHTML:\n"

FIELD_HINTS = {
    "page_metadata.language": "two-letter lower-case language code",
    "page_metadata.publish_date": "date as YYYY-MM-DD",
    "page_metadata.content_type": f"one of {', '.join(CONTENT_TYPES)}",
    "embedded_media.media_type": f"one of {', '.join(MEDIA_TYPES)}",
}


def _build_template(data_type: DataType, path: tuple[str, ...] = ()) -> object:
    if isinstance(data_type, StructType):
        return {
            field.name: _build_template(field.dataType, (*path, field.name))
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [_build_template(data_type.elementType, path)]
    return f"<{FIELD_HINTS.get('.'.join(path), data_type.typeName())}>"


EXTRACTION_INSTRUCTIONS = (
    "The user sends the address and the HTML of one web page. Describe that page by filling in the template "
    "at the end of this message.\n"
    "Copy text verbatim, in its own language, and never reword or shorten it. Write null for a field that is "
    "absent from the page, and [] for an absent array. Judge content_type from the structure of the page. "
    "Answer with JSON only: one object, without code fences or commentary.\n\n"
    f"{json.dumps(_build_template(PAGE_CONTENT_SCHEMA))}"
)

VALUE_PROPOSITION_PROMPT = "In two sentences, tell a technology executive what value the user's text offers. Claim nothing beyond the text."
COMPETITIVE_ANALYSIS_PROMPT = (
    "Say which competitors the user's text mentions and how it positions itself against them. "
    "If it mentions none, say so."
)
COMPETITORS_PROMPT = 'List the competitors that the user\'s text mentions. Answer with JSON only: {"competitor": [names]}.'


def extraction_message(url: str, html: str) -> str:
    """Build the extraction message from the labelled URL and the full, unmodified HTML."""
    return f"concat({literal(URL_LABEL)}, coalesce({url}, ''), {literal(HTML_LABEL)}, {html})"


def classification_prompt(labels: str) -> str:
    prefix = "Answer with the one label that fits the user's text best, and nothing else. The labels are "
    return f"concat({literal(prefix)}, to_json({labels}))"


def summarization_prompt(max_words: str | int) -> str:
    prefix = "Summarize the user's text in its own language. Answer with the summary only. Most words allowed: "
    return f"concat({literal(prefix)}, string({max_words}))"


def entity_extraction_prompt(labels: str) -> str:
    prefix = (
        "Find the names in the user's text. Answer with JSON only: one object from each label to the array "
        "of its names. The labels are "
    )
    return f"concat({literal(prefix)}, to_json({labels}))"
