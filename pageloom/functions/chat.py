"""Build and parse the JSON bodies of chat completion requests and responses."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, IntegerType, LongType, VariantType

from pageloom.functions import strict_json
from pageloom.functions.sql_text import let, struct
from pageloom.functions.text import join_non_null
from pageloom.schemas import STRING, prune_schema, struct_type, struct_array_type

TEMPERATURE = 0.0
MAX_TOKENS = 8192

FENCE = "```"

MESSAGES_TYPE = struct_array_type(role=STRING, content=STRING)
# Other clients may send message content as either a string or a list of parts.
VARIANT_MESSAGES_TYPE = struct_array_type(role=STRING, content=VariantType())
USAGE_SCHEMA = struct_type(prompt_tokens=LongType(), completion_tokens=LongType())

REQUEST_SCHEMA = struct_type(
    messages=MESSAGES_TYPE, temperature=DoubleType(), max_tokens=IntegerType()
)
RESPONSE_SCHEMA = struct_type(
    model=STRING,
    choices=struct_array_type(
        index=IntegerType(), message=MESSAGES_TYPE.elementType, finish_reason=STRING
    ),
    usage=USAGE_SCHEMA,
    error=struct_type(code=STRING),
)


def request_body(
    user_prompt: str, system_prompt: str | None = None, max_tokens: int = MAX_TOKENS
) -> str:
    """Build a JSON request body from a user prompt and optional system prompt; null if the user prompt is null."""
    messages = [struct(role="'system'", content=system_prompt)] if system_prompt else []
    messages.append(struct(role="'user'", content="user_text"))
    body = struct(
        messages=f"array({', '.join(messages)})",
        temperature=f"{TEMPERATURE}D",
        max_tokens=str(max_tokens),
    )
    return let(
        "user_text", user_prompt, f"if(user_text IS NULL, NULL, to_json({body}))"
    )


def content_parts(content: str) -> str:
    """Extract the text of each part of a variant ``content``, null for non-text parts. A plain string is one part."""
    parts = f"coalesce(try_cast({content} AS ARRAY<VARIANT>), array({content}))"
    part_text = let(
        "said",
        "coalesce(try_variant_get(part, '$.text'), part)",
        strict_json.cast_variant_leaves("said", STRING),
    )
    return f"transform({parts}, part -> {part_text})"


def content_text(content: str) -> str:
    """Join the text parts of a variant ``content`` with newlines."""
    return join_non_null(content_parts(content), r"'\n'")


def message_texts(body: str) -> str:
    """Extract the text of each message in a request body; null if the body is not valid JSON."""
    texts = f"coalesce(transform(request.messages, message -> {content_text('message.content')}), array())"
    request = strict_json.parse_object(
        body, struct_type(messages=VARIANT_MESSAGES_TYPE)
    )
    return let("request", request, f"if(request IS NULL, NULL, {texts})")


def extract_prompt(body: str) -> str:
    """Extract the last user message from a request body; null if there is none or the JSON is invalid."""
    messages = f"{strict_json.parse_object(body, struct_type(messages=VARIANT_MESSAGES_TYPE))}.messages"
    last_user_content = f"try_element_at(filter({messages}, message -> message.role = 'user'), -1).content"
    return let("asked", last_user_content, content_text("asked"))


def extract_reply(body: str) -> str:
    """Extract the first choice's text from a response body; null if there is none or the JSON is invalid."""
    schema = prune_schema(RESPONSE_SCHEMA, "choices.message.content")
    return f"get({strict_json.parse_object(body, schema)}.choices, 0).message.content"


def model_and_usage(body: str) -> str:
    """Parse a response body's ``model`` and ``usage`` fields into a struct."""
    return strict_json.parse_object(
        body, prune_schema(RESPONSE_SCHEMA, "model", "usage")
    )


def is_fenced(text: str) -> str:
    return f"startswith({text}, '{FENCE}')"


def strip_code_fence(text: str) -> str:
    """If the text starts with a code fence, strip its first line and everything from the last remaining fence on."""
    after_first_line = rf"coalesce(get(split({text}, '\n', 2), 1), '')"
    before_last_fence = f"if(contains(rest, '{FENCE}'), regexp_extract(rest, r'(?s)^(.*){FENCE}', 1), rest)"
    return f"if({is_fenced(text)}, {let('rest', after_first_line, before_last_fence)}, {text})"
