"""Tokenization, whitespace normalization and extractive summaries."""

from __future__ import annotations

from pageloom.functions.sql_text import let

SUMMARY_WORDS = 100

WORD_CHARACTERS = r"\p{L}\p{N}"
ANY_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]+"


def words(text: str) -> str:
    """Split text into lowercase alphanumeric tokens. Return an empty array for null."""
    cleaned = f"regexp_replace(coalesce({text}, ''), r'[^ {WORD_CHARACTERS}]+', ' ')"
    return f"array_remove(split(lower({cleaned}), ' '), '')"


def has_words(text: str) -> str:
    return f"coalesce({text} RLIKE r'[{WORD_CHARACTERS}]', false)"


def split_on_whitespace(text: str) -> str:
    """Split on ASCII whitespace into non-empty tokens, keeping punctuation. Return an empty array for null."""
    return rf"regexp_extract_all(coalesce({text}, ''), r'\S+', 0)"


def collapse_whitespace(text: str, whitespace_pattern: str = ANY_WHITE_SPACE) -> str:
    """Collapse and trim whitespace. Return null if the result is empty."""
    return f"nullif(trim(regexp_replace({text}, r'{whitespace_pattern}', ' ')), '')"


def leading_sentences(tokens: str, max_tokens: str | int) -> str:
    """Truncate tokens to ``max_tokens``, cutting at the last sentence boundary within the limit if there is one."""
    sentence_ends = f"""transform(
        slice(all_pieces, 1, {max_tokens}), (piece, i) -> if(right(piece, 1) IN ('.', '!', '?'), i + 1, NULL))"""
    truncated = (
        f"slice(all_pieces, 1, coalesce(array_max({sentence_ends}), {max_tokens}))"
    )
    return let(
        "all_pieces",
        tokens,
        f"if(size(all_pieces) <= {max_tokens}, all_pieces, {truncated})",
    )


def join_non_null(texts: str, separator: str = "' '") -> str:
    """Concatenate the non-null strings in order. Return null if there are none."""
    return let(
        "parts",
        texts,
        f"if(exists(parts, part -> part IS NOT NULL), array_join(parts, {separator}), NULL)",
    )


def summary(text: str, max_words: str | int = SUMMARY_WORDS) -> str:
    """Return the leading complete sentences that fit in ``max_words``, or null if the text has no words."""
    return join_non_null(leading_sentences(split_on_whitespace(text), max_words))


# Document text: the section bodies joined with newlines.
PAGE_TEXT = join_non_null("content_body.sections.body_text", r"'\n'")
