"""Regex-based PII detection and masking."""

from __future__ import annotations

from pageloom.functions.sql_text import let, struct

# Java's \b treats non-ASCII letters as word characters, so use explicit ASCII boundaries.
_START_BOUNDARY = r"(?<!\w)"
_END_BOUNDARY = r"(?!\w)"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# PII types in matching order. An email match can only start at the beginning of a run of local-part characters
# or at the end of the previous match, which keeps matching linear on long runs such as inline images.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}",
    "card": rf"{_START_BOUNDARY}(?:\d{{4}}[ -]?){{3}}\d{{4}}{_END_BOUNDARY}",
    "phone": rf"(?:\+\d{{1,2}} )?(?:\(\d{{3}}\) |{_START_BOUNDARY}\d{{3}}-)\d{{3}}-\d{{4}}{_END_BOUNDARY}",
    "ip": rf"{_START_BOUNDARY}(?:\d{{1,3}}\.){{3}}\d{{1,3}}{_END_BOUNDARY}",
}

# Prefilter: every card, phone or IP match contains this fragment. Most texts don't, and skip the full patterns.
_NUMBER_FRAGMENT = r"\d(?:\d{3}[ -]?\d{4}|\d\d-\d{4}|\.\d{1,3}\.\d{1,3}\.\d)"

COUNT_COLUMNS = tuple(f"n_{pii_type}" for pii_type in PATTERNS)


def mask_and_count(text: str) -> str:
    """Return a struct of the ``masked`` text and a match count per PII type. Counts are 0 for null text.

    Each pattern runs on the output of the previous masking step, so no match is counted twice.
    """
    stages = ["unmasked", *(f"without_{pii_type}" for pii_type in PATTERNS)]
    steps = list(zip(PATTERNS, stages, stages[1:]))
    counts = {
        f"n_{pii_type}": f"if({before} = {after}, 0, regexp_count({before}, r'{PATTERNS[pii_type]}'))"
        for pii_type, before, after in steps
    }
    mask_expr = struct(masked=stages[-1], **counts)
    for pii_type, before, after in reversed(steps):
        mask_expr = let(
            after,
            f"regexp_replace({before}, r'{PATTERNS[pii_type]}', '[{pii_type.upper()}]')",
            mask_expr,
        )
    passthrough_expr = struct(masked="unmasked", **dict.fromkeys(COUNT_COLUMNS, "0"))
    may_contain_pii = f"contains(unmasked, '@') OR unmasked RLIKE r'{_NUMBER_FRAGMENT}'"
    return let(
        "unmasked", text, f"if({may_contain_pii}, {mask_expr}, {passthrough_expr})"
    )


def mask(text: str) -> str:
    """Replace PII in the text with [EMAIL], [CARD], [PHONE] and [IP]."""
    return f"{mask_and_count(text)}.masked"


def total(mask_result: str) -> str:
    """Sum the match counts of all PII types in a ``mask_and_count`` result."""
    return "(" + " + ".join(f"{mask_result}.{column}" for column in COUNT_COLUMNS) + ")"
