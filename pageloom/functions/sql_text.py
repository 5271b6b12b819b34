"""Helpers for building Spark SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``.

    Spark does not eliminate common subexpressions inside lambdas, so a repeated expression would be recomputed.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def literal(text: str) -> str:
    """Return a SQL string literal, escaped to handle quotes and prevent ``${...}`` variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def literals(texts: Iterable[str]) -> str:
    return ", ".join(map(literal, texts))


def struct(**fields: str) -> str:
    args = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"named_struct({args})"


def size_or_zero(array: str) -> str:
    """Return the array size, or 0 for a null array."""
    return f"coalesce(array_size({array}), 0)"
