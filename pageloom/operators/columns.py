"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that are evaluated exactly once per row. Later expressions may reference earlier columns.

    Catalyst inlines a projected expression into every filter on it during predicate pushdown, which
    would parse each row several times. Wrapping the expression in a generator prevents this.
    """
    for name, expression in expressions.items():
        # A generator tracks its input by position, and nested field pruning can shift any column but the first.
        boxed = df.selectExpr(f"array({expression}) AS boxed", "*")
        df = boxed.selectExpr("* EXCEPT (boxed)", f"explode_outer(boxed) AS {name}")
    return df
