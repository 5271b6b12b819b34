"""Pairwise comparison of arbitrarily large groups in bounded-size tiles, without materializing all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame


def replicate_to_tiles(
    df: DataFrame, block_expr: str, n_partners_expr: str
) -> DataFrame:
    """Replicate each row to the tiles that pair its block (``block_expr``) with blocks 0 to ``n_partners_expr - 1``.

    A tile is keyed by ``low_block, high_block``. Its left rows have ``side <= 0`` and its right rows
    ``side >= 0``, so a block paired with itself is on both sides.
    """
    return df.selectExpr(
        "*",
        f"{block_expr} AS block",
        f"explode(sequence(0L, {n_partners_expr} - 1)) AS partner",
    ).selectExpr(
        "* EXCEPT (block, partner)",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
        "tinyint(sign(block - partner)) AS side",
    )


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the union-find roots (each component's smallest row index) after adding the edges ``(src[i], dst[i])``.

    A tile emits these roots instead of its edges, which keeps its output linear in its size.
    """
    roots = roots.copy()
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
