"""Cluster near-duplicate embeddings by cosine similarity, using tiled int8 products with guaranteed error bounds.

Each unit vector ``x`` is quantised to ``x' = scale * codes``, with measured error ``e = |x - x'|``. By the
Cauchy-Schwarz inequality, ``<x, y>`` is at most ``<x', y'> + e_x + e_y + e_x * e_y``. Only pairs whose bound
meets the threshold are recomputed in double precision, so the result matches a brute-force comparison.

Identical vectors are deduplicated into one weighted point. The cost is quadratic in the points per label, but
is split into fixed-size tiles. A point's codes are replicated to all its tiles, while its full vector is only
shuffled to tiles where it has a candidate match. Tiles emit counts and spanning edges instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.llm.batches import as_matrix
from pageloom.llm.tiles import replicate_to_tiles, merge_roots
from pageloom.operators.components import component_roots, with_component
from pageloom.operators.joins import broadcast_if_small
from pageloom.session import materialize, get_shuffle_partitions
from pageloom.sources.scratch import ScratchFolder

_IS_COMPARABLE = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""
# 128-bit join key that maps each row back to its point without shuffling the vector.
_DIGEST = "struct(xxhash64(0, label, embedding) AS high, xxhash64(1, label, embedding) AS low)"
_TILE_KEYS = ("family", "low_block", "high_block")
_MAX_QUANTISED_CODE = 127
# Well above the float32 rounding error from scaling a product and adding the error terms.
_ROUNDING_TOLERANCE = 1e-5
_VALUES_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class QuantisedVectors:
    """Unit vectors quantised to int8 ``codes``, each with its scale and quantisation error norm."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> QuantisedVectors:
        scales = np.abs(unit_vectors).max(axis=1) / _MAX_QUANTISED_CODE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def cosine_bounds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an upper bound on the true cosine similarity of each pair of left and right rows."""
        # BLAS has no integer matmul, but floats sum integers exactly as long as they fit in the mantissa.
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTISED_CODE**2 <= 1 << 24
            else np.float64
        )
        scales = self.scales.astype(dtype)
        norm_bounds = (1 + self.errors).astype(dtype)
        bounds = self.codes[left].astype(dtype) @ self.codes[right].astype(dtype).T
        bounds *= np.outer(scales[left], scales[right])
        bounds += np.outer(norm_bounds[left], norm_bounds[right])
        bounds -= 1 - _ROUNDING_TOLERANCE
        return bounds

    def screen(
        self, side: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the left indices, right indices and candidate pair mask for each chunk of a tile."""
        left_rows = np.flatnonzero(side <= 0)
        right_rows = np.flatnonzero(side >= 0)
        for left in _iter_row_chunks(left_rows, len(right_rows)):
            right = right_rows if side.any() else right_rows[left[0] :]
            candidate_mask = self.cosine_bounds(left, right) >= threshold
            yield left, right, (
                candidate_mask if side.any() else np.triu(candidate_mask, 1)
            )


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.93, block_size: int = 4096
) -> DataFrame:
    """Cluster rows of ``vec_id, label, embedding`` and return ``vec_id, n_links, component_id, kept`` for each.

    Vectors with the same label and dimension are linked if their cosine similarity is at least ``threshold``.
    ``n_links`` counts direct neighbours. ``component_id`` is the smallest id in the connected component, and the
    row with that id is kept.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null or non-finite
    value. Rows with null or duplicate ids are treated as separate vectors, and ``component_id`` is null only if
    every id in the component is null. Empty input gives empty output. Other columns are ignored.
    """
    if not -1 <= threshold < 1:
        raise ValueError("The threshold must be a cosine below 1.")
    input_df = vectors.select("vec_id", "label", "embedding")
    with ScratchFolder(vectors.sparkSession) as scratch:
        points_df = scratch.table(
            input_df.filter(_IS_COMPARABLE)
            .groupBy("label", "embedding")
            .agg(F.expr("min(vec_id) AS first_id"), F.expr("count(*) AS n_copies"))
            .selectExpr(
                "*",
                f"{_DIGEST} AS digest",
                "array_size(embedding) AS width",
                "monotonically_increasing_id() AS point",
            )
        )
        candidates_df = scratch.table(
            _find_candidates(points_df, threshold, block_size, scratch)
        )
        with_vectors_df = candidates_df.join(
            points_df.select("point", "n_copies", "width", "embedding"), "point"
        )
        schema = "point bigint, partner bigint, n_links bigint"
        edges_df = scratch.table(
            _apply_per_tile(
                with_vectors_df, lambda tile: _confirm_tile(tile, threshold), schema
            )
        )
        roots_df = component_roots(
            edges_df.filter("point != partner").selectExpr(
                "point AS src", "partner AS dst"
            )
        )
        members_df = scratch.table(
            with_component(
                points_df.drop("label", "width", "embedding"), "point", roots_df
            )
        )
        component_ids_df = scratch.table(
            members_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        point_stats_df = (
            members_df.join(component_ids_df, "root")
            .join(
                edges_df.groupBy("point").agg(F.sum("n_links").alias("n_links")),
                "point",
                "left",
            )
            .selectExpr(
                "digest",
                "component_id",
                "coalesce(n_links, 0) + n_copies - 1 AS n_links",
            )
        )
        digests_df = input_df.selectExpr(
            "vec_id", f"if({_IS_COMPARABLE}, {_DIGEST}, NULL) AS digest"
        )
        result_df = digests_df.join(point_stats_df, "digest", "left").selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        return materialize(result_df.selectExpr("*", "vec_id <=> component_id AS kept"))


def _find_candidates(
    points_df: DataFrame, threshold: float, block_size: int, scratch: ScratchFolder
) -> DataFrame:
    """Return each candidate ``point`` and its ``side`` per tile. ``family`` identifies a (label, width) group."""
    agg_exprs = F.expr("min(point) AS family"), F.expr(
        f"ceil(count(*) / {block_size}) AS n_blocks"
    )
    groups_df = scratch.table(points_df.groupBy("label", "width").agg(*agg_exprs))
    df = points_df.select("point", "label", "width", "embedding")
    quantised_df = df.mapInArrow(
        _quantise, f"{df.schema[:-1].toDDL()}, codes binary, scale double, error double"
    )
    with_groups_df = quantised_df.join(
        broadcast_if_small(groups_df), ["label", "width"]
    ).drop("label", "width")
    tiles_df = replicate_to_tiles(
        with_groups_df, "pmod(xxhash64(point), n_blocks)", "n_blocks"
    ).drop("n_blocks")
    schema = (
        "family bigint, low_block bigint, high_block bigint, point bigint, side tinyint"
    )
    return _apply_per_tile(tiles_df, lambda tile: _screen_tile(tile, threshold), schema)


def _apply_per_tile(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    # Tiles are compute-heavy relative to their size in bytes, so their partitions must not be coalesced.
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(func, schema)
    )


def _quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for width in pc.unique(batch["width"]):
            rows = batch.filter(pc.equal(batch["width"], width))
            vectors, norms = _vectors_and_norms(rows)
            quantised = QuantisedVectors.of(vectors / norms[:, None])
            columns = {
                "codes": list(map(bytes, quantised.codes)),
                "scale": quantised.scales,
                "error": quantised.errors,
            }
            yield pa.record_batch(
                {name: rows[name] for name in ("point", "label", "width")} | columns
            )


def _screen_tile(tile: pa.Table, threshold: float) -> pa.Table:
    codes = np.frombuffer(b"".join(tile["codes"].to_pylist()), np.int8).reshape(
        len(tile), -1
    )
    quantised = QuantisedVectors(
        codes, tile["scale"].to_numpy(), tile["error"].to_numpy()
    )
    is_candidate = np.zeros(len(tile), bool)
    for left, right, candidate_mask in quantised.screen(
        tile["side"].to_numpy(), threshold
    ):
        is_candidate[left] |= candidate_mask.any(axis=1)
        is_candidate[right] |= candidate_mask.any(axis=0)
    return tile.select([*_TILE_KEYS, "point", "side"]).filter(is_candidate)


def _confirm_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked ``point`` with its ``n_links`` and component root (``partner``) within the tile."""
    points = tile["point"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for src, dst in _find_similar_pairs(tile, threshold):
        np.add.at(n_links, src, n_copies[dst])
        np.add.at(n_links, dst, n_copies[src])
        roots = merge_roots(roots, src, dst)
    return pa.table(
        {"point": points, "partner": points[roots], "n_links": n_links}
    ).filter(n_links > 0)


def _find_similar_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vectors, norms = _vectors_and_norms(tile)
    for left, right, candidate_mask in QuantisedVectors.of(
        vectors / norms[:, None]
    ).screen(tile["side"].to_numpy(), threshold):
        for pairs in _iter_row_chunks(np.argwhere(candidate_mask), vectors.shape[1]):
            src, dst = left[pairs[:, 0]], right[pairs[:, 1]]
            similarities = np.einsum("ij,ij->i", vectors[src], vectors[dst]) / (
                norms[src] * norms[dst]
            )
            yield src[similarities >= threshold], dst[similarities >= threshold]


def _vectors_and_norms(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    vectors = as_matrix(rows["embedding"], rows["width"][0].as_py())
    # Scaling by a power of two preserves cosine similarity and avoids overflow or underflow when squaring.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return vectors, np.linalg.norm(vectors, axis=1)


def _iter_row_chunks(rows: np.ndarray, values_per_row: int) -> Iterator[np.ndarray]:
    chunk_size = max(1, _VALUES_PER_CHUNK // max(1, values_per_row))
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )
