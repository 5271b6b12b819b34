"""Test tiled, quantised embedding deduplication against brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pageloom.llm import embedding_duplicates as module
from pageloom.llm import queries
from pageloom.llm.embedding_duplicates import (
    QuantisedVectors,
    find_embedding_duplicates,
)
from tests.llm.corpus import (
    find_connected_components,
    sort_rows,
    min_non_null,
    collect_sorted_tuples,
)
from tests.support import CallRecorder, assert_same_rows, run_sql, read_table_rows


def brute_force_duplicates(rows):
    def normalise(vector):
        if (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            return np.array(vector) / math.hypot(*vector)
        return np.zeros(0)

    unit_vectors = [normalise(vector) for _, _, vector in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if rows[i][1] is not None
        and (rows[i][1], len(unit_vectors[i])) == (rows[j][1], len(unit_vectors[j]))
        if unit_vectors[i] @ unit_vectors[j] >= 0.93
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = [
        min_non_null(rows[i][0] for i in component)
        for component in find_connected_components(len(rows), edges)
    ]
    return sort_rows(
        (row[0], degrees[i], component_ids[i], row[0] == component_ids[i])
        for i, row in enumerate(rows)
    )


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id bigint, label int, embedding array<double>"
    )
    return df.withColumns(
        {name: F.lit(name) for name in ("point", "width", "n_links", "kept")}
    )


def test_sample_matches_brute_force_and_sql(spark, data_dir):
    rows = [
        (row["vec_id"], row["label"], row["embedding"])
        for row in read_table_rows(data_dir, "embeddings")
    ]
    result_df = queries.embedding_groups(spark, data_dir)
    assert collect_sorted_tuples(result_df) == brute_force_duplicates(rows)
    assert_same_rows(
        result_df, run_sql(queries.read_reference_sql("embedding_groups"), data_dir)
    )


@pytest.mark.parametrize("block_size", [40, 4096])
def test_handles_dense_clusters_near_threshold_and_edge_cases(spark, block_size):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=24)
    labelled = [(1, (centre + rng.normal(size=24) * 0.35).tolist()) for _ in range(300)]
    labelled += [labelled[0]] * 150 + [
        (2, labelled[0][1]),
        (None, labelled[0][1]),
        (None, labelled[0][1]),
    ]
    # Adjacent unit vectors have similarities too close to the threshold for 8-bit quantisation to resolve.
    angles = np.cumsum(
        [math.acos(0.93) + (1e-9 if step % 4 == 0 else -1e-9) for step in range(12)]
    )
    labelled += [(3, [math.cos(angle), math.sin(angle)]) for angle in angles]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    labelled += [
        (4, vector)
        for vector in [*invalid_vectors, [1e-200, 0.0], [1e200, -0.0], [1.0, 0.0, 0.0]]
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(labelled)]
    rows += [rows[5], (None, *labelled[0]), (None, 5, [1.0]), (None, None, None)]
    assert collect_sorted_tuples(
        find_embedding_duplicates(
            make_embeddings_df(spark, rows), block_size=block_size
        )
    ) == brute_force_duplicates(rows)


def test_shuffles_full_vectors_only_to_tiles_with_candidate_matches(
    spark, tmp_path, monkeypatch
):
    recorder = CallRecorder(tmp_path)
    original_confirm_tile = module._confirm_tile

    def confirm_tile_spy(tile, threshold):
        recorder.add(len(tile))
        return original_confirm_tile(tile, threshold)

    monkeypatch.setattr(module, "_confirm_tile", confirm_tile_spy)
    dissimilar = np.random.default_rng(1).normal(size=(200, 64))
    rows = [
        (vec_id, 1, vector.tolist())
        for vec_id, vector in enumerate([*dissimilar, *(dissimilar[:3] + 0.01)])
    ]
    assert collect_sorted_tuples(
        find_embedding_duplicates(make_embeddings_df(spark, rows), block_size=20)
    ) == brute_force_duplicates(rows)
    assert sum(recorder.entries()) == 6


def test_matches_duplicates_with_signed_zeros(spark):
    rows = [
        (1, "a", [1.0, 0.0]),
        (2, "a", [1.0, -0.0]),
        (3, "b", [-0.0, 1.0]),
        (4, "b", [-0.0, 1.0]),
    ]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id bigint, label string, embedding array<float>"
    )
    assert collect_sorted_tuples(
        find_embedding_duplicates(embeddings_df)
    ) == brute_force_duplicates(rows)


@pytest.mark.parametrize("width", [2, 64, 1536])
def test_cosine_upper_bounds_are_valid_and_tight(width):
    vectors = np.random.default_rng(width).normal(size=(200, width))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    slack = (
        QuantisedVectors.of(vectors).cosine_bounds(np.arange(200), np.arange(200))
        - vectors @ vectors.T
    )
    assert 0 < slack.min() and slack.max() < 0.03


def test_empty_input_returns_empty_result(spark):
    assert find_embedding_duplicates(make_embeddings_df(spark, [])).isEmpty()
