"""Test the chosen-path similarity join against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from pageloom.llm import near_duplicates, queries
from pageloom.llm.chosen_paths import ChosenPaths, minhash_sketch
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    encode_text,
    find_connected_components,
    has_extras,
    sort_rows,
    generate_text,
    min_non_null,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows, collect_rows, run_sql


def brute_force_near_duplicates(rows):
    doc_words = [encode_text(row[1]).lower().split() for row in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in doc_words
    ]

    def is_similar(left, right):
        n_common = len(left & right)
        return n_common and 100 * n_common >= 75 * (len(left) + len(right) - n_common)

    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]
    component_ids = [
        min_non_null(rows[i][0] for i in component)
        for component in find_connected_components(len(rows), edges)
    ]
    return sort_rows(
        (row[0], len(shingles), component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    )


def collect_results(result_df):
    return collect_sorted_tuples(result_df, "doc_id", "n_shingles", "component_id")


def test_sample_matches_brute_force_and_sql(spark, data_dir, sample):
    result_df = queries.near_duplicate_groups(spark, data_dir)
    assert collect_results(result_df) == brute_force_near_duplicates(sample)
    assert result_df.filter("kept != (doc_id = component_id)").isEmpty()
    assert_same_rows(
        result_df,
        run_sql(queries.read_reference_sql("near_duplicate_groups"), data_dir),
    )


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = generate_text("chain", 400).split()
    # Sharing 75 of 100 shingles meets the Jaccard threshold; 74 of 100 does not.
    texts = [words[:104], words[:79], words[200:304], words[200:278]]
    chain_words = generate_text("drifting", 600).split()
    texts += [chain_words[start : start + 100] for start in range(0, 500, 10)]
    rows = [
        (doc_id, " ".join(text)) for doc_id, text in enumerate(texts)
    ] + make_edge_case_rows()
    rows += [
        (100, apply_random_edits(generate_text("long", 40_000), 1, 300)),
        (None, "ONE"),
        (101, "ÉTÉ"),
        (102, "éTé"),
    ]
    result_df = near_duplicates.find_near_duplicates(documents(spark, rows))
    assert collect_results(result_df) == brute_force_near_duplicates(rows)
    assert collect_sorted_tuples(
        result_df.filter("doc_id IN (1, 3, 53, 100)"), "doc_id", "component_id"
    ) == sort_rows([(1, 0), (3, 3), (53, 4), (100, -9009)])


@pytest.mark.parametrize("max_passes", [1, 3])
def test_oversized_nodes_are_split_or_tiled_without_losing_matches(
    spark, monkeypatch, max_passes
):
    monkeypatch.setattr(near_duplicates, "MAX_PASSES", max_passes)
    monkeypatch.setattr(near_duplicates, "ROOM_SHINGLES", 16 * 1024)
    original = generate_text("family", 200)
    passage = generate_text("passage", 100)
    texts = [original] * 100 + [
        apply_random_edits(original, seed, 1 + seed % 9) for seed in range(250)
    ]
    texts += [f"{passage} {generate_text(seed, 10 + seed % 60)}" for seed in range(250)]
    rows = list(enumerate(reversed(texts)))
    result_df = near_duplicates.find_near_duplicates(
        documents(spark, rows), ChosenPaths(leaf_size=24)
    )
    assert collect_results(result_df) == brute_force_near_duplicates(rows)


def test_drop_near_duplicates_keeps_one_complete_row_per_component(spark):
    rows = [*make_edge_case_rows(), (1, generate_text("twin", 90) + " more")]
    deduped_rows = collect_rows(
        near_duplicates.drop_near_duplicates(documents(spark, rows))
    )
    assert sort_rows((row["doc_id"], row["text"]) for row in deduped_rows) == sort_rows(
        row for row in rows if row[0] not in (9005, 9007)
    )
    assert all(map(has_extras, deduped_rows))


def test_empty_input_returns_empty_result(spark):
    assert near_duplicates.find_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("n_levels, least_recall", [(2, 0.997), (11, 0.98)])
def test_achieves_minimum_recall_for_pairs_at_threshold(n_levels, least_recall):
    trees = ChosenPaths()
    rng = np.random.default_rng(0)
    n_found = 0
    for _ in range(1000):
        shingles = rng.integers(1 << 64, size=200, dtype=np.uint64)
        tokens = np.array(
            [
                np.frombuffer(minhash_sketch(subset), "<u2")
                for subset in (shingles[:175], shingles[25:])
            ]
        )
        rows, nodes = trees.descend(tokens, *trees.enter(tokens), n_levels)
        passes_prefilter = (tokens[0] == tokens[1]).sum() >= trees.min_equal_tokens
        n_found += (
            passes_prefilter and np.isin(nodes[rows == 0], nodes[rows == 1]).any()
        )
    assert n_found >= 1000 * least_recall


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPaths(recall=0.9).n_trees
        < ChosenPaths().n_trees
        < ChosenPaths(recall=0.9999).n_trees
    )
