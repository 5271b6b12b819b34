"""Test text statistics against brute force, and both quality models for held-out accuracy and invariants."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pageloom.llm import discriminant, quality_rules, queries
from pageloom.llm.boosted_trees import BoostingTrainer
from pageloom.llm.text_statistics import compute_text_counts, feature_matrix
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    encode_text,
    has_extras,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import (
    collect_by_key,
    get_executed_plan,
    collect_rows,
    read_table_rows,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_base_metrics(text):
    words = encode_text(text).split()
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in encode_text(text).split(b"\n") if line.split()]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def fails_base_rules(text):
    n_words, *_, n_repeat_words = compute_base_metrics(text)
    return n_words < 50 or 100 * n_repeat_words > 50 * n_words


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def read_held_out_labels(data_dir):
    rows = read_table_rows(data_dir, "labels")
    return {
        row["doc_id"]: row["quality"]
        for row in rows
        if is_held_out(row["doc_id"]) and row["quality"] is not None
    }


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


@pytest.fixture
def taught(spark):
    """Return clean, corrupted and unlabelled edge-case rows, plus a labels DataFrame with some unusable labels."""
    rows = [
        (
            doc_id,
            generate_text(doc_id, 80 + doc_id).replace(
                " ", " " if doc_id % 3 else "## "
            ),
        )
        for doc_id in range(90)
    ]
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)] + [
        (None, 0),
        (1, None),
        (2, 7),
        (4, 1),
        (777, 0),
    ]
    return rows + make_edge_case_rows(), labels(spark, label_rows)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAb é#\n\t\x0b\x1c\u00a0", max_size=60),
        min_size=1,
        max_size=6,
    )
)
def test_counts_match_brute_force(texts):
    counts = compute_text_counts(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name] for name in BASE_METRIC_COLUMNS))) == [
        compute_base_metrics(text) for text in texts
    ]
    assert np.isfinite(feature_matrix(counts)).all()


def test_sample_rule_metrics_match_brute_force(spark, data_dir, sample):
    result_df = queries.quality_verdicts(spark, data_dir)
    expected = [
        (doc_id, *compute_base_metrics(text), fails_base_rules(text))
        for doc_id, text, _ in sample
    ]
    assert collect_sorted_tuples(
        result_df, "doc_id", *BASE_METRIC_COLUMNS, "base_failed"
    ) == sort_rows(expected)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_boosted_trees_predict_held_out_labels(spark, data_dir):
    docs_df = queries.read_documents(spark, data_dir)
    labels_df = queries.read_quality_labels(spark, data_dir)
    predictions = collect_by_key(
        quality_rules.learn_rules(
            docs_df, labels_df.filter(f"NOT {queries.IS_HELD_OUT}")
        ).judge(docs_df),
        "doc_id",
    )
    test_labels = {
        doc_id: label
        for doc_id, label in read_held_out_labels(data_dir).items()
        if not predictions[doc_id]["base_failed"]
    }
    assert (
        np.mean(
            [
                predictions[doc_id]["kept"] == label
                for doc_id, label in test_labels.items()
            ]
        )
        >= 0.95
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    targets = (
        np.sin(9 * features).sum(axis=1) + 2 * features[:, 0] - 2 * features[:, 1] > 0.5
    ).astype(int)
    model = BoostingTrainer(n_trees=30, depth=4).fit(
        features, targets, np.array([1, -1, 0])
    )

    def compute_score_deltas(feature_index):
        perturbed = [
            np.where(np.arange(3) == feature_index, value, features[:200])
            for value in np.linspace(0, 1, 60)
        ]
        return np.diff([model.score(rows) for rows in perturbed], axis=0)

    assert compute_score_deltas(0).min() >= -1e-12 and compute_score_deltas(0).max() > 0
    assert compute_score_deltas(1).max() <= 1e-12 and compute_score_deltas(1).min() < 0
    assert compute_score_deltas(2).min() < 0 < compute_score_deltas(2).max()


def test_rules_handle_edge_case_rows(spark, taught):
    rows, labels_df = taught
    docs_df = documents(spark, rows)
    rules = quality_rules.learn_rules(docs_df, labels_df, max_examples=50)
    assert collect_sorted_tuples(
        rules.judge(docs_df), "doc_id", *BASE_METRIC_COLUMNS
    ) == sort_rows((row[0], *compute_base_metrics(row[1])) for row in rows)
    filtered_rows = collect_rows(rules.keep(docs_df))
    assert sort_rows(
        (row["doc_id"], row["text"]) for row in filtered_rows
    ) == sort_rows(
        row for row in rows if not fails_base_rules(row[1]) and "##" not in row[1]
    )
    assert all(map(has_extras, filtered_rows))
    assert get_executed_plan(rules.keep(docs_df)).count("ArrowEvalPython") == 1


def test_discriminant_predicts_held_out_labels(spark, data_dir, sample):
    scored = collect_by_key(queries.quality_scores(spark, data_dir), "doc_id")
    assert scored.keys() == {row[0] for row in sample}
    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in scored.items())
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored.values()
    )
    test_labels = read_held_out_labels(data_dir)
    assert (
        np.mean(
            [
                scored[doc_id]["predicted"] == label
                for doc_id, label in test_labels.items()
            ]
        )
        >= 0.95
    )


def test_discriminant_matches_two_class_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    # Both classes have the same mean, so only their covariances distinguish them.
    classes = [
        rng.normal(size=(150, 3)) @ rng.normal(size=(3, 3)) * 3,
        rng.normal(size=(250, 3)),
    ]
    rows = [
        (features.tolist(), label)
        for label, samples in enumerate(classes)
        for features in samples
    ]
    model = discriminant.fit_discriminant(
        spark.createDataFrame(rows, "features array<double>, label int"), 3, 0, 0
    )

    def compute_weighted_density(samples, point):
        covariance = np.cov(samples.T, bias=True)
        offset = point - samples.mean(axis=0)
        squared_mahalanobis = offset @ np.linalg.solve(covariance, offset)
        return (
            (len(samples) + 1)
            * np.exp(-squared_mahalanobis / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    points = rng.normal(size=(20, 3))
    expected = [
        compute_weighted_density(classes[1], point)
        / sum(compute_weighted_density(samples, point) for samples in classes)
        for point in points
    ]
    assert model.score(points) == pytest.approx(expected)


def test_discriminant_handles_edge_case_rows(spark, taught):
    rows, labels_df = taught
    scored = collect_sorted_tuples(
        discriminant.score_quality(documents(spark, rows), labels_df)
    )
    assert Counter(doc_id for doc_id, _ in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= score <= 1 for _, score in scored)
    scores = dict(scored)
    assert scores[9001] == scores[9002]
    assert all((scores[doc_id] >= 0.5) == (doc_id % 3 > 0) for doc_id in range(60, 90))


def test_models_handle_missing_labels_and_empty_input(spark):
    docs_df = documents(spark, [(1, generate_text(1, 60)), (2, "short")])
    empty_docs_df = documents(spark, [])
    empty_labels_df = labels(spark, [])
    assert collect_sorted_tuples(
        quality_rules.learn_rules(docs_df, empty_labels_df).judge(docs_df),
        "doc_id",
        "kept",
    ) == [(1, True), (2, False)]
    single_class_scores_df = discriminant.score_quality(
        docs_df, labels(spark, [(1, 1)])
    )
    assert dict(collect_sorted_tuples(single_class_scores_df)) == pytest.approx(
        {1: 2 / 3, 2: 2 / 3}
    )
    assert (
        quality_rules.learn_rules(empty_docs_df, empty_labels_df)
        .judge(empty_docs_df)
        .isEmpty()
    )
    assert discriminant.score_quality(empty_docs_df, empty_labels_df).isEmpty()
