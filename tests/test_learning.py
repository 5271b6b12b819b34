"""Validate approximations against exact values, regression fits against NumPy, and models on held-out pages."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from pageloom.operators import themes
from pageloom.operators.latency_model import FIT_COLUMNS, fit_latency
from pageloom.plans import governance, learning
from tests.support import (
    append_rows,
    collect_by_key,
    collect_rows,
    run_sql,
    table,
    read_table_rows,
)

SUCCESSFUL_CALLS_SQL = "(SELECT DISTINCT * FROM gateway_usage WHERE status_code = 200 AND latency_ms IS NOT NULL)"


def test_latency_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = run_sql(
        f"SELECT endpoint, model_name, list_sort(list(latency_ms)) FROM {SUCCESSFUL_CALLS_SQL} GROUP BY ALL",
        data_dir,
    )
    latencies_by_group = {
        (endpoint, model): latencies
        for endpoint, model, latencies in map(dict.values, groups)
    }
    estimates = governance.approx_latency_quantiles(spark, data_dir).collect()
    assert {(row.endpoint, row.model_name): row.n_calls for row in estimates} == {
        k: len(v) for k, v in latencies_by_group.items()
    }
    for row in estimates:
        latencies, tolerance = (
            latencies_by_group[row.endpoint, row.model_name],
            0.001 * row.n_calls + 1,
        )
        for q, value in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            assert value in latencies
            min_rank = bisect_left(latencies, value) + 1
            max_rank = bisect_right(latencies, value)
            assert min_rank - tolerance <= q * row.n_calls <= max_rank + tolerance


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts_sql = """
        SELECT endpoint, period, count(DISTINCT caller_id) AS n_callers, count(DISTINCT source_key) AS n_pages
        FROM gateway_usage,
             unnest([strftime(date_trunc('week', requested_at AT TIME ZONE 'UTC'), '%Y-%m-%d'), 'all']) p(period)
        GROUP BY ALL"""
    estimates = {
        (row.endpoint, row.period): row
        for row in governance.approx_usage_reach(spark, data_dir).collect()
    }
    for row in run_sql(exact_counts_sql, data_dir):
        estimate = estimates.pop((row["endpoint"], row["period"]))
        for name in ("n_callers", "n_pages"):
            assert estimate[name] == pytest.approx(
                row[name], rel=0.05, abs=2 if row[name] else 0
            )
    assert not estimates


def test_latency_fit_matches_numpy_least_squares(spark, data_dir):
    points_sql = f"""
        SELECT model_name, list([1, input_tokens, output_tokens, latency_ms]) AS points FROM {SUCCESSFUL_CALLS_SQL}
        WHERE model_name IS NOT NULL AND input_tokens + output_tokens IS NOT NULL GROUP BY ALL"""
    fits = collect_by_key(learning.learned_latency_model(spark, data_dir), "model_name")
    for row in run_sql(points_sql, data_dir):
        x, y = np.hsplit(np.array(row["points"], float), [3])
        weights, _, rank, _ = np.linalg.lstsq(x, y)
        expected = (
            [*weights.ravel(), np.sqrt(np.mean((x @ weights - y) ** 2))]
            if rank == 3
            else [None] * 4
        )
        fit = fits.pop(row["model_name"])
        assert fit["n_calls"] == len(y)
        assert [fit[name] for name in FIT_COLUMNS] == pytest.approx(
            expected, rel=1e-7, abs=1e-7
        )
    assert not fits


def test_latency_fit_distinguishes_collinear_from_nearly_collinear_inputs(spark):
    collinear_points = [(10**9 * i, 3 * 10**9 * i + 7) for i in range(1, 5)]
    points_by_model = {
        "line": collinear_points,
        "nearly": [*collinear_points, (0, 8)],
        "two": [(1, 5), (2, 9)],
    }
    calls = [
        dict(
            request_id=i,
            model_name=model,
            status_code=200,
            input_tokens=n_input,
            output_tokens=n_output,
            latency_ms=5 - n_input + 2 * n_output,
        )
        for i, (model, (n_input, n_output)) in enumerate(
            (model, point)
            for model, points in points_by_model.items()
            for point in points
        )
    ]
    assert sorted(fit_latency(table(spark, "gateway_usage", calls)).collect()) == [
        ("line", 4, None, None, None, None),
        ("nearly", 5, 5.0, -1.0, 2.0, 0.0),
        ("two", 2, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("job", "name", "column", "floors"),
    [
        (
            learning.learned_topic_classifier,
            "topic_classifier",
            "predicted_topic",
            {100: 0.5, 1000: 0.8},
        ),
        (
            learning.learned_content_type,
            "content_type_classifier",
            "predicted_type",
            {100: 0.7, 1000: 0.8},
        ),
    ],
)
def test_held_out_accuracy(spark, data_dir, workspace, job, name, column, floors):
    rows = collect_rows(job(spark, data_dir, workspace))
    train_rows, test_rows = (
        [row for row in rows if row["subset"] == subset] for subset in ("train", "test")
    )
    accuracy = sum(row[column] == row["label"] for row in test_rows) / len(test_rows)
    assert accuracy >= max(
        (
            min_accuracy
            for min_rows, min_accuracy in floors.items()
            if len(train_rows) >= min_rows
        ),
        default=0,
    )
    assert {row[column] for row in rows} <= {row["label"] for row in train_rows}
    assert collect_by_key(workspace.table(f"{name}_accuracy"), "subset")["test"][
        "accuracy"
    ] == pytest.approx(accuracy)


def test_classifier_fits_only_on_latest_training_labels(spark, tmp_path):
    titles = {
        **{f"a{i}": "apple pear" for i in range(8)},
        **{f"b{i}": "bolt nut" for i in range(6)},
        "blank": None,
    }
    labels = [
        (10 * i + 1, key, "fruit" if key[0] == "a" else "tools")
        for i, key in enumerate(list(titles)[:-1])
    ]
    labels += [(-1, "a0", "outdated"), (999, "a1", None), (1000, "a2", "only in test")]
    docs = [
        {"source_key": key, "page_metadata": {"title": title}}
        for key, title in titles.items()
    ]
    append_rows(tmp_path, "page_docs", docs)
    append_rows(
        tmp_path,
        "topic_labels",
        [dict(zip(("label_id", "source_key", "topic"), row)) for row in labels],
    )
    predictions = {
        row[0]: row[1:]
        for row in learning.learned_topic_classifier(spark, str(tmp_path)).collect()
    }
    assert predictions["a0"] == predictions["a1"] == ("train", "fruit", "fruit")
    assert predictions["a2"] == ("test", "only in test", "fruit")
    assert predictions["b0"] == ("train", "tools", "tools")
    assert predictions["blank"] == ("unlabelled", None, "fruit")


def test_topic_discovery_recovers_synthetic_topics(spark):
    rng, n_topics = random.Random(0), 6

    def make_page(i):
        words = [f"theme{i % n_topics}word{rng.randrange(30)}" for _ in range(12)] + [
            "the",
            "and",
        ] * 5
        return {
            "source_key": str(i),
            "content_body": {"sections": [{"body_text": " ".join(words)}]},
        }

    topics_df, pages_df = themes.discover(
        table(
            spark, "page_docs", [*map(make_page, range(600)), {"source_key": "blank"}]
        ),
        10,
    )
    assignments = collect_by_key(pages_df)
    assert (assignments.pop("blank")["theme_id"], topics_df.count()) == (None, 10)
    n_correct = sum(
        row["theme_words"][0].startswith(f"theme{int(key) % n_topics}")
        for key, row in assignments.items()
    )
    assert n_correct / len(assignments) > 0.8
    assert not any({"the", "and"} & set(row.words) for row in topics_df.collect())


def test_discovered_topics_align_with_editor_labels_on_sample_pages(spark, data_dir):
    assignments = collect_by_key(learning.discover_topics(spark, data_dir))
    assert len(assignments) == len(read_table_rows(data_dir, "page_docs"))
    labels = [
        row
        for row in read_table_rows(data_dir, "topic_labels")
        if row["topic"] and row["source_key"] in assignments
    ]
    pair_counts = Counter(
        (assignments[row["source_key"]]["theme_id"], row["topic"]) for row in labels
    )
    top_label_counts = {
        theme_id: n for (theme_id, _), n in reversed(pair_counts.most_common())
    }
    assert sum(top_label_counts.values()) / len(labels) > 0.5
