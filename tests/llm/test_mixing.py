"""Test source mixing by weighted fair queueing: target sizes, fairness of every prefix, and determinism."""

from collections import Counter

import pytest

from pageloom.llm import mixing, queries
from pageloom.llm.running_totals import with_running_total
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    encode_text,
    has_extras,
    sort_rows,
    collect_sorted_tuples,
)
from tests.support import collect_rows


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in uncapped
                if shares[source] > 3 * sizes[source]
            }
        ):
            return shares | capped
        capped |= over_cap


def check_report(report, rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in report:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    assert sort_rows(
        (row["doc_id"], row["size"], row["source"]) for row in report
    ) == sort_rows(
        (doc_id, len(encode_text(text).split()), source)
        for doc_id, text, source in rows
    )
    targets = compute_expected_targets(sizes)
    for row in report:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] == row["n_copies"] * row["size"] <= 3 * row["size"]
    assert 0 <= sizes.total() - sampled_sizes.total() < max(max_doc_sizes.values())
    # All sources with documents remaining are at the same virtual time, to within one document.
    virtual_time = max(
        sampled_sizes[source] / target for source, target in targets.items() if target
    )
    for source, target in targets.items():
        assert (
            sampled_sizes[source]
            >= min(virtual_time * target - max_doc_sizes[source], 3 * sizes[source])
            - 1e-6
        )
    return virtual_time


def test_sample_mix_is_close_to_targets(spark, data_dir, sample):
    assert check_report(
        collect_rows(queries.source_mix(spark, data_dir)), sample
    ) == pytest.approx(1, abs=0.1)


def test_mix_with_cascading_caps_is_prefix_fair_and_deterministic(spark):
    counts = {"Z": 4, "a": 22, "b": 300, "é": 90, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)] + [
        (-1, "", "🙂")
    ]
    docs_df = documents(spark, rows)
    weights_df = mixing.cyclic_weights(docs_df, (5, 2, 1))
    mix = mixing.mix_sources(docs_df, weights_df)
    report = collect_rows(mix.report())
    check_report(report, rows)
    assert {row["n_copies"] for row in report if row["source"] in ("Z", "a")} == {3}

    targets = {row["source"]: row["target"] for row in report}
    emitted = Counter()
    for row in collect_rows(mix.documents("position").orderBy("position")):
        assert row["position"] == emitted.total() and has_extras(
            row, replaced=["position"]
        )
        emitted[row["source"]] += 10
        assert all(
            abs(emitted[source] - emitted.total() * target / 4760) < 30
            for source, target in targets.items()
        )
    assert emitted.total() == 4760
    assert collect_sorted_tuples(
        mixing.mix_sources(docs_df.repartition(7), weights_df).report()
    ) == collect_sorted_tuples(mix.report())


def test_handles_edge_case_rows_and_weights(spark):
    rows = [(*row, "odd") for row in make_edge_case_rows()] + [
        (1, "not wanted", "zero"),
        (2, "not listed", "unlisted"),
    ]
    weight_rows = [("odd", 1), ("odd", None), ("zero", 0), ("absent", 9)]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight int")
    mix = mixing.mix_sources(
        documents(spark, rows), weights_df, share=5.0, max_epochs=2
    )
    non_blank = [row for row in make_edge_case_rows() if encode_text(row[1]).split()]
    assert collect_sorted_tuples(mix.documents(), "doc_id", "text") == sort_rows(
        non_blank * 2
    )
    assert Counter(row.n_copies for row in mix.report().collect()) == {
        2: len(non_blank),
        0: len(rows) - len(non_blank),
    }


def test_empty_input_returns_empty_result(spark):
    docs_df = documents(spark, [])
    assert (
        mixing.mix_sources(docs_df, mixing.cyclic_weights(docs_df, (1,)))
        .report()
        .isEmpty()
    )


def test_running_totals_continue_across_partitions_and_batches(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    totals_df = with_running_total(
        spark.range(200).repartition(3), ["id"], "id", "before"
    )
    assert sorted(collect_sorted_tuples(totals_df)) == [
        (i, sum(range(i))) for i in range(200)
    ]
