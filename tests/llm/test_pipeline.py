"""Test the corpus pipeline end to end, running each stage on the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from pageloom.session import materialize
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    has_extras,
    sort_rows,
    collect_sorted_tuples,
)
from tests.llm.test_packing import count_sequences, compute_expected_pieces
from tests.support import collect_rows, read_table_rows


def iter_stage_outputs(spark, docs_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        yield docs_df


def test_each_stage_handles_its_injected_test_rows(spark, data_dir, sample, ids_of):
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(data_dir, "labels")
        if row["quality"] == 1
    }
    clean_texts = [
        text
        for doc_id, text, _ in sample
        if doc_id in high_quality_ids and len(text or "") > 1500
    ][:30]
    single_line_text = clean_texts[1].replace("\n", " ")
    # Inject a synthetic low-quality document, an exact duplicate, and a near duplicate with no shared lines.
    injected = {
        100: clean_texts[2].replace(" ", "$$$ "),
        101: clean_texts[0],
        102: f"{single_line_text} more",
    }
    sources = ["big", "big", None, "a"]
    rows = [
        (doc_id, text, sources[doc_id % 4])
        for doc_id, text in [*enumerate(clean_texts), *injected.items()]
    ]
    docs_df = documents(spark, [*rows, rows[5], *make_edge_case_rows()])

    *stage_dfs, packed_df = iter_stage_outputs(spark, docs_df, data_dir)
    assert all(stage_df.columns == docs_df.columns for stage_df in stage_dfs)
    filtered, line_deduped, near_deduped, mixed = outputs = [
        collect_rows(stage_df) for stage_df in stage_dfs
    ]
    assert [{row["doc_id"] for row in output} & {100, 102} for output in outputs] == [
        {102},
        {102},
        set(),
        set(),
    ]
    assert len({row["doc_id"] for row in filtered} & set(range(30))) >= 28
    assert all("\n" not in row["text"] for row in line_deduped if row["doc_id"] == 101)
    assert all(row["n_chars"] == len(row["text"]) for row in line_deduped)
    assert [
        sum(row["doc_id"] == 5 for row in output)
        for output in (line_deduped, near_deduped)
    ] == [2, 1]
    assert max(Counter((row["doc_id"], row["text"]) for row in mixed).values()) in (
        2,
        3,
    )
    assert all(row in near_deduped and has_extras(row) for row in mixed)
    expected = compute_expected_pieces(
        [(row["doc_id"], row["text"]) for row in mixed], ids_of
    )
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected)


def test_empty_input_returns_empty_result_at_every_stage(spark, data_dir):
    assert all(
        stage_df.isEmpty()
        for stage_df in iter_stage_outputs(spark, documents(spark, []), data_dir)
    )


def test_sample_is_quality_filtered_and_densely_packed(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    placements = collect_sorted_tuples(packed_df, "sequence_id", "offset", "length")
    assert sum(length for *_, length in placements) > 0.97 * 2048 * count_sequences(
        placements, 2048
    )
    low_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(data_dir, "labels")
        if row["quality"] == 0
    }
    assert len(
        low_quality_ids
        & {doc_id for (doc_id,) in collect_sorted_tuples(packed_df, "doc_id")}
    ) <= 0.05 * len(low_quality_ids)


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, sample, workspace, monkeypatch
):
    started_stages = []

    def run_with_filters(**conditions):
        def make_stage(name):
            return lambda spark, docs_df, data_dir: started_stages.append(
                name
            ) or docs_df.filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [(name, make_stage(name)) for name in conditions]
        )
        return corpus_pipeline.run(spark, data_dir, workspace)

    with pytest.raises(Exception, match="stopped"):
        run_with_filters(
            even="doc_id % 2 = 0", early="assert_true(doc_id < 10, 'stopped') IS NULL"
        )
    resumed_df = run_with_filters(even="doc_id % 2 = 0", early="doc_id < 10")
    assert started_stages == ["even", "early", "early"]
    assert collect_sorted_tuples(resumed_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, *_ in sample if doc_id % 2 == 0 and doc_id < 10
    )
