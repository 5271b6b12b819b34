"""Test the suffix array index against brute-force sliding-window counts."""

import hashlib
import random
from collections import Counter

import pytest

from pageloom.llm import queries, suffix_index
from pageloom.llm.suffix_index import SuffixIndex
from pageloom.llm.suffixes import SuffixMatcher
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    encode_text,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import get_executed_plan


def brute_force_deduplicate_substrings(rows, min_length=400):
    """Yield each row's ID, size in bytes, number of removed spans and remaining bytes."""
    texts = [encode_text(row[1]) for row in rows]
    window_hashes = [
        [
            hash(text[start : start + min_length])
            for start in range(len(text) - min_length + 1)
        ]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for row, text, doc_hashes in zip(rows, texts, window_hashes):
        removal_mask = bytearray(len(text))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removal_mask[start : start + min_length] = b"\1" * min_length
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield row[0], len(text), (b"\0" + removal_mask).count(b"\0\1"), remaining_bytes


def collect_results(result_df):
    return sort_rows(
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept))
        for row in result_df.collect()
    )


def test_sample_matches_brute_force(spark, data_dir, sample):
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, data_dir)
    ) == sort_rows(
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            n_spans,
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        + (n_spans == 0, remaining_bytes.decode(errors="replace"))
        for doc_id, n_bytes, n_spans, remaining_bytes in brute_force_deduplicate_substrings(
            sample
        )
    )


def test_handles_boundary_lengths_periodic_texts_and_edge_cases(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=2000))
    texts = [
        f"<{letters[:400]}>",
        f"[{letters[:400]}]",
        f"<{letters[500:899]}>",
        f"[{letters[500:899]}]",
    ]
    texts += [
        letters[1000:1200],
        letters[1200:1400],
        letters[1000:1400],
        f"{letters[1500:]}-{letters[1500:]}",
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "z" * 70_000,
        "tick tock " * 90 + "end",
        "\0" * 399,
        "é" * 300 + "è",
        "ü" * 200,
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (100, apply_random_edits(generate_text("long", 40_000), 1, 500)),
    ]
    result = collect_results(
        suffix_index.remove_repeats(documents(spark, rows), n_batches=2)
    )
    assert result == sort_rows(brute_force_deduplicate_substrings(rows))
    assert {
        (0, 402, 1, b"<>"),
        (7, 1001, 2, b"-"),
        (8, 400, 0, b"x" * 400),
        (9, 401, 1, b""),
    } <= set(result)


def test_match_length_is_measured_in_bytes_not_words(spark, tmp_path):
    # Both synthetic passages have 60 words, but only the first reaches the 400-byte threshold.
    long, short = (
        " ".join(f"{prefix}{i:02}" for i in range(60)) for prefix in ("passage", "bit")
    )
    texts = [
        f"<{long}>",
        f"[{long}]",
        f"<{short}>",
        f"[{short}]",
        generate_text("clean", 300),
    ]
    documents(spark, enumerate(texts)).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, str(tmp_path)),
        "doc_id",
        "n_bytes",
        "n_removed",
    ) == [
        (0, 601, 599),
        (1, 601, 599),
        (2, 361, 0),
        (3, 361, 0),
        (4, len(encode_text(texts[4])), 0),
    ]


def test_report_includes_remaining_text_and_intact_flag(spark, tmp_path):
    # The texts are synthetic. "é" and "è" share their first UTF-8 byte, so the removed span ends mid-character.
    passage = generate_text("shared", 100)
    clean_text = generate_text("clean", 300)
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        passage,
        f"a{passage}é!",
        f"b{passage}è?",
        clean_text,
        "",
        None,
    ]
    documents(spark, enumerate(texts)).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.repeated_passages(spark, str(tmp_path))
    assert report_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "intact",
        "text",
    ]
    assert collect_sorted_tuples(report_df, "doc_id", "intact", "text") == [
        (0, False, "<>"),
        (1, False, "[]"),
        (2, False, ""),
        (3, False, "a\ufffd!"),
        (4, False, "b\ufffd?"),
        (5, True, clean_text),
        (6, True, ""),
        (7, True, ""),
    ]


def test_equal_sized_levels_merge_and_persist_after_reopening(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(suffix_index, "PIECES_PER_HEAD", 12)
    # With a two-character alphabet, many suffixes share a prefix (`head`), covering every way a match can end.
    rng = random.Random(1)
    matcher = SuffixMatcher(length=16, head=8)
    index_dir = str(tmp_path / "index")
    rows = [
        (doc_id, "".join(rng.choices("a\0", k=rng.randint(10, 90))))
        for doc_id in range(100)
    ]
    level_sizes = []
    for start in range(0, 100, 20):
        index = SuffixIndex(spark, index_dir, matcher, n_buckets=3 + start)
        index.add(documents(spark, rows[start : start + 20]))
        level_sizes.append(list(index.levels()))
    assert level_sizes == [[1], [2], [1, 2], [4], [1, 4]]
    assert collect_results(index.remove_repeats(documents(spark, rows))) == sort_rows(
        brute_force_deduplicate_substrings(rows, 16)
    )

    level_dfs = [index._level(batch) for batch in index.levels().values()]
    assert "Exchange" not in get_executed_plan(
        suffix_index._find_matching_suffixes(*level_dfs)
    ) + get_executed_plan(suffix_index._merge_suffix_arrays(*level_dfs))
    for file in level_dfs[1].inputFiles():
        heads = [row["head"] for row in spark.read.parquet(file).collect()]
        assert heads == sorted(set(heads))
    with pytest.raises(ValueError, match="was built with"):
        SuffixIndex(spark, index_dir)


def test_empty_input_returns_empty_result(spark):
    assert suffix_index.remove_repeats(documents(spark, []), n_batches=1).isEmpty()
