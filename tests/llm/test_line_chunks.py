"""Test line chunk deduplication against a brute-force scan of the corpus."""

import random
from itertools import combinations, product

import pytest

from pageloom.llm import line_chunks, queries
from pageloom.llm.line_chunks import ChunkingConfig
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    encode_text,
    has_extras,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import collect_rows

FOOTER = generate_text("footer", 360)


def brute_force_deduplicate_chunks(rows):
    seen = set()
    for doc_id, text, *_ in sorted(rows):
        content, removed, n_removed_chunks = encode_text(text), set(), 0
        for start, end in ChunkingConfig().chunks(content):
            if content[start:end] in seen:
                removed |= set(
                    range(
                        content.count(b"\n", 0, start), content.count(b"\n", 0, end) + 1
                    )
                )
                n_removed_chunks += 1
            seen.add(content[start:end])
        lines = [] if text is None else text.split("\n")
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, deduped_text, len(lines), len(removed), n_removed_chunks


def remove_repeated_blocks(rows, min_lines):
    """Remove duplicate line blocks by checking every block of every length, independently of the chunking logic."""
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for first, last in combinations(range(len(non_blank_indices)), 2):
            block_indices = range(non_blank_indices[first], non_blank_indices[last] + 1)
            block = tuple(lines[i] for i in block_indices)
            if last - first + 1 >= min_lines and block in seen:
                removed.update(block_indices)
            seen.add(block)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


def test_sample_matches_brute_force(spark, data_dir, sample):
    assert collect_sorted_tuples(
        queries.deduplicated_lines(spark, data_dir)
    ) == sort_rows(brute_force_deduplicate_chunks(sample))


def test_chunk_boundaries_are_shift_resistant():
    def get_chunks(text):
        return {
            encode_text(text)[start:end]
            for start, end in ChunkingConfig().chunks(encode_text(text))
        }

    footer_chunks = get_chunks(FOOTER)
    assert len(footer_chunks) >= 8 and all(b"\n" in chunk for chunk in footer_chunks)
    for n_lines in range(1, 20):
        assert (
            len(
                footer_chunks
                - get_chunks(f"{generate_text(n_lines, 12 * n_lines)}\n{FOOTER}")
            )
            <= 3
        )


def test_removes_exact_duplicates_entirely(spark):
    originals = [
        (n_lines, generate_text(n_lines, 12 * n_lines)) for n_lines in range(2, 40)
    ]
    docs_df = documents(
        spark, [*originals, *((100 + n_lines, text) for n_lines, text in originals)]
    )
    unchanged = [(n_lines, text, 0) for n_lines, text in originals]
    emptied = [(100 + n_lines, "", n_lines) for n_lines, _ in originals]
    assert collect_sorted_tuples(
        line_chunks.dedup_lines(docs_df), "doc_id", "text", "n_removed_lines"
    ) == sort_rows(unchanged + emptied)
    assert collect_sorted_tuples(
        line_chunks.drop_repeated_lines(docs_df), "doc_id", "text"
    ) == sort_rows(originals)


def test_removes_short_duplicate_blocks_regardless_of_context(spark):
    blocks = {n_lines: generate_text(n_lines, 12 * n_lines) for n_lines in range(2, 6)}
    rows = list(blocks.items())
    expected = list(blocks.items())
    for doc_id, (block, n_prefix_lines) in enumerate(
        product(blocks.values(), range(1, 7)), 100
    ):
        prefix = generate_text(("before", doc_id), 12 * n_prefix_lines)
        suffix = generate_text(("after", doc_id), 36)
        rows.append((doc_id, f"{prefix}\n{block}\n{suffix}"))
        expected.append((doc_id, f"{prefix}\n{suffix}"))
    assert collect_sorted_tuples(
        line_chunks.dedup_lines(documents(spark, rows)), "doc_id", "text"
    ) == sort_rows(expected)


@pytest.mark.parametrize("min_lines", [2, 3])
def test_removes_all_duplicate_blocks_and_preserves_other_lines(spark, min_lines):
    rng = random.Random(0)
    lines = ["", " ", *"abcdefghé"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for doc_id in range(200)
    ]
    rows += [(200, "x\nx\nx\nx"), (201, "y\nz\ny\nz\ny")]
    result_df = line_chunks.dedup_lines(
        documents(spark, rows), ChunkingConfig(min_lines)
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "text", "n_removed_lines"
    ) == sort_rows(remove_repeated_blocks(rows, min_lines))


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_digest", lambda chunk: 7)
    rows = [
        (1, "a\nb"),
        (2, "a\nc"),
        (3, "a\nb"),
        (4, "a"),
        (5, "a"),
        (6, "a\n\n"),
        (7, "\na\nb\n"),
        (8, "a\nb\r"),
    ]
    result = collect_sorted_tuples(
        line_chunks.dedup_lines(documents(spark, rows)), "doc_id", "text"
    )
    assert result == sorted((dict(rows) | {3: "", 7: "\n"}).items())


def test_keeps_only_first_occurrence_of_frequent_block(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 12 * (doc_id % 5))}\n{FOOTER}\n{FOOTER}")
        for doc_id in range(300)
    ]
    result = collect_sorted_tuples(line_chunks.dedup_lines(documents(spark, rows)))
    assert result == sort_rows(brute_force_deduplicate_chunks(rows))
    assert [
        row[0]
        for row in result
        for line in row[1].split("\n")
        if line == FOOTER.split("\n")[15]
    ] == [0]


def test_preserves_edge_case_rows_and_drops_emptied_documents(spark):
    duplicates = [(None, generate_text("twin", 90)), (9100, generate_text("twin", 90))]
    residual_rows = [
        (doc_id, text)
        for doc_id, _ in duplicates
        if (text := list(brute_force_deduplicate_chunks([duplicates[1]] * 2))[1][1])
    ]
    docs_df = documents(
        spark, [*make_edge_case_rows(), *duplicates, (1, "a\nb"), (2, "a\nb")]
    )
    deduped_rows = collect_rows(line_chunks.drop_repeated_lines(docs_df))
    assert sort_rows((row["doc_id"], row["text"]) for row in deduped_rows) == sort_rows(
        [*make_edge_case_rows(), *residual_rows, (1, "a\nb")]
    )
    assert all(map(has_extras, deduped_rows))
    assert line_chunks.dedup_lines(docs_df).count() == docs_df.count()


def test_empty_input_returns_empty_result(spark):
    assert line_chunks.dedup_lines(documents(spark, [])).isEmpty()
