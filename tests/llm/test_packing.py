"""Test that packing preserves all tokens, respects capacity and uses a near-minimal number of sequences."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pageloom.llm import packing, queries
from pageloom.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)


def compute_expected_pieces(rows, tokenize, capacity=2048):
    for doc_id, text, *_ in rows:
        token_ids = np.array([*tokenize(text), 0], TOKEN_ID_DTYPE)
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            piece_token_ids = token_ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_token_ids), piece_token_ids.tobytes()


def count_sequences(placements, capacity):
    """Return the sequence count, asserting that (sequence_id, offset, length) rows are contiguous and fit capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_sample_packing_is_near_optimal(spark, data_dir, sample, ids_of):
    packed_df = queries.packed_pieces(spark, data_dir)
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in compute_expected_pieces(sample, ids_of)
    ]
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    min_sequences = math.ceil(sum(piece[3] for piece in expected) / 2048)
    assert (
        count_sequences(
            collect_sorted_tuples(packed_df, "sequence_id", "offset", "length"), 2048
        )
        <= 1.01 * min_sequences + 1
    )


def test_pairs_large_pieces_and_uses_best_fit_for_small_pieces():
    lengths = [70, 60, 55, 40, 35, 25, 10, 5, 30]
    assert packing.place(lengths, 100) == (
        [0, 1, 2, 1, 2, 3, 2, 3, 0],
        [0, 0, 0, 60, 55, 0, 90, 25, 70],
    )
    with pytest.raises(ValueError):
        packing.place([101], 100)


@given(st.lists(st.integers(11, 30), max_size=9))
def test_large_piece_matching_is_optimal(lengths):
    def compute_min_sequences(remaining):
        if not remaining:
            return 0
        first, *others = remaining
        remainders = (
            others[:i] + others[i + 1 :]
            for i, other in enumerate(others)
            if first + other <= 30
        )
        return 1 + min(map(compute_min_sequences, [others, *remainders]))

    assert count_sequences(
        zip(*packing.place(lengths, 30), lengths), 30
    ) == compute_min_sequences(lengths)


def test_assembles_edge_case_rows_across_pools_without_token_loss(spark, ids_of):
    rows = (
        make_edge_case_rows()
        + [(7, generate_text(7, 5))] * 150
        + [(i, generate_text(i, i)) for i in range(100)]
    )
    pieces_df = packing.split_into_pieces(
        documents(spark, rows),
        DocumentEncoder.load(queries.TOKENIZER_FILE, end_id=0),
        128,
    )
    packed_df = packing.pack(
        pieces_df.selectExpr("*", "'x' AS offset", "'x' AS serial"),
        128,
        pool_pieces=100,
    )
    assert collect_sorted_tuples(packed_df, *pieces_df.columns) == sort_rows(
        compute_expected_pieces(rows, ids_of, 128)
    )
    assert packed_df.filter("serial != 'x'").isEmpty()
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert count_sequences(
        collect_sorted_tuples(packed_df, "sequence_id", "offset", "length"), 128
    ) == len(sequences)
    assert all(
        sequences[row.sequence_id].startswith(
            row.ids, row.offset * TOKEN_ID_DTYPE.itemsize
        )
        for row in packed_df.collect()
    )
    placement_cols = ("doc_id", "piece", "length", "sequence_id", "offset")
    assert collect_sorted_tuples(
        packing.pack(pieces_df.repartition(7), 128, pool_pieces=100), *placement_cols
    ) == collect_sorted_tuples(packed_df, *placement_cols)


@pytest.mark.parametrize(("pool_pieces", "most_repeats"), [(200, 0), (600, 5)])
def test_document_copies_rarely_share_a_sequence(spark, pool_pieces, most_repeats):
    duplicated_df = spark.range(600).selectExpr(
        "id DIV 3 AS doc_id", "0 AS piece", "50L AS length"
    )
    copy_counts_df = (
        packing.pack(duplicated_df, 100, pool_pieces)
        .groupBy("sequence_id", "doc_id")
        .count()
    )
    assert copy_counts_df.filter("count > 1").count() <= most_repeats


def test_piece_lengths_are_evenly_distributed_across_pools(spark):
    pieces_df = spark.range(1200).selectExpr(
        "id AS doc_id", "0 AS piece", "array(35, 40, 60, 65)[id % 4] AS length"
    )
    packed_df = packing.pack(pieces_df, 100, pool_pieces=40)
    assert (
        count_sequences(
            collect_sorted_tuples(packed_df, "sequence_id", "offset", "length"), 100
        )
        == 600
    )


def test_empty_input_returns_empty_result(spark):
    assert packing.pack(queries.pieces_with_checksums(documents(spark, []))).isEmpty()
