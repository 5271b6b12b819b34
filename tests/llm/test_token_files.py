"""Round-trip tests for the Arrow token files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pageloom.llm import queries
from pageloom.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    read_token_files,
    write_token_files,
)
from pageloom.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

CHARACTERS = st.sampled_from(" \n\x0b\x1c\u0085\u00a0\u0301'sΣİa1") | st.characters(
    codec="utf-8"
)


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder.load(queries.TOKENIZER_FILE, end_id=1, by_word=True)


def test_sample_round_trips_through_token_files(spark, data_dir, sample, ids_of):
    ids_by_doc = {doc_id: [*ids_of(text), 1] for doc_id, text, _ in sorted(sample)}
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert sorted(
        collect_sorted_tuples(queries.token_file_contents(spark, data_dir))
    ) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, TOKEN_ID_DTYPE)))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]


@settings(deadline=None, max_examples=15)
@given(st.lists(st.text(CHARACTERS), min_size=30))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    actual = [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for _, encoded in encoder.encode([batch])
        for ids in encoded
    ]
    assert actual == [[*ids_of(text), 1] for text in texts]


def test_encodes_words_containing_separator(encoder, ids_of):
    ((_, encoded),) = encoder.encode(
        [pa.record_batch({"doc_id": [1], "text": ["a ~ b~ ~c ~~"]})]
    )
    assert np.frombuffer(encoded[0], TOKEN_ID_DTYPE).tolist() == [
        *ids_of("a ~ b~ ~c ~~"),
        1,
    ]


def test_edge_case_round_trip_and_zero_copy_random_access(
    spark, tmp_path, encoder, ids_of
):
    rows = make_edge_case_rows() + [(i, generate_text(i, i)) for i in range(40)]
    output_dir = tmp_path / "token files"
    layout = TokenFileLayout(sequence_length=16, batch_sequences=5, pad_id=9)
    manifest = (
        write_token_files(documents(spark, rows), str(output_dir), encoder, layout)
        .orderBy("start")
        .collect()
    )
    actual_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    ids = [np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() for row in actual_rows]
    assert sort_rows(zip((row.doc_id for row in actual_rows), ids)) == sort_rows(
        (row[0], [*ids_of(row[1]), 1]) for row in rows
    )
    assert [row.doc_id for row in actual_rows] == sorted(
        row[0] for row in rows if row[0] is not None
    ) + [None] * 3
    assert [row.start for row in actual_rows] == list(
        accumulate(map(len, ids[:-1]), initial=0)
    )

    token_stream = []
    for entry in manifest:
        with TokenFile(str(output_dir / entry.file)) as token_file:
            allocated_before = pa.total_allocated_bytes()
            sequences = [token_file[index] for index in range(len(token_file))]
            assert pa.total_allocated_bytes() <= allocated_before
            assert len(sequences) == entry.n_sequences and {
                len(tokens) for tokens, _ in sequences
            } == {16}
            tokens, mask = map(np.concatenate, zip(*sequences))
            assert mask[: entry.n_tokens].all() and set(tokens[~mask]) <= {9}
            token_stream += tokens[mask].tolist()
            with pytest.raises(IndexError):
                token_file[len(token_file)]
    assert token_stream == [token for doc_tokens in ids for token in doc_tokens]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(output_dir), encoder)


def test_whitespace_preserving_tokenizer_and_ids_above_16_bits(spark, tmp_path):
    with pytest.raises(ValueError, match="word by word"):
        DocumentEncoder.load("byte_bpe_50k.json", end_id=1, by_word=True)
    encoder = DocumentEncoder.load("byte_bpe_50k.json", end_id=70_000)
    text = " Two  spaces\n\nand more "
    write_token_files(documents(spark, [(1, text)]), str(tmp_path), encoder)
    *ids, end_id = np.frombuffer(
        read_token_files(spark, str(tmp_path)).first().ids, TOKEN_ID_DTYPE
    ).tolist()
    assert (Tokenizer.from_str(encoder.definition).decode(ids), end_id) == (
        text,
        70_000,
    )


def test_empty_input_writes_no_files(spark, tmp_path, encoder):
    assert write_token_files(documents(spark, []), str(tmp_path), encoder).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
