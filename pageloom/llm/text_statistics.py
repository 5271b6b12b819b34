"""Document-level text statistics and the features derived from them for quality models."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pageloom.llm.batches import MEGABYTE, as_bytes, slice_by_bytes
from pageloom.llm.texts import split_words

SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = ".!?"

# Byte values counted for each character class. In UTF-8, a character begins at any byte outside 0x80-0xBF.
_BYTE_CLASSES = {
    "word_chars": bytes(
        {*range(0x80), *range(0xC0, 0x100)} - {*string.whitespace.encode()}
    ),
    "n_symbols": SYMBOLS.encode(),
    "n_digits": string.digits.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_sentence_marks": SENTENCE_MARKS.encode(),
    "n_other_marks": bytes(
        {*string.punctuation.encode()} - {*(SYMBOLS + SENTENCE_MARKS).encode()}
    ),
}
COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_BYTE_CLASSES,
)

# Feature name -> (numerator column, denominator column).
_SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "sentence_mark_share": ("n_sentence_marks", "word_chars"),
    "other_mark_share": ("n_other_marks", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
}
FEATURES = ("length", *_RATIOS, *_SHARES)


def features(text: Column) -> Column:
    """Compute ``FEATURES`` as an array column. Null text is treated as empty."""

    def extract_features(texts: pa.Array) -> pa.Array:
        vectors = pa.FixedSizeListArray.from_arrays(
            feature_matrix(compute_text_counts(texts)).ravel(), len(FEATURES)
        )
        return vectors.cast(pa.list_(pa.float64()))

    return F.arrow_udf(extract_features, "array<double>")(text)


def counts_and_score(text: Column, model: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Return a struct of ``COUNT_COLUMNS`` and the model's ``score`` on the features, in a single pass over the text."""

    def score_batch(texts: pa.Array) -> pa.Array:
        counts = compute_text_counts(texts)
        return pa.StructArray.from_arrays(
            [*counts.values(), model(feature_matrix(counts))], [*counts, "score"]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on its result.
    counts_ddl = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    return F.arrow_udf(score_batch, f"{counts_ddl}, score double").asNondeterministic()(
        text
    )


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` for each text."""
    counts_by_chunk = [
        _count_words(texts[row_slice]) | _count_bytes(texts[row_slice])
        for row_slice in slice_by_bytes(texts, MEGABYTE // 4)
    ]
    return {
        name: np.concatenate([counts[name] for counts in counts_by_chunk])
        for name in COUNT_COLUMNS
    }


def feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Apply log1p to sizes and the arcsine square root to proportions, giving finite features that are closer to normal."""
    ratios = [
        np.log1p(counts[num] / np.maximum(counts[denom], 1))
        for num, denom in _RATIOS.values()
    ]
    shares = [
        np.arcsin(np.sqrt(counts[num] / np.maximum(counts[denom], 1)))
        for num, denom in _SHARES.values()
    ]
    return np.column_stack([np.log1p(counts["n_words"]), *ratios, *shares])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)

    def extend_ngrams(prefix_ids: np.ndarray, next_word_ids: np.ndarray) -> np.ndarray:
        """Assign an id to each distinct (prefix, next word) pair. Dictionary encoding avoids hash collisions."""
        return (
            pa.array(prefix_ids * len(words.vocabulary) + next_word_ids)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(int)
        )

    unigram_ids = extend_ngrams(words.owners, words.ids)
    trigram_ids = extend_ngrams(
        extend_ngrams(unigram_ids[:-2], words.ids[1:-1]), words.ids[2:]
    )
    trigram_starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    repeat_starts = trigram_starts[
        np.bincount(trigram_ids[trigram_starts])[trigram_ids[trigram_starts]] > 1
    ]
    in_repeated_trigram = np.zeros(len(unigram_ids), bool)
    in_repeated_trigram[repeat_starts[:, None] + np.arange(3)] = True

    frequencies = np.bincount(unigram_ids)
    text_indices = np.zeros(len(frequencies), int)
    text_indices[unigram_ids] = words.owners
    n_top_word = np.zeros(len(texts), int)
    np.maximum.at(n_top_word, text_indices, frequencies)
    return {
        "n_words": words.counts,
        "n_distinct_words": np.bincount(text_indices, minlength=len(texts)),
        "n_top_word": n_top_word,
        "n_repeat_words": np.bincount(
            words.owners[in_repeated_trigram], minlength=len(texts)
        ),
    }


def _count_bytes(texts: pa.Array) -> dict[str, np.ndarray]:
    contents = as_bytes(texts)
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in contents]
    )
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in contents
    ]
    return {
        "n_lines": np.array([len(lines) for lines in lines_by_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text]
        ),
        **{
            name: histograms[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
    }
