"""Document keys and whitespace tokenization."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"
KEY_DDL = f"key {_KEY_TYPE}"


def document_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids and sorts by id, nulls last.

    Only rows with the same id and the same text share a key.
    """
    # Keys read from Parquet have nullable fields. Cast to match, as a nullability mismatch adds a shuffle to joins.
    return F.expr(
        f"cast(struct(doc_id IS NULL, doc_id, xxhash64(text)) AS {_KEY_TYPE}) AS key"
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), "text")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``key`` and the full input ``row``, nested in a struct to avoid column name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words in text order. ``ids`` index into ``vocabulary`` and ``owners`` into the source texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words matching ``WORD_PATTERN``. Null text yields no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )
