"""Document tokenization. Token ids are serialized between Spark and Python as little-endian uint32 bytes."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pageloom.llm.batches import MEGABYTE, as_bytes, slice_by_bytes
from pageloom.llm.texts import split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 1_000_000
_WORD_BATCH_SIZE = 200
_SEPARATOR = b" ~ "
_PROBE_TEXT = b" It's  one\ttwo,\n\n34 five.\r\nSix "


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes documents with a ``tokenizers`` tokenizer and appends an end-of-document token to each.

    The definition is serialized with each task, so executors need no tokenizer file. Set ``by_word`` if the tokenizer drops
    whitespace and encodes words independently. Each distinct word is then cached, which gives the same ids faster.
    """

    definition: str
    end_id: int
    by_word: bool = False
    memory: Broadcast[dict[bytes, bytes]] | None = None

    @classmethod
    def load(
        cls, name: str, end_id: int, by_word: bool = False, folder: str | None = None
    ) -> DocumentEncoder:
        """Load a tokenizer JSON file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        encoder = cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
            by_word,
        )
        if by_word:
            encoded_text, *encoded_words = _encode(
                encoder._tokenizer(), [_PROBE_TEXT, *_PROBE_TEXT.split()]
            )
            if encoded_text != b"".join(encoded_words):
                raise ValueError(
                    f"{name} encodes white space, so it cannot be applied word by word."
                )
        return encoder

    def for_job(self, spark: SparkSession) -> DocumentEncoder:
        """Return a copy that caches words across tasks. Each Python worker populates its own copy of the broadcast."""
        return replace(self, memory=spark.sparkContext.broadcast({}))

    def largest_id(self) -> int:
        return max(self.end_id, *self._tokenizer().get_vocab().values())

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, list[bytes]]]:
        """Yield the ``doc_id`` values and tokenized ``text`` for each chunk of rows. Null text is treated as empty."""
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        cache = self.memory.value if self.memory else {}
        tokenizer = None
        end_token = struct.pack("<I", self.end_id)
        chunk_bytes = 2 * MEGABYTE if self.by_word else MEGABYTE // 4
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], chunk_bytes)
        ):
            tokenizer = tokenizer or self._tokenizer()
            texts = chunk["text"]
            encoded = (
                _encode_by_word(tokenizer, texts, cache)
                if self.by_word
                else _encode(tokenizer, as_bytes(texts))
            )
            yield chunk["doc_id"], [token_ids + end_token for token_ids in encoded]

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _encode(tokenizer: Tokenizer, texts: Sequence[bytes]) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(
        [text.decode(errors="replace") for text in texts], add_special_tokens=False
    )
    return [struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings]


def _encode_words(tokenizer: Tokenizer, words: Sequence[bytes]) -> list[bytes]:
    """Encode words as one delimited string for speed, or individually if the separator token is ambiguous."""
    separator, joined = _encode(tokenizer, [_SEPARATOR, _SEPARATOR.join(words)])
    split_indices = np.flatnonzero(
        np.frombuffer(joined, TOKEN_ID_DTYPE)
        == int.from_bytes(separator[: TOKEN_ID_DTYPE.itemsize], "little")
    )
    if (
        len(separator) != TOKEN_ID_DTYPE.itemsize
        or len(split_indices) != len(words) - 1
    ):
        return _encode(tokenizer, words)
    byte_offsets = [
        -TOKEN_ID_DTYPE.itemsize,
        *(split_indices * TOKEN_ID_DTYPE.itemsize).tolist(),
        len(joined),
    ]
    return [
        joined[start + TOKEN_ID_DTYPE.itemsize : end]
        for start, end in pairwise(byte_offsets)
    ]


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict[bytes, bytes]
) -> list[bytes]:
    if len(cache) > _MAX_CACHED_WORDS:
        cache.clear()
    words = split_words(texts)
    cached_ids = pa.array(
        list(map(cache.get, as_bytes(words.vocabulary))), pa.large_binary()
    )
    cache_misses = as_bytes(words.vocabulary.filter(cached_ids.is_null()))
    encoded = []
    for start in range(0, len(cache_misses), _WORD_BATCH_SIZE):
        encoded += _encode_words(
            tokenizer, cache_misses[start : start + _WORD_BATCH_SIZE]
        )
    cache.update(zip(cache_misses, encoded))
    token_ids = pc.replace_with_mask(
        cached_ids, cached_ids.is_null(), pa.array(encoded, pa.large_binary())
    ).take(words.ids)
    token_ids_by_text = pa.LargeListArray.from_arrays(
        np.append(0, np.cumsum(words.counts)), token_ids
    )
    return pc.binary_join(
        token_ids_by_text, pa.scalar(b"", pa.large_binary())
    ).to_pylist()
