"""Deduplicate blocks of lines across a corpus using overlapping chunks.

A chunk starts at every line, so a duplicate block is fully covered by duplicate chunks regardless of the
surrounding text. Chunks are counted by digest, and only those with a duplicate digest are read again and
compared byte for byte.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.llm.batches import as_bytes, slice_by_bytes
from pageloom.llm.spans import remove_spans, with_content
from pageloom.llm.texts import KEY_DDL, keyed_rows, keyed_texts
from pageloom.session import materialize


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk text with a sliding window of ``min_lines`` lines, the shortest block that can be removed.

    Blank lines do not count toward the window but are included in a chunk's bytes. Shorter texts have no chunks.
    """

    min_lines: int = 2

    def __post_init__(self) -> None:
        if self.min_lines < 2:
            raise ValueError(f"Impossible settings: {self}")

    def chunks(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield each chunk's byte range, from its first non-blank line to its last, excluding the final newline."""
        line_starts = deque(maxlen=self.min_lines)
        offset = 0
        for line in text.split(b"\n"):
            if line.strip():
                line_starts.append(offset)
                if len(line_starts) == self.min_lines:
                    yield line_starts[0], offset + len(line)
            offset += len(line) + 1


def dedup_lines(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks and return ``doc_id, text, n_lines, n_removed_lines, n_removed_chunks`` per input row.

    Lines are split on ``\\n``. Of identical chunks, within or across documents, only the first occurrence in the
    document with the smallest id is kept. A line shared by overlapping chunks is removed if any of them is, and is
    counted once. The first occurrence of a non-blank line is always kept, and single lines are never removed on
    their own.

    Null and empty texts are unchanged, and long texts are not truncated. Null ids sort last, and ties between
    equal ids are broken by a hash of the text. Rows with the same id and text are treated as one document
    and get identical results. Empty input gives empty output. Other columns are ignored.
    """
    texts = keyed_texts(docs)
    cleaned = _with_cleaned_text(texts, texts, "text", chunking)
    return cleaned.withColumn(
        "n_kept_lines", F.expr("regexp_count(string(kept), '\\n')")
    ).selectExpr(
        "key.doc_id",
        "cleaned AS text",
        "bigint(coalesce(regexp_count(text, '\\n') + 1, 0)) AS n_lines",
        "bigint(if(spans IS NULL, 0, regexp_count(text, '\\n') + 1 - n_kept_lines)) AS n_removed_lines",
        "bigint(coalesce(array_size(spans), 0)) AS n_removed_chunks",
    )


def drop_repeated_lines(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate text as in ``dedup_lines``, preserving all columns and dropping documents that become blank."""
    cleaned = _with_cleaned_text(
        keyed_rows(docs), keyed_texts(docs), "row.text", chunking
    )
    remaining = cleaned.filter(F.col("spans").isNull() | F.col("cleaned").rlike(r"\S"))
    return remaining.select(
        F.col("row").withField("text", F.col("cleaned")).alias("row")
    ).select("row.*")


def _with_cleaned_text(
    df: DataFrame, texts: DataFrame, text: str, chunking: ChunkingConfig
) -> DataFrame:
    """Add the duplicate ``spans``, the remaining lines (``kept``) and the ``cleaned`` text to keyed rows."""
    with_spans = df.join(_find_duplicate_spans(texts, chunking), "key", "left")
    # Append a newline so every chunk has a trailing one to remove. Texts without duplicates stay in the JVM.
    terminated_text = F.expr(f"if(spans IS NULL, NULL, concat({text}, '\\n'))")
    deduplicated = with_spans.withColumn(
        "kept", remove_spans(terminated_text, F.col("spans")).kept
    )
    return deduplicated.withColumn(
        "cleaned",
        F.expr(f"if(spans IS NULL, {text}, string(left(kept, length(kept) - 1)))"),
    )


def _find_duplicate_spans(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    schema = f"{KEY_DDL}, start bigint, end bigint, digest bigint"
    chunks = materialize(texts.mapInArrow(partial(_list_chunks, chunking), schema))
    duplicate_digests = materialize(
        chunks.groupBy("digest").count().filter("count > 1")
    )
    candidates = with_content(
        chunks.join(duplicate_digests, "digest", "left_semi"), texts
    )
    # Group by content so that hash collisions are not treated as duplicates.
    first_occurrences = candidates.groupBy("content").agg(
        F.expr("min(digest) AS digest"), F.expr("min(struct(key, start)) AS first")
    )
    duplicates = candidates.join(first_occurrences, ["digest", "content"]).filter(
        "struct(key, start) != first"
    )
    return duplicates.groupBy("key").agg(
        F.expr("sort_array(collect_list(struct(start, end + 1 AS end))) AS spans")
    )


def _digest(chunk: bytes) -> int:
    return xxhash.xxh3_64_intdigest(chunk) >> 1


def _list_chunks(
    chunking: ChunkingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sub_batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        chunks = [
            (row_index, start, end, _digest(text[start:end]))
            for row_index, text in enumerate(as_bytes(sub_batch["text"]))
            for start, end in chunking.chunks(text)
        ]
        if chunks:
            row_indices, *columns = map(pa.array, zip(*chunks))
            yield pa.record_batch(
                [sub_batch["key"].take(row_indices), *columns],
                ["key", "start", "end", "digest"],
            )
