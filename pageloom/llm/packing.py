"""Bin-pack documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

A sequence holds at most two *large* pieces (over a third of the capacity), so placing them is a matching
problem, solved by pairing the largest piece with the largest one that still fits. The smaller pieces are then
placed using best-fit decreasing.

Pieces are sorted by length and distributed round-robin into bounded pools that are packed independently. Each pool
therefore has the length distribution of the whole corpus, so partitioning costs little packing efficiency, and
copies of an upsampled document go to different pools instead of ending up adjacent in one sequence.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.llm.running_totals import with_running_total
from pageloom.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from pageloom.session import materialize

SEQUENCE_CAPACITY = 2048
PIECES_PER_POOL = 100_000


def split_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize documents into pieces with the columns ``doc_id, piece, start, length, ids``.

    Only documents longer than ``capacity`` are split, into full pieces plus a remainder. A null or empty text
    yields one piece containing the end token id. Every row counts as a document, even with a null or duplicate
    id. Other columns are ignored.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    split_batches = partial(_cut, encoder.for_job(docs.sparkSession), capacity)
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        split_batches, schema
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` within it to rows with ``doc_id, piece, length``.

    Every row, including duplicates, is placed exactly once. Input columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are overwritten. A null length counts as 0, and a length above the capacity
    is an error. Ties are broken by hash, so results are deterministic regardless of partitioning. Empty input gives
    empty output.
    """
    indexed = materialize(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
        )
    )
    lengths = indexed.selectExpr(
        "xxhash64(row.doc_id, row.piece) AS lot",
        "bigint(coalesce(row.length, 0)) AS length",
        "serial",
        "1 AS one",
    )
    ranked = with_running_total(lengths, ["length", "lot", "serial"], "one", "rank")
    n_pools = max(1, math.ceil(indexed.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("turn")
        sequences, offsets = place(pool["length"].to_pylist(), capacity)
        # A pool never has more sequences than pieces, so its ranks can be reused as sequence ids.
        return pa.table(
            {
                "serial": pool["serial"],
                "sequence_id": pool["rank"].take(sequences),
                "offset": offsets,
            }
        )

    pooled = ranked.selectExpr(
        "serial",
        "length",
        "rank",
        f"rank % {n_pools} AS pool",
        "xxhash64(rank) AS turn",
    )
    assignments = pooled.groupBy("pool").applyInArrow(
        pack_pool, "serial bigint, sequence_id bigint, offset bigint"
    )
    packed = indexed.join(assignments, "serial")
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return packed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, concatenated ``ids``, and the pieces' ``doc_ids, offsets``."""
    parts = packed.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    ids_expr = "aggregate(parts.ids, binary(''), (joined, part) -> concat(joined, part)) AS ids"
    return parts.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def place(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin-pack one pool and return each piece's zero-based sequence index and offset."""
    if not all(0 <= length <= capacity for length in lengths):
        raise ValueError(f"Pieces must have from 0 to {capacity} tokens.")
    sequences = [0] * len(lengths)
    offsets = [0] * len(lengths)
    used_tokens = []

    def assign_piece(piece: int, sequence: int | None) -> int:
        if sequence is None:
            sequence = len(used_tokens)
            used_tokens.append(0)
        sequences[piece], offsets[piece] = sequence, used_tokens[sequence]
        used_tokens[sequence] += lengths[piece]
        return sequence

    large_pieces = _SizeIndex()
    small_pieces = _SizeIndex()
    free_space = _SizeIndex()
    for piece, length in enumerate(lengths):
        (large_pieces if 3 * length > capacity else small_pieces).add(length, piece)
    while (piece := large_pieces.take_at_most(capacity)) is not None:
        sequence = assign_piece(piece, None)
        if (
            second_piece := large_pieces.take_at_most(capacity - used_tokens[sequence])
        ) is not None:
            assign_piece(second_piece, sequence)
        free_space.add(capacity - used_tokens[sequence], sequence)
    while (piece := small_pieces.take_at_most(capacity)) is not None:
        sequence = assign_piece(piece, free_space.take_at_least(lengths[piece]))
        free_space.add(capacity - used_tokens[sequence], sequence)
    return sequences, offsets


class _SizeIndex:
    """Integer ids indexed by size, supporting removal of the closest entry at or below, or at or above, a size."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._numbers: dict[int, list[int]] = defaultdict(list)

    def add(self, size: int, item_id: int) -> None:
        if not self._numbers[size]:
            insort(self._sizes, size)
        self._numbers[size].append(item_id)

    def take_at_most(self, size: int) -> int | None:
        return self._take(bisect_right(self._sizes, size) - 1)

    def take_at_least(self, size: int) -> int | None:
        return self._take(bisect_left(self._sizes, size))

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        item_ids = self._numbers[self._sizes[index]]
        if len(item_ids) == 1:
            del self._sizes[index]
        return item_ids.pop()


def _cut(
    encoder: DocumentEncoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bytes_per_piece = capacity * TOKEN_ID_DTYPE.itemsize
    for doc_ids, encoded_docs in encoder.encode(batches):
        doc_indices, piece_indices, pieces = zip(
            *(
                (
                    doc_index,
                    start // bytes_per_piece,
                    ids[start : start + bytes_per_piece],
                )
                for doc_index, ids in enumerate(encoded_docs)
                for start in range(0, len(ids), bytes_per_piece)
            )
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(list(doc_indices)),
                "piece": pa.array(piece_indices, pa.int32()),
                "start": [piece_index * capacity for piece_index in piece_indices],
                "length": [len(piece) // TOKEN_ID_DTYPE.itemsize for piece in pieces],
                "ids": pa.array(pieces, pa.binary()),
            }
        )
