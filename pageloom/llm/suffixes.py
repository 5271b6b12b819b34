"""Minimizer-based suffix sampling and duplicate substring matching.

A *window* is a substring of the match length. Each window selects one position, its minimizer, based only on
its own bytes, so identical windows select suffixes with the same fixed-length prefix, or *head*. Indexing only
the sampled suffixes, about one in 170, therefore misses no matches. Windows that select the same suffix are
consecutive, and the byte range they cover is that suffix's *piece*.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

# An odd multiplier that mixes eight input bytes into the high bits of the hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 24) - 1)
_WINDOW_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SuffixMatcher:
    """Matches duplicate substrings of at least ``length`` bytes. Suffix arrays are sorted on the first ``head`` bytes."""

    length: int = 400
    head: int = 64

    def __post_init__(self) -> None:
        if not 8 <= self.head < self.length:
            raise ValueError(
                "The head must be at least 8 bytes, and shorter than a match."
            )

    def suffixes(self, text: bytes) -> list[list]:
        """Return ``head, digest, start, lead, size, run`` for each sampled suffix.

        Its piece covers ``size`` bytes from ``start``, of which ``lead`` precede the suffix. Consecutive identical
        pieces, as in periodic text, are collapsed into the first, and ``run`` is the number of extra bytes they cover.
        """
        records, previous_piece = [], None
        for start, position, end in self._pieces(text):
            if (piece := text[start:end]) == previous_piece:
                records[-1][-1] = start - records[-1][2]
            else:
                head = text[position : position + self.head]
                records.append(
                    [
                        head,
                        xxhash.xxh3_64_intdigest(piece) >> 1,
                        start,
                        position - start,
                        end - start,
                        0,
                    ]
                )
            previous_piece = piece
        return records

    def repeats(
        self, pieces: Sequence[bytes], suffix_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of pieces that share a window with another, and the start and end offsets of the matches.

        The suffixes and their reversed left contexts are each sorted to full depth. Two windows that start
        the same distance before their suffixes are equal if they share an LCP interval in both sort orders.
        """
        max_shift = self.length - self.head
        pieces_with_offsets = list(zip(pieces, suffix_offsets.tolist()))
        right_ranks, right_lcp = _compute_ranks_and_lcp(
            [piece[offset:] for piece, offset in pieces_with_offsets], self.length
        )
        left_ranks, left_lcp = _compute_ranks_and_lcp(
            [piece[:offset][::-1] for piece, offset in pieces_with_offsets], max_shift
        )
        min_shifts = (
            suffix_offsets + self.length - np.array([len(piece) for piece in pieces])
        )
        starts = np.zeros(len(pieces), np.int64)
        ends = np.zeros(len(pieces), np.int64)
        for shift in range(max_shift + 1):
            indices = np.flatnonzero((min_shifts <= shift) & (shift <= suffix_offsets))
            right_intervals = np.cumsum(right_lcp < self.length - shift)[
                right_ranks[indices]
            ]
            left_intervals = np.cumsum(left_lcp < shift)[left_ranks[indices]]
            _, window_ids, counts = np.unique(
                right_intervals * (len(pieces) + 1) + left_intervals,
                return_inverse=True,
                return_counts=True,
            )
            indices = indices[counts[window_ids] > 1]
            starts[indices] = suffix_offsets[indices] - shift
            ends[indices] = np.maximum(ends[indices], starts[indices] + self.length)
        indices = np.flatnonzero(ends)
        return indices, starts[indices], ends[indices]

    def _pieces(self, text: bytes) -> Iterator[list[int]]:
        """Yield the start, minimizer position and end of each piece."""
        n_windows = len(text) - self.length + 1
        n_candidates = self.length - self.head + 1
        for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE):
            n_positions = (
                min(n_windows - batch_start, _WINDOW_BATCH_SIZE) + n_candidates - 1
            )
            shingles = np.ndarray(n_positions, "<u8", text, batch_start, strides=(1,))
            minimizers = (shingles * _HASH_MULTIPLIER) & ~_POSITION_MASK | np.arange(
                n_positions, dtype=np.uint64
            )
            width = 1
            while step := min(width, n_candidates - width):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                width = width + step
            bounds = np.flatnonzero(
                np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
            )
            positions = (minimizers[bounds[:-1]] & _POSITION_MASK).astype(np.int64)
            yield from (
                batch_start
                + np.column_stack(
                    [bounds[:-1], positions, bounds[1:] - 1 + self.length]
                )
            ).tolist()


def _compute_ranks_and_lcp(
    strings: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's sort rank and, in sorted order, its longest common prefix (LCP) length with its predecessor."""
    padded = np.array(strings, f"S{width}")
    order = np.argsort(padded, kind="stable")
    sorted_bytes = padded[order].view(np.uint8).reshape(-1, width)
    mismatches = sorted_bytes[1:] != sorted_bytes[:-1]
    return np.argsort(order), np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    )
