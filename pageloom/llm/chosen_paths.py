"""Random trees for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node samples a few MinHash sketch positions and has one child per (position, token) pair.
Sampling is determined by a hash of the path so far, so sets can traverse the trees independently and still
land in the same node as every other set that follows the same path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pageloom.llm.batches import as_bytes, slice_by_bytes
from pageloom.llm.texts import split_words

N_TOKENS = 128

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# Expected number of children shared by a pair at the threshold. Above 1, shared paths can survive to any depth.
_SHARED_CHILDREN = 1.125
# Fraction of the false-negative budget allocated to sketch-based filtering. The rest goes to the trees.
_SCREENING_FRACTION = 0.01
_SHINGLE_BATCH_SIZE = 2048


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MIX
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MIX
    return values ^ (values >> np.uint64(31))


_SALTS = _mix_bits(np.arange(1, N_TOKENS + 1, dtype=np.uint64) * _STEP)
_PERMUTATION_MULTIPLIERS = (_SALTS.astype(np.uint32) | np.uint32(1))[:, None]


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes. Texts under ``shingle_size`` words form one shingle."""
    padding = shingle_size - 1
    for chunk in slice_by_bytes(texts):
        words = split_words(pc.ascii_lower(texts[chunk]))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(words.vocabulary)), np.uint64
        )
        # Zero-pad each text so that short texts still fill one shingle.
        padded = np.zeros(len(words.ids) + padding * len(words.counts), np.uint64)
        padded[np.arange(len(words.ids)) + padding * words.owners] = hashes[words.ids]
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(shingle_size):
            shingles = shingles * _STEP + padded[offset : offset + len(shingles)]
        start = 0
        for n_words in words.counts.tolist():
            sorted_hashes = np.sort(
                shingles[start : start + max(n_words - padding, min(n_words, 1))]
            )
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
            start += n_words + padding


def minhash_sketch(shingles: np.ndarray) -> bytes:
    """Compute the MinHash sketch of a non-empty set: a 16-bit token for each of ``N_TOKENS`` permutations."""

    def select_min_shingles(batch: np.ndarray) -> np.ndarray:
        return batch[
            (
                _PERMUTATION_MULTIPLIERS * (batch >> np.uint64(32)).astype(np.uint32)
            ).argmin(axis=1)
        ]

    while len(shingles) > _SHINGLE_BATCH_SIZE:
        starts = range(0, len(shingles), _SHINGLE_BATCH_SIZE)
        shingles = np.concatenate(
            [select_min_shingles(shingles[i : i + _SHINGLE_BATCH_SIZE]) for i in starts]
        )
    return _mix_bits(select_min_shingles(shingles) ^ _SALTS).astype("<u2").tobytes()


def sketches_to_matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode binary sketches into a matrix with one row per sketch."""
    return np.frombuffer(b"".join(sketches.to_pylist()), "<u2").reshape(-1, N_TOKENS)


@dataclass(frozen=True)
class ChosenPaths:
    """Similarity parameters and tree traversal for the chosen-path join.

    A pair exactly at the Jaccard ``threshold`` is found with a probability of about ``recall`` at any leaf
    depth. Recall is much higher for more similar pairs and for those in shallow leaves, which covers nearly all.
    A node becomes a leaf once fewer than ``leaf_size`` of its sets are not yet known to share a cluster.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.99
    leaf_size: int = 512

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.leaf_size > 1
        ):
            raise ValueError(f"Impossible settings: {self}")

    @property
    def branching(self) -> float:
        """The mean number of sketch positions sampled per node."""
        return _SHARED_CHILDREN / self.threshold

    @property
    def n_trees(self) -> int:
        """The number of trees needed for the target recall, given the probability that one tree misses a pair."""
        fraction, whole = math.modf(self.branching)
        miss_prob = 0.0
        for _ in range(500):
            miss_prob = (
                1
                - self.threshold
                + self.threshold
                * miss_prob**whole
                * (1 - fraction + fraction * miss_prob)
            )
        return math.ceil(
            math.log((1 - self.recall) * (1 - _SCREENING_FRACTION), miss_prob)
        )

    @property
    def min_equal_tokens(self) -> int:
        """The minimum number of matching sketch tokens. Pairs with fewer are almost certainly below the threshold."""
        binomial_pmf = (
            math.comb(N_TOKENS, n)
            * self.threshold**n
            * (1 - self.threshold) ** (N_TOKENS - n)
            for n in range(N_TOKENS)
        )
        return sum(
            cdf <= (1 - self.recall) * _SCREENING_FRACTION
            for cdf in accumulate(binomial_pmf)
        )

    def enter(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign rows to first-level nodes, using one sketch position per tree. Return row indices and node ids."""
        trees = np.arange(self.n_trees)
        nodes = _mix_bits(
            _mix_bits(trees.astype(np.uint64) + _STEP) ^ tokens[:, trees % N_TOKENS]
        )
        return np.repeat(np.arange(len(tokens)), len(trees)), nodes.ravel().view(
            np.int64
        )

    def descend(
        self, tokens: np.ndarray, rows: np.ndarray, nodes: np.ndarray, n_levels: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the given rows of ``tokens`` from their current nodes to all nodes they reach ``n_levels`` deeper."""
        nodes = nodes.view(np.uint64)
        for _ in range(n_levels):
            n_branches = np.floor(self.branching + _mix_bits(nodes) / 2.0**64)
            parents, branches = np.nonzero(
                np.arange(math.ceil(self.branching)) < n_branches[:, None]
            )
            branch_hashes = _mix_bits(
                nodes[parents] + (branches + 1).astype(np.uint64) * _STEP
            )
            rows = rows[parents]
            nodes = _mix_bits(
                branch_hashes ^ tokens[rows, branch_hashes % np.uint64(N_TOKENS)]
            )
        return rows, nodes.view(np.int64)
