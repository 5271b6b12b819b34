"""Find groups of near-duplicate documents with a Chosen Path set similarity join on word shingles.

1. Documents with the same shingle set collapse into one *point*, so exact duplicates add no further cost.
2. Points descend a few levels of independent trees. Most share no node with another point and are pruned.
3. Oversized nodes are split into random buckets for comparison, which connects most of a large cluster of near
   duplicates at linear cost. Nodes that still hold many unconnected points keep branching.
4. In each leaf, all pairs that are not yet connected are compared by their MinHash sketches, tile by tile.
5. Candidate pairs are verified on their full shingle sets. Each point is assigned a bucket (``room``) by its
   component or its largest node. A text is shuffled once per bucket in which it has candidates, not once per pair.

Within a bucket, *hosts* (``is_host``) form the in-memory build side, and the other points are streamed as probes.
Tasks emit only spanning edges, and no step collects an entire node or group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.llm.batches import find_equal_runs, rebatch_by_key
from pageloom.llm.chosen_paths import (
    ChosenPaths,
    shingle_sets,
    minhash_sketch,
    sketches_to_matrix,
)
from pageloom.llm.texts import KEY_DDL, keyed_rows, keyed_texts
from pageloom.llm.tiles import replicate_to_tiles, merge_roots
from pageloom.operators.components import component_roots, with_component
from pageloom.session import checkpoint, checkpoint_and_measure, materialize
from pageloom.sources.scratch import ScratchFolder

LEVELS_PER_PASS = 3
# Nodes that are still oversized after this many passes become leaves anyway, at the cost of more tiles.
MAX_PASSES = 12
ROOM_SHINGLES = 1 << 18
MAX_BUCKET_POINTS = 256

_MIN_POINT_WEIGHT = ROOM_SHINGLES // MAX_BUCKET_POINTS
_SKETCH_BATCH_SIZE = 32
_SHARED_SHINGLE_BATCH_SIZE = 4096


def find_near_duplicates(
    docs: DataFrame, trees: ChosenPaths = ChosenPaths()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` (the group's smallest id) and ``kept`` for each input row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least the threshold, and each connected component is a group.

    A null text or a text without words has no shingles and forms its own group. Long texts are not truncated.
    Rows with null or duplicate ids are compared like any others. Null ids sort last, ties between equal ids are
    broken by a hash of the text, and rows with the same id and text get identical results. Empty input gives
    empty output. Other columns are ignored.
    """
    groups = _find_duplicate_groups(keyed_texts(docs), trees)
    return groups.selectExpr(
        "key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "key = leader AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, trees: ChosenPaths = ChosenPaths()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group, even for identical rows, preserving all columns."""
    representatives = _find_duplicate_groups(keyed_texts(docs), trees).filter(
        "key = leader"
    )
    return (
        keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(representatives.select("key").distinct(), "key")
        .select("row.*")
    )


def _find_duplicate_groups(texts: DataFrame, trees: ChosenPaths) -> DataFrame:
    """Return ``key, n_shingles, leader``, where ``leader`` is the smallest key in the group."""
    with ScratchFolder(texts.sparkSession) as scratch:
        schema = f"{KEY_DDL}, n_shingles bigint, digest binary, sketch binary"
        sketches = scratch.table(
            texts.mapInArrow(partial(_sketch_texts, trees), schema)
        )
        by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
        points = scratch.table(
            by_digest.agg(
                *(F.min(name).alias(name) for name in ("key", "n_shingles", "sketch"))
            ).withColumn("point", F.monotonically_increasing_id())
        )
        roots = _SimilarityJoin(trees, scratch).roots(points, texts)
        members = scratch.table(
            with_component(points.select("point", "digest", "key"), "point", roots)
        )
        representatives = scratch.table(
            members.groupBy("root").agg(F.min("key").alias("leader"))
        )
        labeled = sketches.join(
            members.join(representatives, "root").select("digest", "leader"),
            "digest",
            "left",
        )
        return materialize(
            labeled.selectExpr("key", "n_shingles", "coalesce(leader, key) AS leader")
        )


@dataclass(frozen=True)
class _SimilarityJoin:
    trees: ChosenPaths
    scratch: ScratchFolder

    def roots(self, points: DataFrame, texts: DataFrame) -> DataFrame:
        """Compute connected components over the verified edges between points."""
        members = self._shared_nodes(points)
        largest_nodes = F.expr(
            "slice(sort_array(collect_list(struct(size, node)), false), 1, 2) AS largest"
        )
        candidates = self.scratch.table(
            points.join(members.groupBy("point").agg(largest_nodes), "point")
            .join(texts.dropDuplicates(["key"]), "key")
            .drop("key", "digest")
        )
        is_oversized = f"size > {self.trees.leaf_size}"

        # Compare each point in its two largest nodes to connect a cluster across buckets.
        oversized = candidates.selectExpr(
            "point", "n_shingles", "inline(largest) AS (size, house)"
        ).filter(is_oversized)
        initial_assignments = _assign_buckets(oversized).selectExpr(
            "room", "point", "true AS is_host"
        )
        components = component_roots(
            self._confirm(
                initial_assignments, candidates.filter(f"largest[0].{is_oversized}")
            )
        )
        labeled = candidates.join(
            components.toDF("point", "family"), "point", "left"
        ).selectExpr(
            "point",
            "n_shingles",
            "sketch",
            "nvl(family, point) AS root",
            "nvl(family, largest[0].node) AS house",
        )
        bucketed = self.scratch.table(_assign_buckets(labeled))

        small_leaves = members.filter(f"NOT {is_oversized}").selectExpr(
            "node", "point", "false AS is_main", "0L AS n_main", "size AS n_others"
        )
        leaves = reduce(
            DataFrame.unionByName,
            self._leaves_below(members.filter(is_oversized), bucketed),
            small_leaves,
        )
        assignments = self._screen(leaves.join(bucketed, "point"))
        return component_roots(
            self._confirm(assignments, candidates).union(
                components.filter("id != root")
            )
        )

    def _shared_nodes(self, points: DataFrame) -> DataFrame:
        """Return ``node, point, size`` for first-pass nodes with at least two points."""
        assign_nodes = partial(_assign_initial_nodes, self.trees)
        paths = self.scratch.table(
            points.select("point", "sketch").mapInArrow(
                assign_nodes, "node bigint, point bigint"
            )
        )
        nodes = paths.groupBy("node").agg(
            F.expr("count(*) AS size"), F.expr("bit_xor(xxhash64(point)) AS roster")
        )
        # Many paths end in leaves with identical point sets, so deduplicate those leaves.
        node_groups = nodes.filter("size > 1").groupBy(
            "size", F.expr(f"if(size > {self.trees.leaf_size}, node, roster)")
        )
        return self.scratch.table(
            paths.join(
                node_groups.agg(F.min("node").alias("node")).select("node", "size"),
                "node",
            )
        )

    def _leaves_below(
        self, oversized: DataFrame, bucketed: DataFrame
    ) -> Iterator[DataFrame]:
        """Split nodes until few points lie outside their largest known component (``main``), and yield the leaves."""
        members = oversized.join(bucketed, "point").select("node", "point", "root")
        for n_passes in range(1, MAX_PASSES + 1):
            members = self.scratch.table(members)
            nodes = (
                members.groupBy("node", "root")
                .count()
                .groupBy("node")
                .agg(
                    F.expr("sum(count) AS size"),
                    F.expr("max(struct(count, root)) AS main"),
                )
                .selectExpr(
                    "node",
                    "main.root AS main",
                    "main.count AS n_main",
                    "size - main.count AS n_others",
                )
                .filter("n_others > 0")
            )
            is_leaf = (
                f"(n_others < {self.trees.leaf_size} OR {n_passes} = {MAX_PASSES})"
            )
            nodes, n_internal = checkpoint_and_measure(
                nodes, f"count_if(NOT {is_leaf})"
            )
            leaf_members = members.join(nodes.filter(is_leaf), "node")
            yield leaf_members.selectExpr(
                "node", "point", "root = main AS is_main", "n_main", "n_others"
            )
            if not n_internal:
                return
            internal_members = members.join(
                nodes.filter(f"NOT {is_leaf}"), "node", "left_semi"
            )
            members = internal_members.join(
                bucketed.select("point", "sketch"), "point"
            ).mapInArrow(
                partial(_descend_trees, self.trees),
                "node bigint, point bigint, root bigint",
            )

    def _screen(self, leaves: DataFrame) -> DataFrame:
        """Return bucket assignments (``room, point, is_host``) for both points of every candidate pair.

        Blocks consist of whole buckets, so a leaf sends a probe to a bucket once, however many matches it has there.
        The larger group (``house``) is the build side, which reduces replication. Blocks of the main component are
        never compared with each other.
        """
        n_other_blocks, n_main_blocks = (
            f"ceil({count} / {self.trees.leaf_size})"
            for count in ("n_others", "n_main")
        )
        tiles = replicate_to_tiles(
            leaves,
            f"if(is_main, {n_other_blocks}, 0) + pmod(room, if(is_main, {n_main_blocks}, {n_other_blocks}))",
            f"{n_other_blocks} + if(is_main, 0, {n_main_blocks})",
        ).withColumn("tile", F.xxhash64("node", "low_block", "high_block"))
        rows = tiles.select(
            "tile", "side", "is_main", "point", "root", "room", "weight", "sketch"
        )
        ordered = rows.repartition("tile").sortWithinPartitions(
            "tile", F.desc("is_main"), F.desc("weight"), "room"
        )
        assignments = ordered.mapInArrow(
            partial(_screen_tiles, self.trees),
            "room bigint, point bigint, is_host boolean",
        )
        return assignments.groupBy("room", "point").agg(
            F.max("is_host").alias("is_host")
        )

    def _confirm(self, assignments: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return edges (``src, dst``) connecting every similar pair in a bucket that includes a build-side point."""
        buckets = assignments.join(
            candidates.select("point", "text"), "point"
        ).repartition("room")
        ordered = buckets.sortWithinPartitions("room", F.desc("is_host"))
        return ordered.mapInArrow(
            partial(_verify_buckets, self.trees), "src bigint, dst bigint"
        )


def _assign_buckets(points: DataFrame) -> DataFrame:
    """Hash-partition each group (``house``) into as many buckets (``room``) as its ``weight`` in shingles requires."""
    group_weights = points.groupBy("house").agg(
        F.expr(f"sum(greatest(n_shingles, {_MIN_POINT_WEIGHT})) AS weight")
    )
    bucket_id = F.expr(
        f"xxhash64(house, pmod(xxhash64(point, house), ceil(weight / {ROOM_SHINGLES})))"
    )
    return points.join(checkpoint(group_weights), "house").withColumn("room", bucket_id)


def _sketch_texts(
    trees: ChosenPaths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = [
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                minhash_sketch(shingles) if len(shingles) else b"",
            )
            for shingles in shingle_sets(batch["text"], trees.shingle_words)
        ]
        sizes, digests, sketches = map(pa.array, zip(*records))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": sizes,
                "digest": digests,
                "sketch": sketches,
            }
        )


def _assign_initial_nodes(
    trees: ChosenPaths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = sketches_to_matrix(batch["sketch"])
        rows, nodes = trees.descend(tokens, *trees.enter(tokens), LEVELS_PER_PASS - 1)
        yield pa.record_batch({"node": nodes, "point": batch["point"].take(rows)})


def _descend_trees(
    trees: ChosenPaths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = sketches_to_matrix(batch["sketch"])
        rows, nodes = trees.descend(
            tokens, np.arange(len(tokens)), batch["node"].to_numpy(), LEVELS_PER_PASS
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "point": batch["point"].take(rows),
                "root": batch["root"].take(rows),
            }
        )


def _screen_tiles(
    trees: ChosenPaths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find candidate pairs by sketch. The earlier row is the build side, and the later row probes its bucket."""
    min_equal_tokens = trees.min_equal_tokens
    for batch in rebatch_by_key(batches, "tile"):
        side, point, root = (
            batch[name].to_numpy() for name in ("side", "point", "root")
        )
        bucket_ids, row_to_bucket = np.unique(
            batch["room"].to_numpy(), return_inverse=True
        )
        tokens = sketches_to_matrix(batch["sketch"])
        is_build = np.zeros(len(batch), bool)
        encoded_probes = set()
        for tile in find_equal_runs(batch["tile"].to_numpy()):
            all_left = tile.start + np.flatnonzero(side[tile] <= 0)
            right = tile.start + np.flatnonzero(side[tile] >= 0)
            for start in range(0, len(all_left), _SKETCH_BATCH_SIZE):
                left = all_left[start : start + _SKETCH_BATCH_SIZE]
                n_equal = (
                    (tokens[left, None] == tokens[right])
                    .view(np.uint8)
                    .sum(axis=2, dtype=np.uint8)
                )
                i, j = np.nonzero(
                    (n_equal >= min_equal_tokens) & (root[left, None] != root[right])
                )
                build_rows = np.minimum(left[i], right[j])
                probe_rows = np.maximum(left[i], right[j])
                is_build[build_rows] = True
                encoded_probes.update(
                    (row_to_bucket[build_rows] * len(batch) + probe_rows).tolist()
                )
        probe_buckets, probe_rows = np.divmod(
            np.fromiter(encoded_probes, np.int64), len(batch)
        )
        for buckets, rows, build_flag in (
            (row_to_bucket[is_build], is_build, True),
            (probe_buckets, probe_rows, False),
        ):
            yield pa.record_batch(
                {
                    "room": bucket_ids[buckets],
                    "point": point[rows],
                    "is_host": np.full(len(buckets), build_flag),
                }
            )


@dataclass(frozen=True)
class _Candidate:
    room: int
    is_host: bool
    point: int
    shingles: np.ndarray


def _verify_buckets(
    trees: ChosenPaths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check exact Jaccard similarity per bucket, holding the build side in memory and streaming probes in batches."""
    threshold = Fraction(trees.threshold).limit_denominator()
    candidates = (
        _Candidate(*fields)
        for batch in batches
        for fields in zip(
            *(batch[name].to_pylist() for name in ("room", "is_host", "point")),
            shingle_sets(batch["text"], trees.shingle_words),
        )
    )
    for _, bucket in groupby(candidates, attrgetter("room")):
        for candidate_batch in _iter_candidate_batches(bucket):
            sizes = np.array([len(candidate.shingles) for candidate in candidate_batch])
            overlap = _intersection_sizes(
                np.concatenate([candidate.shingles for candidate in candidate_batch]),
                sizes,
            )
            is_similar = (
                overlap * threshold.denominator
                >= (sizes[:, None] + sizes - overlap) * threshold.numerator
            )
            points = np.array([candidate.point for candidate in candidate_batch])
            roots = points[
                merge_roots(np.arange(len(candidate_batch)), *np.nonzero(is_similar))
            ]
            yield pa.record_batch(
                {"src": points[points != roots], "dst": roots[points != roots]}
            )


def _iter_candidate_batches(room: Iterable[_Candidate]) -> Iterator[list[_Candidate]]:
    build_side, probes, probe_weight = [], [], 0
    for candidate in room:
        if candidate.is_host:
            build_side.append(candidate)
            continue
        if probe_weight >= ROOM_SHINGLES:
            yield build_side + probes
            probes, probe_weight = [], 0
        probes.append(candidate)
        probe_weight += max(len(candidate.shingles), _MIN_POINT_WEIGHT)
    yield build_side + probes


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets using incidence matrix products."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_new = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_new & np.append(is_new[1:], True))
    columns = np.cumsum(is_new[is_shared]) - 1
    set_indices = set_indices[is_shared]
    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    for batch_slice in find_equal_runs(columns // _SHARED_SHINGLE_BATCH_SIZE):
        batch_columns = columns[batch_slice] % _SHARED_SHINGLE_BATCH_SIZE
        incidence = np.zeros((len(sizes), batch_columns[-1] + 1), np.float32)
        incidence[set_indices[batch_slice], batch_columns] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
