"""Incremental exact-substring deduplication using a log-structured index of suffix arrays.

Each batch of documents gets a sparse suffix array (see ``suffixes``), stored as sorted Parquet buckets. It
is merge-joined with every existing level, bucket by bucket and without a shuffle. Levels holding the same
number of batches are then compacted using the logarithmic method (Bentley and Saxe, 1980), so ``n`` batches
produce at most ``log2(n) + 1`` levels, and each suffix is rewritten at most that many times.

The joins yield candidate suffixes that share a head (a fixed-length prefix). Text is re-read only for those
candidates, to find the exact duplicate byte ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.llm.batches import MEGABYTE, as_bytes, slice_by_bytes, rebatch_by_key
from pageloom.llm.spans import group_spans_by_document, remove_spans, with_content
from pageloom.llm.suffixes import SuffixMatcher
from pageloom.llm.texts import KEY_DDL, keyed_texts
from pageloom.operators.joins import with_group_aggregate
from pageloom.session import (
    checkpoint_and_measure,
    materialize,
    scratch_path,
    get_shuffle_partitions,
)
from pageloom.sources import files
from pageloom.sources.buckets import read_bucketed, write_bucketed
from pageloom.sources.folders import ADDITIONS, BatchCommitLog
from pageloom.sources.scratch import ScratchFolder

# Skew threshold: heads with more distinct pieces than this are compared by window hash instead of in a single task.
PIECES_PER_HEAD = 10_000

_LOCATION_SCHEMA = "digest bigint, start bigint, lead int, size int, run bigint"
_SUFFIX_SCHEMA = f"head binary, {_LOCATION_SCHEMA}, {KEY_DDL}, serial bigint, batch int"
_SUFFIX_COLUMNS = (
    "head",
    "digest",
    "start",
    "lead",
    "size",
    "run",
    "key",
    "serial",
    "batch",
)
_SETTINGS_SCHEMA = "length int, head int, n_buckets int"


def remove_repeats(
    docs: DataFrame, matching: SuffixMatcher = SuffixMatcher(), n_batches: int = 4
) -> DataFrame:
    """Index ``docs`` in ``n_batches`` batches on shared scratch storage and apply ``SuffixIndex.remove_repeats``."""
    index = SuffixIndex(
        docs.sparkSession, scratch_path(docs.sparkSession, "suffixes"), matching
    )
    for batch_index in range(n_batches):
        index.add(docs.filter(F.pmod(F.xxhash64("doc_id"), n_batches) == batch_index))
    return index.remove_repeats(docs)


class SuffixIndex:
    """A suffix index persisted in a folder on shared storage. An existing index is reopened for appending.

    A batch is committed only once fully written, so an interrupted ``add`` is safe to retry. Concurrent writers are
    not supported. ``n_buckets`` is fixed by the first batch, and defaults to the session's shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        matching: SuffixMatcher = SuffixMatcher(),
        n_buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.matching = matching
        self.n_buckets = n_buckets or get_shuffle_partitions(spark)
        self._batches = BatchCommitLog(spark, folder)
        self._added: set[str] = set()
        if batches := self._batches.live():
            length, head, self.n_buckets = (
                spark.read.schema(_SETTINGS_SCHEMA)
                .json(f"{folder}/{batches[0]}/settings")
                .first()
            )
            if SuffixMatcher(length, head) != matching:
                raise ValueError(
                    f"The index in {folder} was built with {SuffixMatcher(length, head)}."
                )

    def levels(self) -> dict[int, str]:
        """Map each level's size, in batches, to the name of the batch that wrote it."""
        batches = self._batches.live()
        sizes = [
            1 << bit
            for bit in range(len(batches).bit_length())
            if len(batches) >> bit & 1
        ]
        return {size: batches[len(batches) - len(batches) % size - 1] for size in sizes}

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record matches within it and against earlier batches, without re-reading their texts."""
        levels = self.levels()
        batch_index = sum(levels)
        levels_to_merge = [
            batch
            for size, batch in levels.items()
            if (batch_index + 1) % (2 * size) == 0
        ]
        with self._batches.new(ADDITIONS) as batch, ScratchFolder(
            self.spark
        ) as scratch:
            if not batch_index:
                settings_df = self.spark.createDataFrame(
                    [(*astuple(self.matching), self.n_buckets)], _SETTINGS_SCHEMA
                )
                settings_df.coalesce(1).write.json(f"{self.folder}/{batch}/settings")
            level_dfs = {name: self._level(name) for name in levels.values()}
            suffixes_df, batch_matches_df = self._suffix_array(
                docs, batch_index, scratch
            )
            matches_df = reduce(
                DataFrame.union,
                (_find_matching_suffixes(suffixes_df, df) for df in level_dfs.values()),
                batch_matches_df,
            )
            matches_df.withColumn("head", F.xxhash64("head")).write.parquet(
                f"{self.folder}/{batch}/matches", compression="zstd"
            )
            for name in levels_to_merge[:-1]:
                suffixes_df = scratch.bucketed(
                    _merge_suffix_arrays(suffixes_df, level_dfs[name]),
                    "head",
                    self.n_buckets,
                )
            merged_df = (
                _merge_suffix_arrays(suffixes_df, level_dfs[levels_to_merge[-1]])
                if levels_to_merge
                else suffixes_df.dropDuplicates(["head"])
            )
            write_bucketed(
                merged_df, f"{self.folder}/{batch}/level", "head", self.n_buckets
            )
        self._added.add(batch)
        for name in self._added.intersection(levels_to_merge):
            files.remove_folder(self.spark, f"{self.folder}/{name}/level")

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate substrings, returning ``doc_id, n_bytes, spans`` and the bytes ``kept`` for each document.

        ``docs`` must be the full set of indexed documents. A byte of the UTF-8 text is removed if it lies in a
        substring of the match length that also occurs elsewhere, in any document. All occurrences are removed,
        even overlapping ones, and ``spans`` holds the merged ranges. A span boundary may split a multibyte character.

        Null text is treated as empty, and long texts are never truncated. Every row counts as a document, even with
        a null or duplicate id, so duplicate rows match each other. Empty input returns no rows. Other columns are ignored.
        """
        texts = keyed_texts(docs)
        with_spans_df = texts.join(
            group_spans_by_document(self._repeated_spans(texts)), "key", "left"
        )
        return with_spans_df.select(
            "key.doc_id",
            F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
            remove_spans(F.col("text"), F.col("spans")).alias("cut"),
        ).select("doc_id", "n_bytes", "cut.spans", "cut.kept")

    def _level(self, batch: str) -> DataFrame:
        return read_bucketed(
            self.spark,
            f"{self.folder}/{batch}/level",
            _SUFFIX_SCHEMA,
            "head",
            self.n_buckets,
        )

    def _suffix_array(
        self, docs: DataFrame, batch_index: int, scratch: ScratchFolder
    ) -> tuple[DataFrame, DataFrame]:
        """Return the batch's sorted suffixes, one per head, and all suffixes that share a head within the batch.

        Each chunk of text is deduplicated by head before the shuffle, so frequent heads do not skew the buckets.
        """
        texts = keyed_texts(docs).withColumn("serial", F.monotonically_increasing_id())
        schema = f"head binary, {_LOCATION_SCHEMA}, {KEY_DDL}, serial bigint, is_first boolean, is_shared boolean"
        sampled_df = texts.mapInArrow(partial(_choose_suffixes, self.matching), schema)
        suffixes_df = scratch.table(sampled_df.withColumn("batch", F.lit(batch_index)))
        head_window = "OVER (PARTITION BY head ORDER BY head)"
        flagged_df = (
            suffixes_df.filter("is_first")
            .repartition(self.n_buckets, "head")
            .selectExpr(
                *_SUFFIX_COLUMNS,
                f"row_number() {head_window} = 1 AS is_first",
                f"is_shared OR row_number() {head_window} > 1 OR lead(true, 1, false) {head_window} AS is_shared",
            )
        )
        bucketed_df = scratch.bucketed(flagged_df, "head", self.n_buckets)
        matches_df = bucketed_df.filter("is_shared").unionByName(
            suffixes_df.filter("NOT is_first")
        )
        return bucketed_df.filter("is_first").select(
            *_SUFFIX_COLUMNS
        ), matches_df.select(*_SUFFIX_COLUMNS)

    def _repeated_spans(self, texts: DataFrame) -> DataFrame:
        """Return possibly overlapping spans (``key, start, end``) that together cover exactly the duplicate bytes."""
        reader = self.spark.read.schema(
            _SUFFIX_SCHEMA.replace("head binary", "head bigint")
        )
        matches_df = reader.parquet(
            *(f"{self.folder}/{batch}/matches" for batch in self._batches.live())
        )

        # A piece whose digest occurs at two locations is an exact duplicate, so it can be marked without reading its text.
        location_expr = "struct(batch, serial, start, lead, size, key)"
        pieces = matches_df.groupBy("head", "digest").agg(
            F.expr(f"min({location_expr}) AS place"),
            F.expr("max(struct(batch, serial, start)) AS last"),
        )
        is_duplicate = (
            "struct(place.batch, place.serial, place.start) != last AS is_copied"
        )
        pieces = materialize(
            pieces.selectExpr(
                "head",
                "digest",
                "place.key",
                "place.start",
                "place.start + place.size AS end",
                "place.lead",
                is_duplicate,
            )
        )
        duplicates_df = matches_df.join(
            pieces.filter("is_copied"), ["head", "digest"], "left_semi"
        )
        full_spans_df = duplicates_df.unionByName(
            matches_df.filter("run > 0")
        ).selectExpr("key", "start", "start + size + run AS end")

        is_skewed = f"count > {PIECES_PER_HEAD}"
        head_counts_df = pieces.groupBy("head").count().filter("count > 1")
        head_counts_df, n_skewed = checkpoint_and_measure(
            head_counts_df, f"count_if({is_skewed})"
        )
        candidates_df = with_content(
            pieces.join(head_counts_df, "head").select(
                "key", "start", "end", "lead", "head", "count"
            ),
            texts,
        )
        non_skewed_df = candidates_df.filter(f"NOT {is_skewed}").drop("end", "count")
        by_head_df = non_skewed_df.repartition("head").sortWithinPartitions("head")
        partial_spans_df = by_head_df.mapInArrow(
            partial(_compare_pieces, self.matching),
            f"{KEY_DDL}, start bigint, end bigint",
        )
        spans = full_spans_df.union(partial_spans_df)
        return (
            spans.union(self._repeated_windows(candidates_df.filter(is_skewed)))
            if n_skewed
            else spans
        )

    def _repeated_windows(self, pieces: DataFrame) -> DataFrame:
        """Find duplicate windows in ``pieces`` by 128-bit digest, which distributes the work across all tasks."""
        list_windows = partial(_list_windows, self.matching.length)
        windows_df = pieces.repartition("key").mapInArrow(
            list_windows, f"{KEY_DDL}, start bigint, digest binary"
        )
        counts_df = with_group_aggregate(
            windows_df, "digest", "key, start", "sum", "1", "n_places"
        )
        return counts_df.filter("n_places > 1").selectExpr(
            "key", "start", f"start + {self.matching.length} AS end"
        )


def _join_suffix_arrays(array: DataFrame, level: DataFrame, how: str) -> DataFrame:
    """Sort-merge join two suffix arrays on ``head``, returning each side as a struct: ``new`` and ``old``."""
    new_df, old_df = (
        df.select("head", F.struct("*").alias(name))
        for df, name in ((array, "new"), (level, "old"))
    )
    return new_df.join(old_df.hint("merge"), "head", how)


def _find_matching_suffixes(array: DataFrame, level: DataFrame) -> DataFrame:
    """Return the suffixes from either array whose head appears in both."""
    return _join_suffix_arrays(array, level, "inner").select(
        F.inline(F.array("new", "old"))
    )


def _merge_suffix_arrays(array: DataFrame, level: DataFrame) -> DataFrame:
    """Merge to one suffix per head. Dropped suffixes are already recorded as matches, so later batches can skip them."""
    return (
        _join_suffix_arrays(array, level, "full")
        .select(F.coalesce("old", "new").alias("suffix"))
        .select("suffix.*")
    )


def _choose_suffixes(
    matching: SuffixMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_types = (
        pa.binary(),
        pa.int64(),
        pa.int64(),
        pa.int32(),
        pa.int32(),
        pa.int64(),
    )
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], 16 * MEGABYTE)
    ):
        suffixes_by_text = [matching.suffixes(text) for text in as_bytes(chunk["text"])]
        text_indices = np.repeat(
            np.arange(len(suffixes_by_text)),
            [len(suffixes) for suffixes in suffixes_by_text],
        )
        if not len(text_indices):
            continue
        column_values = zip(
            *(suffix for suffixes in suffixes_by_text for suffix in suffixes)
        )
        columns = dict(zip(_SUFFIX_COLUMNS, map(pa.array, column_values, column_types)))
        head_ids = columns["head"].dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            head_ids, return_index=True, return_counts=True
        )
        columns |= {name: chunk[name].take(text_indices) for name in ("key", "serial")}
        columns["is_first"] = first_indices[head_ids] == np.arange(len(head_ids))
        columns["is_shared"] = (counts[head_ids] > 1) | (columns["run"].to_numpy() > 0)
        yield pa.record_batch(columns)


def _compare_pieces(
    matching: SuffixMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pieces in rebatch_by_key(batches, "head"):
        row_indices, starts, ends = matching.repeats(
            pieces["content"].to_pylist(), pieces["lead"].to_numpy()
        )
        offsets = pieces["start"].to_numpy()[row_indices]
        spans = pa.table(
            {
                "key": pieces["key"].take(row_indices),
                "start": offsets + starts,
                "end": offsets + ends,
            }
        )
        yield from spans.to_batches()


def _list_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pieces in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["content"], MEGABYTE // 4)
    ):
        windows = (
            (
                row_index,
                start + offset,
                xxhash.xxh3_128_digest(content[offset : offset + length]),
            )
            for row_index, (start, content) in enumerate(
                zip(pieces["start"].to_pylist(), pieces["content"].to_pylist())
            )
            for offset in range(len(content) - length + 1)
        )
        row_indices, starts, digests = map(pa.array, zip(*windows))
        yield pa.record_batch(
            {"key": pieces["key"].take(row_indices), "start": starts, "digest": digests}
        )
