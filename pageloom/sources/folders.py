"""File-based datasets with incremental writes that are safe to interrupt and rerun.

``AppendLog`` inserts each key once, and ``MergeOnReadTable`` upserts by key. Both write only changed
rows, so write cost scales with the size of the update, and neither deletes or rewrites a file.
Neither supports concurrent writers.
"""

from __future__ import annotations

import operator
import re
import secrets
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pageloom.schemas import STRING
from pageloom.session import unique_name
from pageloom.sources import files

BATCH = "batch"

# Batch kinds: FULL replaces all earlier batches, CHANGES upserts by key, and ADDITIONS inserts only new keys.
FULL = "full"
CHANGES = "changes"
ADDITIONS = "additions"
# Output of a minor compaction. Supersedes all batches between the base (oldest live) batch and itself.
COMPACTED = f"folded_{CHANGES}"

MAX_LIVE_BATCHES = 8
WRITES_PER_COMPACTION = 256

_COMMIT_MARKER_DIR = "_committed"
_BATCH_FOLDER_PATTERN = re.compile(rf"(?:{BATCH}=)?(\d{{10}}_\w+)")


def null_safe_join_condition(
    key: Sequence[str], left_alias: str, right_alias: str
) -> Column:
    """Build a null-safe equality join condition on the key columns of two aliases."""
    return reduce(
        operator.and_,
        (F.expr(f"{left_alias}.{name} <=> {right_alias}.{name}") for name in key),
    )


@dataclass(frozen=True)
class AppendLog:
    """An append-only Parquet dataset with one row per key. Rerun an interrupted write to complete it."""

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str]
    partition_by: str | None = None

    def read(self) -> DataFrame:
        """Read the current rows. Spark treats two reads of the same path as identical, so use only one per query."""
        files.make_folder(self.spark, self.path)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def missing(self, df: DataFrame, log_filter: Column | None = None) -> DataFrame:
        """Return rows whose key is not in the log, checking only log rows that match ``log_filter`` if given."""
        if self.is_new():
            return df
        existing = self.read() if log_filter is None else self.read().filter(log_filter)
        return df.alias("row").join(
            existing.alias("stored"),
            null_safe_join_condition(self.key, "row", "stored"),
            "left_anti",
        )

    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are known to be new."""
        # Jobs with the same attempt ID share a temp directory. Randomize it to avoid committing a killed job's files.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.parquet(self.path, mode="append", partitionBy=self.partition_by)

    def append_missing(self, df: DataFrame) -> None:
        """Append rows whose key is not already in the log. The input must be unique by key.

        A key always maps to the same partition, so only the input's partition range is checked.
        """
        if self.partition_by is None:
            self.append(self.missing(df))
            return
        if not self.is_new():
            min_partition, max_partition = df.agg(
                F.min(self.partition_by), F.max(self.partition_by)
            ).first()
            df = self.missing(
                df, F.col(self.partition_by).between(min_partition, max_partition)
            )
        self.append(df.hint("rebalance", self.partition_by))

    def is_new(self) -> bool:
        return all(name[0] in "_." for name in files.list_names(self.spark, self.path))


@dataclass(frozen=True)
class BatchCommitLog:
    """Tracks the batches written to a folder. Names sort in write order, and a marker file commits each batch."""

    spark: SparkSession
    path: str

    @contextmanager
    def new(self, kind: str) -> Iterator[str]:
        """Yield the next batch name and commit the batch if the block succeeds."""
        live = self.live()
        batch_number = _parse_batch_number(live[-1]) + 1 if live else 0
        name = unique_name(f"{batch_number:010d}_{kind}")
        yield name
        base_batch = name if kind == FULL or not live else live[0]
        files.make_marker(
            self.spark, f"{self.path}/{_COMMIT_MARKER_DIR}/{base_batch}/{name}"
        )

    def live(self) -> list[str]:
        """Return the latest base batch and later batches not superseded by compaction, oldest first.

        Their commit markers share a folder.
        """
        for base_batch in reversed(
            files.list_names(self.spark, f"{self.path}/{_COMMIT_MARKER_DIR}")
        ):
            if names := files.list_names(
                self.spark, f"{self.path}/{_COMMIT_MARKER_DIR}/{base_batch}"
            ):
                last_compaction_index = max(
                    (i for i, name in enumerate(names) if COMPACTED in name), default=1
                )
                return [names[0], *names[last_compaction_index:]]
        return []

    def superseded(self, folder: str | None = None) -> list[str]:
        """Return the paths of obsolete batches in ``folder``, which defaults to this log's path.

        A batch is obsolete if it was replaced, compacted, or aborted and followed by a later commit.
        An in-progress write has a higher number than all live batches, so it is never included.
        """
        folder, live = folder or self.path, self.live()
        matches = filter(
            None,
            map(
                _BATCH_FOLDER_PATTERN.fullmatch,
                files.list_names(self.spark, folder) if live else [],
            ),
        )
        candidates = (
            match
            for match in matches
            if _parse_batch_number(match[1]) <= _parse_batch_number(live[-1])
        )
        return [f"{folder}/{match[0]}" for match in candidates if match[1] not in live]

    def tidy(self, fold: Callable[[], None], compact: Callable[[], None]) -> None:
        """Limit the live batch count with a minor compaction (``fold``) or, periodically, a full one (``compact``)."""
        if len(live := self.live()) > MAX_LIVE_BATCHES:
            (
                compact
                if _parse_batch_number(live[-1]) - _parse_batch_number(live[0])
                >= WRITES_PER_COMPACTION
                else fold
            )()


def _parse_batch_number(batch: str) -> int:
    return int(batch.partition("_")[0])


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table where each key resolves to its rows in the latest batch containing that key.

    A read scans the live batches and anti-joins against the keys changed since the base batch.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    file_format: str = "parquet"

    @property
    def batches(self) -> BatchCommitLog:
        return BatchCommitLog(self.spark, self.path)

    def is_new(self) -> bool:
        return not self.batches.live()

    def read(self) -> DataFrame:
        return self._resolve(self.batches.live())

    def tidy(self, keep: str = "true") -> None:
        """Compact the table if needed. Call after each small write to keep reads cheap.

        Rows that fail the ``keep`` predicate are tombstones and are dropped during full compaction.
        """
        self.batches.tidy(
            fold=lambda: self._write(self._resolve(self.batches.live()[1:]), COMPACTED),
            compact=lambda: self.replace(self.read().filter(keep)),
        )

    def _resolve(self, live_batches: Sequence[str]) -> DataFrame:
        df = self._scan(live_batches)
        if change_batches := [batch for batch in live_batches[1:] if CHANGES in batch]:
            changed_keys = (
                self._scan(change_batches)
                .groupBy(*self.key)
                .agg(F.max(BATCH).alias(BATCH))
            )
            is_superseded = null_safe_join_condition(
                self.key, "row", "changed"
            ) & F.expr(f"row.{BATCH} < changed.{BATCH}")
            df = df.alias("row").join(
                changed_keys.alias("changed"), is_superseded, "left_anti"
            )
        return df.drop(BATCH)

    def upsert(self, df: DataFrame, insert_only: bool = False) -> DataFrame:
        """Upsert rows by key and return them as written.

        Set ``insert_only`` when all keys are known to be new, so readers can skip the anti-join against them.
        """
        return self._write(df, ADDITIONS if insert_only else CHANGES)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table contents and return the rows as written."""
        return self._write(df, FULL)

    def compact(self) -> None:
        """Compact all batches into one, so reads need only a scan."""
        self.replace(self.read())

    def _write(self, df: DataFrame, kind: str) -> DataFrame:
        with self.batches.new(kind) as batch:
            writer = df.select(*self.schema.names).write.format(self.file_format)
            writer.option("ignoreNullFields", False).save(self._folder(batch))
        return self._scan([batch]).drop(BATCH)

    def _scan(self, batches: Sequence[str]) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(
            StructType([*self.schema, StructField(BATCH, STRING)])
        )
        if batches:
            reader = reader.option("basePath", self.path)
        return reader.load([self._folder(batch) for batch in batches])

    def _folder(self, batch: str) -> str:
        return f"{self.path}/{BATCH}={batch}"
