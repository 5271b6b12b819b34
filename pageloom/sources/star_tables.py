"""Publish documents to the six ``extracted_*`` tables, by a full rebuild or by merging changed pages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from pageloom.functions.sql_text import literal, literals
from pageloom.operators import star_schema
from pageloom.session import run_concurrently
from pageloom.sources.folders import BATCH, CHANGES, COMPACTED, FULL, BatchCommitLog
from pageloom.sources.workspace import Workspace


def overwrite_tables(docs: DataFrame, workspace: Workspace) -> dict[str, DataFrame]:
    """Rebuild all six tables and return them by name. Each reads ``docs``, so materialize it if it is expensive."""
    MergedTables(workspace).rebuild(docs)
    return {name: workspace.table(name) for name in star_schema.TABLES}


def _flatten_documents(docs: DataFrame) -> dict[str, DataFrame]:
    if "write_id" not in docs.columns:
        docs = docs.selectExpr(
            "*", "timestamp(NULL) AS written_at", "bigint(NULL) AS write_id"
        )
    child_tables = {
        name: flatten(docs, "source_key")
        for name, flatten in star_schema.CHILD_TABLES.items()
    }
    return {
        star_schema.PAGES_TABLE: star_schema.pages(docs, "written_at", "write_id"),
        **child_tables,
    }


@dataclass(frozen=True)
class MergedTables:
    """The six tables, stored merge-on-read and upserted by source key, which child rows also carry.

    Changed pages are spread across all files, so copy-on-write would rewrite the tables in full. A merge
    instead appends one partition to each ``<table>_batches``, and ``<table>`` is a view that excludes pages
    superseded by a later batch. The pages table determines this for all six, so a page that no longer
    has chapters loses its old chapter rows. A batch is committed only after all six tables are written.
    """

    workspace: Workspace

    @property
    def batches(self) -> BatchCommitLog:
        return BatchCommitLog(self.workspace.spark, self.workspace.path("tables"))

    def is_new(self) -> bool:
        return not self.batches.live()

    def merge(self, docs: DataFrame) -> None:
        """Upsert the pages in ``docs``. The pages table records the staged write each came from, if any."""
        self._write(_flatten_documents(docs), CHANGES)
        self.batches.tidy(self._fold, self.compact)

    def rebuild(self, docs: DataFrame) -> None:
        """Overwrite the tables with ``docs``, creating the base snapshot for later merges."""
        self._write(_flatten_documents(docs), FULL)

    def compact(self) -> None:
        """Compact all batches into one, so the views become plain scans again."""
        self.publish()
        self._write(
            {name: self.workspace.table(name) for name in star_schema.TABLES}, FULL
        )

    def publish(self) -> None:
        """Sync the catalog with the committed batches. This also restores a lost catalog."""
        if live_batches := self.batches.live():
            self.workspace.create_namespace()
            for step in (self._add_partitions, self._define_view):
                run_concurrently(
                    self.workspace.spark,
                    *(partial(step, name, live_batches) for name in star_schema.TABLES),
                )

    def superseded(self) -> list[str]:
        """Return the folders the views no longer read. Publish first, in case an interrupted run left stale views."""
        self.publish()
        table_paths = (
            self.workspace.path(f"tables/{name}_batches") for name in star_schema.TABLES
        )
        return [
            folder
            for table_path in table_paths
            for folder in self.batches.superseded(table_path)
        ]

    def _fold(self) -> None:
        spark = self.workspace.spark
        delta_batches = self.batches.live()[1:]
        self._write(
            {
                name: spark.sql(self._current_rows(name, delta_batches))
                for name in star_schema.TABLES
            },
            COMPACTED,
        )

    def _write(self, tables: dict[str, DataFrame], kind: str) -> None:
        with self.batches.new(kind) as batch:
            write_tasks = (
                partial(df.write.parquet, self._folder(name, batch))
                for name, df in tables.items()
            )
            run_concurrently(self.workspace.spark, *write_tasks)
        self.publish()

    def _add_partitions(self, name: str, live_batches: Sequence[str]) -> None:
        spark = self.workspace.spark
        table = self._batches_table(name)
        if not spark.catalog.tableExists(table):
            schema_ddl = spark.read.parquet(
                self._folder(name, live_batches[-1])
            ).schema.toDDL()
            spark.sql(f"""
                CREATE TABLE {table} ({schema_ddl}, {BATCH} STRING) USING parquet PARTITIONED BY ({BATCH})
                LOCATION {literal(self.workspace.path(f"tables/{name}_batches"))}""")
        partitions = " ".join(
            f"PARTITION ({BATCH} = '{batch}')" for batch in live_batches
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")

    def _define_view(self, name: str, live_batches: Sequence[str]) -> None:
        view = self.workspace.table_name(name)
        self.workspace.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {self._current_rows(name, live_batches)}"
        )

    def _current_rows(self, name: str, batches: Sequence[str]) -> str:
        """Build a query for the rows in ``batches`` that are not superseded by a later batch in that list."""
        base_query = f"""SELECT * EXCEPT ({BATCH}) FROM {self._batches_table(name)} AS stored
            WHERE stored.{BATCH} IN ({literals(batches)})"""
        if len(batches) == 1:
            return base_query
        return f"""{base_query} AND NOT EXISTS (
            SELECT 1 FROM {self._batches_table(star_schema.PAGES_TABLE)} AS changed
            WHERE changed.{BATCH} IN ({literals(batches[1:])})
              AND changed.source_key = stored.source_key AND changed.{BATCH} > stored.{BATCH})"""

    def _batches_table(self, name: str) -> str:
        return self.workspace.table_name(f"{name}_batches")

    def _folder(self, name: str, batch: str) -> str:
        return self.workspace.path(f"tables/{name}_batches/{BATCH}={batch}")
