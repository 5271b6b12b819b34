"""Storage location and catalog namespace for a job's output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pageloom.functions.sql_text import literal
from pageloom.session import get_shared_folder, unique_name
from pageloom.sources.files import list_names, qualify_path
from pageloom.sources.folders import FULL, AppendLog, BatchCommitLog, MergeOnReadTable


@dataclass(frozen=True)
class Workspace:
    """A folder on shared storage and a catalog namespace. Rerunning a job in the same workspace resumes it."""

    spark: SparkSession
    root: str
    namespace: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> Workspace:
        """Return an empty workspace in the cluster's shared folder, for one-off runs."""
        name = unique_name("pageloom")
        return cls(spark, f"{get_shared_folder(spark)}/{name}", name)

    def path(self, name: str) -> str:
        return qualify_path(self.spark, f"{self.root}/{name}")

    def table_name(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def table(self, name: str) -> DataFrame:
        """Read a table by name, re-registering its latest version if the catalog entry was lost."""
        if not self.spark.catalog.tableExists(self.table_name(name)) and (
            versions := self._versions(name).live()
        ):
            self.create_namespace()
            self.spark.catalog.createTable(
                self.table_name(name),
                self.path(f"tables/{name}/{versions[-1]}"),
                "parquet",
            )
        return self.spark.table(self.table_name(name))

    def create_namespace(self) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {literal(self.path('tables'))}"
        )

    def overwrite_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a catalog table with ``df`` and return the table.

        Every version has its own folder, so running queries finish on the files they started with.
        """
        self.create_namespace()
        with self._versions(name).new(FULL) as version:
            version_path = self.path(f"tables/{name}/{version}")
            df.write.saveAsTable(
                self.table_name(name),
                format="parquet",
                mode="overwrite",
                path=version_path,
            )
        return self.spark.table(self.table_name(name))

    def has_table(self, name: str) -> bool:
        return bool(self._versions(name).live())

    def upsert_table(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Upsert ``df`` into a table by ``key``, writing the result as a new version."""
        current_df = self.spark.read.parquet(
            self.path(f"tables/{name}/{self._versions(name).live()[-1]}")
        )
        # Spark cannot overwrite a table that the query reads from. This drops only the catalog entry, not the files.
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(name)}")
        return self.overwrite_table(
            name, current_df.join(df, key, "left_anti").unionByName(df)
        )

    def superseded_versions(self) -> list[str]:
        """Return the folders of all superseded table versions."""
        names = list_names(self.spark, self.path("tables"))
        return [
            folder for name in names for folder in self._versions(name).superseded()
        ]

    def keyed_folder(
        self, name: str, schema: StructType, *key_columns: str
    ) -> MergeOnReadTable:
        return MergeOnReadTable(self.spark, self.path(name), schema, key_columns)

    def quarantine(
        self, name: str, rejected_df: DataFrame, *key_columns: str
    ) -> DataFrame:
        """Quarantine rejected rows, idempotently by key, and return all rows quarantined so far."""
        log = AppendLog(
            self.spark, self.path(f"quarantine/{name}"), rejected_df.schema, key_columns
        )
        log.append_missing(rejected_df.hint("rebalance"))
        return log.read()

    def quarantined(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(f"quarantine/{name}"))

    def _versions(self, name: str) -> BatchCommitLog:
        return BatchCommitLog(self.spark, self.path(f"tables/{name}"))
