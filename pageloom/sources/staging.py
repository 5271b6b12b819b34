"""Staging area for extracted JSON documents, one per source key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.schemas import KEYED_DOCUMENT_SCHEMA, LINEAGE_COLUMN
from pageloom.sources.files import read_text_files
from pageloom.sources.folders import MergeOnReadTable
from pageloom.sources.workspace import Workspace


def staging_area(workspace: Workspace, folder: str | None = None) -> MergeOnReadTable:
    """Open the staging table in ``folder`` (default: the workspace's staging path), which is created on first use.

    Documents are stored as JSON Lines, which is splittable and avoids one file per page. The key is a
    field in each record rather than a file name, so it can contain any character.
    """
    return MergeOnReadTable(
        workspace.spark,
        folder or workspace.path("staging"),
        KEYED_DOCUMENT_SCHEMA,
        ["source_key"],
        "json",
    )


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read single-line or multiline ``<source key>.json`` files into the ``staged_files`` schema."""
    return _to_staged_files(read_text_files(spark, folder, ".json"))


def read_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines files into the ``staged_files`` schema. A line without a source key is keyed by its hash."""
    lines = spark.read.text(folder, recursiveFileLookup=True).filter(
        "trim(value) != ''"
    )
    return _to_staged_files(
        lines.selectExpr(
            f"""coalesce(
                get_json_object(value, '$.source_key'), get_json_object(value, '$.{LINEAGE_COLUMN}.source_key'),
                sha2(value, 256)) AS source_key""",
            "_metadata.file_modification_time AS modified_at",
            "value AS text",
        )
    )


def _to_staged_files(raw_documents: DataFrame) -> DataFrame:
    return raw_documents.selectExpr(
        "xxhash64(source_key, modified_at, text) AS write_id",
        "source_key",
        "modified_at AS written_at",
        "text AS file_text",
    )
