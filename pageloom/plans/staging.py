"""Jobs that read, upsert and validate staged documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pageloom.functions.sql_text import size_or_zero
from pageloom.operators import documents, staged_json
from pageloom.schemas import DOCUMENT_SCHEMA, LINEAGE_COLUMN, prune_schema
from pageloom.session import run_concurrently
from pageloom.sources.staging import staging_area
from pageloom.sources.tables import read_current_captures, read_for_parsing, read_table
from pageloom.sources.workspace import Workspace

SCANNED_FIELDS = {
    "source_url": "page_metadata.source_url",
    "title": "page_metadata.title",
    "read_time": "page_metadata.read_time",
    "tags": "page_metadata.tags",
    "author_names": "authors.name",
    "chapter_numbers": "ebook_structure.chapters.chapter_number",
    "cookie_consent_required": "compliance.cookie_consent_required",
    "model_endpoint": f"{LINEAGE_COLUMN}.model_endpoint",
}


def scan_staged_json(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """Parse every staged write with the document schema, flagging corrupt records and quarantining their raw text.

    To scan a directory instead of the table, pass ``files`` from ``read_document_files`` or ``read_document_lines``.
    """
    files = files or read_for_parsing(spark, data_dir, "staged_files")
    (workspace or Workspace.fresh(spark)).quarantine(
        "staged_files", staged_json.find_corrupt_files(files), "write_id"
    )
    parsed = staged_json.parse_files(
        files, prune_schema(DOCUMENT_SCHEMA, *SCANNED_FIELDS.values())
    )
    field_exprs = (f"doc.{path} AS {name}" for name, path in SCANNED_FIELDS.items())
    return parsed.selectExpr(
        "write_id", "source_key", "doc IS NULL AS is_corrupt", *field_exprs
    )


def staged_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing the fields and types in the model output with the document schema."""
    return staged_json.detect_schema_drift(
        read_for_parsing(spark, data_dir, "staged_files")
    )


def stage_upsert(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert new writes by key into a staging area seeded from ``page_docs``, leaving other documents unchanged."""
    workspace = workspace or Workspace.fresh(spark)
    staging = staging_area(workspace)
    initial_docs = read_table(spark, data_dir, "page_docs")
    if staging.is_new():
        staging.replace(initial_docs)
    files = read_for_parsing(spark, data_dir, "staged_files")
    changes, _ = run_concurrently(
        spark,
        partial(staging.upsert, staged_json.get_latest_documents(files)),
        partial(
            workspace.quarantine,
            "staged_files",
            staged_json.find_corrupt_files(files),
            "write_id",
        ),
    )
    existing_keys = initial_docs.selectExpr("source_key", "'replaced' AS action")
    actions = (
        changes.select("source_key")
        .join(existing_keys, "source_key", "left")
        .fillna({"action": "inserted"})
    )
    return (
        staging.read()
        .join(actions, "source_key", "left")
        .selectExpr(
            "source_key",
            "coalesce(action, 'kept') AS action",
            "page_metadata.source_url",
            "page_metadata.title",
            f"{LINEAGE_COLUMN}.extraction_timestamp",
            f"{LINEAGE_COLUMN}.model_endpoint",
            f"{size_or_zero('content_body.sections')} AS n_sections",
        )
    )


def conform_documents(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Fill missing arrays, flag out-of-domain values, and write all documents to ``conformed_documents``."""
    conformed = documents.conform(read_table(spark, data_dir, "page_docs"))
    output_table = (workspace or Workspace.fresh(spark)).overwrite_table(
        "conformed_documents", conformed
    )
    return output_table.select(
        "source_key", "n_filled", "page_metadata.tags", "violations"
    )


def verbatim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extracted headings and quotes that appear verbatim in the page's latest capture."""
    captures = read_current_captures(spark, data_dir)
    return documents.audit_verbatim(read_table(spark, data_dir, "page_docs"), captures)


def model_swap_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between earlier and later extractions of the same pages, per endpoint pair."""
    files = read_for_parsing(spark, data_dir, "staged_files")
    latest_docs = staged_json.get_latest_documents(
        files, prune_schema(DOCUMENT_SCHEMA, *documents.COMPARED_FIELDS)
    )
    return documents.compare_extractions(
        read_table(spark, data_dir, "page_docs"), latest_docs
    )
