"""Ingestion jobs: manifest validation, page fetching, raw HTML storage and run tracking."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.functions import urls
from pageloom.operators import fetches, manifest, staged_json
from pageloom.operators.chat_calls import IS_EXTRACTION, extraction_states
from pageloom.schemas import DOCUMENT_SCHEMA, EBOOK, prune_schema
from pageloom.session import checkpoint, run_concurrently
from pageloom.sources.page_store import PageStore
from pageloom.sources.raw_html import archive_html, read_html_files
from pageloom.sources.tables import read_for_parsing, read_table
from pageloom.sources.web import RecordedFetcher, Fetcher
from pageloom.sources.workspace import Workspace


def validate_manifest(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Validate that the manifest has one usable URL per key, and return every entry with its verdict.

    Valid entries are written to the ``page_list`` table. Invalid entries are quarantined with their verdict.
    """
    workspace = workspace or Workspace.fresh(spark)
    entries = checkpoint(
        manifest.validate_entries(read_table(spark, data_dir, "page_manifest"))
    )
    run_concurrently(
        spark,
        partial(
            workspace.overwrite_table,
            "page_list",
            entries.filter("verdict = 'ok'").drop("verdict"),
        ),
        partial(
            workspace.quarantine,
            "manifest",
            entries.filter("verdict != 'ok'"),
            "entry_id",
            "verdict",
        ),
    )
    return entries


def fetch_manifest_pages(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    web: Fetcher | None = None,
) -> DataFrame:
    """Fetch every manifest page into the raw store and return one outcome row per key, including failures.

    Responses are replayed from ``page_fetches`` by default; pass ``HttpWeb()`` to make live HTTP requests.
    """
    workspace = workspace or Workspace.fresh(spark)
    web = web or RecordedFetcher(read_table(spark, data_dir, "page_fetches"))
    listed_pages = checkpoint(
        manifest.get_listed_pages(read_table(spark, data_dir, "page_manifest"))
    )
    is_fetchable = F.expr(urls.is_fetchable("url"))
    invalid_pages = listed_pages.filter(~is_fetchable).selectExpr(
        "*", "'bad_url' AS outcome"
    )
    fetch_results, _ = run_concurrently(
        spark,
        partial(PageStore(workspace, web).fetch, listed_pages.filter(is_fetchable)),
        partial(workspace.quarantine, "addresses", invalid_pages, "source_key", "url"),
    )
    pages = fetch_results.unionByName(invalid_pages, allowMissingColumns=True)
    return fetches.compute_html_metrics(
        pages, "source_key", "url", "outcome", "status_code"
    ).drop("n_bytes")


def raw_html_store(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    html_folder: str | None = None,
) -> DataFrame:
    """Archive all captured HTML as files and return each capture's size and hash, read back from the archive.

    Standalone ``<source key>.html`` files in ``html_folder`` are archived as well.
    """
    captures = fetches.filter_captures(read_table(spark, data_dir, "page_fetches"))
    if html_folder:
        captures = captures.unionByName(
            read_html_files(spark, html_folder), allowMissingColumns=True
        )
    archived = archive_html(
        captures, (workspace or Workspace.fresh(spark)).path("raw_html")
    )
    return fetches.compute_html_metrics(archived, "fetch_id", "source_key", "url")


def page_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's version history from its fetches, so that only changed content is re-extracted."""
    return fetches.build_version_history(read_table(spark, data_dir, "page_fetches"))


def pending_extractions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Determine whether each manifest page still needs a paid model call.

    Pages whose state is not ``done`` are written to the ``work_list`` table.
    """
    states = extraction_states(
        manifest.get_listed_pages(read_table(spark, data_dir, "page_manifest")),
        read_table(spark, data_dir, "page_fetches"),
        read_for_parsing(spark, data_dir, "gateway_payloads"),
    )
    states = checkpoint(states)
    (workspace or Workspace.fresh(spark)).overwrite_table(
        "work_list", states.filter("state != 'done'")
    )
    return states


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of page counts by pipeline stage: listed, fetched, answered, staged, loaded, and ebooks."""
    listed_pages = manifest.get_listed_pages(
        read_table(spark, data_dir, "page_manifest")
    )
    captures = fetches.filter_captures(read_table(spark, data_dir, "page_fetches"))
    capture_sizes = captures.selectExpr(
        "source_key", *fetches.FETCH_ORDER, "length(html) AS n_chars"
    )
    calls = read_table(spark, data_dir, "gateway_payloads").filter(
        f"{IS_EXTRACTION} AND status_code = 200"
    )
    files = read_for_parsing(spark, data_dir, "staged_files")
    writes = staged_json.parse_files(
        files, prune_schema(DOCUMENT_SCHEMA, "page_metadata.content_type")
    ).drop("file_text")
    stages = [
        listed_pages.selectExpr("1 AS n_listed"),
        fetches.get_latest_fetches(capture_sizes).selectExpr(
            "1 AS n_fetched", "n_chars"
        ),
        calls.select("source_key").dropna().distinct().selectExpr("1 AS n_answered"),
        staged_json.get_latest_writes(writes).selectExpr(
            "1 AS n_staged",
            "int(doc IS NOT NULL) AS n_loaded",
            f"int(doc.page_metadata.content_type = '{EBOOK}') AS n_ebooks",
        ),
    ]
    counts = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stages)
    return counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counts.columns)
    )


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile documents with the manifest: missing pages, orphans, and URLs that cause join misses or fan-out."""
    entries, docs = (
        read_table(spark, data_dir, name) for name in ("page_manifest", "page_docs")
    )
    return manifest.audit_lineage(entries, docs)
