"""Validate the manifest, which maps source keys to URLs, and reconcile documents against it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions import urls
from pageloom.operators.joins import with_group_aggregate


def get_listed_pages(manifest: DataFrame) -> DataFrame:
    """Return ``source_key, url`` from the latest manifest entry for each key."""
    return (
        manifest.filter("source_key IS NOT NULL")
        .groupBy("source_key")
        .agg(F.expr("max_by(url, entry_id) AS url"))
    )


def validate_entries(manifest: DataFrame) -> DataFrame:
    """Return each entry with its ``verdict`` and, for valid entries, the number of valid keys sharing its URL."""
    with_latest_entry = with_group_aggregate(
        manifest, "source_key", "entry_id", "max", "entry_id", "entry_in_force"
    )
    validated = with_latest_entry.selectExpr(
        *manifest.columns,
        f"""CASE
            WHEN source_key IS NULL OR trim(source_key) = '' OR contains(source_key, '/') THEN 'bad_key'
            WHEN entry_id < entry_in_force THEN 'superseded'
            WHEN NOT {urls.is_fetchable("url")} THEN 'bad_url'
            ELSE 'ok' END AS verdict""",
    )
    return with_group_aggregate(
        validated, "url", "entry_id", "sum", "int(verdict = 'ok')", "n_accepted"
    ).selectExpr(
        "entry_id",
        "source_key",
        "url",
        "verdict",
        "if(verdict = 'ok', n_accepted, NULL) AS keys_for_url",
    )


def audit_lineage(manifest: DataFrame, docs: DataFrame) -> DataFrame:
    """Report, for each source key in either input, whether its document exists and matches the manifest URL."""
    listed_urls = get_listed_pages(manifest).selectExpr(
        "source_key", "url AS listed_url", "true AS is_listed"
    )
    document_urls = docs.selectExpr(
        "source_key", "page_metadata.source_url AS document_url", "true AS is_extracted"
    )
    with_url_counts = with_group_aggregate(
        document_urls, "document_url", "source_key", "sum", "1", "docs_with_url"
    )
    return listed_urls.join(with_url_counts, "source_key", "full").selectExpr(
        "source_key",
        "listed_url",
        "document_url",
        """CASE
            WHEN is_extracted IS NULL THEN 'not_extracted'
            WHEN is_listed IS NULL THEN 'not_listed'
            WHEN document_url IS NULL THEN 'url_missing'
            WHEN NOT listed_url <=> document_url THEN 'url_differs'
            ELSE 'ok' END AS finding""",
        "coalesce(docs_with_url, 0) AS docs_with_url",
    )
