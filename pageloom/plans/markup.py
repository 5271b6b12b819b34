"""Rule-based HTML extraction, with no network or model calls. Field-level jobs process every capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.functions import page_rules
from pageloom.operators import documents, fetches, page_fields
from pageloom.session import materialize
from pageloom.sources.staging import staging_area
from pageloom.sources.star_tables import overwrite_tables
from pageloom.sources.tables import read_current_captures, read_for_parsing
from pageloom.sources.workspace import Workspace


def html_to_topics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract section topics directly from a table of raw pages, by content type and position."""
    return page_fields.extract_section_topics(
        read_for_parsing(spark, data_dir, "pages"), "page_id"
    )


def html_to_documents(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Extract a full document from each page's latest capture, stage it, and overwrite the star schema tables.

    The tables are rebuilt from all staged documents, so pages extracted by earlier runs are retained.
    """
    workspace = workspace or Workspace.fresh(spark)
    captures = read_current_captures(spark, data_dir)
    docs = materialize(page_fields.extract_documents(captures, "fetch_id"))
    staging = staging_area(workspace)
    is_first_run = staging.is_new()
    staging.upsert(docs)
    overwrite_tables(docs if is_first_run else materialize(staging.read()), workspace)
    return documents.document_overview(docs, "source_key", "fetch_id")


def html_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract title, language, description, date, read time, categories and tags."""
    return _extract_fields(
        spark,
        data_dir,
        title=page_rules.title(),
        language=page_rules.language(),
        meta_description=page_rules.meta_description(),
        publish_date=f"date({page_rules.publish_date()})",
        read_time=page_rules.read_time(),
        categories=page_rules.categories(),
        tags=page_rules.tags(),
    )


def html_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each page's content type from its structure and URL."""
    return _extract_fields(
        spark, data_dir, url="url", content_type=page_rules.content_type()
    )


def html_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's headline and subheadline."""
    return _extract_fields(
        spark,
        data_dir,
        headline=page_rules.headline(),
        subheadline=page_rules.subheadline(),
    )


def html_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's readable text, excluding navigation, scripts and footer."""
    texts = _extract_fields(spark, data_dir, full_text=page_rules.full_text())
    return texts.selectExpr("*", "coalesce(bigint(length(full_text)), 0) AS n_chars")


def html_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each page's privacy link, cookie banner and third-party services."""
    return _extract_fields(spark, data_dir, compliance=page_rules.compliance()).select(
        "fetch_id", "compliance.*"
    )


def html_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's authors with title, organization and biography."""
    authors = _extract_items(spark, data_dir, page_rules.authors(), "author_order")
    return authors.withColumnsRenamed({"name": "author_name", "title": "author_title"})


def html_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each page's main content into ordered sections with heading, body text and key points."""
    return _extract_items(spark, data_dir, page_rules.sections(), "section_order")


def html_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract verbatim quotes with speaker and speaker title."""
    return _extract_items(
        spark, data_dir, page_rules.quotes(), "quote_order"
    ).withColumnRenamed("text", "quote_text")


def html_ebook_toc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ebook titles and numbered chapters with their section titles."""
    ebooks = _extract_fields(spark, data_dir, ebook=page_rules.ebook_structure())
    return ebooks.selectExpr(
        "fetch_id", "ebook.ebook_title", "inline(ebook.chapters)"
    ).selectExpr(
        "fetch_id",
        "chapter_number",
        "ebook_title",
        "chapter_title",
        "sections AS section_titles",
    )


def html_ctas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract calls to action with their target URL and section heading."""
    return _extract_items(spark, data_dir, page_rules.calls_to_action(), "cta_order")


def html_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's related-content links with title, description and type."""
    return _extract_items(spark, data_dir, page_rules.related_content(), "link_order")


def html_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract embedded audio, video and images with platform, title and URL."""
    return _extract_items(spark, data_dir, page_rules.embedded_media(), "media_order")


def _read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetches.filter_captures(read_for_parsing(spark, data_dir, "page_fetches"))


def _extract_fields(spark: SparkSession, data_dir: str, **rules: str) -> DataFrame:
    return page_fields.extract_fields(
        _read_captures(spark, data_dir), ["fetch_id"], **rules
    )


def _extract_items(
    spark: SparkSession, data_dir: str, rule: str, position: str
) -> DataFrame:
    return page_fields.extract_items(
        _read_captures(spark, data_dir), ["fetch_id"], rule, position
    )
