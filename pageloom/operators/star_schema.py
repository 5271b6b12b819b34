"""Flatten documents into a page table and five child tables.

Child rows reference their page by ``page_url``. A page with no children gets one row of nulls, so
that it still appears in each child table. ``kept`` lists additional document columns to pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions import strict_json, times
from pageloom.functions.sql_text import size_or_zero
from pageloom.functions.text import PAGE_TEXT
from pageloom.operators.documents import EXTRACTED_AT
from pageloom.schemas import DOCUMENT_SCHEMA, EBOOK, LINEAGE_COLUMN, prune_schema

PAGES_TABLE = "extracted_pages"
AUTHORS_TABLE = "extracted_authors"
SECTIONS_TABLE = "extracted_sections"
QUOTES_TABLE = "extracted_quotes"
CHAPTERS_TABLE = "extracted_ebook_chapters"
CTAS_TABLE = "extracted_ctas"
WIDE_TABLE = "web_content_raw"

TEXT_DIGEST = "sha2(full_text, 256) AS text_digest"

_PAGE_URL = "page_metadata.source_url AS page_url"


def filter_by_content_type(docs: DataFrame, content_type: str) -> DataFrame:
    return docs.filter(F.col("page_metadata.content_type") == content_type)


def pages(docs: DataFrame, *kept: str) -> DataFrame:
    """Return one typed row per document. Unparseable dates and timestamps become null."""
    return docs.selectExpr(
        "source_key",
        EXTRACTED_AT,
        f"{LINEAGE_COLUMN}.model_endpoint",
        "page_metadata.source_url AS url",
        "page_metadata.title",
        "page_metadata.content_type",
        "page_metadata.language",
        f"{times.partial_date('page_metadata.publish_date')} AS publish_date",
        "page_metadata.read_time",
        "page_metadata.categories",
        "page_metadata.tags",
        "content_body.headline",
        "content_body.subheadline",
        *kept,
    )


def authors(docs: DataFrame, *kept: str) -> DataFrame:
    return docs.selectExpr(
        *kept,
        _PAGE_URL,
        "inline_outer(authors) AS (author_name, author_title, organization, bio)",
    )


def sections(docs: DataFrame, *kept: str) -> DataFrame:
    # Exploding whole section structs would defeat column pruning: a query for headings would also read all body text.
    section_arrays = docs.selectExpr(
        *kept,
        _PAGE_URL,
        "page_metadata.content_type",
        *(
            f"content_body.sections.{name} AS all_{name}"
            for name in ("heading", "body_text", "key_points")
        ),
    )
    return section_arrays.selectExpr(
        "*", "posexplode_outer(all_heading) AS (section_order, heading)"
    ).selectExpr(
        "* EXCEPT (all_heading, all_body_text, all_key_points)",
        "all_body_text[section_order] AS body_text",
        "all_key_points[section_order] AS key_points",
    )


def quotes(docs: DataFrame, *kept: str) -> DataFrame:
    return docs.selectExpr(
        *kept,
        _PAGE_URL,
        "inline_outer(content_body.quotes) AS (quote_text, speaker, speaker_title)",
    )


def ebook_chapters(docs: DataFrame, *kept: str) -> DataFrame:
    """Return one row per ebook chapter. Chapters extracted from other content types are ignored."""
    return filter_by_content_type(docs, EBOOK).selectExpr(
        *kept,
        _PAGE_URL,
        "ebook_structure.ebook_title",
        "inline_outer(ebook_structure.chapters) AS (chapter_number, chapter_title, section_titles)",
    )


def ctas(docs: DataFrame, *kept: str) -> DataFrame:
    return docs.selectExpr(*kept, _PAGE_URL, "inline_outer(calls_to_action)")


CHILD_TABLES = {
    AUTHORS_TABLE: authors,
    SECTIONS_TABLE: sections,
    QUOTES_TABLE: quotes,
    CHAPTERS_TABLE: ebook_chapters,
    CTAS_TABLE: ctas,
}
TABLES = {PAGES_TABLE: pages, **CHILD_TABLES}


def count_child_rows(docs: DataFrame, *kept: str) -> DataFrame:
    """Count the rows each document contributes to each child table."""

    def row_count_expr(array_column: str) -> str:
        return f"greatest({size_or_zero(array_column)}, 1)"

    return docs.selectExpr(
        *kept,
        f"{row_count_expr('authors')} AS n_authors",
        f"{row_count_expr('content_body.sections')} AS n_sections",
        f"{row_count_expr('content_body.quotes')} AS n_quotes",
        f"if(page_metadata.content_type = '{EBOOK}', {row_count_expr('ebook_structure.chapters')}, 0) AS n_chapters",
        f"{row_count_expr('calls_to_action')} AS n_ctas",
    )


def build_wide_table(docs: DataFrame) -> DataFrame:
    """Return one row per document, with commonly used fields as columns and the full document as JSON."""
    document_struct = f"struct({', '.join(DOCUMENT_SCHEMA.names)})"
    return docs.selectExpr(
        "source_key",
        "page_metadata.source_url",
        "page_metadata.title",
        "page_metadata.content_type",
        "authors",
        "content_body.headline",
        f"{PAGE_TEXT} AS full_text",
        "content_body.quotes",
        f"{strict_json.to_json(document_struct)} AS raw_json",
    )


def wide_to_documents(wide_table: DataFrame) -> DataFrame:
    """Convert wide table rows back to nested documents, with only the fields that enrichment reads."""
    return wide_table.selectExpr(
        "source_key",
        "struct(source_url, title, content_type) AS page_metadata",
        "struct(array(struct(full_text AS body_text)) AS sections) AS content_body",
        f"from_json(raw_json, '{prune_schema(DOCUMENT_SCHEMA, LINEAGE_COLUMN).simpleString()}').{LINEAGE_COLUMN} AS {LINEAGE_COLUMN}",
    )
