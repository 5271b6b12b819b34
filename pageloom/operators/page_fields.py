"""Apply markup extraction rules to pages with ``url`` and ``html`` columns. Extraction itself needs no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pageloom.functions import page_rules
from pageloom.functions.html_nodes import html_nodes
from pageloom.functions.markup import PAGE_NODES
from pageloom.functions.sql_text import literal, struct
from pageloom.operators.documents import with_lineage

EXTRACTOR_NAME = "markup-rules"


def extract_fields(pages: DataFrame, kept: Sequence[str], **rules: str) -> DataFrame:
    """Return one row per page with the ``kept`` columns and one column per rule. Each page is parsed once."""
    parsed = pages.withColumn(PAGE_NODES, html_nodes("html"))
    return parsed.selectExpr(*kept, f"inline(array({struct(**rules)}))")


def extract_items(
    pages: DataFrame, kept: Sequence[str], rule: str, position_column: str
) -> DataFrame:
    """Explode an array-valued rule into one row per element, with its 0-based position and its fields."""
    exploded = extract_fields(pages, kept, items=rule).selectExpr(
        *kept, f"posexplode(items) AS ({position_column}, item)"
    )
    return exploded.selectExpr(*kept, position_column, "item.*")


def extract_documents(captures: DataFrame, *kept: str) -> DataFrame:
    """Extract one document per capture in the model extraction schema, using the fetch time as the extraction time."""
    content = extract_fields(
        captures, ["source_key", "fetched_at", *kept], **page_rules.page_content()
    )
    return with_lineage(content, "fetched_at", literal(EXTRACTOR_NAME)).drop(
        "fetched_at"
    )


def extract_section_topics(pages: DataFrame, key_column: str) -> DataFrame:
    """Extract each page's section headings and key points, ordered by content type and position."""
    sections_with_heading = (
        f"filter({page_rules.sections()}, section -> section.heading IS NOT NULL)"
    )
    extracted = extract_fields(
        pages,
        [key_column],
        content_type=page_rules.content_type(),
        page_title=page_rules.title(),
        sections=sections_with_heading,
    )
    topics = extracted.selectExpr(
        "*", "posexplode(sections) AS (heading_order, section)"
    ).selectExpr(
        key_column,
        "heading_order",
        "content_type",
        "page_title",
        "section.heading AS section_topic",
        "section.key_points",
    )
    # A global sort reads its input twice, first to sample it. Repartitioning beforehand avoids parsing the pages twice.
    return topics.repartition(key_column).orderBy(
        "content_type", "heading_order", key_column
    )
