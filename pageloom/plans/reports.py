"""Analytical reports across all extracted pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.operators import content_reports, link_graph, star_schema
from pageloom.sources.star_tables import MergedTables
from pageloom.sources.tables import read_table
from pageloom.sources.workspace import Workspace


def topics_by_content_type(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """List the section topics that pages cover, ordered by content type and position."""
    pages, sections = _load_star_tables(
        spark, data_dir, workspace, star_schema.PAGES_TABLE, star_schema.SECTIONS_TABLE
    )
    return content_reports.section_topics(pages, sections)


def attributed_quotes(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """List all quotes whose speaker is known."""
    (quotes,) = _load_star_tables(spark, data_dir, workspace, star_schema.QUOTES_TABLE)
    return content_reports.quotes_with_speaker(quotes)


def cta_targets(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """List every call to action with its source page and target URL, ordered by page title."""
    pages, ctas = _load_star_tables(
        spark, data_dir, workspace, star_schema.PAGES_TABLE, star_schema.CTAS_TABLE
    )
    return content_reports.ctas_by_page(pages, ctas)


def cta_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize calls to action by destination: internal, external or no target."""
    return content_reports.cta_destinations(read_table(spark, data_dir, "page_docs"))


def site_compliance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the privacy links, cookie consent and third-party services found on each site's pages."""
    return content_reports.site_compliance(read_table(spark, data_dir, "page_docs"))


def media_platform_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which platforms host the embedded podcasts, videos and images."""
    return content_reports.media_platforms(read_table(spark, data_dir, "page_docs"))


def people_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a directory of authors and quoted speakers across all pages."""
    return content_reports.people_summary(read_table(spark, data_dir, "page_docs"))


def link_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of related-content links and calls to action."""
    return link_graph.page_rank(
        link_graph.build_graph(read_table(spark, data_dir, "page_docs"))
    )


def related_content_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pages into the connected components of the related-content link graph."""
    docs = read_table(spark, data_dir, "page_docs")
    return link_graph.clusters(link_graph.build_graph(docs, link_graph.RELATED_LINKS))


def hops_to_ebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length from each page to an ebook via calls to action or related links."""
    return link_graph.nearest_ebooks(
        link_graph.build_graph(read_table(spark, data_dir, "page_docs"))
    )


def _load_star_tables(
    spark: SparkSession, data_dir: str, workspace: Workspace | None, *names: str
) -> list[DataFrame]:
    """Publish and return the workspace's tables, or flatten them from ``page_docs`` if no workspace is given."""
    if workspace:
        MergedTables(workspace).publish()
        return [workspace.table(name) for name in names]
    docs = read_table(spark, data_dir, "page_docs")
    return [star_schema.TABLES[name](docs) for name in names]
