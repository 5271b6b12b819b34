"""Reports across pages: topics, quotes, calls to action, media, people and compliance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions import text, urls
from pageloom.functions.sql_text import literals, struct
from pageloom.operators.groups import most_frequent
from pageloom.schemas import MEDIA_TYPES


def join_to_pages(children: DataFrame, pages: DataFrame) -> DataFrame:
    """Inner join a child table to pages on URL. Rows with a null URL are dropped.

    Both sides are shuffled directly after the scan, so adaptive query execution can split skewed URL partitions.
    """
    return children.join(pages.withColumnRenamed("url", "page_url"), "page_url")


def section_topics(pages: DataFrame, sections: DataFrame) -> DataFrame:
    """Return the section headings of all pages, ordered by content type and position."""
    headings = sections.filter("heading IS NOT NULL").select(
        "page_url", "section_order", "heading", "key_points"
    )
    joined = join_to_pages(headings, pages.select("url", "content_type", "title"))
    # Content type and position have low cardinality; the extra sort keys spread the sort across more tasks.
    return joined.orderBy(
        "content_type", "section_order", "page_url", "title", "heading"
    ).selectExpr(
        "content_type", "title AS page_title", "heading AS section_topic", "key_points"
    )


def quotes_with_speaker(quotes: DataFrame) -> DataFrame:
    return quotes.filter("speaker IS NOT NULL").select(
        "speaker", "speaker_title", "quote_text"
    )


def ctas_by_page(pages: DataFrame, ctas: DataFrame) -> DataFrame:
    """Return all calls to action, ordered by page title. A page without any has a row with null CTA columns."""
    joined = join_to_pages(ctas, pages.select("url", "title"))
    return joined.orderBy("title", "page_url", "cta_url").selectExpr(
        "title AS source_page", "cta_text", "cta_url", "cta_context"
    )


def cta_destinations(docs: DataFrame) -> DataFrame:
    """Count calls to action per target kind and host, and report their most frequent text."""
    links = _explode_elements(
        docs, "calls_to_action", "page_metadata.source_url"
    ).selectExpr(
        "*",
        "trim(cta_url) AS link",
        f"{urls.host('link')} AS link_host",
        f"{urls.host('source_url')} AS page_host",
    )
    classified = links.selectExpr(
        "*",
        """CASE
            WHEN coalesce(link, '') = '' THEN 'none'
            WHEN link_host = page_host THEN 'internal'
            WHEN link_host IS NOT NULL THEN 'external'
            WHEN link RLIKE '^[A-Za-z]+:' THEN 'other'
            ELSE 'internal' END AS target_kind""",
    ).selectExpr(
        "*", "if(target_kind = 'internal', page_host, link_host) AS target_host"
    )
    # Flag one row per page and target so distinct pages and CTA texts can be counted in the same aggregation.
    flagged = classified.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY source_key, target_kind, target_host ORDER BY cta_text) = 1 AS is_first",
    )
    text_counts = flagged.groupBy("target_kind", "target_host", "cta_text").agg(
        F.expr("count(*) AS n"), F.expr("count_if(is_first) AS n_first")
    )
    return text_counts.groupBy("target_kind", "target_host").agg(
        F.expr("sum(n) AS n_ctas"),
        F.expr("sum(n_first) AS n_pages"),
        F.expr(f"{most_frequent('cta_text', 'n')} AS top_text"),
    )


def site_compliance(docs: DataFrame) -> DataFrame:
    """Count each site's pages that lack a privacy link, ask for consent, or use third-party services without it."""
    services = (
        "transform(compliance.third_party_services, service -> lower(trim(service)))"
    )
    pages = docs.selectExpr(
        f"{urls.host('page_metadata.source_url')} AS host",
        "coalesce(trim(compliance.privacy_policy_url), '') = '' AS lacks_privacy",
        "compliance.cookie_consent_required <=> true AS asks_consent",
        f"posexplode_outer(filter({services}, service -> service != '')) AS (position, service)",
    ).selectExpr("*", "coalesce(position, 0) = 0 AS is_first")
    per_service = pages.groupBy("host", "service").agg(
        F.expr("count_if(is_first) AS n_pages"),
        F.expr("count_if(is_first AND lacks_privacy) AS n_without_privacy"),
        F.expr("count_if(is_first AND asks_consent) AS n_with_consent"),
        F.expr(
            "count_if(is_first AND service IS NOT NULL AND NOT asks_consent) AS n_exposed"
        ),
    )
    totals = (F.expr(f"sum({name}) AS {name}") for name in per_service.columns[2:])
    return per_service.groupBy("host").agg(
        *totals, F.expr("sort_array(collect_list(service)) AS services")
    )


def media_platforms(docs: DataFrame) -> DataFrame:
    """Count embeds, distinct pages and distinct URLs per media type and platform."""
    embeds = _explode_elements(docs, "embedded_media").selectExpr(
        "source_key",
        "embed_url",
        f"if(lower(trim(media_type)) IN ({literals(MEDIA_TYPES)}), lower(trim(media_type)), 'other') AS media_type",
        "nullif(lower(trim(platform)), '') AS platform",
    )
    return embeds.groupBy("media_type", "platform").agg(
        F.expr("count(*) AS n_embeds"),
        F.expr("count(DISTINCT source_key) AS n_pages"),
        F.expr("count(DISTINCT embed_url) AS n_urls"),
    )


def people_summary(docs: DataFrame) -> DataFrame:
    """Return page counts, quote counts and the most frequent organization for each author or quoted speaker."""
    author_struct = struct(
        name="author.name", wrote="true", detail="author.organization"
    )
    speaker_struct = struct(name="quote.speaker", wrote="false", detail="quote.text")
    mentions = docs.selectExpr(
        "source_key",
        f"""inline(concat(
            coalesce(transform(authors, author -> {author_struct}), array()),
            coalesce(transform(content_body.quotes, quote -> {speaker_struct}), array())))""",
    )
    # Each mention yields two (person, relation, object) triples. Pre-aggregate them to avoid skew on person.
    person = text.collapse_whitespace("lower(name)", r"\s+")
    triples = mentions.selectExpr(
        f"{person} AS person",
        """stack(2, if(wrote, 'wrote', 'quoted_on'), source_key, if(wrote, 'works_at', 'said'), detail)
           AS (relation, object)""",
    ).filter("person IS NOT NULL")
    triple_counts = triples.groupBy("person", "relation", "object").agg(
        F.expr("count(*) AS n")
    )
    organization = "if(relation = 'works_at', object, NULL)"
    return triple_counts.groupBy("person").agg(
        F.expr("count_if(relation = 'wrote') AS n_pages_written"),
        F.expr("count_if(relation = 'quoted_on') AS n_pages_quoted"),
        F.expr("count_if(relation = 'said' AND object IS NOT NULL) AS n_quotes"),
        F.expr(f"{most_frequent(organization, 'n')} AS organization"),
    )


def _explode_elements(
    docs: DataFrame, array_col: str, *passthrough_cols: str
) -> DataFrame:
    """Flatten an array of structs into one row per non-null element, keeping the source key."""
    return docs.selectExpr(
        "source_key", *passthrough_cols, f"inline(array_compact({array_col}))"
    )
