"""Word-list-based enrichment (topics, summaries, entities, competitor mentions) and related reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions import text
from pageloom.functions.sql_text import literal, literals
from pageloom.operators.columns import with_columns_evaluated_once
from pageloom.operators.documents import EXTRACTED_AT
from pageloom.operators.word_lists import (
    COMPETITOR,
    ENTITY,
    TOPIC,
    WordLists,
    best_label,
    matched_labels,
    filter_by_list,
    matched_phrases_json,
    matched_phrases,
)
from pageloom.schemas import LINEAGE_COLUMN
from pageloom.session import checkpoint

ENRICHED_TABLE = "web_content_enriched"
ENRICHER_NAME = "word-lists"
ENRICHMENT_COLUMNS = ("enriched_by", "topic", "summary", "entities", "competitors")

# Maps each entity label to its output column name.
ENTITY_COLUMNS = {
    "person": "people",
    "organization": "organizations",
    "product": "products",
    "technology": "technologies",
}

# Document columns included in the enriched table, regardless of the enrichment method.
PAGE_COLUMNS = (
    "source_key",
    "page_metadata.source_url AS url",
    "page_metadata.title",
    "page_metadata.content_type",
    EXTRACTED_AT,
    f"{LINEAGE_COLUMN}.model_endpoint",
)


def match_page_terms(docs: DataFrame, lists: WordLists) -> DataFrame:
    return lists.with_matches(docs, text.words(text.PAGE_TEXT), ["source_key"])


def match_section_terms(docs: DataFrame, lists: WordLists) -> DataFrame:
    """Match terms in each section independently, returning one row per section."""
    sections_df = docs.selectExpr(
        "source_key",
        "page_metadata.title",
        "posexplode(content_body.sections) AS (section_order, section)",
    )
    return lists.with_matches(
        sections_df, text.words("section.body_text"), ["source_key", "section_order"]
    )


def enrich(docs: DataFrame, lists: WordLists) -> DataFrame:
    """Build the enriched table, matching all three word lists in a single pass over each page."""
    entities_expr = f"transform({filter_by_list(ENTITY)}, hit -> concat(hit.label, ':', hit.phrase))"
    return match_page_terms(docs, lists).selectExpr(
        *PAGE_COLUMNS,
        f"{literal(ENRICHER_NAME)} AS enriched_by",
        f"{best_label(filter_by_list(TOPIC))}.label AS topic",
        f"{text.summary(text.PAGE_TEXT)} AS summary",
        f"sort_array(array_distinct({entities_expr})) AS entities",
        f"{matched_labels(filter_by_list(COMPETITOR))} AS competitors",
    )


def classify_sections(
    docs: DataFrame, lists: WordLists, labels: Sequence[str]
) -> DataFrame:
    """Assign each section the label with the most matches, breaking ties by the order of ``labels``."""
    scored_df = with_columns_evaluated_once(
        match_section_terms(docs, lists),
        best=best_label(filter_by_list(TOPIC), f"array({literals(labels)})"),
    )
    return scored_df.selectExpr(
        "source_key", "section_order", "best.label", "coalesce(best.n, 0) AS n_matches"
    )


def summarize(
    df: DataFrame, column: str, max_words: int = text.SUMMARY_WORDS
) -> DataFrame:
    """Add a ``summary`` of a text column, plus word counts for the original text and the summary."""
    tokenized_df = with_columns_evaluated_once(
        df,
        pieces=text.split_on_whitespace(column),
        kept=text.leading_sentences("pieces", max_words),
    )
    return tokenized_df.selectExpr(
        *df.columns,
        f"{text.join_non_null('kept')} AS summary",
        "size(pieces) AS n_words",
        "size(kept) AS n_summary_words",
    )


def extract_page_entities(docs: DataFrame, lists: WordLists) -> DataFrame:
    """Return each page's entities as one array per label and as a JSON object."""
    return match_page_terms(docs, lists).selectExpr(
        "source_key",
        *(
            f"{matched_phrases(literal(label), filter_by_list(ENTITY))} AS {name}"
            for label, name in ENTITY_COLUMNS.items()
        ),
        f"{matched_phrases_json(f'array({literals(ENTITY_COLUMNS)})', filter_by_list(ENTITY))} AS entities_json",
    )


def compute_topic_shares(docs: DataFrame, lists: WordLists) -> DataFrame:
    """Compute page counts and shares per content type and topic, with the best-matching page as an example."""
    scored_df = with_columns_evaluated_once(
        match_page_terms(docs, lists), best=best_label(filter_by_list(TOPIC))
    )
    counts_df = scored_df.groupBy(
        F.expr("page_metadata.content_type"), F.expr("best.label AS topic")
    ).agg(
        F.expr("count(*) AS n_pages"),
        F.expr("min_by(source_key, struct(-best.n, source_key)) AS example_key"),
    )
    share_expr = "n_pages / sum(n_pages) OVER (PARTITION BY content_type) AS share"
    return counts_df.selectExpr(
        "content_type", "topic", "n_pages", share_expr, "example_key"
    )


def rank_entities(docs: DataFrame, lists: WordLists) -> DataFrame:
    """Count pages and mentions per entity, and rank entities by page count within each type.

    The ranking window runs after aggregation, so it only processes one row per word-list term.
    """
    sorted_matches_df = with_columns_evaluated_once(
        match_page_terms(docs, lists), hits=f"sort_array({filter_by_list(ENTITY)})"
    )
    mentions_df = sorted_matches_df.selectExpr(
        """inline(transform(hits, (hit, i) -> struct(hit.label, hit.phrase, NOT hit <=> get(hits, i - 1))))
           AS (entity_type, entity, first_on_page)"""
    )
    counts_df = mentions_df.groupBy("entity_type", "entity").agg(
        F.expr("count_if(first_on_page) AS n_pages"), F.expr("count(*) AS n_mentions")
    )
    return counts_df.selectExpr(
        "*", "rank() OVER (PARTITION BY entity_type ORDER BY n_pages DESC) AS type_rank"
    )


def find_competitors(docs: DataFrame, lists: WordLists) -> DataFrame:
    """Return the mention count and the section of the first mention for each page and competitor."""
    mentions_df = match_section_terms(docs, lists).selectExpr(
        "source_key",
        "title AS page_title",
        "section_order",
        "section.heading",
        f"explode({filter_by_list(COMPETITOR)}.label) AS competitor",
    )
    return mentions_df.groupBy("source_key", "competitor", "page_title").agg(
        F.expr("int(count(*)) AS n_mentions"),
        F.expr("min(section_order) AS first_section"),
        F.expr("min_by(heading, section_order) AS first_heading"),
    )


def count_mentions_by_topic(enriched_df: DataFrame) -> DataFrame:
    """Count the pages that mention each entity or competitor per topic, using only the enriched table.

    Rows with kind ``all`` count every page in the topic. ``topic_share`` is the fraction of the topic's pages,
    and ``name_share`` is the fraction of all pages that mention the name. The ranking window runs over distinct
    page counts rather than over every name.
    """
    entity_expr = "struct(substring_index(entity, ':', 1) AS kind, get(split(entity, ':', 2), 1) AS name)"
    mentions_expr = f"""concat(
        array(struct('all' AS kind, string(NULL) AS name)),
        transform(array_compact(nvl(entities, array())), entity -> {entity_expr}),
        transform(array_compact(nvl(competitors, array())), rival -> struct('competitor' AS kind, rival AS name)))"""
    mentions_df = enriched_df.selectExpr(
        "topic", f"inline(array_distinct({mentions_expr}))"
    )
    counts_df = checkpoint(
        mentions_df.groupBy("topic", "kind", "name").agg(F.expr("count(*) AS n_pages"))
    )
    join_key_expr = "struct(topic, kind, n_pages) AS tier"
    ranks_df = (
        counts_df.groupBy("topic", "kind", "n_pages")
        .count()
        .selectExpr(
            join_key_expr,
            "n_pages / max(n_pages) OVER (PARTITION BY topic) AS topic_share",
            "int(sum(count) OVER (PARTITION BY topic, kind ORDER BY n_pages DESC) - count + 1) AS kind_rank",
        )
    )
    name_shares_df = counts_df.selectExpr(
        "*",
        join_key_expr,
        "n_pages / sum(n_pages) OVER (PARTITION BY kind, name) AS name_share",
    )
    return name_shares_df.join(ranks_df, "tier").select(
        *counts_df.columns, "topic_share", "name_share", "kind_rank"
    )
