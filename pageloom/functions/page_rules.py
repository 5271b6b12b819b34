"""Rule-based extraction of every document schema field from the ``nodes`` and ``url`` columns.

The rules follow common conventions for class names and meta tags. They are deterministic and need
no model calls, but can only extract what a page's markup declares.
"""

from __future__ import annotations

from pageloom.functions import times, urls
from pageloom.functions.markup import (
    IS_HEADING,
    PAGE_NODES,
    all_texts,
    any_node,
    attribute,
    nodes_by_id,
    children,
    first,
    first_text,
    has_class,
    descendant_ids,
    descendants,
    exclude_descendants,
    positions,
    select,
    split_at,
    tag,
    text,
    all_descendants,
)
from pageloom.functions.sql_text import let, literal, struct
from pageloom.schemas import EBOOK

IS_BOILERPLATE = tag("nav", "footer")
IS_LIST_ITEM = tag("li")
IS_CALL_TO_ACTION = f"({tag('a', 'button')} AND {has_class('cta', 'btn', 'button')})"

BODY = exclude_descendants(tag("title"))
MAIN_CONTENT = exclude_descendants(
    IS_BOILERPLATE,
    f"coalesce({descendants(first(tag('article')))}, {descendants(first(tag('main')))}, {BODY})",
)


def _is_meta_tag(attr_name: str, attr_value: str) -> str:
    return f"{tag('meta')} AND lower({attribute('node', attr_name)}) = {literal(attr_value)}"


def _attribute_values(predicate: str, attr_name: str) -> str:
    return (
        f"transform({select(predicate)}, element -> {attribute('element', attr_name)})"
    )


def title() -> str:
    return first_text(tag("title"))


def headline() -> str:
    return first_text(tag("h1"))


def subheadline() -> str:
    return first_text(has_class("subtitle"))


def full_text() -> str:
    """Extract text from the first ``<article>``, else ``<main>``, else the body, excluding navigation and footers."""
    return text(MAIN_CONTENT)


def page_text() -> str:
    """Extract all page text, including the title."""
    return text(PAGE_NODES)


def language() -> str:
    return f"nullif(lower(substring_index({attribute(first(tag('html')), 'lang')}, '-', 1)), '')"


def meta_description() -> str:
    return attribute(first(_is_meta_tag("name", "description")), "content")


def publish_date() -> str:
    """Extract the publication date as a YYYY-MM-DD string; null if it is missing or invalid."""
    published_time = attribute(
        first(_is_meta_tag("property", "article:published_time")), "content"
    )
    date_text = f"left(coalesce({published_time}, {attribute(first(tag('time')), 'datetime')}), 10)"
    return let("day_text", date_text, f"string({times.exact_date('day_text')})")


def read_time() -> str:
    read_time_match = (
        r"nullif(regexp_extract(body, r'\d(?<!\d\d)\d*+ min read', 0), '')"
    )
    return let(
        "body", text(BODY), f"if(contains(body, ' min read'), {read_time_match}, NULL)"
    )


def categories() -> str:
    return f"array_compact({_attribute_values(_is_meta_tag('property', 'article:section'), 'content')})"


def tags() -> str:
    return f"array_compact({_attribute_values(_is_meta_tag('property', 'article:tag'), 'content')})"


def content_type() -> str:
    """Infer the content type from, in order of precedence, a table of contents, an audio element, or the URL."""
    return f"""CASE
        WHEN {any_node(has_class("toc"))} THEN '{EBOOK}'
        WHEN {any_node(tag("audio"))} THEN 'podcast'
        ELSE {urls.content_type("url")} END"""


def authors() -> str:
    """Extract one author per author card, falling back to author meta tags if the page has no cards."""
    field_classes = {
        "name": "name",
        "title": "title",
        "organization": "org",
        "bio": "bio",
    }
    card_author = struct(
        **{
            field: first_text(has_class(class_name), descendants("card"))
            for field, class_name in field_classes.items()
        }
    )
    meta_author = struct(
        name="author",
        title="string(NULL)",
        organization="string(NULL)",
        bio="string(NULL)",
    )
    from_cards = f"transform(cards, card -> {card_author})"
    from_meta_tags = f"transform({_attribute_values(_is_meta_tag('name', 'author'), 'content')}, author -> {meta_author})"
    return let(
        "cards",
        select(has_class("author")),
        f"if(size(cards) > 0, {from_cards}, {from_meta_tags})",
    )


def sections() -> str:
    """Split the main content into sections at each heading. List items become key points; the rest is body text.

    Any text before the first heading becomes a section with a null heading.
    """
    is_heading_or_item = f"{IS_HEADING} OR {IS_LIST_ITEM}"
    # A heading inside a list item still starts a section, so headings themselves are never dropped.
    excluded_ids = f"array_except({descendant_ids(is_heading_or_item, 'outline')}, {select(IS_HEADING, 'outline')}.id)"
    body_nodes = nodes_by_id(f"array_except(content.id, {excluded_ids})")

    def extract_clean_text(element: str) -> str:
        return text(exclude_descendants(IS_BOILERPLATE, descendants(element)))

    section = struct(
        heading=extract_clean_text(first(IS_HEADING, "marks")),
        body_text=text("paragraphs"),
        key_points=f"array_compact(transform({select(IS_LIST_ITEM, 'marks')}, item -> {extract_clean_text('item')}))",
    )
    all_sections = f"zip_with({split_at(IS_HEADING, 'outline')}, {split_at(IS_HEADING, body_nodes)}, (marks, paragraphs) -> {section})"
    filtered_sections = f"filter({all_sections}, (section, i) -> i > 0 OR section.body_text IS NOT NULL OR size(section.key_points) > 0)"
    return let(
        "content",
        MAIN_CONTENT,
        let("outline", select(is_heading_or_item, "content"), filtered_sections),
    )


def quotes() -> str:
    """Extract one quote per ``<blockquote>``, parsing its first ``<cite>`` as "speaker, speaker title"."""
    quote = struct(
        text=text(exclude_descendants(tag("cite"), descendants("block"))),
        speaker="nullif(trim(get(credit, 0)), '')",
        speaker_title="nullif(trim(get(credit, 1)), '')",
    )
    attribution = f"split({first_text(tag('cite'), descendants('block'))}, ',', 2)"
    return f"transform({select(tag('blockquote'))}, block -> {let('credit', attribution, quote)})"


def ebook_structure() -> str:
    """Extract chapters from the table of contents, numbered from 1. The ebook title is null if there are none."""
    chapter = struct(
        chapter_number="i + 1",
        chapter_title=first_text(IS_HEADING, descendants("chapter")),
        sections=all_texts(IS_LIST_ITEM, descendants("chapter")),
    )
    chapters = f"transform({select(has_class('chapter'), all_descendants(has_class('toc')))}, (chapter, i) -> {chapter})"
    ebook = struct(
        ebook_title=f"if(size(chapters) > 0, {headline()}, NULL)", chapters="chapters"
    )
    return let("chapters", chapters, ebook)


def calls_to_action() -> str:
    """Extract links and buttons styled as calls to action (CTAs), each with its preceding heading."""
    # In the combined array of headings and CTAs, the i-th CTA at position ``place`` follows ``place - i`` headings.
    cta = struct(
        cta_text=text(descendants("marks[place]")),
        cta_url=attribute("marks[place]", "href"),
        cta_context=text(descendants("get(headings, place - i - 1)")),
    )
    ctas = f"transform({positions(IS_CALL_TO_ACTION, 'marks')}, (place, i) -> {cta})"
    return let(
        "marks",
        select(f"{IS_HEADING} OR {IS_CALL_TO_ACTION}"),
        let("headings", select(IS_HEADING, "marks"), ctas),
    )


def related_content() -> str:
    """Extract links from related-content blocks, inferring each link's content type from its URL."""
    related_item = struct(
        title=text(descendants("link")),
        url="target",
        description=attribute("link", "title"),
        content_type=urls.content_type("target"),
    )
    target_url = urls.resolve_root_relative(attribute("link", "href"), "url")
    return f"transform({select(tag('a'), all_descendants(has_class('related')))}, link -> {let('target', target_url, related_item)})"


def embedded_media() -> str:
    """Extract audio, video, iframe and image elements, with the host that serves each."""
    media_item = struct(
        media_type="CASE player.tag WHEN 'audio' THEN 'podcast' WHEN 'img' THEN 'image' ELSE 'video' END",
        platform=urls.host("address"),
        title=f"coalesce({attribute('player', 'title')}, {attribute('player', 'alt')})",
        embed_url="address",
    )
    embed_url = f"coalesce({attribute('player', 'src')}, {attribute(first(tag('source'), children('player')), 'src')})"
    return f"transform({select(tag('audio', 'video', 'iframe', 'img'))}, player -> {let('address', embed_url, media_item)})"


def compliance() -> str:
    """Extract the privacy policy URL, a consent banner flag, and the third-party hosts of scripts and iframes."""
    is_privacy_link = f"{tag('a')} AND {attribute('node', 'href')} RLIKE '(?i)privacy'"
    is_consent_banner = " OR ".join(
        f"{attribute('node', attr_name)} RLIKE '(?i)cookie|consent'"
        for attr_name in ("class", "id")
    )
    hosts = f"transform({_attribute_values(tag('script', 'iframe'), 'src')}, address -> {urls.host('address')})"
    return struct(
        privacy_policy_url=attribute(first(is_privacy_link), "href"),
        cookie_consent_required=any_node(is_consent_banner),
        third_party_services=f"sort_array(array_except({hosts}, array({urls.host('url')}, NULL)))",
    )


def page_content() -> dict[str, str]:
    """Return the SQL expression for each column of ``schemas.PAGE_CONTENT_SCHEMA``."""
    return {
        "page_metadata": struct(
            source_url="url",
            title=title(),
            language=language(),
            meta_description=meta_description(),
            publish_date=publish_date(),
            read_time=read_time(),
            content_type=content_type(),
            categories=categories(),
            tags=tags(),
        ),
        "authors": authors(),
        "content_body": struct(
            headline=headline(),
            subheadline=subheadline(),
            sections=sections(),
            quotes=quotes(),
        ),
        "ebook_structure": ebook_structure(),
        "calls_to_action": calls_to_action(),
        "related_content": related_content(),
        "embedded_media": embedded_media(),
        "compliance": compliance(),
    }
