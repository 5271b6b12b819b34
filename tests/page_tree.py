"""Reference implementation of the markup extraction rules, using a tree built with the stdlib HTML parser."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date
from html.parser import HTMLParser
from urllib.parse import urlsplit

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
VOID_ELEMENTS = ("br", "hr", "img", "input", "link", "meta", "source")
PARAGRAPH_CLOSING_TAGS = (
    *HEADINGS,
    *"article aside blockquote div footer header li main nav ol p section ul".split(),
)
BOILERPLATE_TAGS = ("nav", "footer")


@dataclass
class Element:
    tag: str
    attrs: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def walk(self, skip: tuple = ()) -> Iterator[Element | str]:
        for child in self.children:
            if isinstance(child, str):
                yield child
            elif child.tag not in skip:
                yield child
                yield from child.walk(skip)

    def all(self, *tags: str, css: str | None = None) -> list[Element]:
        elements = [
            node
            for node in self.walk()
            if isinstance(node, Element) and (not tags or node.tag in tags)
        ]
        return [
            node
            for node in elements
            if css is None or css in (node["class"] or "").split()
        ]

    def first(self, *tags: str, css: str | None = None) -> Element:
        return next(iter(self.all(*tags, css=css)), Element(""))

    def text(self, skip: tuple = ()) -> str | None:
        return normalize_whitespace(
            "".join(node for node in self.walk(skip) if isinstance(node, str))
        )

    def __getitem__(self, name: str) -> str | None:
        return (self.attrs.get(name) or "").strip() or None


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [Element("#page")]

    def handle_starttag(self, tag, attrs):
        if tag in PARAGRAPH_CLOSING_TAGS:
            self.handle_endtag("p")
        if tag == "li" and [
            node.tag for node in self.open if node.tag in ("li", "ul", "ol")
        ][-1:] == ["li"]:
            self.handle_endtag("li")
        element = Element(tag, dict(reversed(attrs)))
        self.open[-1].children += [" ", element, " "]
        if tag not in VOID_ELEMENTS:
            self.open.append(element)

    def handle_endtag(self, tag):
        while any(node.tag == tag for node in self.open) and self.open.pop().tag != tag:
            pass
        self.handle_data(" ")

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.open[0]


def normalize_whitespace(text: str | None) -> str | None:
    return " ".join((text or "").split()) or None


def document(url: str | None, html: str) -> dict:
    """Extract the content columns of the document schema from an HTML page."""
    page = parse(html)
    chapters = _find_in_containers(page, "toc", css="chapter")
    return {
        "page_metadata": _extract_metadata(page, url),
        "authors": _extract_authors(page),
        "content_body": {
            "headline": page.first("h1").text(),
            "subheadline": page.first(css="subtitle").text(),
            "sections": _extract_sections(find_main_content(page)),
            "quotes": [
                _extract_quote(blockquote) for blockquote in page.all("blockquote")
            ],
        },
        "ebook_structure": {
            "ebook_title": page.first("h1").text() if chapters else None,
            "chapters": [
                {
                    "chapter_number": number,
                    "chapter_title": chapter.first(*HEADINGS).text(),
                    "sections": [
                        item.text() for item in chapter.all("li") if item.text()
                    ],
                }
                for number, chapter in enumerate(chapters, 1)
            ],
        },
        "calls_to_action": list(_extract_calls_to_action(page)),
        "related_content": [
            _extract_related_link(link, url)
            for link in _find_in_containers(page, "related", "a")
        ],
        "embedded_media": [
            _extract_media_item(node)
            for node in page.all("audio", "video", "iframe", "img")
        ],
        "compliance": _extract_compliance(page, url),
    }


def find_main_content(page: Element) -> Element:
    return next((node for tag in ("article", "main") for node in page.all(tag)), page)


def full_text(html: str) -> str | None:
    return find_main_content(parse(html)).text(skip=(*BOILERPLATE_TAGS, "title"))


def _find_in_containers(
    page: Element, container: str, *tags: str, css: str | None = None
) -> list[Element]:
    return list(
        {
            id(node): node
            for block in page.all(css=container)
            for node in block.all(*tags, css=css)
        }.values()
    )


def _parse_host(url: str | None) -> str | None:
    return (
        urlsplit(url).hostname
        if url and url.lower().startswith(("http://", "https://", "//"))
        else None
    )


def _infer_content_type(url: str | None) -> str:
    segments = urlsplit((url or "").lower()).path.split("/")
    if any(segment.startswith("report") for segment in segments):
        return "report"
    return (
        "blog_post"
        if "blog" in segments or (_parse_host(url) or "").startswith("blog.")
        else "article"
    )


def _validate_iso_date(text: str) -> str | None:
    try:
        return text if date.fromisoformat(text).isoformat() == text else None
    except ValueError:
        return None


def _extract_metadata(page: Element, url: str | None) -> dict:
    def get_meta_values(attribute: str, name: str) -> list:
        return [
            meta["content"]
            for meta in page.all("meta")
            if (meta[attribute] or "").lower() == name
        ]

    published = (
        next(iter(get_meta_values("property", "article:published_time")), None)
        or page.first("time")["datetime"]
    )
    read_time = re.search("[0-9]+ min read", page.text(skip=("title",)) or "")
    type_from_markup = (
        "ebook_toc" if page.all(css="toc") else "podcast" if page.all("audio") else None
    )
    return {
        "source_url": url,
        "title": page.first("title").text(),
        "language": (page.first("html")["lang"] or "").split("-")[0].lower() or None,
        "meta_description": next(iter(get_meta_values("name", "description")), None),
        "publish_date": _validate_iso_date((published or "")[:10]),
        "read_time": read_time and read_time[0],
        "content_type": type_from_markup or _infer_content_type(url),
        "categories": list(
            filter(None, get_meta_values("property", "article:section"))
        ),
        "tags": list(filter(None, get_meta_values("property", "article:tag"))),
    }


def _extract_authors(page: Element) -> list[dict]:
    fields = ("name", "title", "organization", "bio")
    cards = [
        [card.first(css=css).text() for css in ("name", "title", "org", "bio")]
        for card in page.all(css="author")
    ]
    meta_authors = [
        [meta["content"], None, None, None]
        for meta in page.all("meta")
        if meta["name"] == "author"
    ]
    return [dict(zip(fields, values)) for values in cards or meta_authors]


def _extract_sections(content: Element) -> list[dict]:
    sections = [{"heading": None, "body_text": "", "key_points": []}]

    def visit(node: Element | str, is_body_text: bool) -> None:
        if isinstance(node, str):
            sections[-1]["body_text"] += node if is_body_text else ""
        elif node.tag not in (*BOILERPLATE_TAGS, "title"):
            if node.tag in HEADINGS:
                sections.append(
                    {
                        "heading": node.text(BOILERPLATE_TAGS),
                        "body_text": "",
                        "key_points": [],
                    }
                )
            if node.tag == "li" and node.text(BOILERPLATE_TAGS):
                sections[-1]["key_points"].append(node.text(BOILERPLATE_TAGS))
            for child in node.children:
                visit(child, is_body_text and node.tag not in (*HEADINGS, "li"))

    for top_level_node in content.children:
        visit(top_level_node, True)
    for section in sections:
        section["body_text"] = normalize_whitespace(section["body_text"])
    return (
        sections
        if sections[0]["body_text"] or sections[0]["key_points"]
        else sections[1:]
    )


def _extract_quote(blockquote: Element) -> dict:
    speaker, _, title = (blockquote.first("cite").text() or "").partition(",")
    return {
        "text": blockquote.text(skip=("cite",)),
        "speaker": normalize_whitespace(speaker),
        "speaker_title": normalize_whitespace(title),
    }


def _extract_calls_to_action(page: Element) -> Iterator[dict]:
    current_heading = None
    for node in page.all("a", "button", *HEADINGS):
        if node.tag in HEADINGS:
            current_heading = node.text()
        elif {"cta", "btn", "button"} & set((node["class"] or "").split()):
            yield {
                "cta_text": node.text(),
                "cta_url": node["href"],
                "cta_context": current_heading,
            }


def _extract_related_link(link: Element, page_url: str | None) -> dict:
    url = link["href"]
    base_url = urlsplit(page_url or "")
    if url and base_url.netloc and url.startswith("/") and not url.startswith("//"):
        url = f"{page_url.split(':')[0]}://{base_url.netloc}{url}"
    return {
        "title": link.text(),
        "url": url,
        "description": link["title"],
        "content_type": _infer_content_type(url),
    }


def _extract_media_item(node: Element) -> dict:
    url = node["src"] or node.first("source")["src"]
    media_type = {"audio": "podcast", "img": "image"}.get(node.tag, "video")
    return {
        "media_type": media_type,
        "platform": _parse_host(url),
        "title": node["title"] or node["alt"],
        "embed_url": url,
    }


def _extract_compliance(page: Element, url: str | None) -> dict:
    classes_and_ids = " ".join(
        f"{node['class']} {node['id']}" for node in page.all()
    ).lower()
    hosts = {_parse_host(node["src"]) for node in page.all("script", "iframe")}
    return {
        "privacy_policy_url": next(
            (
                a["href"]
                for a in page.all("a")
                if "privacy" in (a["href"] or "").lower()
            ),
            None,
        ),
        "cookie_consent_required": "cookie" in classes_and_ids
        or "consent" in classes_and_ids,
        "third_party_services": sorted(hosts - {None, _parse_host(url)}),
    }
