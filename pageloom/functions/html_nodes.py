"""Flatten an HTML page into an array of nodes, which ``markup`` queries with Spark expressions.

Matching start and end tags requires a stack, which Spark's regex and array functions cannot maintain in
linear time, so this one step runs in Python on Arrow batches. It handles HTML syntax only and contains
no extraction logic.

Nodes are in document order and ``id`` is the array index. An element has a ``tag``, ``attrs`` and
``classes``, and the ``size`` nodes after it are its descendants. A text node has only ``text``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.entities import html5
from itertools import compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

NODES_TYPE = "array<struct<id:int, size:int, tag:string, attrs:map<string,string>, classes:array<string>, text:string>>"

# Parsing uses many times the input size in memory, so batches are parsed in slices of about this size.
BYTES_PER_SLICE = 1 << 20

# Element categories from the HTML standard's parsing rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SCOPE_TAGS = frozenset("caption object table td template th".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
STRUCTURAL_TAGS = BLOCK_TAGS | SCOPE_TAGS | {"button"}
ITEM_SCOPE_TAGS = STRUCTURAL_TAGS - {"address", "div", "p"}

# Maps each tag to its searches of the open element stack: (tags to close, tags that stop the search).
_PARAGRAPH_CLOSE_RULE = ({"p"}, STRUCTURAL_TAGS)
IMPLICIT_CLOSE_RULES = {
    **{tag: [_PARAGRAPH_CLOSE_RULE] for tag in BLOCK_TAGS},
    **{
        tag: [_PARAGRAPH_CLOSE_RULE, (HEADING_TAGS, STRUCTURAL_TAGS)]
        for tag in HEADING_TAGS
    },
    **{
        tag: [({"dd", "dt"}, ITEM_SCOPE_TAGS), _PARAGRAPH_CLOSE_RULE]
        for tag in ("dd", "dt")
    },
    **{tag: [({"td", "th"}, {"table"})] for tag in ("td", "th")},
    "li": [({"li"}, ITEM_SCOPE_TAGS), _PARAGRAPH_CLOSE_RULE],
    "tr": [({"tr"}, {"table"})],
    "a": [({"a"}, STRUCTURAL_TAGS)],
    "button": [({"button"}, SCOPE_TAGS)],
    "body": [({"head"}, STRUCTURAL_TAGS)],
    **{f"/{tag}": [({tag}, SCOPE_TAGS)] for tag in STRUCTURAL_TAGS | {"a"}},
    **{f"/{tag}": [(HEADING_TAGS, SCOPE_TAGS)] for tag in HEADING_TAGS},
    **{
        f"/{tag}": [({tag}, {"table"})]
        for tag in ("table", "tbody", "tfoot", "thead", "tr")
    },
    "/li": [({"li"}, SCOPE_TAGS | {"ol", "ul"})],
    "/body": [],
    "/html": [],
}

# Synthetic root element wrapping each page. No real tag starts with "#".
_ROOT_TAG = "#page"
_ROOT_END_TAG = f"/{_ROOT_TAG}"

_TOKEN = re.compile(
    r"""<(?:
        (?i:title)\s*/>                                                    # the empty title of an inline image
      | (?:(?=((?i:script|style|title|textarea|iframe))[\s/>])|)           # 1: an element that holds no tags
        (/?[A-Za-z][^>=]*(?:=\s*(?:"[^"]*"|'[^']*'|(?!["'\s]))[^>=]*)*)>   # 2: the tag
        (?(1)([^<]*(?:<(?!/(?i:\1)[\s/>])[^<]*)*))                         # 3: the content of group 1
      | !--(?:-?>|.*?(?:--!?>|\Z))                                         # a comment
      | /?[A-Za-z].*                                                       # a tag that the page ends in
      | [!?/][^>]*>?                                                       # a doctype or the like
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG_NAME = re.compile(r"/?[^\s/]+", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY = re.compile(r"&(#\w+;?|[A-Za-z0-9]+[;=]?)", re.ASCII)


def html_nodes(html: Column | str) -> Column:
    """Parse HTML into nodes, skipping comments and script, style, iframe and template content; empty for null."""
    return F.arrow_udf(read_batches, NODES_TYPE)(F.make_valid_utf8(html))


def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Parse all pages in order, yielding the nodes for each slice of whole pages before parsing the next."""
    for pages in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(pages).fill_null(0).to_numpy())
            // BYTES_PER_SLICE
        )
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, length in zip(starts, lengths):
            yield parse_pages(pages.slice(start, length))


def parse_pages(pages: pa.Array) -> pa.Array:
    tag_sources, texts = _tokenize(pages)
    # Tags repeat, so dictionary-encode them and parse each distinct tag only once.
    encoded_tags = tag_sources.dictionary_encode()
    tag_codes = encoded_tags.indices.to_numpy()
    names, attrs, classes = zip(*map(_parse_tag, encoded_tags.dictionary.to_pylist()))
    tags = np.array(names, object)[tag_codes]

    # Slot 2i is the text before tag i, and slot 2i + 1 is that tag. Blank text and end tags produce no nodes.
    is_start_tag = np.array([not name.startswith("/") for name in names])[tag_codes]
    is_node = np.column_stack(
        [pc.binary_length(texts).to_numpy() > 0, is_start_tag]
    ).ravel()
    closing_positions = _find_closing_positions(tags.tolist())
    template_positions = np.flatnonzero(tags == "template")
    template_opens, template_closes = (
        np.bincount(indices, minlength=len(is_node))
        for indices in (
            2 * template_positions + 2,
            2 * closing_positions[template_positions] + 1,
        )
    )
    is_node &= np.cumsum(template_opens - template_closes) == 0
    cumulative_counts = np.cumsum(is_node, dtype=np.int32)
    slots = np.flatnonzero(is_node)
    token_indices = slots // 2
    is_text = slots % 2 == 0
    last_slots = np.where(
        is_text, slots, np.maximum(2 * closing_positions[token_indices], slots)
    )
    page_offsets = np.concatenate(
        [[0], cumulative_counts[1::2][tags == _ROOT_END_TAG]]
    ).astype(np.int32)

    node_tag_codes = pa.array(tag_codes[token_indices], mask=is_text)
    columns = {
        "id": np.arange(len(slots), dtype=np.int32)
        - np.repeat(page_offsets[:-1], np.diff(page_offsets)),
        "size": cumulative_counts[last_slots] - cumulative_counts[slots],
        "tag": pa.array(names, pa.string()).take(node_tag_codes),
        "attrs": pa.array(attrs, pa.map_(pa.string(), pa.string())).take(
            node_tag_codes
        ),
        "classes": pa.array(classes, pa.list_(pa.string())).take(node_tag_codes),
        "text": texts.take(pa.array(token_indices, mask=~is_text)),
    }
    return pa.ListArray.from_arrays(
        page_offsets, pa.StructArray.from_arrays(list(columns.values()), list(columns))
    )


def _tokenize(pages: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return all tags, with a sentinel end tag after each page, and the normalized text before each tag."""
    parts: list[str | None] = []
    for page in pages.to_pylist():
        parts += (None, None, None)
        parts += _TOKEN.split(page or "")
        parts += (None, _ROOT_END_TAG, None, "")
    raw_text_tags, tag_sources, raw_contents, texts = (parts[i::4] for i in range(4))
    for i in compress(count(), raw_text_tags):
        if raw_text_tags[i].lower() in ("title", "textarea"):
            texts[i] = raw_contents[i]
    decoded_texts = pa.array(
        [_decode_entities(text) if "&" in text else text for text in texts], pa.string()
    )

    # HTML comments have a null tag source, so the text on either side is merged.
    tags = pa.array(tag_sources, pa.string())
    offsets = np.concatenate([[0], np.flatnonzero(tags.is_valid())]).astype(np.int32)
    merged_texts = pc.utf8_trim_whitespace(
        pc.binary_join(pa.ListArray.from_arrays(offsets, decoded_texts), "")
    )
    return tags.drop_null(), pc.binary_join(pc.utf8_split_whitespace(merged_texts), " ")


def _parse_tag(source: str) -> tuple[str, dict | None, list | None]:
    """Parse a tag into its lowercase name (with a leading slash for end tags), attributes and classes."""
    name = _TAG_NAME.match(source)[0]
    attrs: dict[str, str | None] = {}
    for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
        source, len(name)
    ):
        value = double_quoted or single_quoted or unquoted
        decoded = (
            _ATTRIBUTE_ENTITY.sub(_decode_attribute_entity, value)
            if "&" in value
            else value
        )
        attrs.setdefault(key.lower(), decoded.strip() or None)
    return name.lower(), attrs or None, (attrs.get("class") or "").split() or None


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Numbers with thousands of digits exceed Python's int conversion limit and are invalid code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))


def _decode_attribute_entity(match: re.Match) -> str:
    """Decode complete entities only, so that ``&copy=2`` in a query string is preserved."""
    return (
        _decode_entities(match[0])
        if match[1].startswith("#") or match[1] in html5
        else match[0]
    )


def _find_closing_positions(tags: list[str]) -> np.ndarray:
    """Return the position of the tag that closes each start tag's element, or 0 for void elements."""
    closing_positions = [0] * len(tags)
    open_tags, open_positions = [_ROOT_TAG], [-1]
    rules = {tag: _get_tag_rule(tag) for tag in set(tags)}
    for position, (tag_to_open, tag_to_close, searches) in enumerate(
        map(rules.get, tags)
    ):
        if open_tags[-1] == tag_to_close:
            open_tags.pop()
            closing_positions[open_positions.pop()] = position
            continue
        for target_tags, stop_tags, failed_positions in searches:
            depth = -1
            while (
                open_tags[depth] not in stop_tags
                and open_positions[depth] not in failed_positions
            ):
                depth -= 1
            if open_tags[depth] in target_tags:
                for start in open_positions[depth:]:
                    closing_positions[start] = position
                del open_tags[depth:], open_positions[depth:]
            elif depth < -1:
                # Memoize failed searches so that pages with many unclosed tags still parse in linear time.
                failed_positions.update(open_positions[depth:])
        if tag_to_open:
            open_tags.append(tag_to_open)
            open_positions.append(position)
    return np.array(closing_positions)


def _get_tag_rule(tag: str) -> tuple[str | None, str | None, list]:
    """Return the element a tag opens, the element it explicitly closes, and its stack searches.

    Each search is a tuple of (tags to close, tags that stop the search, positions where it previously failed).
    """
    if tag == _ROOT_END_TAG:
        return _ROOT_TAG, None, [({_ROOT_TAG}, {_ROOT_TAG}, set())]
    tag_to_close = tag[1:] if tag.startswith("/") else None
    inline_search = [({tag_to_close}, STRUCTURAL_TAGS)] if tag_to_close else []
    searches = [
        (target_tags, {*target_tags, *stop_tags, _ROOT_TAG}, set())
        for target_tags, stop_tags in IMPLICIT_CLOSE_RULES.get(tag, inline_search)
    ]
    return (
        None if tag_to_close or tag in VOID_TAGS else tag,
        tag_to_close if searches else None,
        searches,
    )
