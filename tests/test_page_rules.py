"""Tests for the HTML parser and markup rules on hand-written, deliberately malformed pages."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pageloom.functions import page_rules
from pageloom.functions.html_nodes import BYTES_PER_SLICE, read_batches, parse_pages
from pageloom.operators.page_fields import extract_fields
from pageloom.schemas import PAGE_CONTENT_SCHEMA
from tests import page_tree
from tests.support import get_executed_plan, collect_rows

URL = "https://Site.example:8443/guide"
FRAGMENTS = '<p> </p> <li> <div> </div> <br> <script> <!-- < > " = a'.split()

EDGE_CASE_PAGES = [
    "",
    "plain & simple < text",
    """<HTML LANG='PT-br'><title>5 min read &amp;lt;</title><meta content=" a > b " NAME=description>
       <meta property="article:published_time" content="2025-02-30"><time datetime="2025-01-01"></time>
       <meta property="article:tag" content=""><meta property="article:tag" content=x><b>7</b>min read""",
    """<div class="author"><div><div class="name">Ada</div></div><p class="bio">One<p class="bio">Two</div>
       <span class="org">Not hers</span><div class="Author authors"></div><meta name="author" content="Unused">""",
    """<main><h1>Skipped</h1><article>Lead<nav><h2>Menu</h2><li>Home</nav><h2></h2><ul><li>A<ul><li>B</ul>C<li> </ul>
       after<h3>Last <footer>x</footer></h3><ol><li>Card <h4>Inner</h4> rest<nav>y</nav></ol>tail""",
    """<blockquote>Outer<blockquote>Inner<cite>, Title only</cite></blockquote><cite>Bo, VP, Sales</cite>end
       </blockquote><blockquote></blockquote>""",
    """<h1>Book</h1><div class="chapter">Stray</div><div class="toc"><ol class="toc"><li class="chapter"><h2>One</h2>
       <ul><li>a<li>a</ul><li class="chapter">Untitled</ol></div>""",
    """<a class="btn">First</a><h2>Buy <button class="x\tcta">now</button></h2><a class="cta-link">No</a><h3> </h3>
       <a class=button href=" /go?a=1&amp;b=2 "><img src=i.png></a>""",
    """<div class="related"><div class="related"><a href="/Reports/1" title="T">A</a></div>
       <a href="//blog.x.example">B</a><a>C</a></div><a href="/PRIVACY">D</a><i id="CookieBar"></i>""",
    """<video data-src="no"><source src="//V.example/1"><source src="/2"></video><img alt="Alt" title="">
       <iframe src="HTTP://Frames.example:1/"></iframe><script src="https://site.example/a.js">"<audio>"</script>
       <!-- <audio> --><style>.toc{}</style>""",
]


def format_node_tree(html):
    """Parse a page and format its nodes as nested text, such as ``p(one b(two))``."""
    nodes = parse_pages(pa.array([html], pa.string()))[0].as_py()

    def format_range(start, end):
        while start < end:
            node = nodes[start]
            yield node[
                "text"
            ] or f"{node['tag']}({' '.join(format_range(start + 1, start + 1 + node['size']))})"
            start += 1 + node["size"]

    return " ".join(format_range(0, len(nodes)))


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<P>one<b>two<p>three", "p(one b(two)) p(three)"),
        ("<ul><li>a<ul><li>b</ul><li>c</ul>d", "ul(li(a ul(li(b))) li(c)) d"),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>d",
            "table(tr(td(a) td(b)) tr(td(c))) d",
        ),
        ("<span><div>a</span>b</div></em>c", "span(div(a b) c)"),
        ("<h1>a</h2>b<h2>c<h3>d", "h1(a) b h2(c) h3(d)"),
        ("<a>one<a>two", "a(one) a(two)"),
        ("<div/>a<br/>b", "div(a br() b)"),
        ("<body>a</body></html>b", "body(a b)"),
        ("in<!-- <b> -->side<!-->s<!-- open", "insides"),
        ("<script>'</p><!--'</SCRIPT >a<style>b", "script() a style()"),
        ("<title>a <b> &amp; c</title>", "title(a <b> & c)"),
        ("<a title='>' alt=it's>a</a><b class=\"cut > off", "a(a)"),
        (
            "1 < 2 &lt;b&gt; &amp;amp; &#x1F642;&nbsp; &copy",
            "1 < 2 <b> &amp; \U0001f642 ©",
        ),
        (None, ""),
    ],
)
def test_element_nesting_matches_browser_behavior(html, expected):
    assert format_node_tree(html) == expected


def test_pathological_pages_are_parsed_in_linear_time():
    n = 100_000
    pages = [
        f"<main>{'<b>' * n}{'</i></p><hr>' * n}</main>after",
        "<a " + "x= " * n,
        f"&#{'9' * n};",
    ]
    deeply_nested, truncated_tag, oversized_char_ref = parse_pages(pa.array(pages))
    assert (
        deeply_nested[0]["size"].as_py(),
        len(deeply_nested),
        len(truncated_tag),
    ) == (2 * n, 2 * n + 2, 0)
    assert oversized_char_ref[0]["text"].as_py() == "\ufffd"


def test_parses_attributes_and_classes():
    html = """<a HREF="?a=1&copy=2&amp;b&#33;" href=second hidden class = ' x  y '>"""
    (link,) = parse_pages(pa.array([html]))[0].as_py()
    assert dict(link["attrs"]) == {
        "href": "?a=1&copy=2&b!",
        "hidden": None,
        "class": "x  y",
    }
    assert link["classes"] == ["x", "y"]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)), min_size=1))
def test_arbitrary_markup_yields_valid_tree_independent_of_other_pages(fragment_lists):
    pages = ["".join(fragments) for fragments in fragment_lists]
    parsed_batch = parse_pages(pa.array(pages)).to_pylist()
    assert parsed_batch == [parse_pages(pa.array([page]))[0].as_py() for page in pages]
    for nodes in parsed_batch:
        assert [node["id"] for node in nodes] == list(range(len(nodes)))
        for node in nodes:
            end = node["id"] + node["size"]
            assert end < len(nodes)
            assert all(
                subtree_node["id"] + subtree_node["size"] <= end
                for subtree_node in nodes[node["id"] : end + 1]
            )


def test_batching_preserves_page_boundaries_and_order():
    pages = pa.array(
        [
            None,
            "<p>one",
            f"<p>{'x' * 3 * BYTES_PER_SLICE}<b>end",
            "",
            None,
            "<i>two</i>",
        ]
        * 2
    )
    batches = list(read_batches(iter([pages[:0], pages[:1], pages[1:]])))
    assert [len(batch) for batch in batches] == [1, 1, 6, 4]
    assert [nodes for batch in batches for nodes in batch.to_pylist()] == parse_pages(
        pages
    ).to_pylist()


def extract_page_content(spark, pages):
    pages_df = spark.createDataFrame(
        pa.table({"url": [URL] * len(pages), "html": pages})
    )
    return extract_fields(pages_df, [], **page_rules.page_content())


def test_rules_match_reference_implementation(spark):
    assert collect_rows(extract_page_content(spark, EDGE_CASE_PAGES)) == [
        page_tree.document(URL, html) for html in EDGE_CASE_PAGES
    ]


def test_rules_produce_document_schema_in_one_parse_without_shuffle(spark):
    docs_df = extract_page_content(spark, ["<p>"])
    assert docs_df.schema.simpleString() == PAGE_CONTENT_SCHEMA.simpleString()
    assert get_executed_plan(docs_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_executed_plan(docs_df)


def test_page_with_many_elements_is_not_truncated(spark):
    n = 20_000
    html = "".join(
        f"<h2>H{i}</h2><nav>x</nav><ul><li>P{i}</ul><a class=cta>C{i}</a>"
        for i in range(n)
    )
    (doc,) = extract_page_content(spark, [html]).collect()
    assert doc.content_body.sections == [
        (f"H{i}", f"C{i}", [f"P{i}"]) for i in range(n)
    ]
    assert doc.calls_to_action == [(f"C{i}", None, f"H{i}") for i in range(n)]


def test_svg_template_iframe_and_source_parsing_matches_browser_behavior(spark):
    pages = [
        "<svg><title/></svg><h1>Real</h1><p>Body",
        "<template><template></template><h1>Hidden</h1><a class=btn href=/t>T</a></template><h1>Real</h1><p>Body",
        "<iframe src=f.html><img src=f.png><h1>No frames</h1></iframe><h1>Real</h1><p>Body<template>Cut off",
        "<video><audio><source src=a.mp3></audio><source src=v.mp4></video><h1>Real</h1><p>Body",
    ]
    docs = extract_page_content(spark, pages).collect()
    assert [
        (doc.content_body.headline, doc.content_body.sections, doc.calls_to_action)
        for doc in docs
    ] == [("Real", [("Real", "Body", [])], [])] * 4
    assert [[item.embed_url for item in doc.embedded_media] for doc in docs] == [
        [],
        [],
        ["f.html"],
        ["v.mp4", "a.mp3"],
    ]


def test_deeply_nested_blocks_are_extracted_without_duplicates(spark):
    n = 30_000
    (doc,) = extract_page_content(
        spark, ["<div class='related toc'><a href=/x>X</a>" * n]
    ).collect()
    assert len(doc.related_content) == n
