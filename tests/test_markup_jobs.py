"""Compare the markup jobs on full tables with a reference implementation that traverses the parsed HTML tree."""

from datetime import date

import pytest

from pageloom.operators import star_schema
from pageloom.plans import markup, staging
from pageloom.schemas import PAGE_CONTENT_SCHEMA
from pageloom.sources.staging import staging_area
from tests import page_tree
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    read_table_rows,
)


@pytest.fixture(scope="module")
def captures(data_dir):
    fetches = sorted(
        read_table_rows(data_dir, "page_fetches"),
        key=lambda row: (row["fetched_at"], row["fetch_id"]),
    )
    successful_fetches = [
        row
        for row in fetches
        if (row["status_code"] or 999) < 400 and row["html"] is not None
    ]
    return [
        {**row, **page_tree.document(row["url"], row["html"])}
        for row in successful_fetches
    ]


@pytest.fixture(scope="module")
def current(captures):
    return {page["source_key"]: page for page in captures}


def build_page_rows(captures, get_fields):
    return [{"fetch_id": page["fetch_id"], **get_fields(page)} for page in captures]


def test_metadata(spark, data_dir, captures):
    def get_expected_fields(page):
        metadata = {
            k: v
            for k, v in page["page_metadata"].items()
            if k not in ("source_url", "content_type")
        }
        return {
            **metadata,
            "publish_date": metadata["publish_date"]
            and date.fromisoformat(metadata["publish_date"]),
        }

    assert_same_rows(
        markup.html_metadata(spark, data_dir),
        build_page_rows(captures, get_expected_fields),
    )


def test_content_type(spark, data_dir, captures):
    def get_expected_fields(page):
        return {
            "url": page["url"],
            "content_type": page["page_metadata"]["content_type"],
        }

    assert_same_rows(
        markup.html_content_type(spark, data_dir),
        build_page_rows(captures, get_expected_fields),
    )


def test_headlines(spark, data_dir, captures):
    expected = build_page_rows(
        captures,
        lambda page: {k: page["content_body"][k] for k in ("headline", "subheadline")},
    )
    assert_same_rows(markup.html_headlines(spark, data_dir), expected)


def test_compliance(spark, data_dir, captures):
    assert_same_rows(
        markup.html_compliance(spark, data_dir),
        build_page_rows(captures, lambda page: page["compliance"]),
    )


def test_full_text(spark, data_dir, captures):
    def get_expected_fields(page):
        text = page_tree.full_text(page["html"])
        return {"full_text": text, "n_chars": len(text or "")}

    assert_same_rows(
        markup.html_full_text(spark, data_dir),
        build_page_rows(captures, get_expected_fields),
    )


@pytest.mark.parametrize(
    ("job", "position", "items", "renamed"),
    [
        (
            markup.html_authors,
            "author_order",
            "authors",
            {"name": "author_name", "title": "author_title"},
        ),
        (markup.html_sections, "section_order", "sections", {}),
        (markup.html_quotes, "quote_order", "quotes", {"text": "quote_text"}),
        (markup.html_ctas, "cta_order", "calls_to_action", {}),
        (markup.html_related, "link_order", "related_content", {}),
        (markup.html_media, "media_order", "embedded_media", {}),
    ],
)
def test_array_items_are_exploded_with_position(
    spark, data_dir, captures, job, position, items, renamed
):
    expected = [
        {
            "fetch_id": page["fetch_id"],
            position: i,
            **{renamed.get(name, name): value for name, value in item.items()},
        }
        for page in captures
        for i, item in enumerate({**page, **page["content_body"]}[items])
    ]
    assert_same_rows(job(spark, data_dir), expected)


def test_ebook_chapters(spark, data_dir, captures):
    expected = [
        {
            "fetch_id": page["fetch_id"],
            "chapter_number": chapter["chapter_number"],
            "ebook_title": page["ebook_structure"]["ebook_title"],
            "chapter_title": chapter["chapter_title"],
            "section_titles": chapter["sections"],
        }
        for page in captures
        for chapter in page["ebook_structure"]["chapters"]
    ]
    assert_same_rows(markup.html_ebook_toc(spark, data_dir), expected)


def test_full_documents_are_staged_and_loaded(spark, data_dir, workspace, current):
    result = collect_by_key(markup.html_to_documents(spark, data_dir, workspace))
    staged_docs = collect_by_key(staging_area(workspace).read())
    assert result.keys() == staged_docs.keys() == current.keys()
    for key, page in current.items():
        assert {name: staged_docs[key][name] for name in PAGE_CONTENT_SCHEMA.names} == {
            n: page[n] for n in PAGE_CONTENT_SCHEMA.names
        }
        assert (result[key]["fetch_id"], result[key]["extracted_at"]) == (
            page["fetch_id"],
            page["fetched_at"],
        )
        assert result[key]["n_sections"] == len(page["content_body"]["sections"])
        assert result[key]["n_media"] == len(page["embedded_media"])
    loaded_pages = collect_by_key(workspace.table(star_schema.PAGES_TABLE))
    assert {
        key: (row["extracted_at"], row["model_endpoint"])
        for key, row in loaded_pages.items()
    } == {key: (page["fetched_at"], "markup-rules") for key, page in current.items()}
    assert workspace.table(star_schema.AUTHORS_TABLE).count() == sum(
        len(page["authors"]) or 1 for page in current.values()
    )


def test_topics_report(spark, data_dir):
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        doc = page_tree.document(page["url"], page["html"] or "")
        sections_with_heading = [
            section for section in doc["content_body"]["sections"] if section["heading"]
        ]
        expected += [
            {
                "page_id": page["page_id"],
                "heading_order": i,
                "content_type": doc["page_metadata"]["content_type"],
                "page_title": doc["page_metadata"]["title"],
                "section_topic": section["heading"],
                "key_points": section["key_points"],
            }
            for i, section in enumerate(sections_with_heading)
        ]
    expected.sort(
        key=lambda row: (row["content_type"], row["heading_order"], row["page_id"])
    )
    assert collect_rows(markup.html_to_topics_report(spark, data_dir)) == expected


def test_verbatim_audit(spark, data_dir, current):
    expected = []
    for doc in read_table_rows(data_dir, "page_docs"):
        if page := current.get(doc["source_key"]):
            row = {"source_key": doc["source_key"], "fetch_id": page["fetch_id"]}
            page_text = page_tree.parse(page["html"]).text() or ""
            for name, array_field, text_field in (
                ("headings", "sections", "heading"),
                ("quotes", "quotes", "text"),
            ):
                items = (doc["content_body"] or {}).get(array_field) or []
                extracted_texts = list(
                    filter(
                        None,
                        (
                            page_tree.normalize_whitespace(item[text_field])
                            for item in items
                            if item
                        ),
                    )
                )
                row |= {
                    f"n_{name}": len(extracted_texts),
                    f"n_{name}_found": sum(
                        text in page_text for text in extracted_texts
                    ),
                }
            expected.append(row)
    assert_same_rows(staging.verbatim_audit(spark, data_dir), expected)
