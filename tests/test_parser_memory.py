"""Verify that jobs parse pages in small batches to limit memory usage. Pages and responses are synthetic."""

import pytest

from pageloom.functions import html_nodes, prompts
from pageloom.plans.catalog import discover_jobs
from tests.support import (
    CallRecorder,
    append_rows,
    timestamp_at,
    make_chat_request,
    make_chat_response,
    collect_rows,
)

N_PAGES = 40
URL = "https://example.com/blog/post"
HTML = f"""<title>Long</title><!--{"x" * 300_000}--><meta name=author content=Kim><a href="/privacy">Terms</a>"""
DOCUMENT = {
    "page_metadata": {"content_type": "report"},
    "content_body": {"sections": [{"heading": "Terms"}]},
}


@pytest.fixture(scope="module")
def long_pages(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("long_pages")
    keys = [{"source_key": f"page{i}"} for i in range(N_PAGES)]
    fetch_fields = {
        "url": URL,
        "fetched_at": timestamp_at(0),
        "status_code": 200,
        "html": HTML,
    }
    payload_fields = {
        "task": "extract_page",
        "status_code": 200,
        "request_body": make_chat_request(
            ("user", f"{prompts.URL_LABEL}{URL}{prompts.HTML_LABEL}{HTML}")
        ),
        "response_body": make_chat_response('{"page_metadata": {"title": "Long"}}'),
    }
    append_rows(
        input_dir,
        "page_fetches",
        [{"fetch_id": i, **key, **fetch_fields} for i, key in enumerate(keys)],
    )
    append_rows(
        input_dir,
        "gateway_payloads",
        [{"request_id": i, **key, **payload_fields} for i, key in enumerate(keys)],
    )
    append_rows(input_dir, "page_docs", [{**key, **DOCUMENT} for key in keys])
    return str(input_dir)


@pytest.mark.parametrize(
    ("job", "expected", "n_rows"),
    [
        ("html_to_documents", {"title": "Long", "n_authors": 1}, N_PAGES),
        ("model_extract_documents", {"outcome": "staged", "title": "Long"}, N_PAGES),
        ("html_compliance", {"privacy_policy_url": "/privacy"}, N_PAGES),
        ("html_authors", {"author_name": "Kim"}, N_PAGES),
        ("verbatim_audit", {"n_headings_found": 1}, N_PAGES),
        ("learned_content_type", {"predicted_type": "report"}, N_PAGES),
        ("model_markup_agreement", {"field": "title", "n_both": N_PAGES}, 1),
    ],
)
def test_pages_are_parsed_in_small_batches(
    spark, long_pages, tmp_path, monkeypatch, job, expected, n_rows
):
    batch_sizes = CallRecorder(tmp_path)
    original_tokenize = html_nodes._tokenize

    def tokenize_spy(pages):
        batch_sizes.add(sum(map(len, pages.to_pylist())))
        return original_tokenize(pages)

    monkeypatch.setattr(html_nodes, "_tokenize", tokenize_spy)
    rows = collect_rows(discover_jobs()[job](spark, long_pages))
    assert sum(row.items() >= expected.items() for row in rows) == n_rows
    assert sum(batch_sizes.entries()) >= N_PAGES * len(HTML)
    assert max(batch_sizes.entries()) < 1_500_000
