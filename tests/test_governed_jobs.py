"""Tests for model call governance and for reports on hand-written rows. Pages, contacts and responses are synthetic."""

import json
import math
from collections import Counter
from decimal import Decimal
from hashlib import sha256

import pytest

from pageloom.operators import star_schema
from pageloom.operators.enrichment import ENRICHED_TABLE
from pageloom.plans import (
    enrichment,
    extraction,
    governance,
    guardrails,
    plain_sql,
    staging,
)
from pageloom.sources import models
from pageloom.sources.call_logs import open_payload_log, open_usage_log
from pageloom.sources.models import LiveModel
from pageloom.sources.staging import staging_area
from tests.support import (
    CallRecorder,
    append_rows,
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    make_chat_request,
    make_chat_response,
    collect_rows,
    run_sql,
    read_table_rows,
)

BLOCK_LIST = [
    {"term_id": 1, "list_name": "blocked", "term": "Secret Plan", "term_label": "leak"}
]
ENRICHMENT_COLUMNS = ("source_key", "topic", "summary", "entities", "competitors")


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes rows keyed by table name and returns the data directory."""

    def write(**tables):
        for name, rows in tables.items():
            append_rows(tmp_path / "tables", name, rows)
        return str(tmp_path / "tables")

    return write


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def make_page(source_key, body_text):
    return {
        "source_key": source_key,
        "content_body": {"sections": [{"body_text": body_text}]},
    }


def call(request_id, **fields):
    timestamps = {
        "requested_at": timestamp_at(request_id),
        "logged_at": timestamp_at(request_id),
    }
    return {
        "request_id": request_id,
        "endpoint": "main",
        "task": "extract_page",
        "status_code": 200,
        **timestamps,
        **fields,
    }


def fetch(fetch_id, html):
    return dict(
        fetch_id=fetch_id,
        source_key=str(fetch_id),
        url="u",
        fetched_at=timestamp_at(0),
        status_code=200,
        html=html,
    )


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def run_enrichment_sql(workspace, data_dir, folder):
    docs = collect_rows(staging_area(workspace).read())
    terms = read_table_rows(data_dir, "watch_terms")
    return run_sql(
        plain_sql.load_statements()["enrich_pages"],
        folder(page_docs=docs, watch_terms=terms),
    )


def test_governed_extraction_blocks_masks_falls_back_and_resumes(
    spark, workspace, folder
):
    fetches = [
        fetch(0, "A secret, plan"),
        *(fetch(i, f"{i} ada@mail.example") for i in range(1, 60)),
    ]
    endpoints = [{"endpoint": "extract-main", "fallback_endpoint": "spare"}]
    tables_dir = folder(
        page_fetches=fetches, watch_terms=BLOCK_LIST, gateway_endpoints=endpoints
    )

    def build_expected_row(i):
        attempted_endpoints = []
        for endpoint in ("extract-main", "spare"):
            attempted_endpoints.append(endpoint)
            if (title := sha256_hex(f"{endpoint}:Source URL: u\n\nHTML:\n{i} [EMAIL]"))[
                0
            ] not in "0123":
                return (
                    str(i),
                    "staged",
                    [],
                    1,
                    attempted_endpoints,
                    7000000001,
                    endpoint,
                    title,
                )
        return str(i), "unavailable", [], 1, attempted_endpoints, 7000000001, None, None

    expected = sorted(
        [
            ("0", "blocked", ["leak"], None, [], None, None, None),
            *map(build_expected_row, range(1, 60)),
        ],
        key=repr,
    )
    for _ in range(2):
        assert (
            collect_sorted_tuples(
                extraction.governed_extraction(spark, tables_dir, workspace)
            )
            == expected
        )
    request_bodies = [
        row.request_body for row in open_payload_log(workspace).read().collect()
    ]
    assert (
        len(request_bodies)
        == open_usage_log(workspace).read().count()
        == sum(len(row[4]) for row in expected)
    )
    assert not any("ada@" in body or "secret" in body for body in request_bodies)
    assert collect_by_key(workspace.quarantined("pages")).keys() == {
        row[0] for row in expected if row[1] != "staged"
    }


def test_enrichment_applies_settings_and_recovers_from_throttling(
    spark, workspace, folder, settings
):
    tables_dir = folder(
        page_docs=[make_page("a", "Fine."), make_page("b", "The secret plan.")],
        watch_terms=BLOCK_LIST,
    )
    settings(
        {
            models.BLOCK_LIST_SETTING: f"{tables_dir}/watch_terms.parquet",
            models.CALLER_SETTING: "42",
        }
    )
    for status, expected_values in ((429, (None, None)), (200, ("Short.", []))):
        model = LiveModel(
            lambda _, status=status: (status, make_chat_response("Short."))
        )
        enriched_df = enrichment.model_enrich_pages(spark, tables_dir, workspace, model)
        assert collect_sorted_tuples(
            enriched_df.select("source_key", "summary", "entities")
        ) == [("a", *expected_values), ("b", None, None)]
    logged_calls = collect_sorted_tuples(
        open_usage_log(workspace)
        .read()
        .select("source_key", "caller_id", "status_code")
    )
    assert Counter(logged_calls) == {("a", 42, 429): 4, ("a", 42, 200): 4}
    quarantined_rows = collect_sorted_tuples(
        workspace.quarantined("questions").select("source_key", "reason")
    )
    assert Counter(quarantined_rows) == {("a", "http_error 429"): 4, ("b", "leak"): 1}


def test_live_run_does_not_reuse_responses_from_dry_run_or_other_endpoint(
    spark, workspace, folder, settings, tmp_path
):
    tables_dir = folder(gateway_payloads=[call(1, request_body="{}")])
    recorder = CallRecorder(tmp_path)
    model = LiveModel(
        lambda request: recorder.add(request.endpoint)
        or (200, make_chat_response(request.endpoint))
    )
    extraction.batch_inference(spark, tables_dir, workspace)
    for endpoint in ("extract-main", "other", "other"):
        settings({models.ENDPOINT_SETTING: endpoint})
        assert collect_sorted_tuples(
            extraction.batch_inference(spark, tables_dir, workspace, model)
        )[0][:4] == (1, "ok", 200, endpoint)
    assert recorder.entries() == ["extract-main", "other"]


def test_every_call_from_sql_is_logged(spark, workspace, folder):
    texts = ["", "twice", "twice", *(f"é {i}" for i in range(40))]
    tables_dir = folder(
        page_docs=[make_page(str(i), text) for i, text in enumerate([*texts, None])]
    )

    def get_expected_outcome(text):
        if sha256_hex(text).startswith("0"):
            return 500, None, text, None
        return 200, math.ceil(len(text) / 4), text, f"enrich-main:{sha256_hex(text)}"

    tasks = ("classify", "summarize", "extract_entities", "query")
    expected = [
        (task, 7000000001, "enrich-main", *get_expected_outcome(text))
        for task in tasks
        for text in texts
    ]
    assert Counter(
        collect_sorted_tuples(enrichment.logged_sql_calls(spark, tables_dir, workspace))
    ) == Counter(expected)


def test_end_to_end_pipeline_populates_enriched_table(
    spark, data_dir, workspace, folder
):
    pages_df = extraction.web_to_enriched(spark, data_dir, workspace)
    outcomes_sql = f"SELECT source_key, url, outcome, title FROM ({plain_sql.load_statements()['web_to_tables']})"
    assert_same_rows(
        pages_df.select("source_key", "url", "outcome", "title"),
        run_sql(outcomes_sql, data_dir),
    )
    assert_same_rows(
        pages_df.filter("outcome = 'loaded'").select(*ENRICHMENT_COLUMNS),
        run_enrichment_sql(workspace, data_dir, folder),
    )
    lineage_columns = (
        "source_key",
        "url",
        "title",
        "content_type",
        "extracted_at",
        "model_endpoint",
    )
    enriched_rows, page_rows = (
        collect_sorted_tuples(workspace.table(name).select(*lineage_columns))
        for name in (ENRICHED_TABLE, star_schema.PAGES_TABLE)
    )
    assert enriched_rows == page_rows


def test_refresh_leaves_no_stale_rows(spark, data_dir, workspace, folder):
    refreshed_df = enrichment.refresh_enriched_pages(spark, data_dir, workspace)
    current_df = staging.stage_upsert(spark, data_dir, workspace).select(
        "source_key", "title", "model_endpoint"
    )
    assert collect_sorted_tuples(
        refreshed_df.select(current_df.columns)
    ) == collect_sorted_tuples(current_df)
    assert_same_rows(
        refreshed_df.select(*ENRICHMENT_COLUMNS),
        run_enrichment_sql(workspace, data_dir, folder),
    )


def test_refresh_reports_changes_and_is_idempotent(spark, workspace, folder):
    old_texts = {
        "kept": "red",
        "same": "red",
        "blank": None,
        "cased": "red",
        "lost": "red",
    }
    new_texts = {
        "same": "red",
        "blank": None,
        "cased": "Red",
        "lost": None,
        "added": "red",
    }
    tables_dir = folder(
        page_docs=[make_page(*item) for item in old_texts.items()],
        staged_files=[
            dict(
                write_id=i,
                source_key=key,
                written_at=timestamp_at(0),
                file_text=json.dumps(make_page(key, text)),
            )
            for i, (key, text) in enumerate(new_texts.items())
        ],
        watch_terms=[{"list_name": "topic", "term": "red", "term_label": "hue"}],
    )
    for _ in range(2):
        pages_df = enrichment.refresh_enriched_pages(spark, tables_dir, workspace)
        assert collect_sorted_tuples(
            pages_df.select(
                "source_key", "action", "previous_topic", "topic", "summary"
            )
        ) == [
            ("added", "added", None, "hue", "red"),
            ("blank", "reused", None, None, None),
            ("cased", "redone", "hue", "hue", "Red"),
            ("kept", "kept", "hue", "hue", "red"),
            ("lost", "redone", "hue", None, None),
            ("same", "reused", "hue", "hue", "red"),
        ]


def test_extraction_budget_estimates_tokens_cost_and_duration(spark, folder):
    usage_history = [(1, 1, 1), (2, 2, 1), (3, 1, 2), (3, 1, 2)]
    tables_dir = folder(
        page_manifest=[dict(entry_id=i, source_key=str(i), url="u") for i in range(3)],
        page_fetches=[fetch(0, "abc"), fetch(1, "abcd")],
        gateway_payloads=[],
        gateway_usage=[
            call(
                i,
                model_name="m",
                input_tokens=input_tokens,
                output_tokens=output_tokens,
                latency_ms=100 + 10 * input_tokens + 50 * output_tokens,
            )
            for i, input_tokens, output_tokens in usage_history
        ],
        gateway_endpoints=[
            dict(endpoint="main", rpm_limit=1, tpm_limit=100),
            dict(endpoint="new", rpm_limit=0),
        ],
        model_prices=[
            dict(
                price_id=1,
                model_name="m",
                valid_from=timestamp_at(3),
                input_price=Decimal(1),
                output_price=Decimal(10),
            )
        ],
    )
    expected_minutes = pytest.approx((2 * 100 + 1133 * 10 + 4 * 50) / 60000)
    assert collect_sorted_tuples(extraction.extraction_budget(spark, tables_dir)) == [
        ("main", "m", 2, 1, 1133, 4, Decimal("1.173"), expected_minutes, 11.37),
        ("new", None, 2, 1, 1133, 4, None, None, None),
    ]


def test_model_markup_agreement_scores_each_field(spark, folder):
    html = "<title>A title</title><h2>One</h2><h2>Two</h2><img src=a.png>"
    sections = [{"heading": heading} for heading in ("One", "One ", "two", "", None)]
    extracted_json = json.dumps(
        {
            "page_metadata": {"title": " A  title"},
            "content_body": {"sections": sections},
        }
    )

    def make_payload(request_id, url, response_text):
        prompt = f"Source URL: {url}\n\nHTML:\n{html}"
        return call(
            request_id,
            request_body=make_chat_request(("user", prompt)),
            response_body=make_chat_response(response_text),
        )

    payloads = [
        make_payload(1, "u", extracted_json),
        make_payload(1, "u", extracted_json),
        make_payload(2, "two\nlines", extracted_json),
        make_payload(3, "u", "prose"),
    ]
    rows = collect_sorted_tuples(
        extraction.model_markup_agreement(spark, folder(gateway_payloads=payloads))
    )
    assert len(rows) == 9 and set(rows) >= {
        ("small", "title", 1, 1, 1, 0, 0, 1.0),
        ("small", "heading", 1, 0, 1, 1, 1, 1 / 3),
        ("small", "embed_url", 1, 0, 0, 0, 1, 0.0),
        ("small", "language", 1, 1, 0, 0, 0, None),
    }


def test_guardrails_scan_all_messages_and_text_parts(spark, workspace, folder):
    parts = [
        {"type": "text", "text": "Our secret plan"},
        {"type": "text", "text": "bo@mail.example"},
    ]
    request_bodies = [
        make_chat_request(
            ("system", "ada@mail.example"), ("user", "555-010-0100"), ("user", "Hello")
        ),
        json.dumps(
            {"model": "small", "messages": [{"role": "user", "content": parts}]}
        ),
        make_chat_request(("user", [{"type": "image_url", "image_url": {"url": "x"}}])),
    ]
    payloads = [call(i, request_body=body) for i, body in enumerate(request_bodies)]
    tables_dir = folder(
        gateway_payloads=payloads,
        watch_terms=BLOCK_LIST,
        gateway_usage=[],
        gateway_callers=[],
    )
    assert [
        row[1]
        for row in collect_sorted_tuples(guardrails.content_filter(spark, tables_dir))
    ] == ["allowed", "blocked", "allowed"]
    exposure_df = guardrails.pii_exposure_report(spark, tables_dir)
    assert collect_sorted_tuples(
        exposure_df.select("endpoint", "n_prompts", "n_email", "n_phone")
    ) == [("main", 2, 2, 1)]
    guardrails.redact_payload_log(spark, tables_dir, workspace)
    assert json.loads(
        collect_by_key(workspace.table("redacted_payloads"), "request_id")[1][
            "request_body"
        ]
    ) == {
        "model": "small",
        "messages": [{"role": "user", "content": "Our secret plan\n[EMAIL]"}],
    }
    assert collect_sorted_tuples(workspace.table("withheld_payloads")) == [
        (2, "request")
    ]


def test_reply_quality_report_counts_outcomes_per_model(spark, folder):
    response_bodies = [
        make_chat_response("{}"),
        "<html>",
        None,
        make_chat_response(""),
        make_chat_response("{", "length"),
        make_chat_response("no"),
    ]
    tables_dir = folder(
        gateway_payloads=[
            call(i, response_body=body) for i, body in enumerate(response_bodies)
        ]
    )
    assert collect_sorted_tuples(
        extraction.reply_quality_report(spark, tables_dir)
    ) == [("main", "small", 4, 1, 0, 1, 1, 1, 30)] + [
        ("main", None, 2, 0, 2, 0, 0, 0, 0)
    ]


def test_reverting_to_previous_model_starts_new_history_period(spark, folder):
    tables_dir = folder(
        gateway_usage=[call(i, model_name=model) for i, model in enumerate("aaba")]
    )
    history_df = governance.endpoint_model_history(spark, tables_dir).select(
        "model_name", "n_calls"
    )
    assert collect_sorted_tuples(history_df) == [("a", 1), ("a", 2), ("b", 1)]


def test_ungoverned_calls_are_counted_once_per_governance_gap(spark, folder):
    def make_usage_row(request_id, caller_id, endpoint, model_name):
        tokens = {"input_tokens": 1000, "output_tokens": 500}
        return {
            **call(request_id),
            "caller_id": caller_id,
            "endpoint": endpoint,
            "model_name": model_name,
            **tokens,
        }

    price = {
        "price_id": 1,
        "model_name": "small",
        "input_price": Decimal(1),
        "output_price": Decimal(4),
    }
    tables_dir = folder(
        gateway_usage=[
            make_usage_row(1, 1, "main", "small"),
            make_usage_row(2, 1, "main", None),
            make_usage_row(3, None, "main", "small"),
            make_usage_row(3, None, "main", "small"),
            make_usage_row(4, 9, "retired", "small"),
            make_usage_row(5, 1, "retired", "large"),
        ],
        gateway_callers=[{"caller_id": 1}],
        gateway_endpoints=[{"endpoint": "main"}],
        model_prices=[{**price, "valid_from": timestamp_at(0)}],
    )
    assert collect_sorted_tuples(
        governance.ungoverned_usage(spark, tables_dir).drop("last_seen_at")
    ) == [
        ("anonymous_caller", "main", 1, 1500, Decimal(3)),
        ("unpriced_model", "retired", 1, 1500, Decimal(0)),
        ("unregistered_caller", "retired", 1, 1500, Decimal(3)),
        ("unregistered_endpoint", "retired", 2, 3000, Decimal(3)),
    ]
