"""Tests for page fetches and model calls over in-process transports. Pages, responses and the token are synthetic."""

import io
import json
import math
import time
from collections import Counter
from hashlib import sha256

import pytest
import requests

from pageloom import flows
from pageloom.operators import star_schema
from pageloom.operators.usage import summarize_route_outcomes
from pageloom.plans import extraction, markup
from pageloom.sources import models
from pageloom.sources.call_logs import ModelClient, open_payload_log, open_usage_log
from pageloom.sources.models import HttpTransport, LiveModel
from pageloom.sources.page_store import PageStore, stored_pages
from pageloom.sources.remote import Concurrency, split_into_batches
from pageloom.sources.web import HttpFetcher
from tests.support import (
    CallRecorder,
    append_rows,
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    make_chat_response,
    collect_rows,
    table,
    read_table_rows,
)


class FakeSession(requests.Session):
    """A session that passes requests to a handler function instead of opening a socket."""

    __attrs__ = [*requests.Session.__attrs__, "answer"]

    def __init__(self, answer):
        super().__init__()
        self.answer = answer

    def send(self, request, **kwargs):
        response = requests.Response()
        response.status_code, body = self.answer(request, kwargs["timeout"])
        response.raw = io.BytesIO(body.encode())
        return response


def make_requests_df(spark, n):
    return spark.range(n).selectExpr(
        "id AS request_id",
        "'main' AS endpoint",
        "'chat' AS task",
        "string(NULL) AS source_key",
        "'{}' AS request_body",
    )


def test_http_fetcher_sends_headers_and_returns_failures_as_fetch_errors():
    def handle_request(request, timeout):
        if "slow" in request.url:
            raise requests.ConnectTimeout
        return (
            200,
            f"é {timeout} {request.headers['User-Agent']} {request.headers['Accept-Language']}",
        )

    fetcher = HttpFetcher(
        {"Accept-Language": "de"}, session=FakeSession(handle_request)
    )
    assert fetcher.get("https://site.example/")["html"] == "é 30 pageloom/0.1.0 de"
    assert fetcher.get("https://slow.example/")["fetch_error"] == "timeout"
    assert fetcher.get("site.example/a")["fetch_error"] == "MissingSchema"
    assert fetcher.get("not an address")["fetch_error"] == "InvalidURL"


def test_http_transport_posts_body_to_configured_endpoint(spark, settings):
    def handle_request(request, timeout):
        if "slow" in request.url:
            raise requests.ReadTimeout
        return (
            200,
            f"{request.url} {timeout} {request.headers['Authorization']} {request.body.decode()}",
        )

    assert models.get_configured_model(spark) is None
    settings(
        {
            models.URL_SETTING: "https://models.example/{endpoint}/chat",
            models.TOKEN_SETTING: "made-up",
        }
    )
    transport = models.get_configured_model(spark).transport
    model = LiveModel(
        HttpTransport(transport.url, transport.headers, FakeSession(handle_request))
    )
    assert (
        model.call(1, "a/b", "é")["response_body"]
        == "https://models.example/a%2Fb/chat 120 Bearer made-up é"
    )
    assert model.call(1, "slow", "{}")["error"] == "timeout"
    assert "made-up" not in repr(model)

    fixed_url_model = LiveModel(
        HttpTransport(
            "https://models.example/chat",
            transport.headers,
            FakeSession(handle_request),
        )
    )
    assert fixed_url_model.call(1, "large", '{"messages": []}')[
        "response_body"
    ].endswith('{"messages": [], "model": "large"}')


def test_restart_sends_only_requests_without_logged_outcome(spark, workspace, tmp_path):
    recorder = CallRecorder(tmp_path)

    def transport(call):
        recorder.add(call.trace_id)
        if call.trace_id == 0:
            raise ConnectionError
        return 200, make_chat_response("fine")

    class FailOnSecondBatchModel:
        waves = 0

        def send(self, calls):
            self.waves += 1
            if self.waves == 2:
                raise InterruptedError
            return LiveModel(transport).send(calls)

    with pytest.raises(InterruptedError):
        ModelClient(
            workspace, FailOnSecondBatchModel(), caller_id=7, calls_per_wave=10
        ).call(make_requests_df(spark, 30))
    assert 0 < len(recorder.entries()) < 30

    client = ModelClient(workspace, LiveModel(transport), caller_id=7)
    outcomes = collect_by_key(client.call(make_requests_df(spark, 30)), "request_id")
    assert (outcomes[0]["error"], outcomes[1]["status_code"], len(outcomes)) == (
        "ConnectionError",
        200,
        30,
    )
    assert client.call(make_requests_df(spark, 5)).count() == 5
    assert recorder.entries() == list(range(30))
    usage = collect_by_key(open_usage_log(workspace).read(), "request_id")
    assert len(usage) == open_payload_log(workspace).read().count() == 30
    assert (
        usage[1].items()
        >= {
            "caller_id": 7,
            "model_name": "small",
            "input_tokens": 7,
            "output_tokens": 3,
        }.items()
    )


def test_retries_and_fallbacks_log_every_attempt_and_stop_on_success(
    spark, workspace, tmp_path
):
    recorder = CallRecorder(tmp_path)
    statuses = {"main": [200, 429, 400, 503], "backup": [200, 200, 200, 400]}

    def transport(call):
        recorder.add([call.trace_id, call.endpoint])
        return statuses[call.endpoint][call.trace_id], "{}"

    cyclic_fallbacks = [
        {"endpoint": "main", "fallback_endpoint": "backup"},
        {"endpoint": "backup", "fallback_endpoint": "main"},
    ]
    ModelClient(workspace, LiveModel(transport)).call(make_requests_df(spark, 4))
    expected = {
        0: ["main"],
        1: ["main", "main", "backup"],
        2: ["main", "backup"],
        3: ["main", "main", "backup"],
    }
    for _ in range(2):
        client = ModelClient(workspace, LiveModel(transport), retries=1)
        last_attempts_df = client.call(
            make_requests_df(spark, 4),
            table(spark, "gateway_endpoints", cyclic_fallbacks),
        )
        assert {
            trace_id: row["tried"]
            for trace_id, row in collect_by_key(last_attempts_df, "trace_id").items()
        } == expected
    assert recorder.entries() == sorted(
        [trace_id, endpoint]
        for trace_id, endpoints in expected.items()
        for endpoint in endpoints
    )
    routes = collect_by_key(
        summarize_route_outcomes(open_usage_log(workspace).read()), "route"
    )
    assert (
        routes["main>main>backup"]["n_answered"],
        routes["main>main>backup"]["n_failed"],
    ) == (1, 1)


def test_concurrent_calls_are_bounded(spark, workspace, tmp_path):
    recorder = CallRecorder(tmp_path)

    def transport(_):
        start_time = time.time()
        time.sleep(0.1)
        recorder.add([start_time, time.time()])
        return 200, "{}"

    model = LiveModel(transport, concurrency=Concurrency(tasks=2, calls_per_task=3))
    ModelClient(workspace, model).call(make_requests_df(spark, 40))
    intervals = recorder.entries()
    assert (
        1
        < max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 6
    )


def test_extraction_flow_calls_model_only_for_new_or_changed_pages(
    spark, workspace, tmp_path
):
    fetch_recorder = CallRecorder(tmp_path)
    model_recorder = CallRecorder(tmp_path)
    html_by_path = {"a": "First", "b": "Second", "prose": "prose", "busy": "busy"}
    entries = [
        ("a", "b"),
        ("a", "a"),
        ("twin", "a"),
        *((name, name) for name in ("b", "prose", "busy", "gone")),
    ]
    rows = [
        dict(entry_id=i, source_key=key, url=f"https://site.example/{path}")
        for i, (key, path) in enumerate(entries)
    ]
    manifest_df = table(
        spark, "page_manifest", [*rows, {"entry_id": 9, "source_key": "no url"}]
    )

    def handle_request(request, _):
        path = request.path_url[1:]
        fetch_recorder.add(path)
        return (200, html_by_path[path]) if path in html_by_path else (404, "Not found")

    def transport(call):
        html = json.loads(call.body)["messages"][1]["content"].splitlines()[-1]
        model_recorder.add(html)
        doc = json.dumps({"page_metadata": {"source_url": "garbled", "title": html}})
        completion = "Sorry." if html == "prose" else f"```json\n{doc}\n```"
        return (429, "{}") if html == "busy" else (200, make_chat_response(completion))

    def run_flow(**options):
        fetcher = HttpFetcher(session=FakeSession(handle_request))
        model = LiveModel(transport)
        result_df = flows.run_extraction(
            manifest_df,
            "main",
            workspace,
            fetcher,
            model,
            str(tmp_path / "staging"),
            **options,
        )
        return collect_by_key(result_df), collect_by_key(
            workspace.table(star_schema.PAGES_TABLE)
        )

    outcomes, pages = run_flow()
    assert {
        key: (row["url"], row["title"], row["model_endpoint"])
        for key, row in pages.items()
    } == {
        "a": ("https://site.example/a", "First", "main"),
        "twin": ("https://site.example/a", "First", "main"),
        "b": ("https://site.example/b", "Second", "main"),
    }
    assert run_flow() == (outcomes, pages)
    assert sorted(map(tuple, workspace.quarantined("pages").collect())) == [
        ("busy", "model_failed", "http_error 429"),
        ("gone", "fetch_failed", "http_error 404"),
        ("no url", "fetch_failed", "no_url"),
        ("prose", "bad_json", "invalid"),
    ]
    assert fetch_recorder.entries() == ["a", "b", "busy", "gone", "prose"]
    assert model_recorder.entries() == ["First", "First", "Second", "busy", "prose"]

    html_by_path["b"] = "Changed"
    del html_by_path["a"]
    _, refreshed_pages = run_flow(refresh=True)
    assert {
        collect_by_key(stored_pages(workspace).read())[key]["html"]
        for key in ("a", "twin")
    } == {"First"}
    assert (refreshed_pages["b"]["title"], refreshed_pages["a"]) == (
        "Changed",
        pages["a"],
    )
    assert model_recorder.entries() == [
        "Changed",
        "First",
        "First",
        "Second",
        "busy",
        "prose",
    ]


def test_each_batch_is_balanced_across_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    request_ids = []
    batches = split_into_batches(make_requests_df(spark, 3000), "request_id", 1000)
    for batch_df in batches:
        rows = batch_df.selectExpr(
            "request_id", "spark_partition_id() AS task"
        ).collect()
        assert (
            max(Counter(row.task for row in rows).values())
            < 1.2 * len(rows) / num_cores
        )
        request_ids += [row.request_id for row in rows]
    assert (len(batches), sorted(request_ids)) == (3, list(range(3000)))


def test_batched_fetch_requests_each_url_once(spark, workspace, tmp_path):
    recorder = CallRecorder(tmp_path)

    def handle_request(request, _):
        recorder.add(request.url)
        return 200, request.url

    url_expr = "concat('https://site.example/', if(id % 3 = 0, 0, id)) AS url"
    manifest_df = spark.range(30).selectExpr("string(id) AS source_key", url_expr)
    store = PageStore(
        workspace, HttpFetcher(session=FakeSession(handle_request)), pages_per_wave=10
    )
    assert_same_rows(
        store.fetch(manifest_df).selectExpr("source_key", "html AS url"),
        collect_rows(manifest_df),
    )
    assert collect_by_key(
        store.fetch(manifest_df.filter("source_key IN ('3', '4')"))
    ).keys() == {"3", "4"}
    assert recorder.entries() == sorted({row.url for row in manifest_df.collect()})


def test_batch_inference_with_stub_model(spark, data_dir):
    def make_expected_row(request_id, body):
        digest = sha256((body or "").encode()).hexdigest()
        if body is None or digest.startswith("00"):
            return (
                request_id,
                "skipped" if body is None else "timeout",
                None,
                None,
                None,
            )
        if digest[0] in "01":
            return (
                request_id,
                "http_error",
                500 if digest[0] == "0" else 429,
                None,
                None,
            )
        return request_id, "ok", 200, digest, math.ceil(len(body) / 4)

    expected = {
        make_expected_row(row["request_id"], row["request_body"])
        for row in read_table_rows(data_dir, "gateway_payloads")
    }
    assert sorted(
        extraction.batch_inference(spark, data_dir).drop("latency_ms").collect()
    ) == sorted(expected)


def test_chat_requests_include_full_html(spark, data_dir):
    chat_requests = collect_by_key(
        extraction.build_chat_requests(spark, data_dir), "fetch_id"
    )
    fetches = read_table_rows(data_dir, "page_fetches")
    assert {
        fetch_id: row["user_message"] for fetch_id, row in chat_requests.items()
    } == {
        row["fetch_id"]: f"Source URL: {row['url']}\n\nHTML:\n{row['html']}"
        for row in fetches
        if (row["status_code"] or 999) < 400 and row["html"] is not None
    }
    request_params = {
        (*row["roles"], row["temperature"], row["max_tokens"])
        for row in chat_requests.values()
    }
    assert request_params == {("system", "user", 0, 8192)}


def test_documents_round_trip_through_model_requests_and_responses(
    spark, data_dir, workspace, settings
):
    settings({models.ENDPOINT_SETTING: "swapped"})
    stub_docs_df = extraction.model_extract_documents(spark, data_dir, workspace)
    expected_df = markup.html_to_documents(spark, data_dir).drop(
        "fetch_id", "extracted_at"
    )
    assert_same_rows(
        stub_docs_df.select(expected_df.columns), collect_rows(expected_df)
    )

    live_model = LiveModel(
        lambda _: (200, make_chat_response('{"page_metadata": {"title": "Real"}}'))
    )
    live_docs_df = extraction.model_extract_documents(
        spark, data_dir, workspace, live_model
    )
    assert {row.title for row in live_docs_df.collect()} == {"Real"}
    assert {row.endpoint for row in open_usage_log(workspace).read().collect()} == {
        "rehearsal:swapped",
        "swapped",
    }


def test_rejected_completions_are_quarantined_or_fail_the_run(
    spark, workspace, tmp_path
):
    base_payload = {
        "requested_at": timestamp_at(0),
        "logged_at": timestamp_at(0),
        "endpoint": "main",
        "task": "extract_page",
        "source_key": "a",
    }
    completions = ["{}", "[{}]", "{'a': 1}"]
    rows = [
        {
            **base_payload,
            "request_id": i,
            "response_body": make_chat_response(completion),
        }
        for i, completion in enumerate(completions)
    ]
    append_rows(tmp_path, "gateway_payloads", rows[:1])
    assert (
        extraction.parse_completions(spark, str(tmp_path), fail_on_reject=True).count()
        == 1
    )

    append_rows(tmp_path, "gateway_payloads", rows)
    extraction.parse_completions(spark, str(tmp_path), workspace)
    rejected_rows = sorted(workspace.quarantined("replies").collect())
    assert rejected_rows == [
        (1, "a", "not_object", "[{}]"),
        (2, "a", "invalid", "{'a': 1}"),
    ]
    assert workspace.table("parsed_replies").count() == 1
    with pytest.raises(Exception, match="not one JSON object"):
        extraction.parse_completions(spark, str(tmp_path), fail_on_reject=True)
