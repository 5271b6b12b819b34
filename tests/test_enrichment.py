"""Tests for word lists, SQL functions, model enrichment and guardrails. Texts, contacts and responses are synthetic."""

import json
import re

from pageloom import sql_functions
from pageloom.functions import text
from pageloom.operators.enrichment import ENRICHED_TABLE, match_page_terms
from pageloom.operators.guardrails import filter_requests
from pageloom.operators.word_lists import BLOCKED, COMPETITOR, ENTITY, TOPIC, WordLists
from pageloom.plans import enrichment, guardrails
from pageloom.sources.call_logs import open_payload_log, open_usage_log
from pageloom.sources.models import LiveModel
from pageloom.sources.tables import read_table
from tests.support import (
    CallRecorder,
    append_rows,
    assert_same_rows,
    collect_by_key,
    make_chat_response,
    get_executed_plan,
    collect_rows,
)

EMAIL_PATTERN = re.compile(r"\w@[\w.-]+\.[a-z]{2}")


def test_joined_word_lists_match_inlined_results(spark, data_dir):
    terms, docs, payloads = (
        read_table(spark, data_dir, n)
        for n in ("watch_terms", "page_docs", "gateway_payloads")
    )
    inlined, joined = (
        WordLists(terms, TOPIC, ENTITY, COMPETITOR, BLOCKED, max_inline_terms=n)
        for n in (10_000, 10)
    )
    columns = ("source_key", "sort_array(matches) AS matches")
    inlined_df, joined_df = (
        match_page_terms(docs, lists).selectExpr(*columns)
        for lists in (inlined, joined)
    )
    assert "Exchange" not in get_executed_plan(
        inlined_df
    ) and "Join" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, collect_rows(inlined_df))
    assert_same_rows(
        filter_requests(payloads, joined),
        collect_rows(filter_requests(payloads, inlined)),
    )
    lookup_df = docs.selectExpr(
        "source_key",
        f"sort_array({joined.matches(text.words(text.PAGE_TEXT))}) AS matches",
    )
    assert_same_rows(lookup_df, collect_rows(inlined_df))


def test_sql_functions_handle_many_terms_and_topics(spark, tmp_path):
    terms = [
        dict(list_name=TOPIC, term=f"term {i}", term_label=f"topic {i % 600}")
        for i in range(25_000)
    ]
    append_rows(
        tmp_path,
        "watch_terms",
        [*terms, dict(list_name=ENTITY, term="Ada Quill", term_label="person")],
    )
    body = {
        "sections": [
            {"body_text": "Term 24599, term 599 and term 3, says Ada Quill. Term"}
        ]
    }
    append_rows(
        tmp_path,
        "page_docs",
        [{"source_key": "a", "content_body": body}, {"source_key": "b"}],
    )
    pages = collect_by_key(enrichment.enrich_with_sql(spark, str(tmp_path)))
    assert (pages["a"]["topic"], pages["b"]["topic"]) == ("topic 599", None)
    assert json.loads(pages["a"]["entities_json"])["person"] == ["ada quill"]


def test_matches_many_terms_sharing_a_frequent_first_word(spark):
    terms = spark.range(15_000).selectExpr(
        "'entity' AS list_name", "concat('The ', id) AS term", "'x' AS term_label"
    )
    texts = spark.range(1).selectExpr(
        "id", "concat(repeat('the ', 500000), id, ' the') AS text"
    )
    (row,) = (
        WordLists(terms, ENTITY)
        .with_matches(texts, text.words("text"), ["id"])
        .select("matches")
        .collect()
    )
    assert row.matches == [(ENTITY, "x", "the 0")]


def test_sql_functions_match_jobs_without_python_udfs(spark, data_dir):
    sql_functions.register_text_functions(spark)
    sql_functions.register_word_list_functions(
        WordLists(read_table(spark, data_dir, "watch_terms"), TOPIC, ENTITY)
    )
    statements = {
        enrichment.classify_text: """
            SELECT source_key, section_order,
                   ai_classify(section.body_text, array('security', 'agents', 'finance', 'adoption')) AS label
            FROM {docs} LATERAL VIEW posexplode(content_body.sections) AS section_order, section""",
        enrichment.extract_entities: f"""
            SELECT source_key,
                   ai_extract(body, array('person', 'organization', 'product', 'technology')) AS entities_json
            FROM (SELECT source_key, {text.PAGE_TEXT} AS body FROM {{docs}})""",
        enrichment.summarize_text: "SELECT doc_id, ai_summarize(text, 100) AS summary FROM {texts}",
    }
    tables = {
        "docs": read_table(spark, data_dir, "page_docs"),
        "texts": read_table(spark, data_dir, "documents"),
    }
    for job, statement in statements.items():
        result = spark.sql(statement, **tables)
        assert "Python" not in get_executed_plan(result)
        assert_same_rows(
            result, collect_rows(job(spark, data_dir).select(result.columns))
        )
    edge_case_sql = """SELECT ai_summarize('a  b'), mask_pii('at 10.0.0.1'),
                      ai_classify(NULL, array('x')), ai_extract('', array('x', 'x'))"""
    assert spark.sql(edge_case_sql).first() == ("a b", "at [IP]", None, '{"x":[]}')


def test_filtering_on_model_output_does_not_duplicate_calls(spark, tmp_path):
    recorder = CallRecorder(tmp_path)

    def transport(call):
        prompt = "".join(
            message["content"] for message in json.loads(call.body)["messages"]
        )
        recorder.add([call.endpoint, prompt[-1]])
        return {"1": (500, "{}"), "2": (200, "not json")}.get(
            prompt[-1], (200, make_chat_response(prompt))
        )

    sql_functions.register_model_functions(spark, LiveModel(transport), "fixed")
    for endpoint, template in (
        ("free", "ai_query('free', {})"),
        ("fixed", "ai_classify({}, array('x', 'y'))"),
    ):
        expression = template.format("string(nullif(id, 0))")
        responses = (
            spark.sql(f"SELECT {expression} AS a FROM range(5)")
            .filter("a IS NOT NULL AND a != ''")
            .collect()
        )
        assert sorted(row.a[-1] for row in responses) == ["3", "4"]
        assert [digit for name, digit in recorder.entries() if name == endpoint] == [
            "1",
            "2",
            "3",
            "4",
        ]
    assert '["x","y"]' in responses[0].a


def test_model_enrichment_matches_word_list_enrichment(spark, data_dir, workspace):
    enrichment.enrich_pages(spark, data_dir, workspace)
    word_list_df = workspace.table(ENRICHED_TABLE)
    columns = ("source_key", "url", "extracted_at", "topic", "entities", "competitors")
    expected = collect_rows(word_list_df.select(*columns))
    model_df = enrichment.model_enrich_pages(spark, data_dir, workspace)
    assert model_df.dtypes == word_list_df.dtypes
    assert_same_rows(model_df.select(*columns), expected)
    assert (
        open_usage_log(workspace).read().count()
        == 4 * model_df.filter("enriched_by IS NOT NULL").count()
        > 0
    )
    assert not any(
        EMAIL_PATTERN.search(row.request_body)
        for row in open_payload_log(workspace).read().collect()
    )


def test_handles_malformed_and_failed_model_responses(spark, workspace, tmp_path):
    def make_page(key, body):
        return {"source_key": key, "content_body": {"sections": [{"body_text": body}]}}

    def transport(call):
        instructions, body = (
            message["content"] for message in json.loads(call.body)["messages"]
        )
        if body == "down":
            return 503, "{}"
        if body == "chatty":
            return 200, make_chat_response("Well, it depends.")
        if "JSON" in instructions:
            return 200, make_chat_response(
                '```json\n{"person": ["Ada  Quill", "Ada Quill", "", null], "x": 1}\n```'
            )
        return 200, make_chat_response(" Data Security.\n")

    append_rows(
        tmp_path,
        "page_docs",
        [
            make_page("a", "tidy"),
            make_page("b", "chatty"),
            make_page("c", "down"),
            make_page("d", "..."),
        ],
    )
    append_rows(
        tmp_path,
        "watch_terms",
        [
            {
                "term_id": 1,
                "list_name": TOPIC,
                "term": "x",
                "term_label": "data security",
            }
        ],
    )
    enriched_df = enrichment.model_enrich_pages(
        spark, str(tmp_path), workspace, LiveModel(transport)
    )
    assert sorted(
        enriched_df.select(
            "source_key", "enriched_by", "topic", "summary", "entities"
        ).collect()
    ) == [
        ("a", "small", "data security", "Data Security.", ["person:ada quill"]),
        ("b", "small", None, "Well, it depends.", []),
        ("c", None, None, None, None),
        ("d", None, None, None, []),
    ]
    analyses = collect_by_key(
        enrichment.model_value_propositions(
            spark, str(tmp_path), workspace, LiveModel(transport)
        )
    )
    assert (
        analyses["b"]["value_proposition"]
        == analyses["b"]["competitive_analysis"]
        == "Well, it depends."
    )
    assert open_usage_log(workspace).read().count() == 3 * (4 + 2)


def test_guarded_requests_exclude_blocked_content_and_pii(spark, data_dir, workspace):
    decisions = collect_by_key(guardrails.guarded_requests(spark, data_dir, workspace))
    requests = collect_by_key(workspace.table("guarded_requests"))
    assert requests.keys() == {
        key for key, row in decisions.items() if row["decision"] in ("masked", "clean")
    }
    for key, row in requests.items():
        assert (
            json.loads(row["request_body"])["messages"][-1]["content"]
            == decisions[key]["outgoing_text"]
        )
        assert not EMAIL_PATTERN.search(row["request_body"])
    block_reasons = {
        key: row["reason"]
        for key, row in decisions.items()
        if row["decision"] == "blocked"
    }
    assert dict(workspace.quarantined("blocked_pages").collect()) == block_reasons


def test_redacted_log_is_valid_json_and_withholds_unparsed_content(
    spark, workspace, tmp_path
):
    request = {
        "messages": [{"role": "user", "content": "Mail\nada@mail.example"}],
        "user": "bo@mail.example",
    }
    body = json.dumps(request).replace("@", "\\u0040")
    response = make_chat_response("Call 555-010-0100")
    rows = [
        {"request_id": 1, "request_body": body, "response_body": response[:-1]},
        {"request_id": 2, "response_body": response},
    ]
    append_rows(tmp_path, "gateway_payloads", rows)
    guardrails.redact_payload_log(spark, str(tmp_path), workspace)
    redacted = collect_by_key(workspace.table("redacted_payloads"), "request_id")
    assert json.loads(redacted[1]["request_body"]) == {
        "messages": [{"role": "user", "content": "Mail\n[EMAIL]"}]
    }
    assert json.loads(redacted[2]["response_body"]) == json.loads(
        make_chat_response("Call [PHONE]")
    )
    assert redacted[1]["response_body"] is None
    assert sorted(workspace.table("withheld_payloads").collect()) == [
        (1, "request"),
        (1, "response"),
    ]
