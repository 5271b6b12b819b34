"""Tests for the SQL expression builders, mostly comparing them with Python's standard parsers on generated text.

All addresses, numbers and malformed JSON are synthetic test data.
"""

import json
import random
import re
from datetime import date, datetime, timezone

from pageloom.functions import chat, pii, prompts, strict_json, text, times, urls
from pageloom.functions.sql_text import literal
from pageloom.schemas import DOCUMENT_SCHEMA, PAGE_CONTENT_SCHEMA, iter_field_paths
from tests.support import make_chat_request, evaluate


def generate_random_strings(fragments, n, max_fragments):
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(n)
    ]


def check_cases(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_literal_escapes_quotes_backslashes_and_variables(spark):
    value = "it's \\ \\n \\% ${spark.app.name} {x} \n é"
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_strict_json_validation_matches_python_parser(spark):
    def reject_constant(_):
        raise ValueError

    def classify_json(candidate):
        try:
            return (
                "object"
                if isinstance(
                    json.loads(candidate, parse_constant=reject_constant), dict
                )
                else "value"
            )
        except ValueError:
            return None

    fragments = ['{"a":1}', "{}", '"b":', "'c'", "null", "NaN", "//", *"{}[],0- \n\f"]
    candidates = generate_random_strings(fragments, 20_000, 5)
    is_object = strict_json.is_object("text")
    is_value = strict_json.is_value("text")
    expression = f"CASE WHEN {is_object} THEN 'object' WHEN {is_value} THEN 'value' END"
    assert evaluate(spark, expression, candidates) == [
        classify_json(candidate) for candidate in candidates
    ]


def test_type_mismatch_nulls_only_the_affected_value(spark):
    mistyped_metadata = {
        "title": {"a": 1},
        "language": True,
        "read_time": 7,
        "tags": ["a", 2.5, [], None],
        "Tags": [],
    }
    raw_doc = {
        "page_metadata": mistyped_metadata,
        "authors": [{"name": "Ada", "bio": ["x"]}, "Bo", None],
        "content_body": "none",
        "ebook_structure": {
            "chapters": [
                {"chapter_number": n, "chapter_title": "T"}
                for n in ("1", 1.5, 2**40, 4)
            ]
        },
        "calls_to_action": {"cta_text": "Go"},
        "compliance": {"cookie_consent_required": "true", "privacy_policy_url": "/p"},
    }
    (doc,) = evaluate(
        spark, strict_json.parse_object("text", DOCUMENT_SCHEMA), [json.dumps(raw_doc)]
    )
    metadata = doc.page_metadata
    assert (metadata.title, metadata.language, metadata.read_time) == (None, None, "7")
    assert metadata.tags == ["a", "2.5", None, None]
    assert doc.authors == [("Ada", None, None, None), None, None]
    assert doc.content_body is None and doc.calls_to_action is None
    assert doc.ebook_structure.chapters == [(None, "T", None)] * 3 + [(4, "T", None)]
    assert doc.compliance == ("/p", None, None)


def test_strips_code_fences(spark):
    cases = {
        "{}": "{}",
        "```json\n{}\n```": "{}\n",
        "```\n{}": "{}",
        "```\na```b```` done": "a```b`",
        "``` {} ```": "",
        " ```\n{}\n```": " ```\n{}\n```",
        None: None,
    }
    check_cases(spark, chat.strip_code_fence("text"), cases)


def test_extract_prompt_returns_last_user_message(spark):
    cases = {
        make_chat_request(
            ("user", "first"), ("user", "second"), ("assistant", "third")
        ): "second",
        make_chat_request(("user", "first"), ("user", None)): None,
        make_chat_request(("system", "only")): None,
        make_chat_request(("user", "cut off"))[:-1]: None,
    }
    check_cases(spark, chat.extract_prompt("text"), cases)


def test_extraction_instructions_include_all_fields_except_lineage():
    for path, _ in iter_field_paths(PAGE_CONTENT_SCHEMA):
        assert (
            f'"{path.split(".")[-1].removesuffix("[]")}"'
            in prompts.EXTRACTION_INSTRUCTIONS
        )
    assert "extraction_timestamp" not in prompts.EXTRACTION_INSTRUCTIONS


def test_pii_masking_matches_reference_regexes(spark):
    reference_patterns = {
        "[EMAIL]": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
        "[CARD]": r"\b(?:\d{4}[ -]?){3}\d{4}\b",
        "[PHONE]": r"(?:\+\d{1,2} )?(?:\(\d{3}\) |\b\d{3}-)\d{3}-\d{4}\b",
        "[IP]": r"\b(?:\d{1,3}\.){3}\d{1,3}\b",
    }

    def mask_and_count_reference(value):
        counts = []
        for placeholder, pattern in reference_patterns.items():
            value, n = re.subn(pattern, placeholder, value, flags=re.ASCII)
            counts.append(n)
        return (value, *counts)

    numbers = [
        "1234",
        "1234 5678",
        "555-",
        "555-0100",
        "(555) ",
        "+1 ",
        "1.2",
        "10.0.",
        "٣",
    ]
    texts = generate_random_strings(
        ["a@b.cd", "@", "x", "é", "_", " ", "-", ".", *numbers], 30_000, 8
    )
    expected = [mask_and_count_reference(value) for value in texts]
    assert all(sum(row[i] for row in expected) > 20 for i in range(1, 5))
    assert evaluate(spark, pii.mask_and_count("text"), texts) == expected


def test_pii_masking_completes_on_very_long_word(spark):
    long_word = "A" * 2_000_000
    assert evaluate(spark, pii.mask("text"), [f"{long_word} ada@mail.example"]) == [
        f"{long_word} [EMAIL]"
    ]


def test_summary_truncates_text_and_is_idempotent(spark):
    cases = {
        "One two.\tThree": "One two. Three",
        "One! Two? three four": "One! Two?",
        "one two three four.": "one two three",
        "no\xa0break is one": "no\xa0break is one",
        " \n": None,
        None: None,
    }
    check_cases(spark, text.summary("text", 3), cases)
    check_cases(spark, text.summary(text.summary("text", 3), 3), cases)


def test_derives_host_and_content_type_from_url(spark):
    cases = {
        "HTTPS://User@Blog.Site.example:8443/x?y=//z": (
            "blog.site.example",
            "blog_post",
        ),
        "//cdn.example?q=/report": ("cdn.example", "article"),
        "http://[::1]:80/Reports/2": ("[::1]", "report"),
        "https://report.example/weblog#/blog": ("report.example", "article"),
        "/en/BLOG": (None, "blog_post"),
        "ftp://files.example/": (None, "article"),
        "https://": (None, "article"),
        None: (None, "article"),
    }
    check_cases(
        spark, f"struct({urls.host('text')}, {urls.content_type('text')})", cases
    )


def test_parses_partial_dates(spark):
    cases = {
        " 2025\n": date(2025, 1, 1),
        "2025-3": date(2025, 3, 1),
        "2025-03-05T23:00:00-05:00": date(2025, 3, 5),
    }
    invalid_dates = [
        "2025-02-29",
        "2025-13",
        "12345",
        "0000",
        "2025-03-05 or so",
        "March 2025",
        "",
    ]
    check_cases(
        spark, times.partial_date("text"), {**cases, **dict.fromkeys(invalid_dates)}
    )


def test_timestamps_use_utc_regardless_of_session_time_zone(spark):
    cases = {
        "2025-03-09T02:30:00": "2025-03-09T02:30:00Z",
        "2025-11-02 04:00:00.25": "2025-11-02T04:00:00.25Z",
        "2025-03-09T02:30+02:00": "2025-03-09T00:30:00Z",
        "1969-12-31T23:59:59.5Z": "1969-12-31T23:59:59.5Z",
        "2025-03-09": "2025-03-09T00:00:00Z",
        "2025-03-09T25:00:00": None,
        "now": None,
    }
    ts_expr = times.from_iso("text")
    check_cases(spark, times.to_iso(ts_expr), cases)
    ((day, hour),) = evaluate(
        spark,
        f"struct({times.utc_date(ts_expr)}, {times.floor_to(ts_expr, times.HOUR)})",
        ["1969-12-31T23:59:59.5"],
    )
    assert (day, hour.astimezone(timezone.utc)) == (
        date(1969, 12, 31),
        datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
    )


def test_strict_json_accepts_very_long_strings_and_duplicate_keys(spark):
    def make_json(title):
        return f'{{"page_metadata": {{"title": "first", "language": {{}}, "title": "{title}"}}, "authors": "none"}}'

    long_json = json.dumps({"page_metadata": {"title": "x" * 21_000_000}})
    length_expr = f"length({strict_json.parse_object('text', DOCUMENT_SCHEMA)}.page_metadata.title)"
    assert evaluate(
        spark,
        length_expr,
        [make_json("last"), long_json, make_json("last") + ",{}", long_json[:-1]],
    ) == [4, 21e6, None, None]
