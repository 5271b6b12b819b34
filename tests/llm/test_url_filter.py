"""Test host and path rules against reference SQL, and the vocabulary against expected verdicts. URLs are synthetic."""

from pyspark.sql import functions as F

from pageloom.llm import queries
from pageloom.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlVocabulary, classify_urls
from tests.support import assert_same_rows, run_sql

CASES = [
    (
        "https://WWW.Example.COM/en/x?q=1#f",
        "www.example.com",
        "/en/x",
        "www.example.com/en/",
        ALLOW,
    ),
    ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", BLOCK),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("https://notexample.com/en/casino", "notexample.com", "/en/casino", "com/", ALLOW),
    ("https://example.com?to=/en/", "example.com", "", None, ALLOW),
    ("https://a.net:80/es/", "a.net:80", "/es/", None, ALLOW),
    ("x://net/fr/http://b.com/", "net", "/fr/http://b.com/", "net/fr/", BLOCK),
    ("http://ÉA.org/a\nb", "Éa.org", "/a\nb", None, ALLOW),
    ("http://a.org/Casino777", "a.org", "/Casino777", None, BLOCK),
    ("http://a.org/?q=%63asino", "a.org", "/", None, BLOCK),
    (
        "http://specialist.essex.org/alphabets",
        "specialist.essex.org",
        "/alphabets",
        None,
        ALLOW,
    ),
    ("http://free.org/free/free", "free.org", "/free/free", None, ALLOW),
    ("http://free-bets.org/", "free-bets.org", "/", None, BLOCK),
    ("http://farm.org/track", "farm.org", "/track", None, ALLOW),
    ("http://a.org/click-win-cash", "a.org", "/click-win-cash", None, BLOCK),
    ("http://a.org/#" + "a" * 300_000 + "-xxx", "a.org", "/", None, BLOCK),
    ("example.com/en/", "", "", None, ALLOW),
    ("casino", "", "", None, BLOCK),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def make_pages_df(spark, urls):
    df = spark.createDataFrame(
        [(None, url) for url in urls], "page_id bigint, url string"
    )
    return df.withColumns(
        {name: F.lit(7) for name in ("host", "rule", "terms", "verdict", "other")}
    )


def test_url_rules_match_reference_sql(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    actual_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(
        actual_df, run_sql(queries.read_reference_sql("url_rules"), data_dir)
    )


def test_rules_word_boundaries_weights_and_edge_cases(spark):
    verdicts_df = classify_urls(
        make_pages_df(spark, [case[0] for case in CASES]), queries.URL_RULES
    ).filter("other = 7")
    assert [
        tuple(row)
        for row in verdicts_df.select(
            "url", "host", "path", "rule", "verdict"
        ).collect()
    ] == CASES


def test_single_soft_term_is_allowed_and_block_rule_wins_ties(spark):
    pages_df = make_pages_df(spark, ["x://a/red", "x://a/red-sea", "x://b/"])
    vocabulary = UrlVocabulary(strict=(), soft={"RED": 5.0, "red-sea": 0.5})
    verdicts_df = classify_urls(
        pages_df, [UrlRule(ALLOW, "b"), UrlRule(BLOCK, "b")], vocabulary
    )
    actual = [
        tuple(row)
        for row in verdicts_df.select("verdict", "soft_weight", "terms").collect()
    ]
    assert actual == [
        (ALLOW, 5, ["red"]),
        (BLOCK, 5.5, ["red", "red-sea"]),
        (BLOCK, 0, []),
    ]


def test_handles_empty_input_and_empty_vocabulary(spark):
    assert classify_urls(make_pages_df(spark, [])).isEmpty()
    assert (
        classify_urls(
            make_pages_df(spark, ["casino"]), vocabulary=UrlVocabulary((), {})
        )
        .first()
        .verdict
        == ALLOW
    )
