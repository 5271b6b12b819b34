"""Classify URLs by host and path rules, falling back to weighted keyword matching when no rule applies."""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# A single match on any of these terms flags a URL as adult, gambling, pharmaceutical or piracy spam.
STRICT_TERMS = (
    "casino",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sexcam",
    "viagra",
    "warez",
    "xxx",
)

# Terms that are only suspicious in combination. Blocking takes two matches, or three if all are weak.
STRONG_SOFT_TERMS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "bonus",
    "cheap",
    "crack",
    "escort",
    "free",
    "jackpot",
    "nude",
    "payday",
    "pills",
    "poker",
    "replica",
    "sex",
    "slots",
    "spam",
    "torrent",
    "webcam",
)
WEAK_SOFT_TERMS = (
    "buy",
    "cash",
    "click",
    "dating",
    "farm",
    "girls",
    "hot",
    "live",
    "loan",
    "loans",
    "pharmacy",
    "prize",
    "track",
    "win",
)
SOFT_TERMS = dict.fromkeys(STRONG_SOFT_TERMS, 0.6) | dict.fromkeys(WEAK_SOFT_TERMS, 0.4)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TERM_MATCHES_TYPE = pa.struct(
    {
        "n_strict": pa.int32(),
        "n_soft": pa.int32(),
        "soft_weight": pa.float64(),
        "terms": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )


@dataclass(frozen=True)
class UrlVocabulary:
    """Blocklist terms and thresholds.

    A URL is blocked by one strict term, or by at least ``min_soft_terms`` distinct soft terms with a total
    weight of at least ``min_soft_weight``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Classify each ``url``, adding ``host, path, rule, verdict`` and ``n_strict, n_soft, soft_weight, terms``.

    The host is the text from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path follows it, up to ``?`` or ``#``. The longest matching rule sets the verdict, and ``block`` wins
    ties. If no rule matches, the vocabulary is matched against the full percent-decoded, lowercased URL. A term
    only matches when it is not adjacent to a letter, so ``sex`` does not match ``essex``.

    Host and path are empty if the URL has no ``://``. A null URL is treated as empty and allowed. URLs are never
    truncated. Rows are classified independently and duplicates are kept. Input columns are preserved unless an
    added column has the same name. Empty input produces empty output.
    """
    url = F.coalesce(F.make_valid_utf8("url"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    parsed = pages.withColumns(
        {"host": host, "path": path, "terms": _match_terms(url, vocabulary)}
    )
    matches, rule = F.col("terms"), F.col("rule")
    is_soft_block = (matches.n_soft >= vocabulary.min_soft_terms) & (
        matches.soft_weight >= vocabulary.min_soft_weight
    )
    term_verdict = F.when((matches.n_strict > 0) | is_soft_block, BLOCK).otherwise(
        ALLOW
    )
    return parsed.withColumn("rule", _longest_matching_rule(rules)).withColumns(
        {
            "rule": rule.text,
            "verdict": F.coalesce(rule.verdict, term_verdict),
            **{name: matches[name] for name in _TERM_MATCHES_TYPE.names},
        }
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("text"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != BLOCK,
                rule.host,
            ),
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<text: string, verdict: string>")
    )


def _match_terms(url: Column, vocabulary: UrlVocabulary) -> Column:
    """Find the distinct terms in a URL in a single Aho-Corasick pass, regardless of vocabulary size."""
    strict = {term.lower() for term in vocabulary.strict if term}
    soft = {term.lower(): weight for term, weight in vocabulary.soft.items() if term}
    automaton = ahocorasick.Automaton()
    for term in strict | soft.keys():
        automaton.add_word(term, term)
    automaton.make_automaton()

    def match_url(raw_url: str) -> tuple:
        text = f" {unquote(raw_url).lower()} "
        matches = automaton.iter(text) if strict or soft else ()
        terms = {
            term
            for end, term in matches
            if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
        }
        weights = [soft[term] for term in terms if term in soft]
        return len(terms & strict), len(weights), math.fsum(weights), sorted(terms)

    def match_batch(raw_urls: pa.Array) -> pa.Array:
        return pa.array(map(match_url, raw_urls.to_pylist()), _TERM_MATCHES_TYPE)

    return_type = "n_strict int, n_soft int, soft_weight double, terms array<string>"
    return F.arrow_udf(match_batch, return_type).asNondeterministic()(url)
