"""Word list matching, used for rule-based enrichment and guardrails.

A term matches wherever its words appear consecutively. Overlapping terms all match, and terms with
the same label and words are deduplicated.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions import text
from pageloom.functions.sql_text import let, literal, struct
from pageloom.operators.columns import with_columns_evaluated_once
from pageloom.operators.joins import salted_join
from pageloom.session import scratch_path, unique_name
from pageloom.sources.files import resolve_arrow_path

TOPIC = "topic"
ENTITY = "entity"
COMPETITOR = "competitor"
BLOCKED = "blocked"

MAX_INLINE_TERMS = 20_000

_MATCH_TYPE = "STRUCT<list_name: STRING, label: STRING, phrase: STRING>"


class WordLists:
    """Term matcher for selected lists from a table with columns ``list_name, term, term_label``.

    Up to ``max_inline_terms`` terms are inlined in the query plan, so matching is a projection with no
    shuffle. Larger lists are joined to the n-grams of the text instead, with the same result.
    """

    def __init__(
        self,
        terms: DataFrame,
        *list_names: str,
        max_inline_terms: int = MAX_INLINE_TERMS,
    ) -> None:
        self.names = list_names
        self.max_inline_terms = max_inline_terms
        self.terms = (
            terms.filter(F.col("list_name").isin(*list_names))
            .selectExpr(
                "list_name", "term_label AS label", f"{text.words('term')} AS words"
            )
            .filter("size(words) > 0")
        )

    @property
    def fit_an_expression(self) -> bool:
        return self._buckets is not None

    def with_matches(
        self, df: DataFrame, words_expr: str, key_columns: Sequence[str]
    ) -> DataFrame:
        """Add ``matches``, an unordered array with one ``list_name, label, phrase`` struct per term occurrence.

        ``words_expr`` is a SQL expression for a row's words. ``key_columns`` must be non-null, and rows with
        the same key must be exact duplicates.
        """
        if not self.fit_an_expression:
            return self._join_matches(df, words_expr, key_columns)
        return with_columns_evaluated_once(df, matches=self.matches(words_expr))

    def matches(self, words_expr: str) -> str:
        """Return a single SQL expression for the matches, for use where a join is not possible."""
        if not self.fit_an_expression:
            return f"{self._lookup_function}({words_expr})"
        length_buckets, term_buckets = self._buckets
        phrases = let(
            "text_words",
            words_expr,
            _ngrams(_lookup_bucket("word", length_buckets, "INT")),
        )
        matched_terms = f"filter({_lookup_bucket('candidate', term_buckets, _MATCH_TYPE)}, term -> term.phrase = candidate)"
        return f"flatten(transform({phrases}, candidate -> {matched_terms}))"

    def labels(self, list_name: str) -> list[str]:
        """Return a list's sorted distinct labels, for use as choices in a prompt."""
        labels = (
            self.terms.filter(F.col("list_name") == list_name)
            .select("label")
            .distinct()
        )
        return sorted(row.label for row in labels.collect())

    @property
    def _phrased_terms(self) -> DataFrame:
        return self.terms.selectExpr(
            "list_name", "label", "array_join(words, ' ') AS phrase"
        ).distinct()

    @cached_property
    def _lookup_function(self) -> str:
        """Register a UDF that maps words to matches and return its name. Each task loads the terms from shared storage."""
        spark = self.terms.sparkSession
        udf_name = unique_name("match_terms")
        self._phrased_terms.write.parquet(terms_dir := scratch_path(spark, "terms"))
        file_system, path = resolve_arrow_path(spark, terms_dir)

        def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = pq.read_table(path, filesystem=file_system)
            terms = defaultdict(list)
            lengths = defaultdict(set)
            for term in table.to_pylist():
                words = tuple(term["phrase"].split(" "))
                terms[words].append(term)
                lengths[words[0]].add(len(words))

            def find_matches(words: list[str]) -> list[dict]:
                spans = (
                    (i, i + n)
                    for i, word in enumerate(words)
                    for n in lengths.get(word, ())
                )
                return [
                    term
                    for i, end in spans
                    if end <= len(words)
                    for term in terms.get(tuple(words[i:end]), ())
                ]

            for batch in batches:
                match_type = pa.struct(dict.fromkeys(table.column_names, pa.string()))
                yield pa.array(
                    map(find_matches, batch.to_pylist()), pa.list_(match_type)
                )

        spark.udf.register(
            udf_name, F.arrow_udf(match_batches, f"ARRAY<{_MATCH_TYPE}>")
        )
        return udf_name

    @cached_property
    def _buckets(self) -> tuple[list[list[int]], list[list[dict]]] | None:
        """Term lengths bucketed by first-word hash and terms bucketed by phrase hash, or None if too many to inline.

        With these buckets, most words produce no candidate n-gram, and each candidate is compared with about one term.
        """
        phrase = "array_join(words, ' ') AS phrase"
        hashed = self.terms.selectExpr(
            "list_name",
            "label",
            phrase,
            "hash(phrase)",
            "size(words)",
            "hash(words[0])",
        )
        rows = hashed.take(self.max_inline_terms + 1)
        if len(rows) > self.max_inline_terms:
            return None
        length_buckets: list[set[int]] = [set() for _ in range(8 * len(rows) + 1)]
        term_buckets: list[list[dict]] = [[] for _ in range(len(rows) + 1)]
        for list_name, label, phrase, phrase_hash, length, first_word_hash in sorted(
            set(rows)
        ):
            length_buckets[first_word_hash % len(length_buckets)].add(length)
            term_buckets[phrase_hash % len(term_buckets)].append(
                {"list_name": list_name, "label": label, "phrase": phrase}
            )
        return [sorted(bucket) for bucket in length_buckets], term_buckets

    def _join_matches(
        self, df: DataFrame, words_expr: str, key_columns: Sequence[str]
    ) -> DataFrame:
        lengths = ", ".join(
            map(str, self.terms.selectExpr("collect_set(size(words))").first()[0])
        )
        texts = df.selectExpr(*key_columns, f"{words_expr} AS text_words").distinct()
        candidates = texts.selectExpr(
            *key_columns, f"explode({_ngrams(f'array({lengths})')}) AS phrase"
        )
        matched = salted_join(
            candidates, self._phrased_terms, "phrase", ", ".join(key_columns)
        )
        grouped = matched.groupBy(*key_columns).agg(
            F.expr("collect_list(struct(list_name, label, phrase)) AS matches")
        )
        return df.join(grouped, list(key_columns), "left").withColumn(
            "matches", F.expr("coalesce(matches, array())")
        )


def _ngrams(lengths: str) -> str:
    """Return SQL for the n-grams of ``text_words`` with the given lengths, which may depend on the first ``word``."""
    phrase = "if(i + n <= size(text_words), array_join(slice(text_words, i + 1, n), ' '), NULL)"
    return f"array_compact(flatten(transform(text_words, (word, i) -> transform({lengths}, n -> {phrase}))))"


def _lookup_bucket(value: str, buckets: list[list], element_type: str) -> str:
    """Return SQL for a hash lookup in a constant array. Spark would scan a constant map linearly."""
    buckets_expr = (
        f"from_json({literal(json.dumps(buckets))}, 'ARRAY<ARRAY<{element_type}>>')"
    )
    return f"{buckets_expr}[pmod(hash({value}), {len(buckets)})]"


def filter_by_list(list_name: str, matches: str = "matches") -> str:
    return f"filter({matches}, hit -> hit.list_name = {literal(list_name)})"


def matched_labels(matches: str = "matches") -> str:
    return f"sort_array(array_distinct({matches}.label))"


def matched_phrases(label: str, matches: str = "matches") -> str:
    """Return SQL for the sorted distinct phrases matched for a label."""
    return f"sort_array(array_distinct(filter({matches}, hit -> hit.label = {label}).phrase))"


def matched_phrases_json(labels: str, matches: str = "matches") -> str:
    """Return SQL for a JSON object that maps each label to its matched phrases."""
    entry = f"struct(wanted, {matched_phrases('wanted', 'hits')})"
    entries = f"transform(array_distinct(array_compact({labels})), wanted -> {entry})"
    return let("hits", matches, f"to_json(map_from_entries({entries}))")


def best_label(matches: str = "matches", labels: str | None = None) -> str:
    """Return SQL for a struct of the most frequently matched ``label`` and its count ``n``, or null if none match.

    Ties are broken by position in ``labels`` (earliest first), which defaults to all matched labels in sorted order.
    """
    score = struct(
        n="size(filter(hits, hit -> hit.label = wanted))",
        precedence="-i",
        label="wanted",
    )
    scores = f"transform({labels or matched_labels('hits')}, (wanted, i) -> {score})"
    return let("hits", matches, f"array_max(filter({scores}, score -> score.n > 0))")
