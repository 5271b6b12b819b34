"""Classifiers trained on labelled pages, so that unlabelled pages can be classified without an LLM call.

Each example has ``tokens``, a ``label`` and a ``subset`` (train, test or unlabelled).
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions import text, urls
from pageloom.functions.markup import PAGE_NODES
from pageloom.functions.sql_text import literals
from pageloom.operators.page_fields import extract_fields
from pageloom.schemas import CONTENT_TYPES
from pageloom.session import checkpoint, checkpoint_and_measure

TEST_SPLIT_MODULUS = 5
SIGNIFICANCE_LEVEL = 0.05

PAGE_WORDS = text.words(
    "concat_ws(' ', page_metadata.title, content_body.sections.heading, content_body.sections.body_text)"
)


def topic_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Build examples from each page's title, headings and body text, labelled with its latest editor-assigned topic."""
    labels_by_page = labels.filter("topic IS NOT NULL").groupBy("source_key")
    latest_labels = labels_by_page.agg(
        F.expr("max(label_id) AS label_id"), F.expr("max_by(topic, label_id) AS label")
    )
    pages = docs.selectExpr("source_key", f"array_distinct({PAGE_WORDS}) AS tokens")
    return pages.join(latest_labels, "source_key", "left").selectExpr(
        "source_key", _assign_split("label_id"), "label", "tokens"
    )


def content_type_examples(captures: DataFrame, docs: DataFrame) -> DataFrame:
    """Build examples from each page's tags, CSS classes and URL tokens, labelled with its LLM-assigned content type."""
    features = {
        "tag": f"array_compact({PAGE_NODES}.tag)",
        "class": f"flatten(array_compact({PAGE_NODES}.classes))",
        "host": text.words(urls.host("url")),
        "path": text.words(urls.path("url")),
    }
    prefixed_tokens = (
        f"transform(array_distinct({tokens}), name -> concat('{prefix}:', name))"
        for prefix, tokens in features.items()
    )
    pages = extract_fields(
        captures,
        ["source_key", "fetch_id"],
        tokens=f"concat({', '.join(prefixed_tokens)})",
    )
    llm_labels = docs.selectExpr("source_key", "page_metadata.content_type AS label")
    labelled = pages.join(
        llm_labels.filter(f"label IN ({literals(CONTENT_TYPES)})"), "source_key", "left"
    )
    return labelled.selectExpr(
        "source_key", "fetch_id", _assign_split("fetch_id"), "label", "tokens"
    )


def train(examples: DataFrame) -> DataFrame:
    """Train Naive Bayes on the presence of significant tokens. The model is a DataFrame, so it can be any size.

    Each row has a ``token``, a ``label`` it co-occurred with, the ``evidence`` for that label, and the label's
    ``prior`` and per-token ``cost``. An extra row with an empty token holds the most frequent label as a
    fallback. Training uses only counts, so it is deterministic.
    """
    training = examples.filter("subset = 'train'")
    labels = training.groupBy("label").agg(F.expr("count(*) AS n_pages"))
    labels, n_labels, n_pages = checkpoint_and_measure(
        labels, "count(*)", "coalesce(sum(n_pages), 0)"
    )
    counts = checkpoint(
        training.selectExpr("label", "explode(tokens) AS token")
        .groupBy("token", "label")
        .count()
    )
    significant_tokens, n_tokens = checkpoint_and_measure(
        _select_significant_tokens(counts.join(labels, "label"), n_labels, n_pages),
        "count(*)",
    )
    feature_counts = checkpoint(
        counts.join(significant_tokens, "token")
        .selectExpr("token", "label", "count", "label = first_label AS is_first")
        .union(
            labels.selectExpr(
                "''", "min_by(label, struct(-n_pages, label))", "0", "false"
            )
        )
    )
    costs = feature_counts.groupBy("label").agg(
        F.expr(f"ln(sum(count) + {max(n_tokens, 1)}) AS cost")
    )
    return feature_counts.join(
        checkpoint(costs.join(labels, "label")), "label"
    ).selectExpr(
        "token",
        "label",
        "ln(count + 1) AS evidence",
        "ln(n_pages + 1) AS prior",
        "cost",
        "is_first",
    )


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Replace ``tokens`` with the ``predicted`` label, which is null if the model had no training examples.

    The candidates are the most frequent label and every label seen with one of the page's significant tokens.
    """
    page_tokens = examples.selectExpr(
        "source_key", "explode(array_append(coalesce(tokens, array()), '')) AS token"
    )
    candidates = (
        page_tokens.join(model, "token")
        .groupBy("source_key", "label", "prior", "cost")
        .agg(
            F.expr("sum(evidence) AS evidence"),
            F.expr("count_if(is_first) AS n_tokens"),
        )
        .selectExpr(
            "*",
            "round(cost * sum(n_tokens) OVER (PARTITION BY source_key) - prior - evidence, 6) AS loss",
        )
    )
    predictions = candidates.groupBy("source_key").agg(
        F.expr("min_by(label, struct(loss, label)) AS predicted")
    )
    return examples.drop("tokens").join(predictions, "source_key", "left")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy for the train and test subsets."""
    subsets = predictions.filter("label IS NOT NULL").groupBy("subset")
    return subsets.agg(
        F.expr("count(*) AS n_pages"),
        F.expr("avg(double(predicted <=> label)) AS accuracy"),
    )


def _assign_split(id_col: str) -> str:
    return f"""CASE
        WHEN label IS NULL THEN 'unlabelled'
        WHEN {id_col} % {TEST_SPLIT_MODULUS} = 0 THEN 'test'
        ELSE 'train' END AS subset"""


def _select_significant_tokens(
    counts: DataFrame, n_labels: int, n_pages: int
) -> DataFrame:
    """Select the tokens whose distribution across labels differs from chance, using a chi-squared test.

    Most of a page's words are unrelated to its label, and their combined noise would outweigh the signal.
    """
    statistic = f"round(sum(pow(count, 2) * {n_pages} / n_pages) / sum(count) - sum(count), 6) AS chi_squared"
    token_scores = counts.groupBy("token").agg(
        F.expr(statistic), F.expr("min(label) AS first_label")
    )
    return token_scores.filter(f"chi_squared > {_critical_value(n_labels)}")


def _critical_value(n_labels: int) -> float:
    """Return the chi-squared critical value at ``SIGNIFICANCE_LEVEL``, using the Wilson-Hilferty approximation."""
    degrees_of_freedom = max(n_labels - 1, 1)
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * NormalDist(1 - variance, variance**0.5).inv_cdf(1 - SIGNIFICANCE_LEVEL) ** 3
    )
