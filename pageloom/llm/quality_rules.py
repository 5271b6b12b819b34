"""Filter documents using two fixed rules and boosted trees trained on text statistics.

The trees have monotonic constraints: more symbols, uppercase letters or repetition can never raise a document's
score, and more words can never lower it. Scoring takes a single pass over the texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageloom.llm.batches import as_matrix
from pageloom.llm.boosted_trees import BoostingTrainer, Forest
from pageloom.llm.text_statistics import FEATURES, counts_and_score, features
from pageloom.operators.joins import broadcast_if_few_rows
from pageloom.session import checkpoint

# 1 makes the score non-decreasing in a feature, and -1 non-increasing. Other features are unconstrained.
MONOTONE_CONSTRAINTS = {
    "length": 1,
    "symbol_share": -1,
    "digit_share": -1,
    "capital_share": -1,
    "top_word_share": -1,
    "repeat_word_share": -1,
    "dup_line_share": -1,
}
MAX_EXAMPLES = 30_000


@dataclass(frozen=True)
class QualityRules:
    """Reject documents that are too short or too repetitive (the base rules), or that the model scores too low."""

    forest: Forest
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, all ``text_statistics`` counts, ``score, base_failed`` and ``kept`` for each input row.

        ``n_repeat_words`` counts the words covered by any word trigram that occurs more than once in the text. A
        null or empty text has no words and fails the base rules. Long texts are not truncated. Each row is evaluated
        independently, even with a null or duplicate id, and ``min_score`` is inclusive. Empty input gives empty
        output. Other columns are ignored.
        """
        return self._verdicts(docs, F.col("doc_id")).select(
            "doc_id", "counts.*", "base_failed", "kept"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass ``judge``, preserving all columns."""
        return (
            self._verdicts(docs, F.struct("*").alias("row"))
            .filter("kept")
            .select("row.*")
        )

    def _verdicts(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        counts = F.col("counts")
        is_repetitive = (
            100 * counts.n_repeat_words > self.max_repeat_percent * counts.n_words
        )
        base_failed = (counts.n_words < self.min_words) | is_repetitive
        is_accepted = ~base_failed & (counts.score >= self.min_score)
        scored = docs.select(
            passthrough_col,
            counts_and_score(F.col("text"), self.forest.score).alias("counts"),
        )
        return scored.withColumns({"base_failed": base_failed, "kept": is_accepted})


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    trainer: BoostingTrainer = BoostingTrainer(),
) -> QualityRules:
    """Train the boosted trees on at most ``max_examples`` documents with ``labels`` (``doc_id, label``, 1 for good).

    Examples are sampled deterministically by a hash of the id. Labels other than 0 and 1 or without a matching
    document are ignored, and an id with both labels contributes an example to each class. With no training
    examples, only the base rules reject documents.
    """
    if unknown_features := monotone_constraints.keys() - set(FEATURES):
        raise ValueError(f"No such features: {sorted(unknown_features)}")
    valid_labels = labels.filter("label IN (0, 1)").selectExpr(
        "doc_id", "int(label) AS label"
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id"
    ).distinct()
    sampled_labels = checkpoint(
        matched_labels.orderBy(F.xxhash64("doc_id"), "label").limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_few_rows(sampled_labels, max_examples), "doc_id"
    )
    featurized = texts.select(
        F.xxhash64("doc_id").alias("lot"),
        "label",
        features(F.col("text")).alias("features"),
    )
    # Reapply the limit because duplicate ids can fan out in the join.
    examples = featurized.orderBy(*featurized.columns).limit(max_examples).toArrow()
    constraint_signs = np.array(
        [monotone_constraints.get(name, 0) for name in FEATURES]
    )
    feature_matrix = as_matrix(examples["features"], len(FEATURES))
    return QualityRules(
        trainer.fit(feature_matrix, examples["label"].to_numpy(), constraint_signs)
    )
