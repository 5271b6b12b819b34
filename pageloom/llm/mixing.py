"""Mix sources to target weights using weighted fair queueing.

Each source queues its documents in a shuffled order, once per epoch. A document's virtual finish time is its
source's cumulative word count, including the document, divided by the source's target. Sorting by finish time
interleaves the queues so that every prefix has the target proportions, and the mix is the prefix that fits the budget.
Both sorts use range partitioning, so a large source is spread over as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.llm.running_totals import with_running_total
from pageloom.llm.texts import WORD_PATTERN, document_key, keyed_rows
from pageloom.operators.joins import broadcast_if_small
from pageloom.session import checkpoint, checkpoint_and_measure, materialize

# Wrap the source in a struct to make the join key null-safe.
_SOURCE_GROUP_KEY = "struct(source) AS queue"


@dataclass(frozen=True)
class SourceMix:
    """The input documents, their word counts, per-source targets, and one draw per sampled copy of a document."""

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, n_copies`` per input row. Sizes are in words."""
        copy_counts = self.draws.groupBy("serial").count()
        with_counts = self.sizes.join(self.targets, "queue").join(
            copy_counts, "serial", "left"
        )
        return with_counts.withColumn(
            "n_copies", F.coalesce("count", F.lit(0))
        ).selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "size * n_copies AS taken",
            "queue.source",
            "n_copies",
        )

    def documents(self, position_col: str | None = None) -> DataFrame:
        """Return each input row once for every time it was sampled.

        If ``position_col`` is given, add or replace that column with the number of preceding words in the mix.
        """
        rows = (
            keyed_rows(self.docs)
            .selectExpr("*", "struct(row.source) AS queue")
            .dropDuplicates(["key", "queue"])
        )
        sampled = rows.join(
            self.draws.select("key", "queue", "position"), ["key", "queue"]
        )
        row = (
            F.col("row").withField(position_col, F.col("position"))
            if position_col
            else F.col("row")
        )
        return sampled.select(row.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> SourceMix:
    """Sample ``share`` of all words in ``docs`` (``doc_id, source, text``) using ``weights`` (``source, weight``).

    A source's target is capped at ``max_epochs`` times its size, and the excess is redistributed by weight.
    Each source is sampled without replacement within an epoch. Results are deterministic regardless of partitioning.

    Null is treated as a separate source. Sources without a positive weight are excluded, and multiple weights for
    one source are summed. Null texts and texts without words have size 0 and are never sampled. Documents are never
    split or truncated. Every row counts as a document, even with a null or duplicate id. Ties in finish time are
    broken by ascending source. ``SourceMix.documents`` passes other columns through from an arbitrary row among
    those with the same id, source and text. Empty input gives an empty mix.
    """
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("serial")
    sizes = materialize(
        docs.select(document_key(), F.expr(_SOURCE_GROUP_KEY), word_count, row_id)
    )
    targets, budget = _compute_targets(sizes, weights, share, max_epochs)

    doc_epochs = sizes.filter("size > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs)))
    )
    shuffled = doc_epochs.withColumn("lot", F.xxhash64("key", "epoch", F.lit(seed)))
    queued = with_running_total(
        shuffled, ["queue", "epoch", "lot", "key", "serial"], "size", "before"
    )
    queue_starts = queued.groupBy("queue").agg(F.min("before").alias("queue_start"))
    targets = broadcast_if_small(
        checkpoint(targets.join(queue_starts, "queue", "left"))
    )

    eligible = queued.join(targets, "queue").filter("target > 0")
    finish_time_expr = "try_divide(before - queue_start + size, target) AS finish"
    with_finish_time = eligible.selectExpr(
        "key", "queue", "serial", "size", finish_time_expr
    )
    ordered = with_running_total(
        with_finish_time, ["finish", "queue"], "size", "position"
    )
    return SourceMix(
        docs,
        sizes,
        targets,
        ordered.filter(F.col("position") + F.col("size") <= budget),
    )


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``weights`` round-robin to sources sorted by code point, nulls last."""
    sources = checkpoint(docs.select("source").distinct()).selectExpr(
        "source", "source IS NULL AS is_null", "1 AS one"
    )
    ranked = with_running_total(sources, ["is_null", "source"], "one", "rank")
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("rank") % len(weights)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Allocate the word budget by water-filling, and return ``queue, source_size, target`` and the budget."""
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(F.expr(_SOURCE_GROUP_KEY))
        .agg(F.expr("double(sum(weight)) AS weight"))
    )
    sources = (
        sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "queue", "left")
    )
    sources, n_words = checkpoint_and_measure(
        sources.fillna(0, ["weight"]), "coalesce(sum(source_size), 0)"
    )
    budget, words_per_weight = share * n_words, 0.0
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (updated := (budget - (capped_words or 0)) / uncapped_weight)
            <= words_per_weight
        ):
            return (
                sources.select(
                    "queue",
                    "source_size",
                    F.least(cap, weight * words_per_weight).alias("target"),
                ),
                budget,
            )
        words_per_weight = updated
