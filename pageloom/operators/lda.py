"""Latent Dirichlet allocation using variational Bayes, for pages with parallel ``features`` and ``counts`` arrays.

The algorithm and random sampling follow Spark ML's online ``LDA`` with a subsampling rate of 1, so results match
up to rounding error. Spark ML runs inference one page at a time; this implementation vectorizes it over blocks of
pages and deduplicates pages that are sampled more than once in a pass. The driver holds only the model, a
feature-by-topic matrix. LDA topics are called "themes" in field and column names.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate number of (page, feature) cells per block. Each cell holds one value per topic.
CELLS_PER_BLOCK = 1 << 16
# Convergence threshold for the mean absolute change in a page's topic pseudo-counts.
TOLERANCE = 1e-3
INIT_GAMMA_SHAPE = 100.0
# The default seed of Spark ML's ``LocalLDAModel``.
SCORING_SEED = 1421925485

_DIGAMMA_SERIES = (
    3617 / 8160,
    -1 / 12,
    691 / 32760,
    -1 / 132,
    1 / 240,
    -1 / 252,
    1 / 120,
    -1 / 12,
)


@dataclass(frozen=True)
class Lda:
    """LDA estimator and its hyperparameters. The learning rate at update ``t`` (1-based) is ``(1 + t) ** -decay``."""

    n_themes: int
    n_features: int
    passes: int
    theme_prior: float
    word_prior: float
    decay: float
    seed: int

    def fit(self, pages: DataFrame) -> np.ndarray:
        """Fit the feature-by-topic pseudo-count matrix. Checkpoint ``pages`` first, since every pass reads it."""
        spark = pages.sparkSession
        rng = spark._jvm.java.util.Random(self.seed)
        seeds = deque(rng.nextLong() for _ in range(2 * self.passes + 1))
        model = (
            _sample_initial_values(
                spark, [seeds.popleft()], self.n_themes * self.n_features
            )
            .reshape(self.n_themes, -1)
            .T
        )
        indexed_df = pages.select(
            F.monotonically_increasing_id().alias("page"), "features", "counts"
        )
        n_partitions = pages.rdd.getNumPartitions()
        n_updates = 0
        for _ in range(self.passes):
            sampled_df = indexed_df.sample(True, 1.0, seeds.popleft())
            initial_gammas = _sample_initial_values(
                spark, range(seeds[0], seeds[0] + n_partitions), self.n_themes
            )
            expected_counts = self._expected_counts(sampled_df, model, initial_gammas)
            # A very small corpus can yield an empty sample. If so, skip the update and do not consume the second seed.
            if expected_counts.any():
                seeds.popleft()
                n_updates += 1
                learning_rate = (1 + n_updates) ** -self.decay
                model = (1 - learning_rate) * model + learning_rate * (
                    expected_counts + self.word_prior
                )
        return model

    def score(self, pages: DataFrame, model: np.ndarray) -> DataFrame:
        """Replace ``features`` and ``counts`` with each page's topic ``weights``, which sum to 1."""
        broadcast_exp_elog_beta = pages.sparkSession.sparkContext.broadcast(
            _compute_exp_elog_beta(model)
        )
        (start,) = _sample_initial_values(
            pages.sparkSession, [SCORING_SEED], self.n_themes
        )

        def infer_topic_weights(features: pa.Array, counts: pa.Array) -> pa.Array:
            weights = np.empty((len(features), self.n_themes))
            for row_indices, block_features, block_counts in _blocks(features, counts):
                weights[row_indices] = self._infer(
                    broadcast_exp_elog_beta.value.take(block_features, axis=0),
                    block_counts,
                    start,
                )
            weights /= weights.sum(axis=1, keepdims=True)
            return pa.FixedSizeListArray.from_arrays(
                weights.ravel(), self.n_themes
            ).cast(pa.list_(pa.float64()))

        scored_df = pages.withColumn(
            "weights",
            F.arrow_udf(infer_topic_weights, "array<double>")("features", "counts"),
        )
        return scored_df.drop("features", "counts")

    def _expected_counts(
        self, sampled_df: DataFrame, model: np.ndarray, initial_gammas: np.ndarray
    ) -> np.ndarray:
        """Compute the sample's expected feature-topic counts (E-step). ``initial_gammas`` has one row per partition."""
        exp_elog_beta = _compute_exp_elog_beta(model)
        broadcast_params = sampled_df.sparkSession.sparkContext.broadcast(
            (exp_elog_beta, initial_gammas)
        )
        topic_columns = [f"theme_{i}" for i in range(self.n_themes)]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            stats = np.zeros((self.n_themes, self.n_features))
            for batch in batches:
                self._add_shares(stats, batch, *broadcast_params.value)
            nonzero_features = np.flatnonzero(stats.any(axis=0))
            yield pa.record_batch(
                [nonzero_features, *stats[:, nonzero_features]],
                ["feature", *topic_columns],
            )

        schema = ", ".join(
            ["feature bigint", *(f"{name} double" for name in topic_columns)]
        )
        partition_stats_df = sampled_df.withColumn(
            "partition", F.spark_partition_id()
        ).mapInArrow(aggregate_partition, schema)
        features, *totals = (
            partition_stats_df.groupBy("feature").sum(*topic_columns).toArrow().columns
        )
        broadcast_params.destroy()
        sufficient_stats = np.zeros(model.shape)
        sufficient_stats[features.to_numpy()] = np.column_stack(
            [total.to_numpy() for total in totals]
        )
        return sufficient_stats * exp_elog_beta

    def _add_shares(
        self,
        stats: np.ndarray,
        batch: pa.RecordBatch,
        exp_elog_beta: np.ndarray,
        initial_gammas: np.ndarray,
    ) -> None:
        """Add a batch's expected counts to ``stats``, omitting the ``exp_elog_beta`` factor common to all pages."""
        _, first_indices, sample_counts = np.unique(
            batch["page"].to_numpy(), return_index=True, return_counts=True
        )
        for row_indices, features, counts in _blocks(
            batch["features"].take(first_indices), batch["counts"].take(first_indices)
        ):
            block_exp_elog_beta = exp_elog_beta.take(features, axis=0)
            exp_elog_theta = _exp_digamma(
                self._infer(
                    block_exp_elog_beta,
                    counts,
                    initial_gammas[batch["partition"][0].as_py()],
                )
            )
            normalized_counts = (
                _normalize_counts(block_exp_elog_beta, counts, exp_elog_theta)
                * sample_counts[row_indices, None]
            )
            for topic_stats, topic_weights in zip(stats, exp_elog_theta.T):
                topic_stats += np.bincount(
                    features.ravel(),
                    (normalized_counts * topic_weights[:, None]).ravel(),
                    self.n_features,
                )

    def _infer(
        self, exp_elog_beta: np.ndarray, counts: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Infer each page's topic pseudo-counts (gamma). ``exp_elog_beta`` has shape (pages, features, topics)."""
        gamma = np.tile(start, (len(counts), 1))
        result, row_indices, is_active = (
            gamma.copy(),
            np.arange(len(counts)),
            np.ones(len(counts), bool),
        )
        while len(row_indices):
            previous_gamma = gamma
            exp_elog_theta = _exp_digamma(gamma)
            gamma = (
                exp_elog_theta
                * (
                    _normalize_counts(exp_elog_beta, counts, exp_elog_theta)[:, None]
                    @ exp_elog_beta
                )[:, 0]
                + self.theme_prior
            )
            converged = is_active & ~(
                np.abs(gamma - previous_gamma).sum(axis=1) > TOLERANCE * self.n_themes
            )
            if converged.any():
                result[row_indices[converged]] = gamma[converged]
                is_active &= ~converged
                # Dropping converged pages copies the block, so defer it until at least a quarter have converged.
                if np.count_nonzero(is_active) <= 0.75 * len(row_indices):
                    exp_elog_beta, counts, gamma, row_indices = (
                        array[is_active]
                        for array in (exp_elog_beta, counts, gamma, row_indices)
                    )
                    is_active = is_active[is_active]
        return result


def _blocks(
    features: pa.Array, counts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, features and counts for blocks of pages bucketed by length.

    Pages are padded with zero counts to at most twice their original length.
    """
    lengths = features.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    flat_features = features.flatten().to_numpy().astype(np.intp)
    flat_counts = counts.flatten().to_numpy()
    remaining_indices = np.argsort(-lengths, kind="stable")
    while len(remaining_indices):
        width = lengths[remaining_indices[0]]
        row_indices = remaining_indices[: 1 + CELLS_PER_BLOCK // (width + 1)]
        row_indices = row_indices[2 * lengths[row_indices] >= width]
        remaining_indices = remaining_indices[len(row_indices) :]
        valid_mask = np.arange(width) < lengths[row_indices, None]
        flat_indices = (offsets[row_indices, None] + np.arange(width)) * valid_mask
        yield row_indices, flat_features[flat_indices], flat_counts[
            flat_indices
        ] * valid_mask


def _normalize_counts(
    exp_elog_beta: np.ndarray, counts: np.ndarray, exp_elog_theta: np.ndarray
) -> np.ndarray:
    """Divide each count by its phi normalizer, the sum of ``exp_elog_beta * exp_elog_theta`` over topics."""
    return counts / (exp_elog_beta @ exp_elog_theta[:, :, None])[:, :, 0]


def _compute_exp_elog_beta(model: np.ndarray) -> np.ndarray:
    """Compute ``exp(E[log(beta)])``, the geometric mean of each feature's probability in each topic."""
    return np.ascontiguousarray(_exp_digamma(model) / _exp_digamma(model.sum(axis=0)))


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` for positive x.

    Evaluates the asymptotic series at x + 6, then applies the recurrence six times, combining its terms in pairs.
    """
    shifted, pair_product = x + 6, x * (x + 5)
    inverse_square = 1 / (shifted * shifted)
    series = np.zeros_like(x)
    for coefficient in _DIGAMMA_SERIES:
        series += coefficient
        series *= inverse_square
    # Spark ML underestimates digamma by this amount (at most 3e-9). Fitting amplifies it, so reproduce it for parity.
    spark_inverse_square = 1 / np.square(np.maximum(x, x - np.floor(x) + 49))
    series -= (
        spark_inverse_square
        * spark_inverse_square
        * (1 / 60 - spark_inverse_square * (1 / 126))
    )
    return shifted * np.exp(
        series
        - 0.5 / shifted
        - (2 * x + 5)
        * (1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6))
    )


def _sample_initial_values(
    spark: SparkSession, seeds: Iterable[int], size: int
) -> np.ndarray:
    """Sample ``size`` gamma-distributed values near 1 per seed, using Breeze to match Spark ML for the same seed."""
    distributions = spark._jvm.breeze.stats.distributions
    rng = spark._jvm.org.apache.commons.math3.random.MersenneTwister()
    gamma_distribution = distributions.Gamma(
        INIT_GAMMA_SHAPE, 1 / INIT_GAMMA_SHAPE, distributions.RandBasis(rng)
    )
    # Py4J passes small seeds as ints, which seed the RNG differently from longs.
    # Passing the high and low 32-bit words is equivalent to seeding with a long.
    seed_words = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    samples = []
    for seed in seeds:
        seed_words[0], seed_words[1] = (
            np.array([seed >> 32, seed]).astype(np.int32).tolist()
        )
        rng.setSeed(seed_words)
        samples.append(gamma_distribution.sample(size).mkString(" ").split())
    return np.array(samples, float)
