"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) over text statistics.

Each class is modelled as a Gaussian with its own covariance. Covariances are shrunk towards the pooled covariance
and then towards the overall variances, which keeps them invertible when a class is rare or has a constant
feature. Fitting only needs sums, which Spark aggregates over all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageloom.llm.batches import as_matrix
from pageloom.llm.text_statistics import FEATURES, features, sigmoid
from pageloom.session import materialize

_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class ClassGaussian:
    """A class-conditional Gaussian. ``whitening`` is the covariance's inverse Cholesky factor, computed at fit time."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> ClassGaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, samples: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, up to a constant shared by all classes."""
        return (
            self.log_weight
            - np.square((samples - self.mean) @ self.whitening.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class Discriminant:
    negative: ClassGaussian
    positive: ClassGaussian

    def score(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        return sigmoid(
            self.positive.log_density(samples) - self.negative.log_density(samples)
        )

    def score_column(self, features_col: Column) -> Column:
        def score(batch: pa.Array) -> pa.Array:
            return pa.array(self.score(as_matrix(batch, len(self.positive.mean))))

        return F.arrow_udf(score, "double")(features_col)


def score_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> DataFrame:
    """Train on ``labels`` (``doc_id, label``) and return ``doc_id`` and ``score`` for each row of ``docs``.

    The score is the probability of label 1 and depends only on the full text, regardless of length. Null text is
    treated as empty. Rows with null or duplicate ids are scored normally. Labels other than 0 and 1 or with no
    matching document are ignored, and an id with both labels trains both classes. Identical texts get the same
    score, and all scores are 0.5 if there are no labels. Empty input gives empty output. Other columns are ignored.
    """
    features_df = materialize(
        docs.select("doc_id", features(F.col("text")).alias("features"))
    )
    training_df = features_df.join(
        labels.select("doc_id", "label").distinct(), "doc_id"
    )
    model = fit_discriminant(training_df, len(FEATURES), pooling, shrinkage)
    return features_df.select(
        "doc_id", model.score_column(F.col("features")).alias("score")
    )


def fit_discriminant(
    training_df: DataFrame, n_features: int, pooling: float, shrinkage: float
) -> Discriminant:
    """Fit a model on ``features, label`` rows. If a class is empty, every score is the smoothed prior of label 1."""
    valid_df = training_df.filter("label IN (0, 1)").selectExpr(
        "features", "int(label) AS label"
    )
    partial_moments_df = valid_df.mapInArrow(
        partial(_accumulate_moments, n_features), "cell bigint, value double"
    )
    moments = np.zeros((2, n_features + 1, n_features + 1))
    for cell, value in partial_moments_df.groupBy("cell").sum("value").collect():
        moments.flat[cell] = value

    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return Discriminant(
            *(
                ClassGaussian.of(np.zeros(n_features), np.eye(n_features), prior)
                for prior in priors
            )
        )
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    variances = np.diag(
        np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + _MIN_VARIANCE
    )
    shrunk = [
        (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled)
        + shrinkage * variances
        for cov in covariances
    ]
    return Discriminant(*map(ClassGaussian.of, means, shrunk, priors))


def _accumulate_moments(
    n_features: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum pairwise feature products per class. A leading column of ones provides the row count and feature sums."""
    moments = np.zeros((2, n_features + 1, n_features + 1))
    for batch in batches:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), as_matrix(batch["features"], n_features)]
        )
        for label in (0, 1):
            class_rows = design_matrix[batch["label"].to_numpy() == label]
            moments[label] += class_rows.T @ class_rows
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
