"""Tests for the LDA topic model's parity with Spark ML and its efficiency. Pages are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from pageloom.operators import lda, themes
from pageloom.session import checkpoint
from tests.support import CallRecorder, collect_by_key, table

N_FEATURES = 300


@pytest.mark.parametrize(("n_pages", "n_partitions"), [(1, 2), (120, 3)])
def test_topic_matrix_and_distributions_match_spark_ml(
    spark, settings, n_pages, n_partitions
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng = random.Random(0)

    def make_page(i):
        features = sorted(
            rng.sample(range(N_FEATURES), rng.choice([1, 5, 7, 30, 40, 250]))
        )
        counts = [rng.choice([0.001, 0.02, 1.0, 7.0]) for _ in features]
        return i, features, counts, Vectors.sparse(N_FEATURES, features, counts)

    input_df = spark.createDataFrame(
        map(make_page, range(n_pages)), ["id", "features", "counts", "vector"]
    )
    pages_df = checkpoint(input_df.repartition(n_partitions))
    reference_model = LDA(
        featuresCol="vector",
        k=4,
        maxIter=6,
        subsamplingRate=1.0,
        learningOffset=1.0,
        learningDecay=0.01,
        docConcentration=[0.3],
        topicConcentration=0.01,
        optimizeDocConcentration=False,
        seed=1,
    ).fit(pages_df)
    estimator = lda.Lda(
        4, N_FEATURES, passes=6, theme_prior=0.3, word_prior=0.01, decay=0.01, seed=1
    )
    topic_matrix = estimator.fit(pages_df)
    assert topic_matrix == pytest.approx(
        reference_model.topicsMatrix().toArray(), rel=1e-8
    )
    scored_by_id = collect_by_key(
        estimator.score(pages_df.drop("vector"), topic_matrix), "id"
    )
    for row in reference_model.transform(pages_df).collect():
        assert scored_by_id.pop(row.id)["weights"] == pytest.approx(
            row.topicDistribution.toArray(), rel=1e-8
        )
    assert not scored_by_id


def test_long_page_is_not_split_and_does_not_pad_other_pages():
    lengths = [3] * 500 + [2 * lda.CELLS_PER_BLOCK, 1000] + [4] * 500
    features = pa.array([list(range(n)) for n in lengths])
    counts = pa.array([[1.0] * n for n in lengths])
    blocks = list(lda._blocks(features, counts))
    assert {
        index: n
        for row_indices, _, block_counts in blocks
        for index, n in zip(row_indices, block_counts.sum(axis=1))
    } == dict(enumerate(lengths))
    assert sum(block_counts.size for *_, block_counts in blocks) == sum(lengths) + 500


def test_topic_discovery_batches_inference_and_deduplicates_sampled_pages(
    spark, tmp_path, monkeypatch
):
    n_pages = 600
    block_sizes = CallRecorder(tmp_path)
    original_blocks = lda._blocks

    def blocks_spy(features, counts):
        for block in original_blocks(features, counts):
            block_sizes.add(len(block[0]))
            yield block

    monkeypatch.setattr(lda, "_blocks", blocks_spy)
    docs = [
        {"source_key": str(i), "page_metadata": {"title": f"red{i % 20} blue{i % 30}"}}
        for i in range(n_pages)
    ]
    _, pages_df = themes.discover(
        table(spark, "page_docs", docs), 3, n_features=N_FEATURES
    )
    # Sampling n of n pages with replacement covers about 1 - 1 / e of them.
    assert sum(block_sizes.entries()) == pytest.approx(
        themes.N_PASSES * n_pages * (1 - 1 / np.e), rel=0.03
    )
    assert np.mean(block_sizes.entries()) > 50
    assert pages_df.filter("theme_id IS NOT NULL").count() == n_pages
