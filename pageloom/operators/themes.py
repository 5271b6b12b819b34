"""Unsupervised topic modeling of pages with latent Dirichlet allocation (LDA)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions.sql_text import literals, struct
from pageloom.operators.classifiers import PAGE_WORDS
from pageloom.operators.lda import Lda
from pageloom.session import checkpoint, checkpoint_and_measure

N_TOPICS = 12
WORDS_PER_TOPIC = 10
N_PASSES = 20
MIN_TOPIC_WEIGHT = 0.2

N_FEATURES = 1 << 15
# Kept small because most features are empty or nearly so, and their combined priors would outweigh the word counts.
WORD_PRIOR = 0.01
MIN_DOC_FREQUENCY = 3
# A word that appears in more than this fraction of its language's pages is treated as a stop word.
MAX_DOC_FRACTION = 0.1
# A word is cross-lingual if its frequency outside its main language is at least this fraction of its frequency inside.
MIN_SPREAD = 0.1

# Word weights, relative to a cross-lingual content word.
SINGLE_LANGUAGE_WEIGHT = 0.02
RARE_OR_STOP_WORD_WEIGHT = 0.001


def discover(
    docs: DataFrame,
    n_topics: int = N_TOPICS,
    single_language_weight: float = SINGLE_LANGUAGE_WEIGHT,
    n_features: int = N_FEATURES,
) -> tuple[DataFrame, DataFrame]:
    """Return the topics (``theme_id, words``), and each page with its dominant and significant topics (``themes``).

    Every word is hashed into one of ``n_features`` features, so only pages without words have no topic. In a
    multilingual corpus the strongest signal is the language itself. Words specific to one language are therefore
    down-weighted relative to cross-lingual words, such as names and technical terms.
    """
    language_expr = r"if(page_metadata.language RLIKE r'^[a-z]{2}\z', page_metadata.language, '') AS language"
    pages = docs.selectExpr(
        "source_key", "page_metadata.title", language_expr, f"{PAGE_WORDS} AS words"
    )
    pages, n_with_language, n_with_words = checkpoint_and_measure(
        pages, "count_if(language != '')", "count_if(size(words) > 0)"
    )
    if n_with_words:
        feature_index = F.expr(f"int(pmod(xxhash64(word), {n_features}))")
        vocabulary = checkpoint(
            _build_weighted_vocabulary(
                pages, n_with_language, single_language_weight
            ).withColumn("feature", feature_index)
        )
        top_words, scored_pages = _fit_topic_model(
            pages, vocabulary, n_topics, n_features
        )
    else:
        top_words, scored_pages = [], pages.selectExpr(
            "*", "cast(array() AS ARRAY<DOUBLE>) AS weights"
        )

    top_words_expr = f"cast(array({', '.join(f'array({literals(topic)})' for topic in top_words)}) AS ARRAY<ARRAY<STRING>>)"
    ranked_topics = f"sort_array(transform(weights, (w, i) -> {struct(weight='w', theme_id='i')}), false)"
    with_topics = scored_pages.selectExpr(
        "*",
        f"filter({ranked_topics}, (one, i) -> i = 0 OR one.weight >= {MIN_TOPIC_WEIGHT}) AS themes",
    )
    page_topics = with_topics.selectExpr(
        "source_key",
        "title",
        "get(themes, 0).theme_id AS theme_id",
        "get(themes, 0).weight AS theme_weight",
        f"get({top_words_expr}, get(themes, 0).theme_id) AS theme_words",
        "themes",
    )
    return (
        docs.sparkSession.sql(
            f"SELECT posexplode({top_words_expr}) AS (theme_id, words)"
        ),
        page_topics,
    )


def _build_weighted_vocabulary(
    pages: DataFrame, n_with_language: int, single_language_weight: float
) -> DataFrame:
    """Return each ``word`` with its ``n_pages`` and ``weight``. ``n_with_language`` counts pages with a known language."""
    # Safe to broadcast: two-letter language codes limit this side to a few hundred rows.
    language_counts = F.broadcast(
        pages.groupBy("language").agg(F.expr("count(*) AS n_in_language"))
    )
    doc_frequencies = (
        pages.selectExpr("language", "explode(array_distinct(words)) AS word")
        .groupBy("word", "language")
        .count()
    )
    word_stats = (
        doc_frequencies.join(language_counts, "language")
        .groupBy("word")
        .agg(
            F.expr("sum(count) AS n_pages"),
            F.expr("sum(count) FILTER (WHERE language != '') AS n_known"),
            F.expr(
                "max(struct(language != '' AS is_known, count, n_in_language)) AS main"
            ),
        )
    )
    is_content_word = rf"""word RLIKE r'\p{{L}}.|.\p{{L}}' AND n_pages >= {MIN_DOC_FREQUENCY}
        AND main.count <= greatest({MAX_DOC_FRACTION} * main.n_in_language, {MIN_DOC_FREQUENCY})"""
    n_other_language_pages = (
        f"({n_with_language} - if(main.is_known, main.n_in_language, 0))"
    )
    cross_lingual_threshold = (
        f"{MIN_SPREAD} * main.count / main.n_in_language * {n_other_language_pages}"
    )
    weight_expr = f"""CASE
        WHEN NOT ({is_content_word}) THEN {RARE_OR_STOP_WORD_WEIGHT}D
        WHEN coalesce(n_known - main.count, 0) >= {cross_lingual_threshold} THEN 1D
        ELSE {single_language_weight}D END AS weight"""
    return word_stats.selectExpr("word", "n_pages", weight_expr)


def _vectorize_pages(
    pages: DataFrame, vocabulary: DataFrame, n_features: int
) -> DataFrame:
    """Return weighted word counts for each non-empty page, as parallel arrays ``features`` and ``counts``."""
    tokens = pages.selectExpr("source_key", "explode(words) AS word").join(
        vocabulary, "word"
    )
    feature_weights = tokens.groupBy("source_key", "feature").agg(
        F.expr("sum(weight) AS weight")
    )
    sparse_vectors = feature_weights.groupBy("source_key").agg(
        F.expr("sort_array(collect_list(struct(feature, weight))) AS cells")
    )
    return sparse_vectors.selectExpr(
        "source_key", "cells.feature AS features", "cells.weight AS counts"
    )


def _fit_topic_model(
    pages: DataFrame, vocabulary: DataFrame, n_topics: int, n_features: int
) -> tuple[list[list[str]], DataFrame]:
    """Fit an LDA model and return each topic's top words, and the pages with their topic ``weights``."""
    vectors = checkpoint(_vectorize_pages(pages, vocabulary, n_features))
    # Each pass resamples the full corpus and almost entirely replaces the previous estimate.
    lda = Lda(
        n_topics,
        n_features,
        N_PASSES,
        theme_prior=0.3,
        word_prior=WORD_PRIOR,
        decay=0.01,
        seed=1,
    )
    model = lda.fit(vectors)
    top_features = np.argsort(-model, axis=0, kind="stable")[
        :WORDS_PER_TOPIC
    ].T.tolist()
    is_top_feature = F.col("feature").isin(
        [feature for topic in top_features for feature in topic]
    )
    candidate_words = vocabulary.filter(
        is_top_feature & (F.col("weight") > RARE_OR_STOP_WORD_WEIGHT)
    )
    word_by_feature = dict(
        candidate_words.groupBy("feature")
        .agg(F.expr("max_by(word, struct(n_pages * weight, word))"))
        .collect()
    )
    topic_weights = lda.score(vectors, model)
    scored_pages = pages.join(topic_weights, "source_key", "left").withColumn(
        "weights", F.expr("coalesce(weights, array())")
    )
    return [
        [word_by_feature[feature] for feature in topic if feature in word_by_feature]
        for topic in top_features
    ], scored_pages
