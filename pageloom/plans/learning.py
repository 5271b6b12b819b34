"""Jobs that train lightweight models on the tables to avoid LLM calls or help plan them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.operators import classifiers, latency_model, themes
from pageloom.session import checkpoint, unique_name
from pageloom.sources.tables import read_current_captures, read_for_parsing, read_table
from pageloom.sources.workspace import Workspace


def learned_topic_classifier(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train a topic classifier on editors' labels and classify every page without LLM calls.

    The held-out accuracy and the model path are written to the ``topic_classifier_accuracy`` table.
    """
    docs = read_for_parsing(spark, data_dir, "page_docs")
    labels = read_table(spark, data_dir, "topic_labels")
    examples = classifiers.topic_examples(docs, labels)
    predictions = _train_and_score(
        "topic_classifier", examples, workspace or Workspace.fresh(spark)
    )
    return predictions.withColumnRenamed("predicted", "predicted_topic")


def learned_content_type(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train on LLM-assigned labels to predict content type from page structure and URL without LLM calls.

    The held-out accuracy and the model path are written to the ``content_type_classifier_accuracy`` table.
    """
    captures = read_current_captures(spark, data_dir)
    examples = classifiers.content_type_examples(
        captures, read_table(spark, data_dir, "page_docs")
    )
    predictions = _train_and_score(
        "content_type_classifier", examples, workspace or Workspace.fresh(spark)
    )
    return predictions.withColumnRenamed("predicted", "predicted_type")


def learned_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each model's latency on token counts, to estimate run times and timeouts before switching models."""
    return latency_model.fit_latency(read_table(spark, data_dir, "gateway_usage"))


def discover_topics(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run unsupervised topic modeling and assign themes to every page.

    Each theme's top terms are written to the ``themes`` table.
    """
    theme_terms, page_themes = themes.discover(
        read_for_parsing(spark, data_dir, "page_docs")
    )
    (workspace or Workspace.fresh(spark)).overwrite_table("themes", theme_terms)
    return page_themes


def _train_and_score(name: str, examples: DataFrame, workspace: Workspace) -> DataFrame:
    """Train and save a model, then reload it for scoring so that the reported accuracy reflects the saved model."""
    examples = checkpoint(examples)
    model_path = workspace.path(f"models/{unique_name(name)}")
    classifiers.train(examples).write.parquet(model_path)
    predictions = checkpoint(
        classifiers.predict(workspace.spark.read.parquet(model_path), examples)
    )
    report = classifiers.accuracy(predictions).withColumn(
        "model_folder", F.lit(model_path)
    )
    workspace.overwrite_table(f"{name}_accuracy", report)
    return predictions
