"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve the
input columns and pass unused columns through unchanged, regardless of their names and values. Every stage
processes text of any length without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.llm import (
    line_chunks,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    queries,
)
from pageloom.sources.tables import repartition_to_cores
from pageloom.sources.workspace import Workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, using decision trees trained on the labels in ``sf_dir``.

    Null and empty texts are dropped as too short. Rows are evaluated independently, so duplicates get the same result.
    """
    training_docs = queries.read_documents(spark, sf_dir)
    labels = queries.read_quality_labels(spark, sf_dir)
    return quality_rules.learn_rules(training_docs, labels).keep(
        repartition_to_cores(docs)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, drop documents with no remaining chunks, and recompute ``n_chars``.

    Keeps the first occurrence by ascending id, nulls last. Null and empty texts are unchanged. Duplicate rows
    are treated as one document and all receive the same output text.
    """
    return line_chunks.drop_repeated_lines(repartition_to_cores(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Null ids sort last, and a hash of the text breaks ties. Null and empty texts never match and are retained.
    Rows with identical id and text are deduplicated to one.
    """
    return near_duplicates.drop_near_duplicates(repartition_to_cores(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each zero to three times with its original id.

    Null is treated as a separate source. Null and empty texts are excluded, and duplicate rows are sampled separately.
    """
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    ).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids and position, for ``packing.assemble_sequences``.

    A null or empty text yields one piece containing the end token id. Duplicate rows are all packed; hashes break ties.
    """
    return packing.pack(queries.pieces_with_checksums(repartition_to_cores(docs)))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each writes the Parquet table ``corpus_<stage>`` for the next.

    Fully written tables act as checkpoints, so a run on the same workspace resumes after the last completed stage.
    Different input therefore needs a different workspace. The default is a new one in the cluster's shared folder.
    """
    workspace = workspace or Workspace.fresh(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        if not workspace.has_table(table_name := f"corpus_{stage_name}"):
            workspace.overwrite_table(table_name, stage(spark, docs, sf_dir))
        docs = workspace.table(table_name)
    return docs
