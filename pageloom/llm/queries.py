"""Queries that run each corpus operator with its production settings on the tables in a data directory.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<name>.parquet``. Where an
operator produces raw bytes or token ids, the query returns their digests.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.llm import (
    discriminant,
    embedding_duplicates,
    line_chunks,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    suffix_index,
    token_files,
    url_filter,
)
from pageloom.llm.tokens import DocumentEncoder
from pageloom.llm.url_filter import ALLOW, BLOCK, UrlRule
from pageloom.session import scratch_path
from pageloom.sources.tables import repartition_to_cores

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
    "pages": "page_id bigint, url string",
}
TOKENIZER_FILE = "word_bpe_49k.json"
FILE_END_ID = 1
PACKING_END_ID = 0
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 3 <=> 1"


def read_reference_sql(name: str) -> str:
    """Read a DuckDB reference query from the ``sql`` directory. These queries favor simplicity over scalability."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(read_table(spark, data_dir, "documents"))


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 5-word shingles have a Jaccard similarity of at least 0.75, and keep one per group."""
    return near_duplicates.find_near_duplicates(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once in the corpus, and report per-document results.

    ``n_bytes`` is the input size, and ``intact`` is true if nothing was removed. ``text`` is the remaining text,
    or empty for null input. Invalid UTF-8 left by a removal becomes U+FFFD in ``text``, but the digest is computed
    on the raw bytes.
    """
    return suffix_index.remove_repeats(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(array_size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "length(kept) = n_bytes AS intact",
        "make_valid_utf8(string(kept)) AS text",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to its original size with cyclic source weights 5, 2, 1, and report sampled word counts."""
    docs = read_documents(spark, data_dir)
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    ).report()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing line chunks that occur earlier in the corpus."""
    return line_chunks.dedup_lines(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using host and path rules, falling back to keywords in its URL."""
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "n_strict",
        "n_soft",
        "soft_weight",
        "terms",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with the same label and a cosine similarity of at least 0.93, and keep one per group."""
    return embedding_duplicates.find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a discriminant model, holding out a third of the labels from training."""
    train_labels = read_quality_labels(spark, data_dir).filter(f"NOT {IS_HELD_OUT}")
    scored = discriminant.score_quality(read_documents(spark, data_dir), train_labels)
    return scored.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenized corpus to Arrow files in the shared scratch directory, and read the documents back."""
    output_dir = scratch_path(spark, "tokens")
    encoder = DocumentEncoder.load(TOKENIZER_FILE, FILE_END_ID, by_word=True)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, encoder
    )
    return (
        token_files.read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each document using the base rules and boosted trees trained on the quality labels."""
    docs = read_documents(spark, data_dir)
    classified = quality_rules.learn_rules(
        docs, read_quality_labels(spark, data_dir)
    ).judge(docs)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2048-token sequences, and return each piece's sequence id and offset."""
    return packing.pack(
        pieces_with_checksums(read_documents(spark, data_dir)).drop("ids")
    )


def pieces_with_checksums(docs: DataFrame) -> DataFrame:
    """Split documents into pieces using the production tokenizer, and add a checksum of each piece's token ids."""
    pieces = packing.split_into_pieces(
        docs, DocumentEncoder.load(TOKENIZER_FILE, PACKING_END_ID, by_word=True)
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
