"""Readers for the input tables, each a Parquet file or folder named ``<name>.parquet`` in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.operators.fetches import get_latest_captures
from pageloom.schemas import KEYED_DOCUMENT_SCHEMA

SCHEMAS = {
    "page_manifest": "entry_id bigint, source_key string, url string",
    "page_fetches": """
        fetch_id bigint, source_key string, url string, fetched_at timestamp, status_code int,
        fetch_error string, html string""",
    "page_docs": KEYED_DOCUMENT_SCHEMA,
    "staged_files": "write_id bigint, source_key string, written_at timestamp, file_text string",
    "topic_labels": "label_id bigint, source_key string, topic string",
    "watch_terms": "term_id bigint, list_name string, term string, term_label string",
    "gateway_usage": """
        request_id bigint, trace_id bigint, attempt int, requested_at timestamp, logged_at timestamp,
        caller_id bigint, endpoint string, model_name string, task string, source_key string,
        status_code int, input_tokens bigint, output_tokens bigint, latency_ms bigint""",
    "gateway_payloads": """
        request_id bigint, requested_at timestamp, logged_at timestamp, endpoint string, task string,
        source_key string, status_code int, request_body string, response_body string""",
    "gateway_endpoints": "endpoint string, rpm_limit int, tpm_limit bigint, fallback_endpoint string",
    "gateway_callers": "caller_id bigint, caller_name string, caller_kind string, team string",
    "model_prices": """
        price_id bigint, model_name string, valid_from timestamp,
        input_price decimal(12,6), output_price decimal(12,6)""",
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with at least one partition per core, for expensive per-row processing."""
    return repartition_to_cores(read_table(spark, data_dir, name))


def read_current_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest capture of each page, with at least one partition per core."""
    fetches = read_table(spark, data_dir, "page_fetches")
    return repartition_to_cores(get_latest_captures(fetches), scan=fetches)


def repartition_to_cores(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition to the core count if the source scan has fewer splits. Large inputs are returned unchanged.

    Spark sizes partitions by compressed bytes, which is a poor estimate of parsing cost.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if (scan or df).rdd.getNumPartitions() < num_cores
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream, including files added to its folder later."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A plain path must be a folder, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
