"""Read and archive raw HTML captures, stored exactly as received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.sources.files import read_text_files
from pageloom.sources.folders import AppendLog

CAPTURE_SCHEMA = (
    "fetch_id bigint, source_key string, url string, fetched_at timestamp, html string"
)


def archive_html(captures: DataFrame, folder: str) -> DataFrame:
    """Append captures that are not yet archived and return the full archive."""
    archive = AppendLog(captures.sparkSession, folder, CAPTURE_SCHEMA, ["fetch_id"])
    archive.append_missing(
        captures.select("fetch_id", "source_key", "url", "fetched_at", "html")
    )
    return archive.read()


def read_html_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<source key>.html`` files as captures, with a null URL and the modification time as ``fetched_at``."""
    return read_text_files(spark, folder, ".html").selectExpr(
        "xxhash64(source_key, modified_at) AS fetch_id",
        "source_key",
        "string(NULL) AS url",
        "modified_at AS fetched_at",
        "text AS html",
    )
