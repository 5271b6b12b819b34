"""Jobs that write the six ``extracted_*`` star schema tables and the wide table, and read the results back.

The star schema tables are always updated together, so the job for one of them also rebuilds the other five.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from pageloom import flows
from pageloom.operators import staged_json, star_schema
from pageloom.session import materialize, run_concurrently
from pageloom.sources.staging import read_document_files
from pageloom.sources.star_tables import MergedTables, overwrite_tables
from pageloom.sources.tables import read_for_parsing, read_table
from pageloom.sources.workspace import Workspace


def load_star_schema(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Overwrite the star schema tables from the staged files and return each table's row and distinct URL counts.

    Reads the ``<source key>.json`` documents in ``folder`` if given, otherwise the ``staged_files`` table.
    """
    files = (
        read_document_files(spark, folder)
        if folder
        else read_table(spark, data_dir, "staged_files")
    )
    tables = flows.load_staged_files(files, workspace or Workspace.fresh(spark))
    url_cols = {
        star_schema.PAGES_TABLE: "url",
        **dict.fromkeys(star_schema.CHILD_TABLES, "page_url"),
    }
    counts = (
        table.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            f"count(DISTINCT {url_cols.get(name, 'NULL')}) AS n_urls",
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, counts)


def merge_star_schema(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Merge re-extracted pages into the star schema tables, seeded from ``page_docs``, and return the sections."""
    workspace = workspace or Workspace.fresh(spark)
    tables = MergedTables(workspace)
    if tables.is_new():
        tables.merge(read_table(spark, data_dir, "page_docs"))
    files = read_for_parsing(spark, data_dir, "staged_files")
    changes, _ = run_concurrently(
        spark,
        partial(materialize, staged_json.get_latest_documents(files)),
        partial(
            workspace.quarantine,
            "staged_files",
            staged_json.find_corrupt_files(files),
            "write_id",
        ),
    )
    tables.merge(changes)
    sections = workspace.table(star_schema.SECTIONS_TABLE)
    return sections.select(
        "source_key", "section_order", "page_url", "heading", "body_text"
    )


def pages_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write ``extracted_pages``, the fact table with one typed row per page."""
    return _overwrite_table(star_schema.PAGES_TABLE, spark, data_dir, workspace)


def authors_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write ``extracted_authors``, with one row per author per page."""
    return _overwrite_table(star_schema.AUTHORS_TABLE, spark, data_dir, workspace)


def sections_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write ``extracted_sections``, with every section of every page and its position."""
    return _overwrite_table(star_schema.SECTIONS_TABLE, spark, data_dir, workspace)


def quotes_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write ``extracted_quotes``, with one row per quote per page, whether or not it has a speaker."""
    return _overwrite_table(star_schema.QUOTES_TABLE, spark, data_dir, workspace)


def ebook_chapters_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write ``extracted_ebook_chapters``, with one row per chapter of every ebook page."""
    return _overwrite_table(star_schema.CHAPTERS_TABLE, spark, data_dir, workspace)


def ctas_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write ``extracted_ctas``, with every call to action of every page."""
    return _overwrite_table(star_schema.CTAS_TABLE, spark, data_dir, workspace)


def web_content_raw_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write ``web_content_raw``, with each page's main columns and its full document as JSON."""
    wide_table = star_schema.build_wide_table(read_table(spark, data_dir, "page_docs"))
    return (workspace or Workspace.fresh(spark)).overwrite_table(
        star_schema.WIDE_TABLE, wide_table
    )


def _overwrite_table(
    name: str, spark: SparkSession, data_dir: str, workspace: Workspace | None
) -> DataFrame:
    docs = read_table(spark, data_dir, "page_docs")
    tables = overwrite_tables(docs, workspace or Workspace.fresh(spark))
    return tables[name].select(star_schema.TABLES[name](docs).columns)
