"""Streaming queries over fetches and staged documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, TimestampType

from pageloom.operators import star_schema
from pageloom.operators.fetches import (
    FETCH_ORDER,
    get_latest_captures,
    summarize_fetch_health,
)
from pageloom.operators.staged_json import (
    WRITE_ORDER,
    find_corrupt_files,
    get_latest_documents,
)
from pageloom.schemas import STRING, struct_type
from pageloom.session import materialize
from pageloom.sources.folders import MergeOnReadTable
from pageloom.sources.star_tables import MergedTables
from pageloom.sources.tables import repartition_to_cores
from pageloom.sources.workspace import Workspace
from pageloom.streaming.running import start, build_upsert_writer

CAPTURE_SCHEMA = struct_type(
    source_key=STRING,
    fetch_id=LongType(),
    url=STRING,
    fetched_at=TimestampType(),
    html=STRING,
    html_sha256=STRING,
)
HEALTH_SCHEMA = struct_type(
    source_key=STRING,
    n_fetches=LongType(),
    n_failures=LongType(),
    last_status=IntegerType(),
    is_failing=BooleanType(),
)


def capture_table(workspace: Workspace) -> MergeOnReadTable:
    return workspace.keyed_folder("current_captures", CAPTURE_SCHEMA, "source_key")


def health_table(workspace: Workspace) -> MergeOnReadTable:
    return workspace.keyed_folder("fetch_health", HEALTH_SCHEMA, "source_key")


def start_captures(
    fetches: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Upsert each page's latest capture into ``capture_table``, keeping HTML out of Spark's state store."""
    table = capture_table(workspace)

    def upsert_latest_captures(batch_df: DataFrame, _: int) -> None:
        latest_captures = get_latest_captures(batch_df)
        if not table.is_new():
            latest_captures = _filter_newer_pages(
                latest_captures, table.read(), batch_df, FETCH_ORDER
            )
        table.upsert(latest_captures.selectExpr("*", "sha2(html, 256) AS html_sha256"))
        table.tidy()

    return start(
        fetches.writeStream.foreachBatch(upsert_latest_captures),
        workspace,
        "current_captures",
        every,
    )


def start_fetch_health(
    fetches: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Upsert each page's fetch counts and last status into ``health_table``."""
    return start(
        build_upsert_writer(summarize_fetch_health(fetches), health_table(workspace)),
        workspace,
        "fetch_health",
        every,
    )


def start_table_merges(
    files: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Merge incoming staged files into the six tables. The pages table records each page's latest write."""
    tables = MergedTables(workspace)
    tables.publish()

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = repartition_to_cores(batch_df)
        workspace.quarantine("staged_files", find_corrupt_files(batch_df), "write_id")
        docs = get_latest_documents(batch_df)
        if not tables.is_new():
            docs = _filter_newer_pages(
                docs, workspace.table(star_schema.PAGES_TABLE), batch_df, WRITE_ORDER
            )
        tables.merge(materialize(docs))

    return start(
        files.writeStream.foreachBatch(merge_batch), workspace, "table_merges", every
    )


def _filter_newer_pages(
    pages: DataFrame, stored_df: DataFrame, batch_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the pages that have no stored row or are newer than it according to ``order_by``.

    The stored side is first semi-joined to the batch's keys, so a small batch avoids shuffling it.
    """
    version_expr = f"struct({', '.join(order_by)})"
    matched_df = stored_df.join(
        batch_df.select("source_key").distinct(), "source_key", "left_semi"
    )
    stored_versions = matched_df.selectExpr(
        "source_key AS stored_key", f"{version_expr} AS stored_version"
    )
    return pages.join(
        stored_versions,
        F.expr(f"source_key = stored_key AND {version_expr} <= stored_version"),
        "left_anti",
    )
