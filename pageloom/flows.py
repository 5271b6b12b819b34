"""End-to-end flows over caller-supplied DataFrames and transports. Each is safe to interrupt and rerun."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from pageloom.functions import text
from pageloom.operators import (
    chat_calls,
    enrichment,
    model_enrichment,
    staged_json,
    star_schema,
)
from pageloom.operators.manifest import get_listed_pages
from pageloom.session import checkpoint, materialize, run_concurrently
from pageloom.sources.call_logs import ModelClient, build_configured_client
from pageloom.sources.folders import MergeOnReadTable
from pageloom.sources.models import Model
from pageloom.sources.page_store import PAGES_PER_BATCH, PageStore
from pageloom.sources.scratch import ScratchFolder
from pageloom.sources.staging import staging_area
from pageloom.sources.star_tables import overwrite_tables
from pageloom.sources.web import Fetcher
from pageloom.sources.workspace import Workspace

# Transforms documents into rows of the enriched table, e.g. ``enrichment.enrich`` or ``enrich_with_model``.
Enricher = Callable[[DataFrame], DataFrame]

_CALL_FAILURE_REASON = "if(status_code IS NULL, coalesce(error, 'no_response'), concat('http_error ', status_code))"


def run_extraction(
    manifest: DataFrame,
    endpoint: str,
    workspace: Workspace,
    fetcher: Fetcher,
    model: Model,
    staging_folder: str | None = None,
    refresh: bool = False,
    *,
    enrich: Enricher | None = None,
    retry_fetches: bool = False,
    pages_per_wave: int = PAGES_PER_BATCH,
    **client_options: object,
) -> DataFrame:
    """Fetch the manifest's pages, extract documents with a model, stage them and rebuild the star schema.

    The six tables are written to the workspace's namespace and contain all staged documents, including those from
    earlier runs. If ``enrich`` is given, the wide and enriched tables are also written. ``client_options`` are
    ``ModelClient`` fields (e.g. ``caller_id``, ``retries``, ``fallbacks``, ``guard``) that override session config.

    Returns each manifest key's ``outcome`` (fetch_failed, blocked, model_failed, bad_json or loaded) and, if it
    was loaded, its title and row count per child table. Failed keys are quarantined under ``pages`` with a reason.

    Reruns reuse stored fetches and model calls, and retry failed fetches only with ``retry_fetches``. With
    ``refresh``, all pages are refetched and only changed pages are sent to the model.
    """
    manifest_pages = checkpoint(get_listed_pages(manifest))
    fetch_results = PageStore(workspace, fetcher, pages_per_wave, retry_fetches).fetch(
        manifest_pages, refresh
    )
    staging = staging_area(workspace, staging_folder)
    client = replace(build_configured_client(workspace, model), **client_options)
    _, failed_calls, _ = extract_with_model(
        fetch_results.filter("html IS NOT NULL"), endpoint, client, staging
    )

    failed_fetches = fetch_results.filter("html IS NULL").unionByName(
        manifest_pages.filter("url IS NULL"), allowMissingColumns=True
    )
    failures = failed_calls.union(
        failed_fetches.selectExpr(
            "source_key",
            "'fetch_failed'",
            "concat_ws(' ', decode(outcome, NULL, 'no_url', 'fetched', 'no_body', outcome), status_code, fetch_error)",
        )
    )
    failures = checkpoint(failures)
    outcomes = manifest_pages.join(
        failures.drop("reason"), "source_key", "left"
    ).fillna({"outcome": "loaded"})
    with ScratchFolder(workspace.spark) as scratch:
        docs = scratch.table(staging.read())
        load_stats = star_schema.count_child_rows(
            docs, "source_key", "'loaded' AS outcome", "page_metadata.title"
        )
        report, *_ = run_concurrently(
            workspace.spark,
            partial(
                materialize,
                outcomes.join(load_stats, ["source_key", "outcome"], "left"),
            ),
            partial(workspace.quarantine, "pages", failures, *failures.columns),
            partial(overwrite_tables, docs, workspace),
            *([partial(write_enriched, docs, workspace, enrich)] if enrich else []),
        )
    return report.select("source_key", "url", *load_stats.columns[1:])


def extract_with_model(
    pages: DataFrame, endpoint: str, client: ModelClient, staging: MergeOnReadTable
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run model extraction on the pages (``source_key, url, html``, one per key) that pass the client's guard.

    Returns the staged documents, the failed pages as ``source_key, outcome, reason``, and one row per page with
    the guard's ``reasons`` and ``n_masked`` and the ``trace_id`` of its calls.
    """
    messages = client.guard.check(pages, chat_calls.PAGE_MESSAGE)
    calls = client.call(chat_calls.extraction_requests(messages, endpoint))
    classified_replies = chat_calls.parse_replies(
        chat_calls.with_reply(calls)
    ).selectExpr(
        "source_key",
        "endpoint",
        *chat_calls.CALL_ORDER,
        "doc",
        "if(status_code = 200 AND reply IS NOT NULL, 'bad_json', 'model_failed') AS outcome",
        f"""CASE
            WHEN NOT status_code <=> 200 THEN {_CALL_FAILURE_REASON}
            WHEN reply IS NULL THEN 'no_reply'
            ELSE nullif(verdict, 'ok') END AS reason""",
    )
    with ScratchFolder(pages.sparkSession) as scratch:
        replies = scratch.table(classified_replies)
        valid_replies = replies.filter("reason IS NULL").join(
            pages.select("source_key", "url"), "source_key"
        )
        docs = chat_calls.with_source_url(
            chat_calls.documents_from_replies(valid_replies, "url"), "url"
        )
        rejected_replies = replies.filter("reason IS NOT NULL").select(
            "source_key", "outcome", "reason"
        )
        staged_docs, failures = run_concurrently(
            pages.sparkSession,
            partial(staging.upsert, docs),
            partial(
                materialize, rejected_replies.union(client.guard.blocked(messages))
            ),
        )
    return (
        staged_docs,
        failures,
        messages.drop("message").join(
            calls.select("source_key", "trace_id"), "source_key", "left"
        ),
    )


def ask_about_pages(
    docs: DataFrame,
    client: ModelClient,
    endpoint: str,
    tasks: Mapping[str, str],
    *extra_columns: str,
) -> DataFrame:
    """Run each model task on the page text and return every page with its replies. PII is always masked.

    Pages without words skip the model. Blocked pages and failed tasks are quarantined under ``questions``.
    """
    guard = replace(client.guard, mask=True)
    messages = guard.check(docs.filter(text.has_words(text.PAGE_TEXT)), text.PAGE_TEXT)
    calls = client.call(model_enrichment.build_page_requests(messages, endpoint, tasks))
    failed_calls = calls.filter("NOT status_code <=> 200").selectExpr(
        "source_key",
        "task",
        "'model_failed' AS outcome",
        f"{_CALL_FAILURE_REASON} AS reason",
    )
    failures = failed_calls.unionByName(
        guard.blocked(messages), allowMissingColumns=True
    )
    client.workspace.quarantine("questions", failures, *failures.columns)
    return model_enrichment.join_page_replies(docs, calls, tasks, *extra_columns)


def enrich_with_model(
    docs: DataFrame, client: ModelClient, endpoint: str, topics: Sequence[str]
) -> DataFrame:
    """Build enriched rows with a model-generated topic (one of ``topics``), summary, entities and competitors."""
    tasks = model_enrichment.build_enrichment_tasks(topics)
    page_replies = ask_about_pages(
        docs, client, endpoint, tasks, model_enrichment.HAS_WORDS
    )
    return model_enrichment.build_enriched_table(page_replies, topics)


def write_enriched(
    docs: DataFrame, workspace: Workspace, enrich: Enricher
) -> DataFrame:
    """Overwrite the wide table from ``docs``, then rebuild and return the enriched table derived from it."""
    wide_df = workspace.overwrite_table(
        star_schema.WIDE_TABLE, star_schema.build_wide_table(docs)
    )
    return workspace.overwrite_table(
        enrichment.ENRICHED_TABLE, enrich(star_schema.wide_to_documents(wide_df))
    )


def refresh_enriched(
    changed_docs: DataFrame, workspace: Workspace, enrich: Enricher
) -> DataFrame:
    """Upsert into the wide and enriched tables, enriching only new or changed text, and return the enriched table.

    The wide table tracks what has been enriched and is written last, so a rerun completes an interrupted run.
    """
    stored_digests = workspace.table(star_schema.WIDE_TABLE).selectExpr(
        "source_key", star_schema.TEXT_DIGEST
    )
    stored_enrichments = workspace.table(enrichment.ENRICHED_TABLE).select(
        "source_key", *enrichment.ENRICHMENT_COLUMNS
    )
    with ScratchFolder(workspace.spark) as scratch:
        wide_updates = scratch.table(star_schema.build_wide_table(changed_docs))
        docs = star_schema.wide_to_documents(wide_updates)
        unchanged_text_keys = (
            wide_updates.selectExpr("source_key", star_schema.TEXT_DIGEST)
            .intersect(stored_digests)
            .select("source_key")
        )
        reusable_enrichments = scratch.table(
            stored_enrichments.join(unchanged_text_keys, "source_key")
        )
        reused_rows = docs.selectExpr(*enrichment.PAGE_COLUMNS).join(
            reusable_enrichments, "source_key"
        )
        enriched_updates = scratch.table(
            enrich(
                docs.join(reusable_enrichments, "source_key", "left_anti")
            ).unionByName(reused_rows)
        )
        enriched_df = workspace.upsert_table(
            enrichment.ENRICHED_TABLE, enriched_updates, "source_key"
        )
        workspace.upsert_table(star_schema.WIDE_TABLE, wide_updates, "source_key")
    return enriched_df


def load_staged_files(files: DataFrame, workspace: Workspace) -> dict[str, DataFrame]:
    """Rebuild the six star schema tables from staged JSON files and return them with the ``quarantine`` table.

    ``files`` comes from ``read_document_files``, ``read_document_lines`` or a table of writes. Only the latest
    write per key is used; if it is corrupt, it is quarantined with no fallback to an earlier write.
    The workspace's staging area is overwritten with the valid documents.
    """
    with ScratchFolder(workspace.spark) as scratch:
        latest_writes = scratch.table(staged_json.get_latest_writes(files))
        docs = scratch.table(staged_json.parse_valid_documents(latest_writes))
        tables, quarantine_df, _ = run_concurrently(
            workspace.spark,
            partial(overwrite_tables, docs, workspace),
            partial(
                workspace.overwrite_table,
                "quarantine",
                staged_json.find_corrupt_files(latest_writes),
            ),
            partial(staging_area(workspace).replace, docs),
        )
    return {**tables, "quarantine": quarantine_df}
