"""Maintenance tasks for a long-lived workspace."""

from __future__ import annotations

from pageloom.sources.page_store import stored_pages
from pageloom.sources.staging import staging_area
from pageloom.sources.star_tables import MergedTables
from pageloom.sources.workspace import Workspace
from pageloom.streaming.audit import waiting_room
from pageloom.streaming.pages import capture_table, health_table
from pageloom.streaming.usage import alert_table, hourly_table

_KEYED_TABLE_FACTORIES = (
    stored_pages,
    staging_area,
    capture_table,
    health_table,
    hourly_table,
    alert_table,
)


def compact(workspace: Workspace) -> list[str]:
    """Compact each dataset that has multiple live batches into one batch, and return those datasets' paths.

    No files are deleted. The replaced batches are no longer read, and ``superseded`` lists them.
    """
    datasets = (
        open_dataset(workspace)
        for open_dataset in (*_KEYED_TABLE_FACTORIES, MergedTables)
    )
    to_compact = [dataset for dataset in datasets if len(dataset.batches.live()) > 1]
    for dataset in to_compact:
        dataset.compact()
    return [dataset.batches.path for dataset in to_compact]


def superseded(workspace: Workspace) -> list[str]:
    """List the directories that new queries no longer read. They can be expired once running queries finish."""
    table_batches = (
        open_dataset(workspace).batches
        for open_dataset in (*_KEYED_TABLE_FACTORIES, waiting_room)
    )
    superseded_paths = [
        path for batches in table_batches for path in batches.superseded()
    ]
    return [
        *superseded_paths,
        *MergedTables(workspace).superseded(),
        *workspace.superseded_versions(),
    ]
