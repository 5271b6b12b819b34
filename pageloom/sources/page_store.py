"""Fetch and store pages by source key, so a restarted job requests only missing pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from pageloom.operators.joins import salted_join
from pageloom.schemas import STRING, struct_type
from pageloom.session import checkpoint_and_measure, materialize
from pageloom.sources.folders import MergeOnReadTable
from pageloom.sources.remote import split_into_batches
from pageloom.sources.scratch import ScratchFolder
from pageloom.sources.web import RESPONSE_SCHEMA, Fetcher
from pageloom.sources.workspace import Workspace

PAGES_PER_BATCH = 1_000_000
STORED_PAGE_SCHEMA = StructType(
    [
        *struct_type(source_key=STRING, url=STRING, n_keys=LongType(), outcome=STRING),
        *RESPONSE_SCHEMA,
    ]
)


def stored_pages(workspace: Workspace) -> MergeOnReadTable:
    """Open the table of each key's latest response: HTML if ``outcome`` is fetched, otherwise the status or error."""
    return workspace.keyed_folder("raw_pages", STORED_PAGE_SCHEMA, "source_key")


@dataclass(frozen=True)
class PageStore:
    """Populates a workspace's ``stored_pages`` table using a ``Fetcher``."""

    workspace: Workspace
    web: Fetcher
    pages_per_wave: int = PAGES_PER_BATCH
    retry_failures: bool = False

    def fetch(self, pages: DataFrame, refresh: bool = False) -> DataFrame:
        """Fetch pending pages and return the stored response for each ``source_key`` with a non-null ``url``.

        A page is pending if it is new or its URL changed. ``retry_failures`` also includes failed pages,
        and ``refresh`` includes all pages. URLs are deduplicated before fetching. A failure never overwrites
        the HTML stored for the same URL.
        """
        table = stored_pages(self.workspace)
        is_first_run = table.is_new()
        pending = pages = pages.filter("url IS NOT NULL")
        if not (is_first_run or refresh):
            completed = table.read().filter(
                "html IS NOT NULL" if self.retry_failures else "true"
            )
            pending = pages.join(completed, ["source_key", "url"], "left_anti")
        for batch in split_into_batches(pending, "url", self.pages_per_wave):
            self._fetch_wave(batch, table, is_first_run)
        stored = table.read()
        if is_first_run:
            return stored
        # Few keys are removed from the input. Materialize them so Spark knows their size and avoids shuffling the HTML.
        removed_keys = materialize(
            stored.select("source_key").join(pages, "source_key", "left_anti")
        )
        return stored.join(removed_keys, "source_key", "left_anti")

    def _fetch_wave(
        self, pages: DataFrame, table: MergeOnReadTable, insert_only: bool
    ) -> None:
        """Store each response under its URL's first key without shuffling the HTML, then copy it to the other keys."""
        per_url = pages.groupBy("url").agg(
            F.expr("min(source_key) AS source_key"), F.expr("count(*) AS n_keys")
        )
        unique_urls, n_shared_urls = checkpoint_and_measure(
            per_url, "count_if(n_keys > 1)"
        )
        responses = self.web.fetch(unique_urls).selectExpr(
            "* EXCEPT (html)",
            "if(status_code < 400, html, NULL) AS html",
            """CASE
                WHEN status_code IS NULL THEN 'no_response'
                WHEN status_code >= 400 THEN 'http_error'
                ELSE 'fetched' END AS outcome""",
        )
        with ScratchFolder(pages.sparkSession) as scratch:
            stored = (
                table.upsert(responses, insert_only)
                if insert_only
                else scratch.table(responses)
            )
            shared_responses = stored.filter("n_keys > 1").withColumnRenamed(
                "source_key", "first_key"
            )
            keys = pages.select("source_key", "url")
            copies = salted_join(keys, shared_responses, "url", "source_key").filter(
                "source_key != first_key"
            )
            if not insert_only:
                responses = stored.unionByName(copies.drop("first_key"))
                already_fetched = table.read().filter("html IS NOT NULL")
                failures = responses.filter("html IS NULL").join(
                    already_fetched, ["source_key", "url"], "left_anti"
                )
                table.upsert(responses.filter("html IS NOT NULL").unionByName(failures))
            elif n_shared_urls:
                table.upsert(copies, insert_only)
