"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pageloom.sources.folders import MergeOnReadTable
from pageloom.sources.workspace import Workspace

# State can grow to one entry per call, so keep it on disk in RocksDB with changelog checkpointing.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    writer: DataStreamWriter, workspace: Workspace, name: str, every: str | None
) -> StreamingQuery:
    """Start a query or resume it from its checkpoint, using ``STATE_STORE_CONFIG`` for keys unset in the session."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", workspace.path(f"checkpoints/{name}")
    ).trigger(**trigger)
    conf = workspace.spark.conf
    unset_keys = [key for key in STATE_STORE_CONFIG if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, STATE_STORE_CONFIG[key])
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def build_upsert_writer(
    aggregates: DataFrame, table: MergeOnReadTable
) -> DataStreamWriter:
    """Build a writer that upserts each batch's updated groups. Totals are cumulative, so retries are idempotent."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df)
        table.tidy()

    return aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)


def await_termination(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, the others are stopped too."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
