"""Incrementally join the usage log with the payload log.

Either record of a call may arrive first, with unbounded delay, so no watermark could evict the state of
a stream-stream join, and that state would retain every request and response body indefinitely. Records
are buffered in Parquet instead. Usage records and matched calls are partitioned by call date so that a
micro-batch can prune to the dates it touches, and bodies leave the pending table once they are matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pageloom.operators.usage import CALL_DATE
from pageloom.session import checkpoint, checkpoint_and_measure
from pageloom.sources.folders import AppendLog, MergeOnReadTable
from pageloom.sources.workspace import Workspace
from pageloom.streaming.running import start

_CALL_COLUMNS = ("caller_id", "endpoint", "model_name", "status_code")
_BODY_COLUMNS = ("request_body", "response_body")
_KEY_COLUMNS = ["request_id"]
_PARTITION_COLUMN = "call_date"
_HAS_USAGE = "used_at IS NOT NULL"
_HAS_PAYLOAD = "sent_at IS NOT NULL"

AUDIT_SCHEMA = """request_id bigint, caller_id bigint, endpoint string, model_name string, status_code int,
    complete_at timestamp, request_body string, response_body string, call_date date"""
PENDING_PAYLOAD_SCHEMA = "request_id bigint, sent_at timestamp, request_body string, response_body string, call_date date"


def audit_table(workspace: Workspace) -> AppendLog:
    return AppendLog(
        workspace.spark,
        workspace.path("payload_audit/matched"),
        AUDIT_SCHEMA,
        _KEY_COLUMNS,
        _PARTITION_COLUMN,
    )


def waiting_room(workspace: Workspace) -> MergeOnReadTable:
    return MergeOnReadTable(
        workspace.spark,
        workspace.path("payload_audit/waiting"),
        StructType.fromDDL(PENDING_PAYLOAD_SCHEMA),
        _KEY_COLUMNS,
    )


def read_pending_payloads(workspace: Workspace) -> DataFrame:
    """Read the payload records whose usage record has not arrived yet."""
    return waiting_room(workspace).read().filter(_HAS_PAYLOAD)


def start_payload_audit(
    usage: DataFrame,
    payloads: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    dates_agree: bool = False,
) -> StreamingQuery:
    """Append each call to ``audit_table`` exactly once, with both bodies, as soon as it appears in both logs.

    A new payload with no usage record in its own date partition is looked up once across all partitions. Set
    ``dates_agree`` to skip that lookup when both logs record the same ``requested_at``, as this library's logs do.
    """
    usage_records = usage.selectExpr(
        "request_id", "logged_at AS used_at", *_CALL_COLUMNS, CALL_DATE
    )
    payload_records = payloads.selectExpr(
        "request_id", "logged_at AS sent_at", *_BODY_COLUMNS, CALL_DATE
    )
    audit_log = audit_table(workspace)
    pending_table = waiting_room(workspace)
    # Duplicates are harmless here, so a retried batch simply appends again.
    usage_log = AppendLog(
        workspace.spark,
        workspace.path("payload_audit/usage"),
        usage_records.schema,
        _KEY_COLUMNS,
        _PARTITION_COLUMN,
    )

    def look_up_usage(new_payloads: DataFrame) -> DataFrame:
        joined_df = _join_usage(
            new_payloads, usage_log.read().filter(_build_partition_filter(new_payloads))
        )
        if dates_agree:
            return joined_df
        unmatched_id_expr = f"if({_HAS_USAGE}, NULL, request_id)"
        joined_df, min_id, max_id = checkpoint_and_measure(
            joined_df, f"min({unmatched_id_expr})", f"max({unmatched_id_expr})"
        )
        if min_id is None:
            return joined_df
        unmatched_df = joined_df.filter(f"NOT {_HAS_USAGE}").select(
            payload_records.columns
        )
        usage_in_range = usage_log.read().filter(
            F.col("request_id").between(min_id, max_id)
        )
        return joined_df.filter(_HAS_USAGE).union(
            _join_usage(unmatched_df, usage_in_range)
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint(batch_df)
        new_usage = batch_df.filter(_HAS_USAGE).select(usage_records.columns)
        usage_log.append(new_usage.hint("rebalance", _PARTITION_COLUMN))

        new_payloads = look_up_usage(
            batch_df.filter(_HAS_PAYLOAD).select(payload_records.columns)
        )
        matched_pending_df = _join_usage(
            read_pending_payloads(workspace), new_usage
        ).filter(_HAS_USAGE)
        joined_df = checkpoint(
            new_payloads.selectExpr("*", "false AS waited").union(
                matched_pending_df.selectExpr("*", "true")
            )
        )

        matched_df = joined_df.filter(_HAS_USAGE).selectExpr(
            "request_id",
            *_CALL_COLUMNS,
            "greatest(used_at, sent_at) AS complete_at",
            *_BODY_COLUMNS,
            _PARTITION_COLUMN,
        )
        audit_log.append(
            audit_log.missing(
                matched_df.dropDuplicates(_KEY_COLUMNS),
                _build_partition_filter(matched_df),
            )
        )

        # Write key-only tombstones after the audit append, so a failure between the two writes loses no payloads.
        unmatched_df = (
            joined_df.filter(f"NOT {_HAS_USAGE}")
            .select(payload_records.columns)
            .dropDuplicates(_KEY_COLUMNS)
        )
        pending_table.upsert(
            unmatched_df.unionByName(
                joined_df.filter("waited").select(_KEY_COLUMNS),
                allowMissingColumns=True,
            )
        )
        pending_table.tidy(keep=_HAS_PAYLOAD)

    combined_df = usage_records.unionByName(payload_records, allowMissingColumns=True)
    return start(
        combined_df.writeStream.foreachBatch(process_batch),
        workspace,
        "payload_audit",
        every,
    )


def _join_usage(payloads: DataFrame, usage: DataFrame) -> DataFrame:
    return payloads.join(usage.drop(_PARTITION_COLUMN).distinct(), _KEY_COLUMNS, "left")


def _build_partition_filter(df: DataFrame) -> Column:
    """Build a partition-pruning filter for the dates in ``df``. This collects one value per date to the driver."""
    return F.col(_PARTITION_COLUMN).isin(
        [date for (date,) in df.select(_PARTITION_COLUMN).distinct().collect()]
    )
