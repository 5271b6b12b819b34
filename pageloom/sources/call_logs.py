"""Model client that logs every call and reuses logged responses to avoid paying for duplicate requests."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.functions.sql_text import literal
from pageloom.operators.guardrails import Guardrails
from pageloom.operators.joins import broadcast_if_small
from pageloom.operators.usage import CALL_DATE, usage_from_payloads
from pageloom.operators.word_lists import BLOCKED, WordLists
from pageloom.session import materialize
from pageloom.sources import models
from pageloom.sources.folders import AppendLog, null_safe_join_condition
from pageloom.sources.models import Model
from pageloom.sources.remote import split_into_batches
from pageloom.sources.tables import SCHEMAS
from pageloom.sources.workspace import Workspace

USAGE_TABLE = "model_usage"

# Both schemas extend the gateway log schemas, so all usage, cost and audit operators work on these logs too.
USAGE_LOG_SCHEMA = f"{SCHEMAS['gateway_usage']}, origin string, call_date date"
PAYLOAD_LOG_SCHEMA = f"""{SCHEMAS["gateway_payloads"]}, first_id bigint, trace_id bigint, attempt int, tried array<string>,
    caller_id bigint, latency_ms bigint, error string, call_date date"""

IS_TRANSIENT = "coalesce(status_code = 429 OR status_code >= 500, true)"

CALLS_PER_BATCH = 100_000
MAX_BACKOFF_SECONDS = 300

# All attempts for a request share first_id, the request ID of the first attempt.
_REQUEST_KEY = ("first_id", "source_key")


def open_usage_log(workspace: Workspace) -> AppendLog:
    return AppendLog(
        workspace.spark,
        workspace.path("usage_log"),
        USAGE_LOG_SCHEMA,
        ["request_id"],
        "call_date",
    )


def open_payload_log(workspace: Workspace) -> AppendLog:
    # Request IDs may be 64-bit hashes. Include source_key so a collision cannot cause another page to be skipped.
    key = ["request_id", "source_key"]
    return AppendLog(
        workspace.spark,
        workspace.path("payload_log"),
        PAYLOAD_LOG_SCHEMA,
        key,
        "call_date",
    )


def publish_usage_table(workspace: Workspace) -> DataFrame:
    """Register the usage log as a table in the workspace namespace and recover its date partitions."""
    table_name = workspace.table_name(USAGE_TABLE)
    workspace.create_namespace()
    workspace.spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {table_name} ({USAGE_LOG_SCHEMA}) USING parquet PARTITIONED BY (call_date)
        LOCATION {literal(open_usage_log(workspace).path)}""")
    workspace.spark.catalog.recoverPartitions(table_name)
    return workspace.table(USAGE_TABLE)


@dataclass(frozen=True)
class ModelClient:
    """Sends requests (``request_id, endpoint, task, source_key, request_body``) and logs the results.

    Results are written to the payload log before they are read, and logged requests are not sent again.
    Only calls from a lost Spark task or an interrupted batch are repeated. Timeouts, 429s and server errors
    are retried up to ``retries`` times with exponential backoff. With ``resend``, a later run also makes one
    more attempt for each request that ended in a transient failure. Jobs apply ``guard`` to their pages
    before building requests. A dry run (``is_rehearsal``) logs its results under separate request IDs,
    so a real run never reuses them.
    """

    workspace: Workspace
    model: Model
    caller_id: int | None = None
    retries: int = 0
    calls_per_wave: int = CALLS_PER_BATCH
    fallbacks: DataFrame | None = None
    guard: Guardrails = Guardrails()
    resend: bool = False
    backoff_seconds: float = 1.0
    is_rehearsal: bool = False

    def call(
        self, requests: DataFrame, fallbacks: DataFrame | None = None
    ) -> DataFrame:
        """Send requests and return the payload record of the latest attempt for each.

        Each request needs a unique ID and a body. All attempts use the request's ``trace_id``, defaulting to
        its ID. With ``fallbacks`` (``endpoint, fallback_endpoint``; defaults to the client's), a request fails
        over until an endpoint succeeds, no fallback remains, or the next endpoint has already been tried.
        """
        log = open_payload_log(self.workspace)
        fallbacks = fallbacks or self.fallbacks
        routes = (
            None
            if fallbacks is None
            else broadcast_if_small(fallbacks.select("endpoint", "fallback_endpoint"))
        )
        if self.is_rehearsal:
            requests = requests.withColumn(
                "request_id", F.expr("xxhash64(request_id, 'rehearsal')")
            )
        traced = (
            requests
            if "trace_id" in requests.columns
            else requests.selectExpr("*", "request_id AS trace_id")
        )
        first_attempts = traced.selectExpr(
            "*", "request_id AS first_id", "array(endpoint) AS tried"
        )
        # A new log will contain only these requests, so the initial (and largest) run can skip the join.
        request_keys = (
            None
            if log.is_new()
            else materialize(first_attempts.select("request_id", *_REQUEST_KEY))
        )
        if request_keys is None:
            self._send(first_attempts, log)
        else:
            if self.resend:
                failed = _get_latest_attempts(_read_attempts(log, request_keys)).filter(
                    IS_TRANSIENT
                )
                self._send(_build_next_attempts(failed, "endpoint"), log)
            if not (unsent_keys := materialize(log.missing(request_keys))).isEmpty():
                self._send(_filter_by_requests(first_attempts, unsent_keys), log)

        attempts = _read_attempts(log, request_keys)
        delay = self.backoff_seconds if self.retries else 0
        latest = attempts if request_keys is None else _get_latest_attempts(attempts)
        while (routes is not None or self.retries) and self._send(
            self._next_attempts(latest, routes), log, delay
        ):
            attempts = _read_attempts(log, request_keys)
            delay = min(2 * delay, MAX_BACKOFF_SECONDS)
            latest = _get_latest_attempts(attempts)

        open_usage_log(self.workspace).append_missing(usage_from_payloads(attempts))
        return latest

    def _send(self, calls: DataFrame, log: AppendLog, delay: float = 0) -> bool:
        """Send and log the calls after ``delay`` seconds. Return whether there were any to send."""
        if batches := split_into_batches(calls, "request_id", self.calls_per_wave):
            time.sleep(delay)
        for batch in batches:
            log.append(self._records(self.model.send(batch)))
        return bool(batches)

    def _records(self, responses: DataFrame) -> DataFrame:
        caller_id = "NULL" if self.caller_id is None else int(self.caller_id)
        timestamped = responses.selectExpr(
            "* EXCEPT (requested_at)", "coalesce(requested_at, now()) AS requested_at"
        )
        return timestamped.selectExpr(
            "*",
            "timestamp_micros(unix_micros(requested_at) + 1000 * coalesce(latency_ms, 0)) AS logged_at",
            "size(tried) AS attempt",
            f"bigint({caller_id}) AS caller_id",
            CALL_DATE,
        )

    def _next_attempts(
        self, latest_attempts: DataFrame, routes: DataFrame | None
    ) -> DataFrame:
        failed = latest_attempts.filter("NOT status_code <=> 200")
        if routes is None:
            failed = failed.selectExpr("*", "string(NULL) AS fallback_endpoint")
        else:
            failed = failed.join(routes, "endpoint", "left")
        endpoint_expr = f"""CASE
            WHEN {IS_TRANSIENT} AND size(filter(tried, name -> name = endpoint)) <= {self.retries} THEN endpoint
            WHEN NOT array_contains(tried, fallback_endpoint) THEN fallback_endpoint END"""
        return _build_next_attempts(failed, endpoint_expr)


def build_configured_client(
    workspace: Workspace, model: Model, resend: bool = False
) -> ModelClient:
    """Build a client with the caller, retries, batch size, fallback routes and guardrails from the session config."""
    spark = workspace.spark
    routes_path, terms_path = (
        spark.conf.get(name, None)
        for name in (models.FALLBACKS_SETTING, models.BLOCK_LIST_SETTING)
    )
    return ModelClient(
        workspace,
        model,
        models.get_configured_caller(spark),
        int(spark.conf.get(models.RETRIES_SETTING, "0")),
        int(spark.conf.get(models.BATCH_SIZE_SETTING, str(CALLS_PER_BATCH))),
        spark.read.parquet(routes_path) if routes_path else None,
        Guardrails(
            WordLists(spark.read.parquet(terms_path), BLOCKED) if terms_path else None,
            spark.conf.get(models.MASK_SETTING, "false").lower() == "true",
        ),
        resend,
    )


def _build_next_attempts(failed: DataFrame, endpoint: str) -> DataFrame:
    """Build the next attempt for each request where the ``endpoint`` SQL expression is not null."""
    request_id_expr = "xxhash64(first_id, attempt + 1) AS request_id"
    passthrough_cols = ("task", "request_body", "trace_id", "tried", *_REQUEST_KEY)
    routed = failed.selectExpr(
        request_id_expr, f"{endpoint} AS endpoint", *passthrough_cols
    ).filter("endpoint IS NOT NULL")
    return routed.withColumn("tried", F.expr("array_append(tried, endpoint)"))


def _read_attempts(log: AppendLog, requests: DataFrame | None) -> DataFrame:
    """Read the logged attempts for the given requests. A null ``first_id`` defaults to ``trace_id``."""
    return _filter_by_requests(
        log.read().withColumn("first_id", F.coalesce("first_id", "trace_id")), requests
    )


def _filter_by_requests(attempts: DataFrame, requests: DataFrame | None) -> DataFrame:
    """Semi-join attempts to ``requests``, if given. Spark can size materialized keys and broadcast them if small."""
    if requests is None:
        return attempts
    return attempts.alias("made").join(
        requests.alias("asked"),
        null_safe_join_condition(_REQUEST_KEY, "made", "asked"),
        "left_semi",
    )


def _get_latest_attempts(attempts: DataFrame) -> DataFrame:
    superseded = (
        attempts.filter("attempt > 1")
        .selectExpr(*_REQUEST_KEY, "attempt - 1 AS attempt")
        .alias("followed")
    )
    return attempts.alias("made").join(
        superseded,
        null_safe_join_condition([*_REQUEST_KEY, "attempt"], "made", "followed"),
        "left_anti",
    )
