"""Chat model backends that make one call per row or replay a payload log."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any, NamedTuple, Protocol
from urllib.parse import quote

import requests
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, TimestampType

from pageloom.operators.groups import get_latest_records
from pageloom.schemas import STRING, struct_type
from pageloom.sources.remote import Concurrency, call_per_row

TIMEOUT_SECONDS = 120
TIMEOUT_ERROR = "timeout"

# Default service account for governed jobs when no caller is configured.
SERVICE_CALLER_ID = 7_000_000_001

# Session config keys. Spark redacts the values of keys containing "token" in logs and query plans.
URL_SETTING = "spark.pageloom.model.url"
TOKEN_SETTING = "spark.pageloom.model.token"
ENDPOINT_SETTING = "spark.pageloom.model.endpoint"
CALLER_SETTING = "spark.pageloom.model.caller"
RETRIES_SETTING = "spark.pageloom.model.retries"
BATCH_SIZE_SETTING = "spark.pageloom.model.callsPerWave"
FALLBACKS_SETTING = "spark.pageloom.model.fallbacks"
BLOCK_LIST_SETTING = "spark.pageloom.model.blockList"
MASK_SETTING = "spark.pageloom.model.mask"

RESPONSE_SCHEMA = struct_type(
    requested_at=TimestampType(),
    status_code=IntegerType(),
    response_body=STRING,
    latency_ms=LongType(),
    error=STRING,
)


class ChatCall(NamedTuple):
    """A single request to an endpoint. All attempts for a request share its ``trace_id``."""

    trace_id: int | None
    endpoint: str
    body: str
    timeout: float


# Sends one call and returns the HTTP status and response body. Raises TimeoutError on timeout.
Transport = Callable[[ChatCall], tuple[int, str]]


class Model(Protocol):
    def send(self, calls: DataFrame) -> DataFrame:
        """Add the ``RESPONSE_SCHEMA`` columns to ``trace_id, endpoint, task, source_key, request_body``."""


@dataclass(frozen=True)
class HttpTransport:
    """Sends POST requests to a chat completion service.

    The endpoint name fills the URL's ``{endpoint}`` placeholder if present, otherwise the body's ``model`` field.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    session: requests.Session = field(default_factory=requests.Session)

    def __call__(self, call: ChatCall) -> tuple[int, str]:
        body = (
            call.body
            if "{endpoint}" in self.url
            else json.dumps({**json.loads(call.body), "model": call.endpoint})
        )
        try:
            response = self.session.post(
                self.url.replace("{endpoint}", quote(call.endpoint, safe="")),
                data=body.encode("utf-8"),
                headers={"Content-Type": "application/json", **self.headers},
                timeout=call.timeout,
            )
        except requests.Timeout as error:
            raise TimeoutError(call.endpoint) from error
        return response.status_code, response.content.decode("utf-8", errors="replace")


@dataclass(frozen=True)
class LiveModel:
    """Sends calls through a transport on the executors. Failures are returned as rows instead of raised."""

    transport: Transport
    timeout: float = TIMEOUT_SECONDS
    concurrency: Concurrency = Concurrency()

    def send(self, calls: DataFrame) -> DataFrame:
        input_cols = ["trace_id", "endpoint", "request_body"]
        return call_per_row(
            calls, self.call, input_cols, RESPONSE_SCHEMA, self.concurrency, "trace_id"
        )

    def call(self, trace_id: int | None, endpoint: str, body: str) -> dict[str, Any]:
        response: dict[str, Any] = {"requested_at": datetime.now(timezone.utc)}
        call = ChatCall(trace_id, endpoint, body, self.timeout)
        start_time = time.monotonic()
        try:
            response["status_code"], response["response_body"] = self.transport(call)
        except TimeoutError:
            response["error"] = TIMEOUT_ERROR
        except Exception as error:
            # Raising would fail the Spark task, and its retry would repeat all the task's other billable calls.
            response["error"] = type(error).__name__
        return {**response, "latency_ms": int((time.monotonic() - start_time) * 1000)}


@dataclass(frozen=True)
class RecordedModel:
    """Replays the latest response in a payload log for each page and task, without making billable calls."""

    payloads: DataFrame

    def send(self, calls: DataFrame) -> DataFrame:
        join_keys = ["task", "source_key"]
        responses = self.payloads.select(
            *join_keys, "request_id", "requested_at", "status_code", "response_body"
        )
        latest_responses = get_latest_records(
            responses, join_keys, ["requested_at", "request_id"]
        ).drop("request_id")
        return calls.join(latest_responses, join_keys, "left").selectExpr(
            "* EXCEPT (requested_at)",
            "if(requested_at IS NULL, 'not_recorded', NULL) AS error",
            "now() AS requested_at",
            "bigint(NULL) AS latency_ms",
        )


def get_configured_model(spark: SparkSession) -> LiveModel | None:
    """Return the model defined in the session config, or None if no URL is set."""
    url = spark.conf.get(URL_SETTING, None)
    if not url:
        return None
    token = spark.conf.get(TOKEN_SETTING, None)
    return LiveModel(
        HttpTransport(url, {"Authorization": f"Bearer {token}"} if token else {})
    )


def get_configured_endpoint(spark: SparkSession, default: str) -> str:
    """Return the configured endpoint name. This is the only setting needed to switch models."""
    return spark.conf.get(ENDPOINT_SETTING, default)


def get_configured_caller(
    spark: SparkSession, default: int | None = None
) -> int | None:
    """Return the account ID under which this session's calls are logged."""
    caller_id = spark.conf.get(CALLER_SETTING, None)
    return int(caller_id) if caller_id else default


def resolve_model_or_stub(
    spark: SparkSession, model: Model | None, stub: Model, default: str
) -> tuple[Model, str]:
    """Return the given or configured model and its endpoint, falling back to the stub.

    The stub gets a separate endpoint name, so its responses are never attributed to the real model
    in document lineage or reused from the log by a later real run.
    """
    endpoint = get_configured_endpoint(spark, default)
    if real_model := model or get_configured_model(spark):
        return real_model, endpoint
    return stub, f"rehearsal:{endpoint}"
