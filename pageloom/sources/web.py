"""Transports for fetching pages: live HTTP, or a replay of recorded responses."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.cookiejar import DefaultCookiePolicy
from typing import Any, Protocol

import requests
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, TimestampType

from pageloom import __version__
from pageloom.functions import urls
from pageloom.operators.fetches import get_latest_fetches
from pageloom.schemas import STRING, struct_type
from pageloom.sources.remote import Concurrency, call_per_row

TIMEOUT_SECONDS = 30

DEFAULT_HEADERS = {
    "User-Agent": f"pageloom/{__version__}",
    "Accept": "text/html, application/xhtml+xml, */*;q=0.5",
    "Accept-Language": "en, *;q=0.5",
}

RESPONSE_SCHEMA = struct_type(
    fetched_at=TimestampType(),
    status_code=IntegerType(),
    fetch_error=STRING,
    html=STRING,
)


def _create_session_without_cookies() -> requests.Session:
    """Create a session that rejects cookies, which would accumulate and make responses depend on earlier fetches."""
    session = requests.Session()
    session.cookies.set_policy(DefaultCookiePolicy(allowed_domains=[]))
    return session


class Fetcher(Protocol):
    def fetch(self, urls_df: DataFrame) -> DataFrame:
        """Add the ``RESPONSE_SCHEMA`` columns to rows with distinct ``url`` values. Failures are returned, not raised."""


@dataclass(frozen=True)
class HttpFetcher:
    """Fetches pages over HTTP from the executors.

    Each site's URLs are salted across at most ``tasks_per_site`` tasks. This limits the load on any one
    site and reuses connections, while avoiding the skew of sending a large site to a single task.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    timeout: float = TIMEOUT_SECONDS
    concurrency: Concurrency = Concurrency()
    tasks_per_site: int = 64
    session: requests.Session = field(default_factory=_create_session_without_cookies)

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        salted_host_key = (
            f"struct({urls.host('url')}, pmod(xxhash64(url), {self.tasks_per_site}))"
        )
        return call_per_row(
            urls_df,
            self.get,
            ["url"],
            RESPONSE_SCHEMA,
            self.concurrency,
            salted_host_key,
        )

    def get(self, url: str) -> dict[str, Any]:
        result: dict[str, Any] = {"fetched_at": datetime.now(timezone.utc)}
        try:
            response = self.session.get(
                url, headers={**DEFAULT_HEADERS, **self.headers}, timeout=self.timeout
            )
        except requests.Timeout:
            return {**result, "fetch_error": "timeout"}
        except (requests.RequestException, ValueError) as error:
            return {**result, "fetch_error": type(error).__name__}
        return {
            **result,
            "status_code": response.status_code,
            "html": _decode_body(response),
        }


@dataclass(frozen=True)
class RecordedFetcher:
    """Replays a crawl offline by returning the latest recorded fetch for each URL."""

    fetches: DataFrame

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        latest_fetches = get_latest_fetches(
            self.fetches.select("url", "fetch_id", *RESPONSE_SCHEMA.names), by="url"
        )
        return urls_df.join(latest_fetches.drop("fetch_id"), "url", "left")


def _decode_body(response: requests.Response) -> str:
    """Decode the response body. If no charset is declared, try UTF-8 before HTTP's Latin-1 default."""
    if "charset" in response.headers.get("Content-Type", "").lower():
        return response.text
    try:
        return response.content.decode("utf-8")
    except UnicodeDecodeError:
        return response.text
