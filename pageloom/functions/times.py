"""UTC date and timestamp expressions, independent of the session time zone."""

from __future__ import annotations

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EXACT_DATE = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
PARTIAL_DATE = r"^\s*(?!0000)\d{4}(-\d{1,2}(-\d{1,2}([T ]\s*\d.*)?)?)?\s*\z"
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"


def floor_to(timestamp: str, seconds: int) -> str:
    """Truncate a timestamp to the start of its UTC minute, hour or day."""
    return f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), {seconds}))"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY})))"


def week_start(date: str) -> str:
    return f"date_sub({date}, weekday({date}))"


def to_iso(timestamp: str) -> str:
    """Format a timestamp as ISO 8601 in UTC, with a ``Z`` suffix."""
    utc_ntz = f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"concat(replace(string({utc_ntz}), ' ', 'T'), 'Z')"


def from_iso(text: str) -> str:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    trimmed = f"trim({text})"
    with_seconds = rf"regexp_replace({trimmed}, r'^(.{{16}})(?!:)', '$1:00')"
    return rf"""try_cast(CASE
        WHEN {trimmed} RLIKE r'{ISO_DATE_TIME}\z' THEN concat({with_seconds}, 'Z')
        WHEN {trimmed} RLIKE r'{ISO_DATE_TIME}(Z|[+-]\d{{2}}(:?\d{{2}})?)\z' THEN {with_seconds}
        WHEN {trimmed} RLIKE r'{EXACT_DATE}' THEN concat({trimmed}, 'T00:00:00Z')
        END AS TIMESTAMP_LTZ)"""


def exact_date(text: str) -> str:
    """Parse a valid date in strict YYYY-MM-DD format. Return null for anything else."""
    return f"if({text} RLIKE r'{EXACT_DATE}', try_cast({text} AS DATE), NULL)"


def partial_date(text: str) -> str:
    """Parse a year, a year and month, or a date with an optional time as a date. Return null for anything else."""
    return f"if({text} RLIKE r'{PARTIAL_DATE}', try_cast({text} AS DATE), NULL)"
