"""Instants as UTC text like `2025-03-09T07:05:00Z`, whatever the session's time zone."""

from datetime import UTC, datetime

_UTC_TIMESTAMP_PATTERN = r"r'^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z'"


def to_utc_ntz(timestamp: str) -> str:
    """Convert a timestamp to a UTC `TIMESTAMP_NTZ`, truncated to whole seconds."""
    return f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def format_utc_timestamp(timestamp: str) -> str:
    """Format a timestamp as an ISO 8601 UTC string, dropping fractional seconds."""
    return f"concat(replace(CAST({to_utc_ntz(timestamp)} AS STRING), ' ', 'T'), 'Z')"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"CAST({to_utc_ntz(timestamp)} AS DATE)"


def parse_utc_timestamp(text: str) -> str:
    """Parse a `YYYY-MM-DDTHH:MM:SSZ` string; return null for other formats or invalid times."""
    return f"IF({text} RLIKE {_UTC_TIMESTAMP_PATTERN}, try_cast({text} AS TIMESTAMP), NULL)"


def timestamp_literal(timestamp: datetime) -> str:
    """Build a SQL literal for `timestamp`, which must be timezone-aware."""
    if timestamp.tzinfo is None:
        raise ValueError("a time without a zone names no instant")
    return f"TIMESTAMP_LTZ '{timestamp.astimezone(UTC).isoformat()}'"
