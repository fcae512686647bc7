"""Strict parsing and formatting of timestamps in documents and logs."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    lit,
    make_dt_interval,
    replace,
    substring,
    when,
)

# ISO 8601 patterns without a UTC offset. Year 0000 is rejected as an invalid calendar year.
_DAY_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_MINUTE_PATTERN = rf"{_DAY_PATTERN}T\d\d:\d\d"
_TIMESTAMP_PATTERN = rf"{_MINUTE_PATTERN}:\d\d(\.\d{{1,6}})?"


def _parse_if_matches(text: Column, pattern: str) -> Column:
    # The cast rejects invalid times but accepts padding and missing parts, which the regex rejects.
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp"))


def parse_day(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` as a timestamp at midnight; null if invalid."""
    return _parse_if_matches(text, _DAY_PATTERN)


def parse_hour(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` as a timestamp; null if invalid."""
    return _parse_if_matches(text, _MINUTE_PATTERN)


def parse_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with up to six fractional digits; null if invalid."""
    return _parse_if_matches(text, _TIMESTAMP_PATTERN)


def instant_text(instant: Column) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss.SSSSSS``, omitting fractional seconds when they are zero."""
    return replace(date_format(instant, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), lit(".000000"))


def fetch_date(ingestion_timestamp: Column | str) -> Column:
    """Parse the date prefix of a document's ingestion timestamp; null if the prefix is invalid."""
    return parse_day(substring(ingestion_timestamp, 1, 10)).cast("date")


def hours_interval(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return make_dt_interval(hours=lit(count))


def as_utc(timestamp: datetime) -> datetime:
    """Convert to UTC. Naive datetimes are treated as UTC regardless of the system time zone."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return a literal for ``timestamp`` (default: now) that is stable across task retries."""
    return lit(as_utc(timestamp or datetime.now(UTC)))
