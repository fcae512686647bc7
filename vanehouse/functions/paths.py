"""Build and parse document and audit log paths, relative to the landing root."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    format_string,
    lit,
    regexp_replace,
    regexp_substr,
    substring_index,
)

_DATE_PARTITION_PATTERN = r"year=(\d{4})/month=(\d\d)/day=(\d\d)"
_UNKNOWN = "unknown"


def document_path(collector: Column, location: Column, fetched_at: Column) -> Column:
    """Build a location's document path. It omits the time of day, so same-day reruns reuse it."""
    return format_string(
        "%s/weather/%s/weather_%s_%s.json",
        collector,
        date_format(fetched_at, "'year='yyyy/'month='MM/'day='dd"),
        location,
        date_format(fetched_at, "yyyyMMdd"),
    )


def log_path(collector: Column, logged_at: Column) -> Column:
    """Build the path of a collector's daily audit log."""
    log_date = date_format(logged_at, "yyyyMMdd")
    return format_string("%s/logs/ingestion_log_%s.jsonl", collector, log_date)


def extract_collector(path: Column) -> Column:
    """Extract the collector name from a path's top-level directory."""
    return substring_index(path, "/", 1)


def fetch_day_of(path: Column) -> Column:
    """Extract ``YYYY-MM-DD`` from a path's first date partition, or ``unknown`` if it has none."""
    partition = regexp_substr(path, lit(_DATE_PARTITION_PATTERN))
    return coalesce(
        regexp_replace(partition, _DATE_PARTITION_PATTERN, "$1-$2-$3"), lit(_UNKNOWN)
    )


def is_fetched_since(path: Column, start_date: date | None) -> Column:
    """Check whether a path's fetch date is unknown or on or after ``start_date``.

    Always true if ``start_date`` is None.
    """
    if start_date is None:
        return lit(True)
    fetch_day = fetch_day_of(path)
    return (fetch_day == _UNKNOWN) | (fetch_day >= start_date.isoformat())


def extract_log_month(path: Column) -> Column:
    """Extract ``YYYYMM`` from an audit log filename, or ``unknown`` if it contains no date."""
    month = regexp_substr(path, lit(r"\d{6}(?=\d\d\.jsonl\z)"))
    return coalesce(month, lit(_UNKNOWN))
