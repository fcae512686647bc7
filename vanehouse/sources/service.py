"""Forecast API client: build requests, send them and classify the results."""

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    json_object_keys,
    lit,
    min_by,
    struct,
    to_date,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from vanehouse.functions.geo import is_valid_coordinate
from vanehouse.functions.json_text import is_json
from vanehouse.functions.weather import null_to_false
from vanehouse.schemas import FETCH_RESULT_SCHEMA, record
from vanehouse.session import materialize

SERVICE_URL = "https://forecast.example/v1/forecast"
TIMEOUT_SECONDS = 30
FORECAST_DAYS = 7

# Weather variables and units included in every request, in query string order.
REQUEST_SETTINGS = {
    "current": (
        "temperature_2m,relative_humidity_2m,apparent_temperature,precipitation,weather_code,"
        "wind_speed_10m"
    ),
    "hourly": (
        "temperature_2m,relative_humidity_2m,precipitation_probability,precipitation,weather_code"
    ),
    "daily": "temperature_2m_max,temperature_2m_min,precipitation_sum,weather_code",
    "temperature_unit": "fahrenheit",
    "wind_speed_unit": "mph",
    "precipitation_unit": "inch",
}

# Audit log message for each error kind. Monitoring matches on the message prefix.
ERROR_MESSAGES = {
    "timeout": "API request timed out after %s seconds",
    "connection": "Network connection failed",
    "http": "HTTP error: %s - %s",
    "invalid_json": "API returned invalid JSON",
    "invalid_structure": "API returned empty or invalid data structure",
    "save": "Error saving data: %s",
    "other": "Unexpected error: %s",
}


class FetchResult(NamedTuple):
    """The outcome of one request: an HTTP response, or the kind of error that prevented one."""

    status_code: int | None = None
    reason: str | None = None
    body: str | None = None
    error_kind: str | None = None
    error_detail: str | None = None


Transport = Callable[[Mapping[str, Any], float], FetchResult]
"""Callable that sends one request, given its row and a timeout in seconds. May raise."""


def http_transport(request: Mapping[str, Any], timeout: float) -> FetchResult:
    """Send a single GET to the request's ``url``."""
    try:
        response = urllib.request.urlopen(request["url"], timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return FetchResult(
            response.status, response.reason, response.read().decode(errors="replace")
        )


def recorded_transport(request: Mapping[str, Any], timeout: float) -> FetchResult:
    """Replay the response that :func:`with_recorded_responses` attached to the request."""
    if request["recorded"] is None:
        raise ConnectionError
    return FetchResult(**request["recorded"])


def build_forecast_requests(
    locations: DataFrame,
    service_url: str = SERVICE_URL,
    settings: Mapping[str, str] = REQUEST_SETTINGS,
    forecast_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Filter to locations with valid coordinates and add the request ``url``."""
    query_params = {
        "latitude": col("latitude").cast("decimal(7, 4)"),
        "longitude": col("longitude").cast("decimal(7, 4)"),
        **{name: lit(value) for name, value in settings.items()},
        "timezone": col("timezone"),
        "forecast_days": lit(forecast_days),
    }
    encoded_params = (
        concat(lit(f"{name}="), url_encode(value.cast("string")))
        for name, value in query_params.items()
    )
    url = concat(lit(f"{service_url}?"), concat_ws("&", *encoded_params))
    is_valid = is_valid_coordinate(col("latitude"), col("longitude"))
    return locations.where(is_valid).withColumn("url", url)


def with_recorded_responses(
    requests: DataFrame, responses: DataFrame, day: date
) -> DataFrame:
    """Add a ``recorded`` column with the first response for each request's location on ``day``."""
    earliest = min_by(
        struct(*FETCH_RESULT_SCHEMA.names), struct("requested_at", "attempt_id")
    )
    first_responses = (
        responses.where(to_date("requested_at") == lit(day))
        .groupBy("location")
        .agg(earliest.alias("recorded"))
    )
    # Avoid a broadcast join: response bodies are far larger in memory than in Parquet.
    return requests.join(first_responses.hint("merge"), "location", "left")


def send(transport: Transport, request: Mapping[str, Any]) -> FetchResult:
    """Send one request without retries, converting any exception to an error result."""
    try:
        return transport(request, TIMEOUT_SECONDS)
    except Exception as exc:
        cause = exc.reason if isinstance(exc, urllib.error.URLError) else exc
        if isinstance(cause, TimeoutError):
            error_kind = "timeout"
        elif isinstance(cause, OSError):
            error_kind = "connection"
        else:
            error_kind = "other"
        return FetchResult(error_kind=error_kind, error_detail=str(cause) or None)


def fetch(
    requests: DataFrame,
    transport: Transport = http_transport,
    num_tasks: int | None = None,
    connections_per_task: int = 8,
) -> DataFrame:
    """Send every request from the executors and add the :class:`FetchResult` columns.

    Concurrency is capped at ``num_tasks * connections_per_task``. Results are materialized so that
    downstream actions don't resend the requests.
    """
    result_schema = to_arrow_schema(FETCH_RESULT_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                results = pool.map(partial(send, transport), batch.to_pylist())
                result_batch = pa.RecordBatch.from_pylist(
                    [r._asdict() for r in results], result_schema
                )
                names = batch.schema.names + result_schema.names
                yield pa.RecordBatch.from_arrays(
                    batch.columns + result_batch.columns, names
                )

    num_tasks = num_tasks or requests.sparkSession.sparkContext.defaultParallelism
    output_schema = record(requests.schema, FETCH_RESULT_SCHEMA)
    return materialize(
        requests.repartition(num_tasks).mapInArrow(fetch_partition, output_schema)
    )


def classify_results(responses: DataFrame) -> DataFrame:
    """Add ``success`` and ``error_message``. A valid body is a JSON object with ``current``."""

    def format_error(kind: str, *detail_columns: str):
        details = (
            coalesce(col(name).cast("string"), lit("")) for name in detail_columns
        )
        return format_string(ERROR_MESSAGES[kind], *details)

    error_kind = col("error_kind")
    body = col("body")
    has_current = null_to_false(array_contains(json_object_keys(body), "current"))
    error_message = (
        when(error_kind == "timeout", ERROR_MESSAGES["timeout"] % TIMEOUT_SECONDS)
        .when(error_kind == "connection", format_error("connection"))
        .when(error_kind.isNotNull(), format_error("other", "error_detail"))
        .when(col("status_code") >= 400, format_error("http", "status_code", "reason"))
        .when(~is_json(body), format_error("invalid_json"))
        .when(~has_current, format_error("invalid_structure"))
    )
    classified = responses.withColumn("error_message", error_message)
    return classified.withColumn("success", col("error_message").isNull())
