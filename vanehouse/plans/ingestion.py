"""Ingestion job that fetches responses, lands them as documents and writes the audit log."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from vanehouse.functions.times import timestamp_literal
from vanehouse.schemas import RESPONSES_SCHEMA
from vanehouse.session import set_utc_timezone
from vanehouse.sources import audit_log, landing, service
from vanehouse.sources.tables import Table


class NoDocumentsLandedError(RuntimeError):
    """Raised when a run lands no new documents."""


@dataclass(frozen=True)
class Outcomes:
    """Attempt counts by outcome for one ingestion run."""

    landed: int = 0
    fetch_failed: int = 0
    save_failed: int = 0

    @classmethod
    def of(cls, attempts: DataFrame) -> "Outcomes":
        """Count the attempts returned by :func:`ingest`, grouped by outcome."""
        return cls(**dict(attempts.groupBy(classify_outcome()).count().collect()))

    @property
    def failures(self) -> int:
        """The number of attempts that failed to fetch or save."""
        return self.fetch_failed + self.save_failed

    @property
    def succeeded(self) -> bool:
        """Whether any document landed. Individual failures are expected and left to monitoring."""
        return self.landed > 0

    def require_success(self) -> None:
        """Raise :class:`NoDocumentsLandedError` if nothing landed, to alert the scheduler."""
        if not self.succeeded:
            raise NoDocumentsLandedError(f"Nothing was landed: {self}")


def classify_outcome() -> Column:
    """Classify an attempt as ``landed``, ``fetch_failed`` or ``save_failed``."""
    is_save_error = col("error_message").startswith(service.ERROR_MESSAGES["save"] % "")
    return (
        when(col("success"), "landed")
        .when(is_save_error, "save_failed")
        .otherwise("fetch_failed")
    )


def collect_responses(
    locations: DataFrame,
    collector: str,
    run_time: datetime | None = None,
    service_url: str = service.SERVICE_URL,
    transport: service.Transport = service.http_transport,
    settings: Mapping[str, str] | None = None,
    days: int = service.FORECAST_DAYS,
) -> DataFrame:
    """Send one forecast request per location. All attempts in the run share one timestamp.

    ``settings`` overrides the default variables and units for this run only.
    """
    settings = {**service.REQUEST_SETTINGS, **(settings or {})}
    requests = (
        service.build_forecast_requests(locations, service_url, settings, days)
        .withColumns(
            {"collector": lit(collector), "requested_at": timestamp_literal(run_time)}
        )
        .withColumn("attempt_id", xxhash64("collector", "location", "requested_at"))
    )
    return service.fetch(requests, transport).select(*RESPONSES_SCHEMA.names, "url")


def ingest(
    responses: DataFrame,
    landing_root: str,
    audit_table: Table,
    service_url: str = service.SERVICE_URL,
) -> DataFrame:
    """Land successful responses, log every attempt and return the attempts with their outcomes."""
    set_utc_timezone(responses.sparkSession)
    attempts = landing.land_responses(responses, landing_root, service_url)
    audit_log.append(audit_table, attempts)
    return attempts
