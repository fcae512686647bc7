"""Monitoring jobs that run against an installation or a folder of input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from vanehouse.data_folder import open_folder
from vanehouse.layers.bronze import split_by_load_time
from vanehouse.layers.gold import build_daily_summaries
from vanehouse.layers.series import HOURLY
from vanehouse.layers.silver import get_latest_reports
from vanehouse.layers.spans import reports
from vanehouse.monitoring import capacity, coverage, fetches, files, history, quality
from vanehouse.sources import audit_log
from vanehouse.sources.tables import create_work_table

LAST_PUBLISHED = datetime(2025, 3, 10, tzinfo=UTC)


def ingestion_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily fetch attempts by outcome and error type.

    The error type distinguishes network, service and storage failures.
    """
    return fetches.count_daily_outcomes(
        audit_log.entries(open_folder(spark, data_dir).audit_lines)
    )


def ingestion_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive fetch failures per collector and location, with their recovery times.

    A single failure does not count as an outage. A null ``recovered_at`` marks an ongoing outage.
    """
    return fetches.find_outages(
        audit_log.entries(open_folder(spark, data_dir).audit_lines)
    )


def missed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the locations and days for which all attempts failed across all collectors.

    Forecasts cannot be backfilled, so today's rows must be retried before midnight.
    """
    return fetches.find_missed_days(
        audit_log.entries(open_folder(spark, data_dir).audit_lines)
    )


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the audit log, landing folder and bronze to find lost, waiting and unlogged files.

    Returns one row per path found in any of the three. A path found only in the log is lost.
    """
    data = open_folder(spark, data_dir)
    return files.reconcile(
        audit_log.entries(data.audit_lines), data.landing_listing, data.bronze
    )


def unloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files whose content has not been loaded into bronze.

    The next load attempts ``new`` files but skips ``relanded`` ones, whose path is already loaded.
    """
    data = open_folder(spark, data_dir)
    return files.find_unloaded_files(data.landing_listing, data.bronze)


def bronze_lineage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze row count and the lineage of five documents, to spot-check a load."""
    return files.sample_lineage(open_folder(spark, data_dir).bronze)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate documents loaded under different paths, which merging on the path misses.

    Each duplicate references the document that was loaded first. Duplicates do not affect silver,
    but they are double-counted in all revision history statistics.
    """
    return files.copies(open_folder(spark, data_dir).bronze)


def fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a location has no documents in bronze.

    During a gap silver holds older forecasts, and after six days it holds none.
    """
    return coverage.find_coverage_gaps(open_folder(spark, data_dir).bronze)


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fetch-to-load latency of each day's documents.

    A late file overwrites newer days in daily silver and makes a merge rewrite older partitions.
    """
    return coverage.compute_load_delays(open_folder(spark, data_dir).bronze)


def location_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify locations as fresh, stale or never loaded, and flag loaded names that are unlisted.

    A location is stale once it is more than a day behind the table's latest load.
    """
    data = open_folder(spark, data_dir)
    return coverage.check_freshness(data.bronze, data.locations)


def misspelt_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unlisted location names in documents and readings to the configured names.

    The pipeline matches names exactly, so a variant splits a location's history until the
    producer is fixed.
    """
    data = open_folder(spark, data_dir)
    return coverage.find_unlisted_names(data.bronze, data.readings, data.locations)


def quality_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the pass rates of five expectations on each day's hourly values.

    Superseded reports are included, so a bad load stays visible after later loads overwrite it.
    """
    data = open_folder(spark, data_dir)
    table = create_work_table(spark, quality.EXPECTATION_RESULTS)
    table.replace(quality.check_expectations(reports(data.spans), data.weather_codes))
    return table.rows()


def daily_hourly_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the service's daily values with aggregates of its hourly values.

    They differ when hourly values were invalid or the two tables used different source documents.
    """
    data = open_folder(spark, data_dir)
    return quality.compare_series(data.gold_daily, data.silver_daily)


def gold_restatements(
    spark: SparkSession, data_dir: str, since: datetime = LAST_PUBLISHED
) -> DataFrame:
    """Find the daily summaries added, removed or changed by loads after ``since``.

    Both old and new values are returned for consumers that have already used the old ones.
    """
    data = open_folder(spark, data_dir)
    bronze_as_of, _ = split_by_load_time(data.bronze, since)
    return history.find_restatements(
        build_daily_summaries(get_latest_reports(bronze_as_of, HOURLY)), data.gold_daily
    )


def layer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze, silver and gold row counts after each day's load.

    A location fetched daily adds 24 hours and one day per load; any other growth is anomalous.
    """
    return history.row_counts_by_load(open_folder(spark, data_dir).bronze)


def superseded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current silver rows per source document and identify candidates for archiving.

    Removing superseded documents leaves silver unchanged but alters historical snapshots.
    """
    data = open_folder(spark, data_dir)
    return history.count_silver_rows_per_document(
        data.bronze, data.silver_hourly, data.silver_daily
    )


def approx_distinct_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct location-hours loaded per day and week, using stored daily sketches.

    This is the source row count of a daily or weekly silver merge.
    """
    table = create_work_table(spark, capacity.HOUR_SKETCHES)
    table.replace(
        capacity.build_hour_sketches(reports(open_folder(spark, data_dir).spans))
    )
    return capacity.estimate_distinct_hours(table.read())


def approx_busiest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations polled far more often than the rest, which become hot keys in joins."""
    return capacity.find_frequent_locations(open_folder(spark, data_dir).readings)
