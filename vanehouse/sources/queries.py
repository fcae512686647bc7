"""Source and sink jobs that each run against a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vanehouse.data_folder import open_folder
from vanehouse.schemas import FETCH_RESULT_SCHEMA
from vanehouse.session import new_work_dir
from vanehouse.sources import audit_log, bundles, drift, landing, service
from vanehouse.sources.tables import create_work_table

RECORDED_DAY = date(2025, 3, 28)


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a seven-day forecast request for each configured location.

    Locations with invalid coordinates are skipped, since the API would reject them.
    """
    locations_df = open_folder(spark, data_dir).locations
    return service.build_forecast_requests(locations_df).select("location", "url")


def fetch_responses(
    spark: SparkSession, data_dir: str, day: date = RECORDED_DAY
) -> DataFrame:
    """Fetch one response per location, replaying recordings from ``day`` in place of the API.

    Every outcome produces a row. Locations with no recorded response fail with a network error.
    """
    inputs = open_folder(spark, data_dir)
    requests_df = service.with_recorded_responses(
        build_requests(spark, data_dir), inputs.responses, day
    )
    return service.fetch(requests_df, service.recorded_transport).select(
        "location", *FETCH_RESULT_SCHEMA.names
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each API response as a success or a failure, with an error message for failures.

    A valid response is a single JSON object with a ``current`` key. Values are checked downstream.
    """
    classified_df = service.classify_results(open_folder(spark, data_dir).responses)
    return classified_df.select("attempt_id", "location", "success", "error_message")


def write_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid responses to a date-partitioned landing directory and read them back.

    The latest successful response per collector, location and day is kept with its full payload.
    """
    root = new_work_dir(spark, "landing")
    landing.land_responses(open_folder(spark, data_dir).responses, root)
    return landing.parse_envelopes(landing.read_folder(spark, root))


def scan_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landing files with the declared schema and quarantine those that don't conform.

    Returns one row per file, with a document summary if the file is readable.
    """
    root = new_work_dir(spark, "landing")
    landing.restore_files(open_folder(spark, data_dir).landing_files, root)
    quarantine = create_work_table(spark, landing.QUARANTINE)
    parsed_df = landing.scan(landing.read_folder(spark, root, suffix=""), quarantine)
    return parsed_df.select(
        "file_path", "is_readable", *landing.build_summary_columns()
    )


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in the landing files, flagging whether each field is declared.

    A new field, or a new type for an existing field, is an early sign of schema drift in the API.
    """
    return drift.profile_fields(open_folder(spark, data_dir).landing_files)


def read_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every audit log line, flagging malformed and duplicate lines.

    Monitoring counts only the readable, non-duplicate lines as entries.
    """
    quarantine = create_work_table(spark, audit_log.QUARANTINE_LAYOUT)
    parsed_df = audit_log.parse_and_quarantine(
        open_folder(spark, data_dir).audit_lines, quarantine
    )
    return parsed_df.select(
        "log_file",
        "line_no",
        "collector",
        "is_readable",
        "is_repeat",
        *audit_log.ENTRY_COLUMNS
    )


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing files into daily bundles, then read them back and summarize them.

    Bundles retain the full content, even of corrupt files, and are much cheaper to store and scan.
    """
    table = create_work_table(spark, bundles.BUNDLES_LAYOUT)
    table.merge(open_folder(spark, data_dir).landing_files).insert_new()
    return bundles.summarize_bundles(table.read())
