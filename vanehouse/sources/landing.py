"""Read and write the landing directory: one JSON document per collector, location and day."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    format_string,
    json_object_keys,
    lit,
    octet_length,
    row_number,
    struct,
    to_json,
    when,
)

from vanehouse import schemas
from vanehouse.functions.json_text import parse_object
from vanehouse.functions.paths import document_path, is_fetched_since
from vanehouse.functions.times import instant_text
from vanehouse.operators.joins import prepare_lookup
from vanehouse.session import materialize_with
from vanehouse.sources import files, service
from vanehouse.sources.tables import TableLayout, Table, partition_by_month

_LOGGER = logging.getLogger(__name__)

INGESTION_VERSION = "1.0"
SUFFIX = ".json"

QUARANTINE = TableLayout(
    schemas.LANDING_FILES_SCHEMA,
    ("file_path", "modified_at"),
    partition_by_month("arrival_month", "modified_at"),
)


def land_responses(
    responses_df: DataFrame, root: str, service_url: str = service.SERVICE_URL
) -> DataFrame:
    """Validate responses, write the valid ones as documents, and return each attempt's outcome.

    Only the latest successful response per collector, location and day is written. If that write
    fails, all attempts for the document are marked as failed.
    """
    path = document_path(col("collector"), col("location"), col("requested_at"))
    order_cols = (
        desc_nulls_last(name) for name in ("success", "requested_at", "attempt_id")
    )
    is_latest = (
        row_number().over(Window.partitionBy("file_path").orderBy(*order_cols)) == 1
    )
    # Response bodies are shuffled only once: the same task deduplicates and writes each path.
    documents_df = (
        service.classify_results(
            _repartition_by_path(responses_df.withColumn("file_path", path), "body")
        )
        .withColumn(
            "content", when(col("success") & is_latest, _build_envelope(service_url))
        )
        .select(
            *schemas.ATTEMPT_SCHEMA.names,
            "success",
            "error_message",
            "file_path",
            "content",
        )
    )
    attempts_df, (total_count, valid_count, write_error_count) = materialize_with(
        files.write_files(documents_df, root),
        struct(count("*"), count_if("success"), count("write_error")),
    )
    _LOGGER.info(
        "%d of %d responses are good; %d documents weren't saved",
        valid_count,
        total_count,
        write_error_count,
    )
    if write_error_count:
        write_errors_df = prepare_lookup(
            attempts_df.select("file_path", "write_error").dropna()
        )
        attempts_df = attempts_df.drop("write_error").join(
            write_errors_df, "file_path", "left"
        )

    is_saved = col("success") & col("write_error").isNull()
    save_error = format_string(service.ERROR_MESSAGES["save"], "write_error")
    return attempts_df.select(
        "attempt_id",
        "collector",
        instant_text(col("requested_at")).alias("timestamp"),
        "location",
        is_saved.alias("success"),
        when(is_saved, col("file_path")).alias("file_path"),
        when(~is_saved, coalesce("error_message", save_error)).alias("error_message"),
    )


def _repartition_by_path(df: DataFrame, content_col: str) -> DataFrame:
    workload = df.agg(files.estimate_workload(octet_length(content_col))).first()[0]
    return df.repartition(files.get_task_count(df.sparkSession, workload), "file_path")


def _build_envelope(service_url: str) -> Column:
    metadata = struct(
        instant_text(col("requested_at")).alias("ingestion_timestamp"),
        lit(service_url).alias("source_api"),
        "location",
        "latitude",
        "longitude",
        lit(INGESTION_VERSION).alias("ingestion_version"),
    )
    # Embed the body as raw text to preserve the payload exactly as it was received.
    metadata_json = to_json(metadata, {"ignoreNullFields": "false"})
    return format_string('{"metadata":%s,"raw_data":%s}', metadata_json, "body")


def restore_files(landing_df: DataFrame, root: str) -> None:
    """Restore files stored as rows, such as those in a bundle, to a landing directory."""
    write_errors_df = files.write_files(
        _repartition_by_path(landing_df, "content"), root
    ).dropna(subset="write_error")
    error_count, sample_error = write_errors_df.agg(
        count("*"), F.min("write_error")
    ).first()
    if error_count:
        raise OSError(
            f"{error_count} files could not be restored, for example: {sample_error}"
        )


def list_folder(
    spark: SparkSession, root: str, suffix: str = SUFFIX, since: date | None = None
) -> DataFrame:
    """List the landing files, parallelizing by collector and then by day.

    If ``since`` is given, directories for earlier days are pruned.
    """
    date_filter = is_fetched_since(col("file_path"), since)
    return files.list_files(
        spark, root, suffix, spread_at=(".*", "day=.*"), where=date_filter
    )


def read_folder(spark: SparkSession, root: str, suffix: str = SUFFIX) -> DataFrame:
    """Read ``file_path``, ``modified_at`` and ``content`` of all landing files, even empty ones."""
    return files.read_files(list_folder(spark, root, suffix), root)


def stream_folder(spark: SparkSession, root: str, suffix: str = SUFFIX) -> DataFrame:
    """Return a polling stream that emits one ``root`` and ``suffix`` row per micro-batch.

    The consumer lists the directory on the executors and finds new files by checking the stored
    tables. Spark's file source would list and track every path on the driver. It would also skip
    empty files and ``_``-prefixed directories, and never reprocess a partially written file.
    """
    trigger_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return trigger_df.select(lit(root).alias("root"), lit(suffix).alias("suffix"))


def parse_documents(landing_df: DataFrame) -> DataFrame:
    """Parse ``metadata`` and ``raw_data`` (null for malformed files) and add ``is_readable``."""
    parsed_df = landing_df.withColumn(
        "document", parse_object(col("content"), schemas.DOCUMENT_SCHEMA)
    )
    is_readable = col("document").isNotNull()
    return parsed_df.select(
        "file_path",
        "modified_at",
        is_readable.alias("is_readable"),
        "document.*",
        "content",
    )


def scan(landing_df: DataFrame, quarantine: Table) -> DataFrame:
    """Materialize :func:`parse_documents` output and quarantine each malformed file version."""
    is_malformed = ~col("is_readable")
    partitions_agg = quarantine.layout.partitioning.values(is_malformed)
    parsed_df, (total_count, malformed_count, partitions) = materialize_with(
        parse_documents(landing_df),
        struct(count("*"), count_if(is_malformed), partitions_agg),
    )
    _LOGGER.info(
        "Read %d files, of which %d are unreadable", total_count, malformed_count
    )
    if malformed_count:
        quarantine.merge(parsed_df.filter(is_malformed), set(partitions)).insert_new()
    return parsed_df


def parse_envelopes(landing_df: DataFrame) -> DataFrame:
    """Parse the document envelopes, leaving the payload as a JSON string in ``raw_data``."""
    envelope_schema = schemas.record(metadata=schemas.METADATA, raw_data=schemas.STRING)
    parsed_df = landing_df.select(
        "file_path", parse_object(col("content"), envelope_schema).alias("document")
    )
    payload_keys = array_distinct(json_object_keys("document.raw_data"))
    return parsed_df.select(
        "file_path",
        "document.metadata.*",
        "document.raw_data",
        array_size(payload_keys).alias("payload_keys"),
    )


def build_summary_columns() -> list[Column]:
    """Return the column expressions that summarize a parsed document."""
    return [
        col("metadata.location"),
        col("metadata.ingestion_timestamp"),
        col("raw_data.current.temperature_2m").alias("current_temperature"),
        array_size("raw_data.hourly.time").alias("hourly_times"),
        array_size("raw_data.daily.time").alias("daily_times"),
        array_max("raw_data.hourly.temperature_2m").alias("max_hourly_temperature"),
    ]
