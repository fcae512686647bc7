"""Read and write the audit log, which has one JSON line per forecast fetch attempt."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get_json_object,
    lit,
    monotonically_increasing_id,
    schema_of_variant,
    struct,
    when,
)

from vanehouse.functions.json_text import parse_object
from vanehouse.functions.paths import extract_collector, extract_log_month, log_path
from vanehouse.functions.times import parse_instant
from vanehouse.operators.joins import prepare_lookup
from vanehouse.operators.ordering import with_preceding_sum
from vanehouse.schemas import AUDIT_LINES_SCHEMA, BOOLEAN, LONG, STRING, VARIANT, record
from vanehouse.session import materialize
from vanehouse.sources.tables import TableLayout, Partitioning, Table, partition_by_day

_LOGGER = logging.getLogger(__name__)

AUDIT_LOG_LAYOUT = TableLayout(
    record(
        attempt_id=LONG,
        collector=STRING,
        timestamp=STRING,
        location=STRING,
        success=BOOLEAN,
        file_path=STRING,
        error_message=STRING,
    ),
    keys=("timestamp", "attempt_id"),
    partitioning=partition_by_day("log_date", "timestamp"),
    format="json",
    options={"ignoreNullFields": "false"},
)

QUARANTINE_LAYOUT = TableLayout(
    AUDIT_LINES_SCHEMA,
    keys=("log_file", "line_no"),
    partitioning=Partitioning(
        "log_month", lambda: extract_log_month(col("log_file")), STRING
    ),
)

# Parse these as variants, because a string field would coerce numbers and objects to text.
_TEXT_FIELDS = ("location", "file_path", "error_message")
_LINE_SCHEMA = record(
    timestamp=STRING, success=BOOLEAN, **dict.fromkeys(_TEXT_FIELDS, VARIANT)
)
ENTRY_COLUMNS = ("logged_at", "location", "success", "file_path", "error_message")


def append(log_table: Table, attempts_df: DataFrame) -> bool:
    """Log the attempts and return whether the write succeeded. Failure must not abort ingestion."""
    try:
        log_table.append(attempts_df)
    except (PySparkException, Py4JJavaError):
        _LOGGER.warning(
            "The audit log at %s could not be written", log_table.path, exc_info=True
        )
        return False
    return True


def read_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the output of :func:`append` as ``log_file``, ``line_no`` and ``line_text``.

    Lines are grouped into one logical log per collector and day, and numbered in write order.
    """
    raw_df = spark.read.option("basePath", log_dir).text(log_dir)
    collector = coalesce(get_json_object("value", "$.collector"), lit("unknown"))
    order_fields = ("file_modification_time", "file_name", "file_block_start")
    lines_df = raw_df.select(
        log_path(collector, col("log_date")).alias("log_file"),
        col("value").alias("line_text"),
        struct(*(f"_metadata.{name}" for name in order_fields)).alias("block"),
        monotonically_increasing_id().alias("place"),
    )
    indexed_df = with_preceding_sum(
        lines_df, ["log_file"], ["place"], col("block"), lit(1), "before"
    )
    line_no = (col("before") + 1).cast("int")
    return indexed_df.select("log_file", line_no.alias("line_no"), "line_text")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``collector``, ``is_readable`` and the entry columns (null for malformed lines)."""
    line = col("_line")
    fields = {
        "logged_at": parse_instant(line["timestamp"]),
        "success": line["success"],
        **{name: line[name].cast("string") for name in _TEXT_FIELDS},
    }
    is_readable = fields["logged_at"].isNotNull() & fields["success"].isNotNull()
    for name in _TEXT_FIELDS:
        is_readable &= _is_text_or_null(line[name])
    return (
        lines_df.withColumn("_line", parse_object(col("line_text"), _LINE_SCHEMA))
        .withColumns(
            {
                "collector": extract_collector(col("log_file")),
                "is_readable": is_readable,
            }
        )
        .withColumns(
            {name: when(col("is_readable"), fields[name]) for name in ENTRY_COLUMNS}
        )
        .drop("_line")
    )


def _is_text_or_null(variant: Column) -> Column:
    return variant.isNull() | schema_of_variant(variant).isin("STRING", "VOID")


def parse_and_quarantine(lines_df: DataFrame, quarantine: Table) -> DataFrame:
    """Run :func:`parse_lines`, quarantine malformed lines and flag duplicates as ``is_repeat``."""
    parsed_df = materialize(parse_lines(lines_df))
    quarantine.merge(parsed_df.filter(~col("is_readable"))).insert_new()
    duplicates_df = prepare_lookup(
        lines_df.groupBy("log_file", "line_text")
        .agg(F.min("line_no").alias("_first"), count("*").alias("_copies"))
        .filter(col("_copies") > 1)
    )
    return (
        parsed_df.join(duplicates_df, ["log_file", "line_text"], "left")
        .withColumn("is_repeat", col("line_no") > coalesce("_first", "line_no"))
        .drop("_first", "_copies")
    )


def entries(lines_df: DataFrame) -> DataFrame:
    """Return the valid log entries, deduplicated by log file and line text."""
    deduplicated_df = lines_df.groupBy("log_file", "line_text").agg(
        F.min("line_no").alias("line_no")
    )
    valid_df = parse_lines(deduplicated_df).filter("is_readable")
    return valid_df.select("log_file", "line_no", "collector", *ENTRY_COLUMNS)
