"""Collector fetch reliability metrics, derived from audit log entries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_trunc,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from vanehouse.operators.ordering import with_preceding_sum

# Maps each error type to the prefix of its log message.
ERROR_MESSAGE_PREFIXES = {
    "timeout": "API request timed out",
    "connection": "Network connection failed",
    "http": "HTTP error",
    "invalid_json": "API returned invalid JSON",
    "invalid_structure": "API returned empty",
    "save": "Error saving data",
}


def classify_outcome() -> Column:
    """Classify a log entry as ``success``, a known error type, or ``other``."""
    message = col("error_message")
    error_types = (
        when(message.startswith(prefix), name)
        for name, prefix in ERROR_MESSAGE_PREFIXES.items()
    )
    return coalesce(when(col("success"), "success"), *error_types, lit("other"))


def count_daily_outcomes(entries: DataFrame) -> DataFrame:
    """Count attempts and locations by day and outcome, with each outcome's share of daily attempts."""
    counts = entries.groupBy(
        to_date("logged_at").alias("log_date"), classify_outcome().alias("outcome")
    ).agg(count("*").alias("attempts"), count_distinct("location").alias("locations"))
    day_total = F.sum("attempts").over(Window.partitionBy("log_date"))
    return counts.withColumn("share", col("attempts") / day_total)


def find_missed_days(entries: DataFrame) -> DataFrame:
    """Find the days on which every fetch attempt for a location failed, across all collectors."""
    sort_key = struct("logged_at", "log_file", "line_no")
    return (
        entries.dropna(subset="location")
        .groupBy("location", to_date("logged_at").alias("log_date"))
        .agg(
            bool_or("success").alias("is_covered"),
            count("*").alias("attempts"),
            F.max("logged_at").alias("last_attempt_at"),
            max_by("error_message", sort_key).alias("last_error"),
        )
        .filter(~col("is_covered"))
        .drop("is_covered")
    )


def find_outages(entries: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find runs of consecutive failed fetches per collector and location, with recovery times.

    Runs are identified by the count of preceding successes (gaps and islands). The count is
    computed in one-minute buckets, so a collector stuck in a retry loop doesn't cause task skew.
    """
    partition_keys = ["collector", "location"]
    sort_keys = ["logged_at", "log_file", "line_no"]
    success = col("success")
    logged_at = col("logged_at")
    entries_with_run_id = with_preceding_sum(
        entries.filter(col("location").isNotNull()).drop("file_path"),
        partition_keys,
        sort_keys,
        period=date_trunc("minute", logged_at),
        value=success.cast("int"),
        name="run",
    )
    runs = entries_with_run_id.groupBy(*partition_keys, "run").agg(
        F.min(when(~success, logged_at)).alias("first_failed_at"),
        F.max(when(~success, logged_at)).alias("last_failed_at"),
        count_if(~success).alias("failures"),
        max_by("error_message", when(~success, struct(*sort_keys))).alias("last_error"),
        F.max(when(success, logged_at)).alias("recovered_at"),
    )
    outages = with_preceding_sum(
        runs.filter(col("failures") >= min_failures),
        partition_keys,
        ["run"],
        period=date_trunc("minute", "first_failed_at"),
        value=lit(1),
        name="earlier",
    )
    outage_number = (col("earlier") + 1).cast("int").alias("outage_number")
    return outages.select(
        *partition_keys, outage_number, *runs.drop(*partition_keys, "run").columns
    )
