"""Monitor collector failures from the audit log stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sha2, unhex, when
from pyspark.sql.streaming import StreamingQuery

from vanehouse.operators.joins import prepare_lookup
from vanehouse.schemas import BINARY, BOOLEAN, DATE, LONG, STRING, TIMESTAMP, record
from vanehouse.sources import audit_log
from vanehouse.sources.tables import (
    TableLayout,
    Table,
    partition_by_day,
    partition_by_month,
)
from vanehouse.streaming.runner import StreamRunner

# Duplicate lines share a timestamp, so deduplication only needs to check one daily partition.
SEEN_ENTRIES_LAYOUT = TableLayout(
    record(
        log_file=STRING,
        digest=BINARY,
        collector=STRING,
        logged_at=TIMESTAMP,
        success=BOOLEAN,
    ),
    keys=("log_file", "digest"),
    partitioning=partition_by_day("log_date", "logged_at"),
)
COLLECTOR_STATUS_LAYOUT = TableLayout(
    record(
        collector=STRING,
        log_date=DATE,
        attempts=LONG,
        failures=LONG,
        last_success_at=TIMESTAMP,
        is_failing=BOOLEAN,
    ),
    keys=("collector", "log_date"),
    partitioning=partition_by_month("log_month", "log_date"),
)


def watch_failures(
    lines: DataFrame, seen: Table, status: Table, runner: StreamRunner
) -> StreamingQuery:
    """Maintain daily counts per collector in ``status``, flagging days when most fetches fail.

    The query is stateless. Deduplicated entries are stored in ``seen``, and each micro-batch
    recomputes the counts for the (collector, date) pairs it contains.
    """
    keys = list(COLLECTOR_STATUS_LAYOUT.keys)
    success = col("success")

    def process_batch(batch_df: DataFrame) -> None:
        batch_merge = seen.merge(batch_df.distinct())
        partitions = batch_merge.stage()
        batch_merge.insert_new()
        batch_keys = (
            SEEN_ENTRIES_LAYOUT.partitioning.added_to(batch_merge.source)
            .select(*keys)
            .distinct()
        )
        daily_counts = (
            seen.read(partitions)
            .join(prepare_lookup(batch_keys), keys, "left_semi")
            .groupBy(*keys)
            .agg(
                count("*").alias("attempts"),
                count_if(~success).alias("failures"),
                F.max(when(success, col("logged_at"))).alias("last_success_at"),
            )
            .withColumn("is_failing", col("failures") * 2 > col("attempts"))
        )
        status.merge(daily_counts).upsert()

    entries = audit_log.parse_lines(lines).filter("is_readable")
    entries = entries.withColumn("digest", unhex(sha2("line_text", 256)))
    return runner.start(
        entries.select(*SEEN_ENTRIES_LAYOUT.schema.names), process_batch
    )
