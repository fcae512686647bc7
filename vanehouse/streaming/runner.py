"""Start streaming queries that write their micro-batches with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vanehouse.session import overridden, set_utc_timezone


@dataclass(frozen=True)
class StreamRunner:
    """The checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` (e.g. ``"1 minute"``), the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, df: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Start a streaming query that calls ``process_batch`` on each micro-batch."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Streaming may disable adaptive query execution, but the merges need it to handle skew.
            with overridden(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                process_batch(batch_df)

        set_utc_timezone(df.sparkSession)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )
        return writer.foreachBatch(write_batch).start()
