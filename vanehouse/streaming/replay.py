"""Replay historical data through a streaming job, for an initial backfill or to test a change."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from vanehouse.session import ScratchSpace
from vanehouse.sources import landing
from vanehouse.streaming.runner import StreamRunner


@dataclass(frozen=True)
class ReplayInput:
    """Historical rows and the timestamp or numeric column that defines their arrival order."""

    rows: DataFrame
    arrival: str

    def halves(self) -> tuple[DataFrame, DataFrame]:
        """Split the rows at the approximate median of the arrival column."""
        arrival = col(self.arrival).cast("long")
        median = self.rows.agg(percentile_approx(arrival, 0.5, 100)).first()[0]
        is_after_median = (arrival > lit(median)).eqNullSafe(True)
        return self.rows.filter(~is_after_median), self.rows.filter(is_after_median)


def replay(job: Callable[..., StreamingQuery], *inputs: ReplayInput) -> None:
    """Replay ``inputs`` through ``job(*streams, runner=...)`` and block until it finishes.

    Rows are written as files in two chunks. The job stops after the first and resumes from its
    checkpoint for the second, simulating two scheduled runs.
    """
    spark = inputs[0].rows.sparkSession
    with ScratchSpace(spark) as scratch:
        runner = StreamRunner(scratch.folder("checkpoint"))
        input_dirs = [scratch.folder("inbox") for _ in inputs]
        for chunks in zip(*(replay_input.halves() for replay_input in inputs)):
            streams = []
            for chunk, input_dir in zip(chunks, input_dirs):
                chunk.write.mode("append").parquet(input_dir)
                streams.append(spark.readStream.schema(chunk.schema).parquet(input_dir))
            job(*streams, runner=runner).awaitTermination()


def replay_landing(
    job: Callable[..., StreamingQuery], landing_files: DataFrame
) -> None:
    """Like :func:`replay`, but write the rows as JSON files to a directory the job monitors."""
    spark = landing_files.sparkSession
    with ScratchSpace(spark) as scratch:
        runner = StreamRunner(scratch.folder("checkpoint"))
        landing_dir = scratch.folder("landing")
        for chunk in ReplayInput(landing_files, "modified_at").halves():
            landing.restore_files(chunk, landing_dir)
            job(
                landing.stream_folder(spark, landing_dir, suffix=""), runner=runner
            ).awaitTermination()
