"""Spark session configuration and materialization of intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from vanehouse.sources import folders

# Only the time zone affects results. The rest is tuning that an external session may not have.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each document has about 1,000 values, so a small batch fills the CPU cache and even a
    # small file is worth splitting across several tasks.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.files.openCostInBytes": "1m",
    # Stages share much of their generated code, but it exceeds the default cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site of every column expression takes longer than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}
# Shuffle files are no longer needed once a step's output is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Each task holds several off-heap copies of an Arrow batch (64 MB each by default).
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"
# Sorting forecasts takes nearly 20x their on-disk size, and the default input split is 128 MB.
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SPLIT_SIZE = "16m"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the project defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("vanehouse")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def set_utc_timezone(spark: SparkSession) -> None:
    """Set the session time zone to UTC so that DST can't shift forecast wall-clock times."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Use a small Arrow batch size unless the session already configures one."""
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_SIZE))


def set_default_split_size(spark: SparkSession) -> None:
    """Use a small input split size unless the session already configures one."""
    spark.conf.set(_SPLIT_SETTING, spark.conf.get(_SPLIT_SETTING, _SPLIT_SIZE))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; that one gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="vanehouse-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output path."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that they survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with(rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """:func:`materialize` the rows and compute one small aggregate in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so that downstream plans have accurate size statistics.

    A checkpoint inherits its plan's size estimate, which grows without bound in iterative joins.
    """
    return _write_and_read(rows, new_work_dir(rows.sparkSession, "step"))


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """Context manager that stores intermediate results in directories deleted on exit.

    The job's result must not depend on them, so finish with :func:`materialize_as_parquet`.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._release(keep=0)

    def folder(self, prefix: str) -> str:
        """Return a unique directory path and register it for cleanup on exit."""
        self._made.append(new_work_dir(self._spark, prefix))
        return self._made[-1]

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in a scratch directory that is deleted on exit."""
        return _write_and_read(rows, self.folder("step"))

    def replace(self, rows: DataFrame) -> DataFrame:
        """:meth:`store` the rows, then delete all earlier scratch directories."""
        materialized_df = self.store(rows)
        self._release(keep=1)
        return materialized_df

    def _release(self, keep: int) -> None:
        while len(self._made) > keep:
            filesystem, path = folders.resolve_hadoop_path(
                self._spark, self._made.pop(0)
            )
            filesystem.delete(path, True)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
