"""Storage locations, tables and stage watermarks for one deployment."""

from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, col, lit

from vanehouse import schemas
from vanehouse.functions.paths import fetch_day_of
from vanehouse.functions.times import as_utc
from vanehouse.layers.bronze import get_max_load_timestamp
from vanehouse.layers.series import DAILY, HOURLY, Series
from vanehouse.schemas import DATE, INT, STRING, TIMESTAMP, record
from vanehouse.session import set_utc_timezone, new_work_dir
from vanehouse.sources import folders, landing
from vanehouse.sources.tables import (
    DerivedColumn,
    TableLayout,
    Table,
    partition_by_day,
    partition_by_month,
    partition_by_week,
)

GOLD_STAGE = "gold"
HOURLY_GRAIN_SETTING = "spark.vanehouse.hourlyPartitionGrain"

_UNSETTLED = "unsettled"
_SILVER_LINEAGE = record(
    silver_processing_timestamp=TIMESTAMP, source_file=STRING, position=INT
)

# Each load appends its own files to one partition, so Parquet statistics can skip other loads.
BRONZE = TableLayout(
    schemas.BRONZE_SCHEMA,
    ("source_file",),
    partition_by_week("load_week", "load_timestamp"),
    # Limit memory use: a task reads at least one row group, and a writer buffers one per open file.
    options={"parquet.block.size": str(16 * 2**20)},
    extras=(
        # The raw file content, including undeclared fields. Few jobs read this column.
        DerivedColumn("content", lambda: lit(None).cast(STRING), STRING),
        # These columns enable data skipping when filtering by path or forecast date.
        DerivedColumn("path_day", lambda: fetch_day_of(col("source_file")), STRING),
        DerivedColumn("first_hour", lambda: array_min("raw_data.hourly.time"), STRING),
        DerivedColumn("last_hour", lambda: array_max("raw_data.hourly.time"), STRING),
    ),
)
# One day's seven-day forecasts span at most two weekly partitions.
SILVER_HOURLY = TableLayout(
    record(schemas.SILVER_HOURLY_SCHEMA, _SILVER_LINEAGE, observation_date=DATE),
    tuple(HOURLY.keys),
    partition_by_week("observation_week", "observation_date"),
)
# Daily partitioning creates seven times as many files, but a load rewrites only its forecast days.
_HOURLY_GRAINS = {
    "week": SILVER_HOURLY,
    "day": replace(
        SILVER_HOURLY,
        partitioning=partition_by_day("observation_day", "observation_date"),
    ),
}
SILVER_DAILY = TableLayout(
    record(schemas.SILVER_DAILY_SCHEMA, _SILVER_LINEAGE, ingestion_timestamp=STRING),
    tuple(DAILY.keys),
    partition_by_month("forecast_month", DAILY.time_column),
)
GOLD_DAILY = TableLayout(
    record(schemas.GOLD_DAILY_SCHEMA, gold_processing_timestamp=TIMESTAMP),
    ("location", "observation_date"),
    partition_by_month("observation_month", "observation_date"),
)
GOLD_WEEKLY = TableLayout(
    schemas.GOLD_WEEKLY_SCHEMA,
    ("location", "year", "week_start_date"),
    partition_by_month("week_start_month", "week_start_date"),
)
REJECTS = TableLayout(
    record(schemas.REJECTS_SCHEMA, load_timestamp=TIMESTAMP),
    ("source_file", "series", "position"),
    partition_by_month("load_month", "load_timestamp"),
)


@dataclass(frozen=True)
class Folders:
    """Paths to a deployment's landing folder, audit log and warehouse."""

    landing: str
    audit_log: str
    warehouse: str

    @classmethod
    def under(cls, base_dir: str) -> "Folders":
        """Return the default folder layout under ``base_dir``."""
        return cls(
            f"{base_dir}/landing", f"{base_dir}/audit_log", f"{base_dir}/warehouse"
        )


@dataclass(frozen=True)
class TableNames:
    """Names of the five layer tables. Set ``namespace`` to also register them in the catalog."""

    namespace: str | None = None
    bronze: str = "bronze_forecasts"
    silver_hourly: str = "silver_hourly"
    silver_daily: str = "silver_daily"
    gold_daily: str = "gold_daily"
    gold_weekly: str = "gold_weekly"


class Warehouse:
    """The five layer tables under ``root``, plus quarantine, rejects, archive and withdrawn."""

    def __init__(
        self, spark: SparkSession, root: str, names: TableNames = TableNames()
    ):
        set_utc_timezone(spark)
        self.spark = spark
        self.root = root
        self.names = names
        self.bronze = self._layer(names.bronze, BRONZE)
        self.silver_hourly = self._hourly_layer(names.silver_hourly)
        self.silver_daily = self._layer(names.silver_daily, SILVER_DAILY)
        self.gold_daily = self._layer(names.gold_daily, GOLD_DAILY)
        self.gold_weekly = self._layer(names.gold_weekly, GOLD_WEEKLY)
        self.quarantine = Table(spark, f"{root}/quarantined_files", landing.QUARANTINE)
        self.rejects = Table(spark, f"{root}/silver_rejects", REJECTS)
        self.archive = Table(spark, f"{root}/archived_forecasts", BRONZE)
        self.withdrawn = Table(spark, f"{root}/withdrawn_forecasts", BRONZE)

    def _layer(self, name: str, layout: TableLayout) -> Table:
        catalog_name = self.names.namespace and f"{self.names.namespace}.{name}"
        return Table(self.spark, f"{self.root}/{name}", layout, catalog_name)

    def _hourly_layer(self, name: str) -> Table:
        """Open the table with its existing partition grain, or the configured one if empty."""
        configured_grain = self.spark.conf.get(HOURLY_GRAIN_SETTING, "week")
        tables = {
            grain: self._layer(name, layout) for grain, layout in _HOURLY_GRAINS.items()
        }
        if configured_grain not in tables:
            raise ValueError(
                f"{HOURLY_GRAIN_SETTING} must be one of {list(tables)}, not {configured_grain!r}"
            )
        return next(
            (table for table in tables.values() if table.partitions()),
            tables[configured_grain],
        )

    def silver(self, series: Series) -> Table:
        """Return the silver table for a series."""
        return self.silver_hourly if series is HOURLY else self.silver_daily

    def documents(self, weeks: Collection[str] | None = None) -> DataFrame:
        """Return the documents in bronze and the archive, optionally filtered by load week."""
        bronze_df = self.bronze.read(weeks)
        return (
            bronze_df.union(self.archive.read(weeks))
            if self.archive.partitions()
            else bronze_df
        )

    def loaded_through(self) -> datetime | None:
        """Return the latest load time in :meth:`documents`, read from the newest non-empty week."""
        for week in sorted(
            self.bronze.partitions() | self.archive.partitions(), reverse=True
        ):
            if latest_load_time := get_max_load_timestamp(self.documents([week])):
                return latest_load_time
        return None

    def create(self) -> None:
        """Create the namespace and the layer tables if they don't exist."""
        if self.names.namespace:
            self.spark.sql(
                "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
                {
                    "name": self.names.namespace,
                    "path": folders.get_qualified_path(self.spark, self.root),
                },
            )
        silver_tables = (self.silver_hourly, self.silver_daily)
        gold_tables = (self.gold_daily, self.gold_weekly)
        for table in (self.bronze, *silver_tables, *gold_tables):
            table.create()

    def progress(self, stage: str) -> datetime | None:
        """Return a stage's watermark: the time of the last bronze load it processed.

        None means the stage needs a full refresh: it never ran, was reset, or its last attempt was
        interrupted.
        """
        markers = folders.list_subfolders(self.spark, f"{self.root}/marks/{stage}")
        return (
            datetime.fromisoformat(min(markers))
            if markers and _UNSETTLED not in markers
            else None
        )

    def record(self, stage: str, loaded_through: datetime | None) -> None:
        """Set a stage's watermark, stored as an empty folder's name to prevent partial writes."""
        marker_dir = f"{self.root}/marks/{stage}"
        marker = (
            f"{as_utc(loaded_through):%Y%m%dT%H%M%S.%fZ}"
            if loaded_through
            else _UNSETTLED
        )
        markers = folders.list_subfolders(self.spark, marker_dir)
        if not markers:
            folders.create(self.spark, f"{marker_dir}/{marker}")
        elif marker not in markers:
            folders.rename(
                self.spark, f"{marker_dir}/{markers[0]}", f"{marker_dir}/{marker}"
            )

    @contextmanager
    def advancing(self, stage: str, loaded_through: datetime | None) -> Iterator[None]:
        """Invalidate a stage's watermark during a write, and set it once the write succeeds."""
        self.record(stage, None)
        yield
        self.record(stage, loaded_through)

    @contextmanager
    def revising(self, *stages: str) -> Iterator[None]:
        """Like :meth:`advancing`, but restore each stage's previous watermark on success."""
        with ExitStack() as stack:
            for stage in stages:
                stack.enter_context(self.advancing(stage, self.progress(stage)))
            yield


def create_scratch_warehouse(
    spark: SparkSession, documents: DataFrame | None = None
) -> Warehouse:
    """Create a warehouse in a new work folder, optionally seeding bronze with ``documents``."""
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    if documents is not None:
        # Each task writes the weeks it holds, avoiding a shuffle several times the stored size.
        warehouse.bronze.append(documents, is_clustered=True)
    return warehouse
