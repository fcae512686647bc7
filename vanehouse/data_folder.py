"""Data sources for queries: a directory of input tables or an installation's home directory."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vanehouse import schemas
from vanehouse.layers import gold, observations, silver, spans
from vanehouse.layers.bronze import filter_by_load_time
from vanehouse.layers.series import DAILY, HOURLY
from vanehouse.plans.warehouse import Folders, TableNames, Warehouse
from vanehouse.session import set_utc_timezone
from vanehouse.sources import audit_log, folders, landing


class DataFolder:
    """Lazy DataFrames over ``{path}/{table}.parquet``. Derived layers are not materialized."""

    def __init__(self, spark: SparkSession, path: str):
        set_utc_timezone(spark)
        self.spark = spark
        self.path = path

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}.parquet")

    @cached_property
    def locations(self) -> DataFrame:
        """Configured locations."""
        return self._read("locations", schemas.LOCATIONS_SCHEMA)

    @cached_property
    def weather_codes(self) -> DataFrame:
        """Lookup table with the label and family of each weather code."""
        return self._read("weather_codes", schemas.WEATHER_CODES_SCHEMA)

    @cached_property
    def responses(self) -> DataFrame:
        """API responses, one row per request attempt."""
        return self._read("api_responses", schemas.RESPONSES_SCHEMA)

    @cached_property
    def landing_files(self) -> DataFrame:
        """Contents of the landing directory, one row per file."""
        return self._read("landing_files", schemas.LANDING_FILES_SCHEMA)

    @cached_property
    def landing_listing(self) -> DataFrame:
        """Path and timestamp of each landing file, without its content."""
        return self.landing_files.drop("content")

    @cached_property
    def audit_lines(self) -> DataFrame:
        """Audit log, one row per line."""
        return self._read("audit_lines", schemas.AUDIT_LINES_SCHEMA)

    @cached_property
    def readings(self) -> DataFrame:
        """Polled readings of current weather conditions."""
        return self._read("current_readings", schemas.READINGS_SCHEMA)

    @cached_property
    def bronze(self) -> DataFrame:
        """Raw forecast documents loaded into bronze."""
        return self._read("bronze_forecasts", schemas.BRONZE_SCHEMA)

    @cached_property
    def spans(self) -> DataFrame:
        """Full history of loaded hourly forecasts, packed into daily spans."""
        return spans.cut(self.bronze)

    @cached_property
    def daily_reports(self) -> DataFrame:
        """Full history of loaded daily forecasts."""
        return spans.daily_reports(self.bronze)

    @cached_property
    def silver_hourly(self) -> DataFrame:
        """Latest forecast per location and hour."""
        return silver.get_latest_reports(self.bronze, HOURLY)

    @cached_property
    def silver_daily(self) -> DataFrame:
        """Most recently loaded forecast per location and day."""
        return silver.get_latest_reports(self.bronze, DAILY)

    @cached_property
    def gold_daily(self) -> DataFrame:
        """Daily summaries per location."""
        return gold.build_daily_summaries(self.silver_hourly)

    @cached_property
    def gold_weekly(self) -> DataFrame:
        """Weekly summaries per location."""
        return gold.build_weekly_summaries(self.gold_daily)

    @cached_property
    def observed_hours(self) -> DataFrame:
        """One observation per location and hour."""
        return observations.observed_hours(self.readings)

    def layers(self) -> dict[str, DataFrame]:
        """Return the five layers, keyed by SQL table name."""
        table_names = TableNames()
        return {
            table_names.bronze: self.bronze,
            table_names.silver_hourly: self.silver_hourly,
            table_names.silver_daily: self.silver_daily,
            table_names.gold_daily: self.gold_daily,
            table_names.gold_weekly: self.gold_weekly,
        }

    def as_of(self, timestamp: datetime) -> "DataFolder":
        """Return a snapshot of the layers as of ``timestamp``.

        All documents are retained, so any historical state can be rebuilt.
        """
        snapshot = DataFolder(self.spark, self.path)
        snapshot.bronze = filter_by_load_time(self._ever_loaded(), through=timestamp)
        return snapshot

    def _ever_loaded(self) -> DataFrame:
        return self.bronze


class Installation(DataFolder):
    """A deployed pipeline's home directory. Landing files, logs and layers are read from storage.

    Other tables, such as ``locations.parquet``, are stored directly in the home directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.folders = Folders.under(path)
        self.warehouse = Warehouse(spark, self.folders.warehouse)

    def _ever_loaded(self) -> DataFrame:
        return self.warehouse.documents()

    @cached_property
    def landing_files(self) -> DataFrame:
        return landing.read_folder(self.spark, self.folders.landing)

    @cached_property
    def landing_listing(self) -> DataFrame:
        return landing.list_folder(self.spark, self.folders.landing)

    @cached_property
    def audit_lines(self) -> DataFrame:
        return audit_log.read_lines(self.spark, self.folders.audit_log)

    @cached_property
    def bronze(self) -> DataFrame:
        return self.warehouse.bronze.read()

    @cached_property
    def silver_hourly(self) -> DataFrame:
        return self.warehouse.silver_hourly.rows()

    @cached_property
    def silver_daily(self) -> DataFrame:
        return self.warehouse.silver_daily.rows()

    @cached_property
    def gold_daily(self) -> DataFrame:
        return self.warehouse.gold_daily.rows()

    @cached_property
    def gold_weekly(self) -> DataFrame:
        return self.warehouse.gold_weekly.rows()


def open_folder(spark: SparkSession, path: str) -> DataFolder:
    """Open ``path`` as an :class:`Installation` if it has a warehouse, else as input tables."""
    has_warehouse = folders.exists(spark, Folders.under(path).warehouse)
    return Installation(spark, path) if has_warehouse else DataFolder(spark, path)
