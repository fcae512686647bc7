"""Standard reports. Sorted reports number rows in ``report_order`` with deterministic tie-breaks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from vanehouse.layers.series import DAILY, DAY_KEYS, HOURLY
from vanehouse.operators.ordering import number_rows, get_top_rows
from vanehouse.operators.versions import get_latest_per_key
from vanehouse.schemas import CURRENT_BLOCK

ORDER_COLUMN = "report_order"
_TEMP_CHANGE_COLUMN = "temp_change_from_prev_day"


def sorted_summaries(gold_daily: DataFrame) -> DataFrame:
    """Return all daily summaries in date order."""
    df = gold_daily.select(
        *DAY_KEYS,
        "avg_temperature",
        "min_temperature",
        "max_temperature",
        "avg_humidity",
        "min_humidity",
        "max_humidity",
        "total_precipitation",
        "num_observations",
    )
    return number_rows(df, ["observation_date", "location"], ORDER_COLUMN)


def latest_observations(silver_hourly: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest ``count`` hourly forecast rows, including invalid ones."""
    df = silver_hourly.select(
        *HOURLY.keys,
        "temperature_fahrenheit",
        "humidity_percent",
        "precipitation_inches",
        "is_valid_temperature",
    )
    return get_top_rows(df, [desc(HOURLY.time_column), "location"], count, ORDER_COLUMN)


def get_daily_forecasts(silver_daily: DataFrame) -> DataFrame:
    """Return the daily forecasts as reported by the service, in date order."""
    df = silver_daily.select(
        *DAILY.keys,
        "max_temperature_fahrenheit",
        "min_temperature_fahrenheit",
        "total_precipitation_inches",
    )
    return number_rows(df, [DAILY.time_column, "location"], ORDER_COLUMN)


def hottest_days(gold_daily: DataFrame, count: int = 3) -> DataFrame:
    """Return the top ``count`` days by maximum temperature across all locations."""
    df = gold_daily.select(
        *DAY_KEYS,
        "avg_temperature",
        "max_temperature",
        "temperature_category",
        "is_hot_day",
    )
    return get_top_rows(df, [desc("max_temperature"), *DAY_KEYS], count, ORDER_COLUMN)


def biggest_changes(gold_daily: DataFrame, count: int = 3) -> DataFrame:
    """Return the top ``count`` days by absolute day-over-day change in average temperature."""
    df = gold_daily.select(
        *DAY_KEYS, "day_number", "avg_temperature", _TEMP_CHANGE_COLUMN
    ).dropna(subset=_TEMP_CHANGE_COLUMN)
    return get_top_rows(
        df, [F.abs(_TEMP_CHANGE_COLUMN).desc(), *DAY_KEYS], count, ORDER_COLUMN
    )


def temperature_swings(gold_daily: DataFrame) -> DataFrame:
    """Rank days by absolute change in average temperature, excluding each location's first day."""
    df = gold_daily.select(*DAY_KEYS, "temperature_range", _TEMP_CHANGE_COLUMN).dropna(
        subset=_TEMP_CHANGE_COLUMN
    )
    return number_rows(df, [F.abs(_TEMP_CHANGE_COLUMN).desc(), *DAY_KEYS], ORDER_COLUMN)


def rainy_days(gold_daily: DataFrame) -> DataFrame:
    """Return all rainy days, wettest first."""
    df = gold_daily.filter("is_rainy_day").select(
        *DAY_KEYS, "total_precipitation", "avg_temperature", "avg_humidity"
    )
    return number_rows(df, [desc("total_precipitation"), *DAY_KEYS], ORDER_COLUMN)


def weekly_report(gold_weekly: DataFrame) -> DataFrame:
    """Return the weekly summaries in chronological order."""
    df = gold_weekly.select(
        "location",
        "year",
        "week_start_date",
        "weekly_avg_temperature",
        "weekly_min_temperature",
        "weekly_max_temperature",
        "weekly_total_precipitation",
    )
    return number_rows(df, ["week_start_date", "location", "year"], ORDER_COLUMN)


def current_conditions(bronze: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Return each location's latest non-empty ``current`` block, with its weather code label."""
    measures = CURRENT_BLOCK.names
    precedence = ["ingestion_timestamp", "load_timestamp", "source_file"]
    conditions = (
        bronze.select(
            "metadata.*", "load_timestamp", "source_file", "raw_data.current.*"
        )
        .dropna(subset="location")
        .dropna(how="all", subset=measures)
    )
    return (
        get_latest_per_key(conditions, ["location"], precedence)
        .join(weather_codes, "weather_code", "left")
        .select("location", "ingestion_timestamp", *measures, "label")
    )


def run_sql_query(
    spark: SparkSession, query: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    """Register ``views`` as temporary views and run a Spark SQL query."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
