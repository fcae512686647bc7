"""Gold layer: daily and weekly summaries per location.

Each location has one row per day regardless of fetch frequency, so window partitions are bounded
by the number of days and frequently fetched locations cause no skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_trunc,
    extract,
    lag,
    lead,
    lit,
    row_number,
    weekofyear,
)

from vanehouse.functions.decimals import exact_mean, exact_sum
from vanehouse.functions.weather import is_hot, is_rainy, temperature_band
from vanehouse.layers.series import DAY_KEYS
from vanehouse.schemas import GOLD_DAILY_SCHEMA


def aggregate_daily_measures(silver_hourly: DataFrame) -> DataFrame:
    """Aggregate hourly silver by location and day, excluding hours without a valid temperature."""
    temperature = col("temperature_fahrenheit")
    humidity = col("humidity_percent")
    return (
        silver_hourly.filter("is_valid_temperature")
        .groupBy(*DAY_KEYS)
        .agg(
            exact_mean(temperature, places=1).alias("avg_temperature"),
            F.round(F.min(temperature), 1).alias("min_temperature"),
            F.round(F.max(temperature), 1).alias("max_temperature"),
            exact_mean(humidity, places=1).alias("avg_humidity"),
            F.min(humidity).alias("min_humidity"),
            F.max(humidity).alias("max_humidity"),
            exact_sum(col("precipitation_inches"), places=2).alias(
                "total_precipitation"
            ),
            count("*").alias("num_observations"),
        )
    )


def with_trends(daily_measures: DataFrame) -> DataFrame:
    """Add day numbers and lag/lead temperature trends per location, ignoring date gaps."""
    location_window = Window.partitionBy("location").orderBy("observation_date")
    avg_temp = col("avg_temperature")
    prev_avg_temp = lag(avg_temp).over(location_window)
    return daily_measures.withColumns(
        {
            "day_number": row_number().over(location_window),
            "prev_day_avg_temp": prev_avg_temp,
            "next_day_avg_temp": lead(avg_temp).over(location_window),
            "temp_change_from_prev_day": F.round(avg_temp - prev_avg_temp, 1),
        }
    )


def label_days(daily_measures: DataFrame) -> DataFrame:
    """Add trends, bands and flags using the rounded output of :func:`aggregate_daily_measures`."""
    max_temp = col("max_temperature")
    min_temp = col("min_temperature")
    derived_columns = {
        "temperature_range": F.round(max_temp - min_temp, 1),
        "temperature_category": temperature_band(col("avg_temperature")),
        "is_hot_day": is_hot(max_temp),
        "is_rainy_day": is_rainy(col("total_precipitation")),
    }
    return (
        with_trends(daily_measures)
        .withColumns(derived_columns)
        .select(*GOLD_DAILY_SCHEMA.names)
    )


def build_daily_summaries(silver_hourly: DataFrame) -> DataFrame:
    """Build daily gold from hourly silver."""
    return label_days(aggregate_daily_measures(silver_hourly))


def build_weekly_summaries(gold_daily: DataFrame) -> DataFrame:
    """Aggregate daily gold by calendar year and week. A week spanning two years yields two rows."""
    return _aggregate_by_week(gold_daily, F.year("observation_date").alias("year"))


def build_iso_weekly_summaries(gold_daily: DataFrame) -> DataFrame:
    """Like :func:`build_weekly_summaries`, but group by ISO year so weeks are never split."""
    return _aggregate_by_week(
        gold_daily, extract(lit("YEAROFWEEK"), "observation_date").alias("iso_year")
    )


def _aggregate_by_week(gold_daily: DataFrame, year: Column) -> DataFrame:
    # Days are weighted equally, regardless of how many hourly records they have.
    week_keys = [
        year,
        weekofyear("observation_date").alias("week_of_year"),
        date_trunc("week", "observation_date").alias("week_start_date"),
    ]
    return gold_daily.groupBy("location", *week_keys).agg(
        exact_mean(col("avg_temperature"), places=1).alias("weekly_avg_temperature"),
        F.min("min_temperature").alias("weekly_min_temperature"),
        F.max("max_temperature").alias("weekly_max_temperature"),
        exact_mean(col("avg_humidity"), places=1).alias("weekly_avg_humidity"),
        exact_sum(col("total_precipitation"), places=2).alias(
            "weekly_total_precipitation"
        ),
        count("*").alias("num_days_in_week"),
    )
