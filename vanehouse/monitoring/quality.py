"""Data quality: per-load expectations and consistency between the hourly and daily series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from vanehouse.functions.decimals import denoised
from vanehouse.functions.weather import is_valid_percent, is_valid_temperature
from vanehouse.layers.series import DAY_KEYS
from vanehouse.schemas import DATE, DOUBLE, LONG, STRING, record
from vanehouse.sources.tables import TableLayout, partition_by_month

EXPECTATION_RESULTS = TableLayout(
    record(
        load_date=DATE,
        expectation=STRING,
        checked=LONG,
        missing=LONG,
        out_of_range=LONG,
        pass_rate=DOUBLE,
    ),
    keys=("load_date", "expectation"),
    partitioning=partition_by_month("load_month", "load_date"),
)

# Maps each expectation to the report column it checks and its validation rule.
EXPECTATIONS = {
    "temperature": ("temperature_fahrenheit", is_valid_temperature),
    "humidity": ("humidity_percent", is_valid_percent),
    "precipitation": ("precipitation_inches", lambda inches: inches >= 0),
    "probability": ("precipitation_probability_percent", is_valid_percent),
    "weather_code": ("weather_code", lambda code: code == col("listed_code")),
}

TEMPERATURE_TOLERANCE = 0.1
PRECIPITATION_TOLERANCE = 0.01


def check_expectations(reports: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Compute each expectation's pass rate per load date in a single scan of the hourly reports."""
    valid_codes = weather_codes.select(col("weather_code").alias("listed_code"))
    row_count = count("*")

    def evaluate_expectation(name: str) -> Column:
        column, rule = EXPECTATIONS[name]
        non_null_count = count(column)
        pass_count = count_if(rule(col(column)))
        return struct(
            lit(name).alias("expectation"),
            row_count.alias("checked"),
            (row_count - non_null_count).alias("missing"),
            (non_null_count - pass_count).alias("out_of_range"),
            (pass_count / row_count).alias("pass_rate"),
        )

    return (
        reports.join(valid_codes, col("weather_code") == col("listed_code"), "left")
        .groupBy("load_date")
        .agg(array(*map(evaluate_expectation, EXPECTATIONS)).alias("results"))
        .select("load_date", inline("results"))
    )


def compare_series(gold_daily: DataFrame, silver_daily: DataFrame) -> DataFrame:
    """Compare daily aggregates of the hourly data with the daily values reported by the service."""
    reported_daily = silver_daily.withColumn(
        "observation_date", to_date("forecast_date")
    )
    max_temp_diff = denoised(col("max_temperature") - col("max_temperature_fahrenheit"))
    min_temp_diff = denoised(col("min_temperature") - col("min_temperature_fahrenheit"))
    rain_diff = denoised(col("total_precipitation") - col("total_precipitation_inches"))
    exceeds_tolerance = (
        greatest(F.abs(max_temp_diff), F.abs(min_temp_diff)) > TEMPERATURE_TOLERANCE
    ) | (F.abs(rain_diff) > PRECIPITATION_TOLERANCE)
    status = (
        when(col("num_observations").isNull(), "daily_only")
        .when(col("forecast_date").isNull(), "hourly_only")
        .when(exceeds_tolerance, "differs")
        .when(
            max_temp_diff.isNull() | min_temp_diff.isNull() | rain_diff.isNull(),
            "incomplete",
        )
        .otherwise("agrees")
    )
    return gold_daily.join(reported_daily, DAY_KEYS, "full").select(
        *DAY_KEYS,
        max_temp_diff.alias("max_difference"),
        min_temp_diff.alias("min_difference"),
        rain_diff.alias("precipitation_difference"),
        status.alias("status"),
    )
