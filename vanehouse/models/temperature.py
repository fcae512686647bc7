"""Bias correction and prediction intervals for temperature forecasts.

Both models are trained on the hours before a split timestamp and evaluated on the rest.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    regr_intercept,
    regr_slope,
    sqrt,
    try_divide,
    when,
)

from vanehouse.functions.decimals import denoised
from vanehouse.functions.times import timestamp_literal
from vanehouse.layers.observations import join_observations
from vanehouse.layers.series import HOURLY
from vanehouse.operators.histograms import nth_smallest, with_cumulative_counts

MIN_TRAINING_PAIRS = 30


def fit_bias_corrections(
    silver_hourly: DataFrame, observations: DataFrame, split: datetime
) -> DataFrame:
    """Fit and evaluate a linear regression of observed on forecast temperature per location.

    A location has at most one pair per hour, so the date range bounds its window partition's size.
    """
    forecast = col("temperature_fahrenheit")
    actual = col("observed_temperature")
    is_training = col(HOURLY.time_column) < timestamp_literal(split)
    training_forecast = when(is_training, forecast)
    location_window = Window.partitionBy("location")

    def compute_test_rmse(prediction: Column) -> Column:
        return sqrt(avg(when(~is_training, (prediction - actual) ** 2)))

    return (
        join_observations(
            silver_hourly.filter("is_valid_temperature"),
            observations,
            "observed_temperature",
        )
        .withColumns(
            {
                "intercept": regr_intercept(actual, training_forecast).over(
                    location_window
                ),
                "slope": regr_slope(actual, training_forecast).over(location_window),
            }
        )
        .dropna(subset="slope")
        .groupBy("location", "intercept", "slope")
        .agg(
            count_if(is_training).alias("train_pairs"),
            count_if(~is_training).alias("test_pairs"),
            compute_test_rmse(forecast).alias("raw_rmse"),
            compute_test_rmse(col("intercept") + col("slope") * forecast).alias(
                "corrected_rmse"
            ),
        )
        .filter(col("train_pairs") >= MIN_TRAINING_PAIRS)
    )


def compute_error_bands(
    pairs: DataFrame, split: datetime, tail_percent: int = 10
) -> DataFrame:
    """Compute exact quantiles of observed minus forecast, and their test coverage, per lead time."""
    is_training = col(HOURLY.time_column) < timestamp_literal(split)
    residual = denoised(col("observed_temperature") - col("temperature_fahrenheit"))
    histogram = pairs.groupBy("lead_days", residual.alias("residual")).agg(
        count_if(is_training).alias("train"), count_if(~is_training).alias("test")
    )

    def quantile(percent: int) -> Column:
        position = col("total") * percent / 100
        return nth_smallest("residual", position).over(Window.partitionBy("lead_days"))

    is_covered = col("residual").between(col("lower"), col("upper"))
    covered_count = F.sum(when(is_covered, col("test")).otherwise(0))
    return (
        with_cumulative_counts(histogram, ["lead_days"], "residual", count="train")
        .filter(col("total") >= MIN_TRAINING_PAIRS)
        .withColumns(
            {"lower": quantile(tail_percent), "upper": quantile(100 - tail_percent)}
        )
        .groupBy("lead_days")
        .agg(
            F.sum("train").alias("train_pairs"),
            F.sum("test").alias("test_pairs"),
            F.min("lower").alias("lower_offset"),
            F.min("upper").alias("upper_offset"),
            try_divide(covered_count, F.sum("test")).alias("coverage"),
        )
    )
