"""Entry points that train and apply each model on a directory of input tables."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vanehouse.analytics.verification import build_rain_pairs, build_temperature_pairs
from vanehouse.data_folder import DataFolder, open_folder
from vanehouse.functions.times import timestamp_literal
from vanehouse.models import climates, oddities, rain, temperature

_LOGGER = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2025, 2, 15, tzinfo=UTC)


def temperature_bias_correction(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Fit a linear temperature bias correction per location and evaluate it on later hours.

    The correction is worth applying where ``corrected_rmse`` is below ``raw_rmse``.
    """
    data = _open_for_training(spark, data_dir, split)
    return temperature.fit_bias_corrections(
        data.silver_hourly, data.observed_hours, split
    )


def forecast_error_bands(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Compute an 80% temperature prediction interval and its test coverage per lead time.

    Add the two offsets to a forecast to get its interval. Refit if coverage is far from 0.8.
    """
    data = _open_for_training(spark, data_dir, split)
    pairs = build_temperature_pairs(data.spans, data.observed_hours)
    return temperature.compute_error_bands(pairs, split)


def rain_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing mapping from forecast rain probability to observed frequency."""
    data = open_folder(spark, data_dir)
    return rain.fit_calibration_curve(build_rain_pairs(data.spans, data.observed_hours))


def rain_classifier(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a rain classifier on hours before ``split`` and predict probabilities for the rest.

    It improves on the forecast probability by also using lead time, humidity and forecast amount.
    """
    data = _open_for_training(spark, data_dir, split)
    return rain.predict_later_hours(
        rain.build_examples(data.spans, data.observed_hours), split
    )


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into four climate types by temperature, daily range and humidity."""
    return climates.cluster_locations(
        climates.build_profiles(open_folder(spark, data_dir).gold_daily)
    )


def unusual_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each document and flag the physically implausible ones.

    Such documents pass the range checks and so reach gold undetected. A document with insufficient
    data has a null score, which is explained in ``reason``.
    """
    return oddities.flag_anomalies(
        oddities.compute_document_statistics(open_folder(spark, data_dir).bronze)
    )


def _open_for_training(spark: SparkSession, folder: str, split: datetime) -> DataFolder:
    data = open_folder(spark, folder)
    if data.readings.filter(col("observed_at") < timestamp_literal(split)).isEmpty():
        _LOGGER.warning(
            "Nothing to train on: no reading is from before split=%s", split
        )
    return data
