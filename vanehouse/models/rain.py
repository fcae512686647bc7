"""Calibration of the weather service's rain probability against observed frequencies.

Examples with identical features are aggregated into one weighted row before fitting. This is
lossless and limits training to thousands of rows, regardless of the length of the history.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    when,
)

from vanehouse.analytics.verification import build_rain_pairs
from vanehouse.functions.times import timestamp_literal
from vanehouse.functions.weather import null_to_false, is_valid_percent
from vanehouse.layers.series import HOURLY
from vanehouse.layers.spans import keep_latest_reports
from vanehouse.session import materialize

_PROBABILITY_COLUMN = "precipitation_probability_percent"
_MAX_LEAD_DAYS = 16


def fit_calibration_curve(pairs: DataFrame) -> DataFrame:
    """Return the observed rain frequency and its isotonic fit for each forecast probability."""
    frequencies = materialize(
        pairs.groupBy(col(_PROBABILITY_COLUMN).alias("stated_percent")).agg(
            count("*").alias("pairs"),
            avg(col("rained").cast("int")).alias("observed_frequency"),
        )
    )
    points = frequencies.withColumn("percent", col("stated_percent").cast("double"))
    regression = IsotonicRegression(
        featuresCol="percent",
        labelCol="observed_frequency",
        weightCol="pairs",
        predictionCol="calibrated_probability",
    )
    return regression.fit(points).transform(points).drop("percent")


def build_examples(spans: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the latest report per location, hour and lead time, labelled with ``rained``."""
    return build_rain_pairs(
        keep_latest_reports(spans.dropna(subset="lead_days"), ["lead_days"]),
        observations,
    ).select(
        *HOURLY.keys,
        "lead_days",
        _PROBABILITY_COLUMN,
        "humidity_percent",
        "precipitation_inches",
        "rained",
    )


def _feature_columns() -> dict[str, Column]:
    percent = col(_PROBABILITY_COLUMN)
    humidity = col("humidity_percent")
    log_odds = log((percent + 0.5) / (100.5 - percent))
    lead_days = least(greatest("lead_days", lit(0)), lit(_MAX_LEAD_DAYS))
    return {
        "stated": percent / 100,
        "log_odds": log_odds,
        "lead": lead_days,
        "log_odds_by_lead": log_odds * lead_days,
        "expects_amount": null_to_false(col("precipitation_inches") > 0).cast("int"),
        "humidity_tenths": when(
            is_valid_percent(humidity), floor(humidity / 10)
        ).otherwise(5),
    }


def train(examples: DataFrame) -> Column:
    """Fit a logistic regression to :func:`build_examples` output and return a prediction column.

    Falls back to the forecast probability if the examples don't include both classes.
    """
    features = _feature_columns()
    weighted_examples = materialize(
        examples.withColumns(features)
        .groupBy(*features, col("rained").cast("double").alias("label"))
        .count()
    )
    if weighted_examples.select("label").distinct().count() < 2:
        return features["stated"]
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        weighted_examples
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5).fit(vectors)
    terms = (
        float(weight) * value
        for weight, value in zip(model.coefficients, features.values())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def predict_later_hours(examples: DataFrame, split: datetime) -> DataFrame:
    """Train on the :func:`build_examples` rows before ``split`` and score the rest."""
    examples = materialize(examples)
    is_training = col(HOURLY.time_column) < timestamp_literal(split)
    return examples.filter(~is_training).select(
        *HOURLY.keys,
        "lead_days",
        (col(_PROBABILITY_COLUMN) / 100).alias("stated_probability"),
        train(examples.filter(is_training)).alias("predicted_probability"),
        "rained",
    )
