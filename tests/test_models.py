"""Evaluate the models on held-out hours and injected anomalies, using synthetic weather data."""

import math
import os
from datetime import timedelta
from itertools import batched
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import (
    bronze,
    make_daily_block,
    make_date_range,
    make_document,
    make_hourly_block,
    make_hour_range,
    table,
    parse_utc,
)
from tests.comparison import assert_same_rows, rows, run_sql
from vanehouse.definitions import load_definition
from vanehouse.models import climates, oddities, queries, rain

SPLIT_TIME = parse_utc("2025-02-15")
EXAMPLES_SCHEMA = (
    "location string, observation_timestamp timestamp, lead_days int,"
    " precipitation_probability_percent long, humidity_percent long,"
    " precipitation_inches double, rained boolean"
)
PROFILES_SCHEMA = (
    "location string, mean_temperature double, mean_range double, mean_humidity double"
)


def compute_mse_ratio(scored_df) -> float:
    """Return the ratio of the model's mean squared error to that of the stated probability."""
    predicted, stated, rained = np.array(
        rows(scored_df, "predicted_probability", "stated_probability", "rained"), float
    ).T
    assert ((predicted >= 0) & (predicted <= 1)).all()
    return ((predicted - rained) ** 2).mean() / ((stated - rained) ** 2).mean()


@pytest.fixture(scope="module")
def overstated(spark):
    """Examples where it rains half as often as stated; other features are often null or invalid."""
    rng, examples = Random(6), []
    for hour in range(-2000, 1000):
        percent = rng.randrange(101)
        measures = (rng.choice([None, 255, 60]), rng.choice([None, -1.0, 0.02]))
        timestamp = SPLIT_TIME + timedelta(hours=hour)
        rained = rng.random() < percent / 200
        examples.append(
            ("Alder", timestamp, rng.randrange(-1, 30), percent, *measures, rained)
        )
    return table(spark, EXAMPLES_SCHEMA, examples)


def test_rain_model_scores_every_holdout_example(spark, data_dir):
    scored_df = queries.rain_classifier(spark, data_dir).drop("predicted_probability")
    assert_same_rows(
        scored_df.toArrow(), run_sql(data_dir, load_definition("later_rain_examples"))
    )


def test_rain_model_outperforms_stated_probability_on_sample_data(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert compute_mse_ratio(queries.rain_classifier(spark, data_dir)) <= 0.98


def test_rain_model_trains_without_holdout_label_leakage(overstated):
    scored_df = rain.predict_later_hours(overstated, SPLIT_TIME)
    assert compute_mse_ratio(scored_df) < 0.75
    is_holdout = col("observation_timestamp") >= lit(SPLIT_TIME)
    relabeled_df = overstated.withColumn("rained", col("rained") | is_holdout)
    predictions = rows(
        rain.predict_later_hours(relabeled_df, SPLIT_TIME), "predicted_probability"
    )
    assert np.allclose(predictions, rows(scored_df, "predicted_probability"), atol=1e-4)


def test_rain_model_falls_back_to_stated_probability_without_positive_labels(
    overstated,
):
    assert (
        compute_mse_ratio(
            rain.predict_later_hours(overstated.filter("NOT rained"), SPLIT_TIME)
        )
        == 1
    )


def assert_is_a_k_means_optimum(clustered_df) -> None:
    assignments = np.array(rows(clustered_df, *climates.CLIMATE_FEATURES, "cluster"))
    features = assignments[:, :-1]
    labels = assignments[:, -1]
    points = (features - features.mean(0)) / np.where(
        features.std(0) > 0, features.std(0), 1
    )
    num_clusters = min(4, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(num_clusters))
    centroids = np.array(
        [points[labels == cluster].mean(0) for cluster in range(num_clusters)]
    )
    assert (
        np.linalg.norm(points[:, np.newaxis] - centroids, axis=2).argmin(1) == labels
    ).all()


def test_every_location_is_assigned_to_nearest_centroid(spark, data_dir):
    clustered_df = queries.climate_clusters(spark, data_dir)
    assert_is_a_k_means_optimum(clustered_df)
    expected = run_sql(data_dir, load_definition("climate_profiles"))
    assert_same_rows(clustered_df.drop("cluster").toArrow(), expected)


@pytest.mark.parametrize("rare", [[], [60.0], [51.0, 52.0, 90.0]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, rare):
    profiles = [
        (f"place {i}", temp, 10.0, 60.0) for i, temp in enumerate([50.0] * 40 + rare)
    ]
    assert_is_a_k_means_optimum(
        climates.cluster_locations(table(spark, PROFILES_SCHEMA, profiles))
    )


def test_flags_exactly_the_injected_anomalies(spark):
    rng = Random(7)

    def simulate_week() -> list:
        baseline = rng.uniform(20, 80)
        amplitude = rng.uniform(4, 12)
        signal = (
            baseline + amplitude * math.sin(hour * math.pi / 12) for hour in range(168)
        )
        return [round(rng.gauss(value, 0.4), 1) for value in signal]

    def build_week_blocks(rain: float = 0.0, **overrides: list) -> dict:
        temps = overrides.pop("temperature", simulate_week())
        dates = make_date_range("2025-03-01", 7)
        temps_by_day = [
            [t for t in day if t and t > -99] or [None] for day in batched(temps, 24)
        ]
        humidity = overrides.pop(
            "humidity", [round(value) for value in simulate_week()]
        )
        return {
            "hourly": make_hourly_block(
                make_hour_range("2025-03-01", 7), temps, humidity, rain
            ),
            "daily": make_daily_block(
                dates, [*map(max, temps_by_day)], [*map(min, temps_by_day)], 24 * rain
            ),
        }

    stuck, spiked, with_gaps, shared = (simulate_week() for _ in range(4))
    stuck[50:74] = [stuck[50]] * 24
    spiked[80] += 25
    with_gaps[10:40] = [None, -999.0] * 15
    shared = [t - min(shared) + 1 for t in shared]
    normal = {f"normal {i}": build_week_blocks() for i in range(250)}
    normal |= {f"shared {i}": build_week_blocks(temperature=shared) for i in range(3)}
    normal |= {
        "gappy": build_week_blocks(temperature=with_gaps),
        "brief": build_week_blocks(temperature=simulate_week()[:3]),
    }
    anomalous = {
        ("stuck", "stuck"): build_week_blocks(temperature=stuck),
        ("spiked", "spiked"): build_week_blocks(temperature=spiked),
        ("erratic", "erratic"): build_week_blocks(temperature=[46.5, 53.5] * 84),
        ("swinging", "erratic"): build_week_blocks(temperature=[-40.0, 120.0] * 6),
        ("parched", "stuck_humidity"): build_week_blocks(humidity=0),
        ("flooded", "deluge"): build_week_blocks(rain=50.0),
        ("inverted", "daily_disagrees"): build_week_blocks()
        | {"daily": make_daily_block(["2025-03-01"], -40.0, 120.0)},
        ("shared hot", "shifted"): build_week_blocks(
            temperature=[t + 60 for t in shared]
        ),
    }
    blocks_by_file = (
        normal
        | {name: blocks for (name, _), blocks in anomalous.items()}
        | {"missing": {}}
    )
    documents = (
        make_document(
            "2025-03-01", "Alder" if "shared" in name else name, name=name, **blocks
        )
        for name, blocks in blocks_by_file.items()
    )
    scored_df = oddities.flag_anomalies(
        oddities.compute_document_statistics(bronze(spark, *documents))
    )
    assert scored_df.count() == len(blocks_by_file)
    assert rows(scored_df.filter("is_unusual"), "source_file", "reason") == sorted(
        anomalous
    )
    unscored_rows = rows(
        scored_df.filter("score IS NULL"), "source_file", "is_unusual", "reason"
    )
    assert unscored_rows == [("missing", False, oddities.INSUFFICIENT_DATA)]
