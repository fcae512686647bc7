"""Boundary and edge case tests for the column expressions."""

from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tests.builders import table, parse_utc
from tests.comparison import parse_row_timestamp, rows
from vanehouse import schemas
from vanehouse.functions import decimals, geo, json_text, paths, times, weather


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each ``expected`` key to its value."""

    def assert_mapping(func, data_type, expected):
        input_df = table(spark, f"id int, value {data_type}", enumerate(expected))
        actual = rows(input_df.select("id", func(col("value")).alias("result")))
        assert dict(zip(expected, (result for _, result in actual))) == expected

    return assert_mapping


def test_valid_ranges_are_inclusive(check):
    expected = {-50.1: False, -50.0: True, 130.0: True, 130.1: False, None: False}
    check(weather.is_valid_temperature, "double", expected)
    expected = {-1: False, 0: True, 100: True, 101: False, None: False}
    check(weather.is_valid_percent, "long", expected)


def test_heat_threshold_is_inclusive_and_rain_threshold_is_exclusive(check):
    check(weather.is_hot, "double", {94.9: False, 95.0: True, None: False})
    check(weather.is_rainy, "double", {0.1: False, 0.11: True, None: False})


def test_temperature_bands_include_lower_bound(check):
    expected = {59.9: "Cool", 60.0: "Mild", 70.0: "Warm", 80.0: "Hot", 90.0: "Very Hot"}
    check(weather.temperature_band, "double", expected)


def test_parse_hour_requires_valid_timestamp_in_exact_format(check):
    invalid = [
        None,
        "",
        "2025-02-29T01:00",
        "2025-03-01T24:00",
        "2025-03-01T01:60",
        "2025-03-01T01:00:00",
        "2025-03-01 01:00",
        "2025-03-01T1:00",
        " 2025-03-01T01:00",
        "2025-03-01T01:00\n",
        "2025-03-01T01:00Z",
        "0000-03-01T01:00",
        "２０２５-03-01T01:00",
    ]
    valid = {
        text: parse_row_timestamp(text)
        for text in ("2024-02-29T23:59", "2025-03-09T02:00")
    }
    check(times.parse_hour, "string", valid | dict.fromkeys(invalid))


def test_fetch_date_parses_only_first_ten_characters(check):
    day = parse_row_timestamp("2025-03-01").date()
    expected = {"2025-03-01T99": day, "2025-03-01": day, "2025-3-1": None, "late": None}
    check(times.fetch_date, "string", expected)


def test_timestamp_format_omits_zero_fraction_and_round_trips(check):
    iso_strings = [
        "2025-03-01T06:00:00",
        "2025-03-01T06:00:00.500000",
        "2025-12-31T23:59:59.000001",
    ]
    check(
        times.instant_text, "timestamp", {parse_utc(text): text for text in iso_strings}
    )
    expected = {text: parse_row_timestamp(text) for text in iso_strings} | {
        "2025-03-01T06:00:00.1234567": None
    }
    check(times.parse_instant, "string", expected)


def test_is_json_requires_single_strict_json_value(check):
    # Synthetic inputs, intentionally malformed.
    invalid = [
        None,
        "",
        " ",
        "{",
        "{'a': 1}",
        "{} {}",
        "{},{}",
        "1]",
        '1,"a":2',
        "NaN",
        '"a\tb"',
        "01",
    ]
    valid = ["{}", ' {"a": [1, null]}\n', "null", "[]", "-1.5e3", '"text"']
    check(
        json_text.is_json,
        "string",
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_parse_object_enforces_schema(check):
    schema = schemas.record(
        count=schemas.LONG, size=schemas.DOUBLE, name=schemas.STRING
    )
    null_fields = dict.fromkeys(schema.names)
    expected = {
        '{"size": 2, "other": []}': null_fields | {"size": 2.0},
        '{"name": 7, "Count": "x"}': null_fields | {"name": "7"},
        **dict.fromkeys(
            ['{"count": 1.5}', '{"size": "2"}', '{"size": "NaN"}', '{"size": ""}']
        ),
        **dict.fromkeys(
            ["[{}]", "null", "", "{} trailing", "{},{}", "{},", '{"other": [1']
        ),
        **dict.fromkeys(["{}]}", '{}],"other":[1', "{'size': 1}", "1", None]),
    }
    check(lambda text: json_text.parse_object(text, schema), "string", expected)


def test_mean_and_sum_match_decimal_rounding_across_partitions(spark):
    rng = Random(1)
    groups = [
        [Decimal("50.0"), Decimal("69.9")],
        [Decimal("-0.04")],
        [Decimal("1.005")],
    ]
    groups += [
        [Decimal(rng.randint(-999, 999)) / 200 for _ in range(4)] for _ in range(500)
    ]
    values = [
        (key, float(value)) for key, group in enumerate(groups) for value in group
    ]
    input_df = table(spark, "key int, value double", values).repartition(5)

    def round_half_up(value: Decimal, step: str) -> float:
        return float(value.quantize(Decimal(step), ROUND_HALF_UP))

    value = col("value")
    mean = decimals.exact_mean(value, 1)
    total = decimals.exact_sum(value, 2)
    actual = rows(input_df.groupBy("key").agg(mean.alias("mean"), total.alias("total")))
    assert actual == [
        (
            key,
            round_half_up(sum(group) / len(group), "0.1"),
            round_half_up(sum(group), "0.01"),
        )
        for key, group in enumerate(groups)
    ]
    assert str(actual[1][1]) == "0.0"


def test_exact_sum_handles_high_precision_and_large_values(spark):
    groups = [
        [0.1049999999],
        [1e17, 0.125, -1e17],
        [0.1, 0.0049, 0.0001],
        [None],
        [-0.0001],
    ]
    values = [(key, value) for key, group in enumerate(groups) for value in group]
    input_df = table(spark, "key int, value double", values)
    totals_df = input_df.groupBy("key").agg(
        decimals.exact_sum(col("value"), 2).alias("total")
    )
    assert [str(total) for _, total in rows(totals_df)] == [
        "0.1",
        "0.13",
        "0.11",
        "None",
        "0.0",
    ]


def test_exact_sum_does_not_overflow_on_extreme_values(spark):
    input_df = table(spark, "value double", [(1e300,), (1e300,)])
    assert rows(input_df.agg(decimals.exact_sum(col("value"), 2).alias("total"))) == [
        (2e300,)
    ]


def test_document_path_zero_pads_date_and_preserves_names(check):
    def build_path(timestamp):
        return paths.document_path(lit("north"), lit("L'Île %s "), timestamp)

    expected = "north/weather/year=2025/month=03/day=04/weather_L'Île %s _20250304.json"
    check(build_path, "timestamp", {parse_utc("2025-03-04T23:59:59"): expected})
    day_by_path = {expected: "2025-03-04", "year=2025/month=3/day=4/a.json": "unknown"}
    check(paths.fetch_day_of, "string", day_by_path)


def test_distance_handles_antimeridian_crossing(check):
    def distance_from_179_east(longitude):
        def make_point(point_longitude):
            return struct(
                lit(0.0).alias("latitude"), point_longitude.alias("longitude")
            )

        return F.round(
            geo.distance_km(make_point(lit(179.0)), make_point(longitude)), 2
        )

    check(
        distance_from_179_east, "double", {179.0: 0.0, -179.0: 222.39, -1.0: 20015.09}
    )
