"""Test queries on small synthetic datasets against hand-calculated results.

Each example covers a tie, null or boundary case that reference SQL by the same author could miss.
"""

from datetime import date

import pytest

from tests.builders import (
    make_daily_block,
    make_date_range,
    make_document,
    make_hourly_block,
    make_hour_range,
    landed,
    make_log_line,
    make_reading,
    parse_utc,
    write_tables,
)
from tests.comparison import parse_row_timestamp, rows
from vanehouse.catalog import QUERIES

FETCHED_AT = "2025-03-01T06:00:00"
WEATHER_CODES = [
    {"weather_code": 1, "label": "Bright", "family": "clear"},
    {"weather_code": 61, "label": "Wet", "family": "rain"},
]


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Run a query on the given tables and return the selected columns as sorted rows."""

    def run_query(
        name: str, columns: str, *documents: dict, **tables: list[dict]
    ) -> list[tuple]:
        data_dir = write_tables(
            tmp_path_factory.mktemp(name), bronze_forecasts=documents, **tables
        )
        result = rows(QUERIES[name](spark, data_dir), *columns.split())
        return [
            tuple(round(x, 6) if isinstance(x, float) else x for x in row)
            for row in result
        ]

    return run_query


def march_date(day: int) -> date:
    return date(2025, 3, day)


def make_noon_forecasts(
    temperatures: list,
    location="Alder",
    first="2025-03-01",
    fetched=FETCHED_AT,
    **measures,
):
    """Build a document with one noon forecast per day, on consecutive days from ``first``."""
    times = [f"{day}T12:00" for day in make_date_range(first, len(temperatures))]
    return make_document(
        fetched, location, hourly=make_hourly_block(times, temperatures, **measures)
    )


def make_readings(times: list[str], temperatures: list[float]) -> list[dict]:
    return [make_reading(i, *pair) for i, pair in enumerate(zip(times, temperatures))]


def morning_timestamp(day: int) -> str:
    return f"{march_date(day)}T06:00:00"


def make_rain_forecasts(amounts: list, location: str = "Alder") -> list[dict]:
    """Build documents fetched on consecutive mornings that all forecast the same day."""
    blocks = [make_daily_block(["2025-03-09"], rain=[amount]) for amount in amounts]
    return [
        make_document(morning_timestamp(day), location, daily=block)
        for day, block in enumerate(blocks, 1)
    ]


def make_rain_forecast_and_readings(
    percents: list[int], observed_rain: list
) -> tuple[dict, list[dict]]:
    """Build a document of hourly rain probabilities and the matching precipitation readings."""
    times = make_hour_range("2025-03-01")[: len(percents)]
    readings = [
        make_reading(i, times[i], 50.0, precipitation=rain)
        for i, rain in enumerate(observed_rain)
    ]
    return (
        make_document(
            FETCHED_AT, hourly=make_hourly_block(times, probability=percents)
        ),
        readings,
    )


def place(name: str, longitude: float = 0.0, **fields: object) -> dict:
    return {
        "location": name,
        "latitude": 0.0,
        "longitude": longitude,
        "region": "Vale",
        **fields,
    }


def make_location_chain(names: str) -> list[dict]:
    """Build locations 44 km apart, so that only adjacent ones are neighbours."""
    return [place(name, 0.4 * i) for i, name in enumerate(names)]


def test_hottest_days_break_ties_by_location_and_exclude_invalid_temperatures(ask):
    documents = make_noon_forecasts([95.0, 94.9], "Birch"), make_noon_forecasts(
        [130.1, 95.0, 20.0]
    )
    assert ask(
        "hottest_days", "report_order location max_temperature is_hot_day", *documents
    ) == [
        (1, "Alder", 95.0, True),
        (2, "Birch", 95.0, True),
        (3, "Birch", 94.9, False),
    ]


@pytest.mark.parametrize(
    ("name", "count"), [("biggest_changes", 3), ("temperature_swings", 4)]
)
def test_temperature_changes_rank_by_magnitude_span_gaps_and_exclude_first_day(
    ask, name, count
):
    columns = "report_order observation_date temp_change_from_prev_day"
    expected = [
        (1, march_date(2), -10.1),
        (2, march_date(4), 10.1),
        (3, march_date(6), 0.1),
        (4, march_date(5), 0.0),
    ]
    assert (
        ask(name, columns, make_noon_forecasts([70.2, 60.1, None, 70.2, 70.2, 70.3]))
        == expected[:count]
    )


def test_rainy_day_threshold_is_exclusive_and_applied_after_rounding(ask):
    document = make_noon_forecasts([50.0] * 5, rain=[0.1, 0.104, 0.105, None, 2.0])
    assert ask("rainy_days", "report_order total_precipitation", document) == [
        (1, 2.0),
        (2, 0.11),
    ]


def test_weekly_report_splits_week_at_year_boundary(ask):
    document = make_noon_forecasts(
        [10.0, 10.1, 30.0], first="2024-12-30", rain=[0.004, 0.004, None]
    )
    columns = "report_order year week_start_date weekly_avg_temperature weekly_total_precipitation"
    assert ask("weekly_report", columns, document) == [
        (1, 2024, parse_row_timestamp("2024-12-30"), 10.1, 0.0),
        (2, 2025, parse_row_timestamp("2024-12-30"), 30.0, None),
    ]


def test_latest_observations_include_invalid_hours_and_break_ties_by_location(ask):
    documents = make_noon_forecasts([1.0, 2.0, 3.0], "Birch"), make_noon_forecasts(
        [4.0, 5.0, None]
    )
    result = ask(
        "latest_observations", "report_order temperature_fahrenheit", *documents
    )
    assert result == [(1, None), (2, 3.0), (3, 5.0), (4, 2.0), (5, 4.0)]


def test_daily_report_uses_latest_load_without_validation(ask):
    fresh = make_document(
        FETCHED_AT, daily=make_daily_block(make_date_range("2025-03-01", 2), high=60.0)
    )
    late = make_document(
        "2025-02-27T06:00:00",
        loaded="2025-03-05",
        daily=make_daily_block(["2025-03-02"], 999.0),
    )
    result = ask(
        "daily_forecast_report", "report_order max_temperature_fahrenheit", fresh, late
    )
    assert result == [(1, 60.0), (2, 999.0)]


def test_daily_trends_skip_missing_days(ask):
    columns = "day_number prev_day_avg_temp next_day_avg_temp"
    assert ask("daily_trends", columns, make_noon_forecasts([1.0, None, 3.0])) == [
        (1, None, 3.0),
        (2, 1.0, None),
    ]


def test_load_latency_interpolates_median_for_even_count(ask):
    documents = [
        make_document(FETCHED_AT, f"p{minute}", f"2025-03-01T06:{minute}")
        for minute in (10, 20, 30, 40)
    ]
    documents += [
        make_document(FETCHED_AT, loaded="2025-03-02T06:00"),
        make_document("?", loaded="2025-03-02"),
    ]
    columns = "load_date documents late_documents median_minutes p95_minutes"
    assert ask("load_latency", columns, *documents) == [
        (march_date(1), 4, 0, 25.0, 40.0),
        (march_date(2), 1, 1, 1440.0, 1440.0),
    ]


def test_day_with_any_success_is_not_missed_and_only_success_ends_outage(ask):
    lines = [
        make_log_line(1, "2025-03-01T06:00:00", "first"),
        make_log_line(2, "2025-03-01T23:59:59", "second"),
        make_log_line(1, "2025-03-09T06:00:00", "third"),
        make_log_line(2, "2025-03-09T07:00:00"),
        make_log_line(3, "2025-03-09T08:00:00", "lone"),
    ]
    missed = ask("missed_fetches", "log_date attempts last_error", audit_lines=lines)
    assert missed == [(march_date(1), 2, "second")]
    outages = ask(
        "ingestion_outages", "failures last_error recovered_at", audit_lines=lines
    )
    assert outages == [(3, "third", parse_row_timestamp("2025-03-09T07:00"))]


def test_unlisted_names_get_suggestions_but_do_not_count_as_listed_locations(ask):
    locations = [{"location": name} for name in ("Alder", "Birch", "Cedar")]
    loads = [("alder ", "2025-03-03"), ("Elm", "2025-03-03"), (None, "2025-03-03")]
    loads += [("Birch", "2025-03-02T00:00"), ("Cedar", "2025-03-01T23:59")]
    documents = [make_document(FETCHED_AT, *load) for load in loads]
    names = ask(
        "misspelt_locations", "location probably_means", *documents, locations=locations
    )
    assert names == [("Elm", None), ("alder ", "Alder")]
    statuses = ask(
        "location_freshness", "location status", *documents, locations=locations
    )
    assert [status for _, status in statuses] == [
        "never_loaded",
        "fresh",
        "stale",
        "unlisted",
        "unlisted",
    ]


def test_fetch_gaps_exclude_surrounding_fetch_dates(ask):
    documents = (make_document(f"2025-03-0{day}T06:00:00") for day in (1, 2, 5))
    result = ask("fetch_gaps", "gap_start gap_end missing_days", *documents)
    assert result == [(march_date(3), march_date(4), 2)]


def test_file_is_relanded_only_if_modified_after_load(ask):
    same, changed, new = (
        make_document(FETCHED_AT, name=name) for name in ("same", "changed", "new")
    )
    files = [
        landed(same),
        landed(changed) | {"modified_at": parse_utc(f"{FETCHED_AT}.000001")},
        landed(new),
    ]
    result = ask(
        "unloaded_files", "file_path status", same, changed, landing_files=files
    )
    assert result == [("changed", "relanded"), ("new", "new")]


def test_restatements_compare_rounded_values(ask):
    revision = make_noon_forecasts(
        [1.04, 2.05, None, 4.0], fetched="2025-03-10T00:00:00"
    )
    result = ask(
        "gold_restatements",
        "observation_date change",
        make_noon_forecasts([1.0, 2.0, 3.0]),
        revision,
    )
    assert result == [
        (march_date(2), "changed"),
        (march_date(3), "removed"),
        (march_date(4), "added"),
    ]


def test_daily_cycle_weights_hours_equally_regardless_of_sample_count(ask):
    night = make_document(
        "2025-03-01T07:00:00", hourly=make_hourly_block(["2025-03-01T03:00"], 40.0)
    )
    columns = "hour_of_day hours mean_temperature departure"
    result = ask(
        "daily_temperature_cycle",
        columns,
        make_noon_forecasts([50.0, 70.0, 131.0]),
        night,
    )
    assert result == [(3, 1, 40.0, -10.0), (12, 2, 60.0, 10.0)]


def test_consensus_uses_latest_valid_forecast_per_fetch_date(ask):
    highs = {"01T06": 10.0, "01T07": 50.0, "02T06": 60.0, "03T06": 55.0, "03T07": 999.0}
    documents = (
        make_document(
            f"2025-03-{fetched}:00:00", daily=make_daily_block(["2025-03-05"], high)
        )
        for fetched, high in highs.items()
    )
    result = ask("forecast_consensus", "votes mean_high spread latest_high", *documents)
    assert result == [(3, 55.0, 5.0, 55.0)]


def test_forecast_skill_uses_day_before_fetch_as_baseline(ask):
    times = [f"{day}T12:00" for day in make_date_range("2025-02-28", 3)]
    tables = {"current_readings": make_readings(times, [50.0, 54.0, 50.0])}
    skill = ask(
        "forecast_skill",
        "lead_days mae skill",
        make_noon_forecasts([55.0, 47.0]),
        **tables,
    )
    assert skill == [(0, 1.0, 0.75), (1, 3.0, None)]
    errors = ask(
        "forecast_verification",
        "region lead_days bias",
        make_noon_forecasts([55.0, 47.0]),
        **tables,
    )
    assert errors == [("unknown", 0, 1.0), ("unknown", 1, -3.0)]


def test_rain_warning_threshold_is_inclusive(ask):
    times = make_hour_range("2025-03-01")[:4]
    forecast = make_document(
        FETCHED_AT, hourly=make_hourly_block(times, probability=[50, 49, 50, 90])
    )
    observations = zip(make_readings(times, [50.0] * 4), [0.01, 0.01, 0.0, None])
    readings = [reading | {"precipitation": rain} for reading, rain in observations]
    columns = "threshold_percent hits misses false_alarms false_alarm_ratio"
    result = ask(
        "rain_warning_thresholds", columns, forecast, current_readings=readings
    )
    assert result[4:6] == [(50, 1, 1, 1, 0.5), (60, 0, 2, 0, None)]


def test_record_days_require_two_weeks_of_history_and_exclude_ties(ask):
    document = make_noon_forecasts([50.0] * 13 + [60.0, 60.0, 60.1])
    result = ask("record_days", "observation_date kind value previous_record", document)
    assert result == [(march_date(16), "warmest", 60.1, 60.0)]


def test_degree_days_accumulate_across_months(ask):
    document = make_noon_forecasts(
        [60.5, 65.0, 66.2], first="2025-02-27", rain=[0.2, None, None]
    )
    columns = (
        "month_start heating_degree_days precipitation heating_to_date cooling_to_date"
    )
    assert ask("monthly_degree_days", columns, document) == [
        (date(2025, 2, 1), 4.5, 0.2, 4.5, 0.0),
        (march_date(1), 0.0, None, 4.5, 1.2),
    ]


def test_z_score_requires_seven_baseline_days_and_nonzero_variance(ask):
    columns = "observation_date baseline_mean z_score"
    result = ask(
        "rolling_anomalies", columns, make_noon_forecasts([50.0] * 8 + [59.0, 57.0])
    )
    assert [row[1:] for row in result[6:]] == [
        (None, None),
        (50.0, None),
        (50.0, None),
        (51.0, 2.0),
    ]


def test_smoothing_starts_from_first_day_and_converges_to_linear_trend(ask):
    document = make_noon_forecasts([i / 2 for i in range(200)])
    result = ask(
        "smoothed_temperature",
        "observation_date expected_temperature level trend",
        document,
    )
    states = [row[1:] for row in result]
    assert states[:3] == [(None, 0.0, 0.0), (0.0, 0.25, 0.05), (0.3, 0.65, 0.12)]
    assert states[60:] == [(i / 2, i / 2, 0.5) for i in range(60, 200)]


def test_rain_events_split_when_gap_exceeds_three_hours(ask):
    times = ["2025-03-01T23:00", "2025-03-02T02:00", "2025-03-02T06:00"]
    document = make_document(
        FETCHED_AT, hourly=make_hourly_block(times, rain=[0.1, 0.1, 0.3])
    )
    result = ask("rain_events", "peak_time wet_hours total_inches", document)
    assert result == [
        (parse_row_timestamp(times[0]), 2, 0.2),
        (parse_row_timestamp(times[2]), 1, 0.3),
    ]


def test_alert_requires_three_consecutive_days(ask):
    document = make_noon_forecasts([32.0, 20.0, 32.0, 95.0, 95.0, None, 95.0])
    result = ask("extreme_weather_alerts", "kind start_date days peak", document)
    assert result == [("frost", march_date(1), 3, 20.0)]


def test_hourly_gap_fill_only_interpolates_gaps_up_to_24_hours(ask):
    times = ["2025-03-01T00:00", "2025-03-02T01:00", "2025-03-03T03:00"]
    document = make_document(
        FETCHED_AT, hourly=make_hourly_block(times, [0.0, 25.0, 99.0])
    )
    result = ask("hourly_gap_fill", "temperature_fahrenheit is_filled", document)
    assert result == [(float(x), 0 < x < 25) for x in [*range(26), 99]]


def test_temperature_models_train_only_on_thirty_earlier_hours(ask):
    times = make_hour_range("2025-02-13", 3)[18:50]
    observed = [2.0 * hour + 1 for hour in range(30)] + [57.0, 59.0]
    forecast = make_document(
        "2025-02-13T06:00:00",
        hourly=make_hourly_block(times, [float(i) for i in range(32)]),
    )
    columns = "intercept slope train_pairs test_pairs corrected_rmse"
    tables = {"current_readings": make_readings(times, observed)}
    assert ask("temperature_bias_correction", columns, forecast, **tables) == [
        (1.0, 2.0, 30, 2, 4.0)
    ]

    days = [f"{day}T12:00" for day in make_date_range("2025-01-16", 32)]
    documents = [
        make_noon_forecasts([float(n)], first=day[:10], fetched=day)
        for n, day in enumerate(days)
    ]
    columns = "lead_days lower_offset upper_offset coverage"
    tables = {"current_readings": make_readings(days, observed)}
    assert ask("forecast_error_bands", columns, *documents, **tables) == [
        (0, 3.0, 27.0, 0.5)
    ]
    assert ask("forecast_error_bands", columns, *documents[1:], **tables) == []


def test_model_warns_on_empty_training_set(ask, caplog):
    assert (
        ask("temperature_bias_correction", "location", make_noon_forecasts([50.0]))
        == []
    )
    assert "Nothing to train on" in caplog.text


def test_outcomes_are_classified_by_case_sensitive_message_prefix(ask):
    errors = [None, "HTTP error: 503", "HTTP error: 404", "http error: 500"]
    lines = [
        make_log_line(i, f"2025-03-01T06:0{i}:00", error)
        for i, error in enumerate(errors)
    ]
    assert ask(
        "ingestion_health", "outcome attempts locations share", audit_lines=lines
    ) == [
        ("http", 2, 1, 0.5),
        ("other", 1, 1, 0.25),
        ("success", 1, 1, 0.25),
    ]


def test_lineage_sample_sorts_by_code_point_and_counts_empty_documents(ask):
    documents = [make_document(FETCHED_AT, name=name) for name in "éabcZd"]
    result = ask("bronze_lineage_check", "source_file bronze_row_count", *documents)
    assert result == [(name, 6) for name in "Zabcd"]


def test_duplicates_reference_first_load_and_distinguish_null_from_empty_array(ask):
    documents = [
        make_document(FETCHED_AT, name="a", loaded="2025-03-02", hourly={"time": []}),
        make_document(FETCHED_AT, name="b", hourly={"time": []}),
        make_document(FETCHED_AT, name="c", hourly={"time": []}),
        make_document(FETCHED_AT, name="d", hourly={"time": None}),
    ]
    result = ask(
        "duplicate_documents", "source_file original_file group_size", *documents
    )
    assert result == [("a", "b", 3), ("c", "b", 3)]


def test_expectation_bounds_are_inclusive_and_nulls_count_only_as_missing(ask):
    document = make_noon_forecasts(
        [-50.0, 130.0, 130.1, None],
        humidity=[0, 100, 101, -1],
        rain=[0.0, -0.001, 1.0, 9.0],
        probability=[None, None, None, 100],
        code=[1, 61, 61, 1],
    )
    columns = "expectation checked missing out_of_range pass_rate"
    assert ask(
        "quality_expectations", columns, document, weather_codes=WEATHER_CODES
    ) == [
        ("humidity", 4, 0, 2, 0.5),
        ("precipitation", 4, 0, 1, 0.75),
        ("probability", 4, 3, 0, 0.25),
        ("temperature", 4, 1, 1, 0.5),
        ("weather_code", 4, 0, 0, 1.0),
    ]


def test_consistency_tolerates_tenth_of_degree_and_prefers_differs_to_incomplete(ask):
    highs = [70.1, 70.0, 70.2, 70.2]
    lows = [70.3, None, None, 70.2]
    daily = make_document(
        FETCHED_AT,
        name="days",
        daily=make_daily_block(make_date_range("2025-03-02", 4), highs, lows),
    )
    columns = "observation_date max_difference status"
    assert ask(
        "daily_hourly_consistency", columns, make_noon_forecasts([70.2] * 4), daily
    ) == [
        (march_date(1), None, "hourly_only"),
        (march_date(2), 0.1, "agrees"),
        (march_date(3), 0.2, "differs"),
        (march_date(4), 0.0, "incomplete"),
        (march_date(5), None, "daily_only"),
    ]


def test_gold_drops_day_with_no_valid_hours_after_revision(ask):
    documents = (
        make_noon_forecasts([50.0, 50.0]),
        make_noon_forecasts([999.0], fetched=morning_timestamp(2)),
        make_document(morning_timestamp(4)),
    )
    columns = (
        "load_date bronze_rows silver_hourly_rows silver_daily_rows gold_daily_rows"
    )
    assert ask("layer_growth", columns, *documents) == [
        (march_date(1), 1, 2, 0, 2),
        (march_date(2), 2, 2, 0, 1),
        (march_date(4), 3, 2, 0, 1),
    ]


def test_late_arriving_document_supplies_daily_rows_and_empty_document_is_superseded(
    ask,
):
    series = {
        "hourly": make_hourly_block(["2025-03-09T12:00"]),
        "daily": make_daily_block(["2025-03-09"]),
    }
    documents = [
        make_document(
            morning_timestamp(1), name="late", loaded=morning_timestamp(5), **series
        ),
        make_document(morning_timestamp(2), name="outdone", **series),
        make_document(morning_timestamp(3), name="fresh", **series),
        make_document(morning_timestamp(6), name="empty"),
    ]
    columns = "source_file hourly_rows daily_rows is_superseded"
    assert ask("superseded_documents", columns, *documents) == [
        ("empty", 0, 0, True),
        ("fresh", 1, 0, False),
        ("late", 0, 1, False),
        ("outdone", 0, 0, True),
    ]


def test_summaries_sort_by_date_then_location_code_point(ask):
    documents = (
        make_noon_forecasts([1.0, 2.0], "alder"),
        make_noon_forecasts([None, 3.0], "Birch"),
        make_noon_forecasts([4.0], "Érable"),
    )
    result = ask("sorted_summaries", "report_order avg_temperature", *documents)
    assert result == [(1, 1.0), (2, 4.0), (3, 3.0), (4, 2.0)]


def test_missing_days_and_null_or_unlisted_codes_map_to_unknown(ask):
    daily = make_document(
        FETCHED_AT,
        name="d",
        daily=make_daily_block(make_date_range("2025-03-01", 3), code=[61, None, 7]),
    )
    hourly = make_noon_forecasts([50.0] * 4, rain=[0.2, 0.1, 0.0, 0.2])
    result = ask(
        "sql_over_views",
        "family days rainy_days",
        hourly,
        daily,
        weather_codes=WEATHER_CODES,
    )
    assert result == [("rain", 1, 1), ("unknown", 3, 1)]


def test_current_conditions_take_all_fields_from_latest_nonempty_fetch(ask):
    documents = [
        make_document(
            morning_timestamp(1),
            loaded=morning_timestamp(9),
            current={"temperature_2m": 50.0},
        ),
        make_document(morning_timestamp(2), current={"weather_code": 61}),
        make_document(morning_timestamp(3), current={}),
    ]
    columns = "ingestion_timestamp temperature_2m label"
    result = ask("current_conditions", columns, *documents, weather_codes=WEATHER_CODES)
    assert result == [(morning_timestamp(2), None, "Wet")]


def test_iso_week_is_not_split_at_year_boundary(ask):
    document = make_noon_forecasts([-10.0, None, -10.1], first="2024-12-30")
    columns = "iso_year week_of_year weekly_avg_temperature num_days_in_week"
    assert ask("iso_weekly_summary", columns, document) == [(2025, 1, -10.1, 2)]


def test_invalid_hour_falls_back_to_latest_valid_report(ask):
    temperatures = [[10.0, -50.1], [130.0, None], [None, 131.0]]
    documents = [
        make_noon_forecasts(values, fetched=morning_timestamp(day))
        for day, values in enumerate(temperatures, 1)
    ]
    columns = "rejected_temperature valid_reports fallback_temperature"
    assert ask("last_valid_hourly", columns, *documents) == [
        (None, 2, 130.0),
        (131.0, 0, None),
    ]


def test_dst_gaps_and_overlaps_use_offset_before_transition(ask):
    times = ["2025-03-09T02:00", "2025-03-09T03:00", "2025-11-02T01:00"]
    documents = make_document(
        FETCHED_AT, hourly=make_hourly_block(times)
    ), make_noon_forecasts([1.0], "Birch")
    locations = [
        place("Alder", timezone="America/New_York"),
        place("Birch", timezone="+01:00"),
    ]
    assert ask(
        "hours_in_utc", "location utc_timestamp", *documents, locations=locations
    ) == [
        ("Alder", parse_row_timestamp("2025-03-09T07:00")),
        ("Alder", parse_row_timestamp("2025-03-09T07:00")),
        ("Alder", parse_row_timestamp("2025-11-02T05:00")),
        ("Birch", None),
    ]


def test_consecutive_nulls_share_version_and_reverted_value_starts_new_version(ask):
    columns = "version valid_from valid_to total_precipitation_inches"
    assert ask(
        "revision_intervals", columns, *make_rain_forecasts([0.2, 0.2, None, None, 0.2])
    ) == [
        (
            1,
            parse_row_timestamp(morning_timestamp(1)),
            parse_row_timestamp(morning_timestamp(3)),
            0.2,
        ),
        (
            2,
            parse_row_timestamp(morning_timestamp(3)),
            parse_row_timestamp(morning_timestamp(5)),
            None,
        ),
        (3, parse_row_timestamp(morning_timestamp(5)), None, 0.2),
    ]


def test_rain_flips_ignore_nulls_and_treat_tenth_of_inch_as_dry(ask):
    documents = make_rain_forecasts(
        [0.2, None, 0.3, 0.1, 0.101, 0.5]
    ) + make_rain_forecasts([0, 1], "Birch")
    result = ask(
        "rain_flip_flops", "location flips last_flip_at ends_rainy", *documents
    )
    assert result == [("Alder", 2, parse_row_timestamp(morning_timestamp(5)), True)]


def test_lead_matrix_uses_latest_high_even_if_null(ask):
    highs = {
        morning_timestamp(1): 1.0,
        morning_timestamp(2): 2.0,
        morning_timestamp(8): 3.0,
        "2025-03-08T07:00:00": None,
    }
    documents = [
        make_document(fetched, daily=make_daily_block(["2025-03-08"], [high]))
        for fetched, high in highs.items()
    ]
    result = ask("forecast_lead_matrix", "max_lead_0 max_lead_5 max_lead_6", *documents)
    assert result == [(None, None, 2.0)]


def test_revision_sizes_exclude_latest_version_and_invalid_temperatures(ask):
    temperatures = {"01": 47.0, "02": 51.0, "03": 999.0, "04": 50.0}
    documents = [
        make_noon_forecasts([value], fetched=f"2025-03-01T{hour}:00")
        for hour, value in temperatures.items()
    ]
    columns = "lead_days pairs mean_revision mean_abs_revision max_abs_revision"
    assert ask("revision_size_by_lead", columns, *documents) == [(0, 2, 1.0, 2.0, 3.0)]


def test_rain_reliability_puts_100_percent_in_last_bin(ask):
    forecast, readings = make_rain_forecast_and_readings(
        [90, 100, 101, 89, 9], [0.0, 0.001, 1.0, None, 0.0]
    )
    columns = "probability_bin pairs mean_probability observed_frequency brier_score"
    result = ask("rain_reliability", columns, forecast, current_readings=readings)
    assert result == [(0, 1, 0.09, 0.0, 0.0081), (90, 2, 0.95, 0.5, 0.405)]


def test_calibration_pools_decreasing_frequencies_weighted_by_pair_count(ask):
    forecast, readings = make_rain_forecast_and_readings(
        [0, 10, 20, 20, 20, 100], [0.0, 0.1, 0.0, 0.0, 0.0, 0.1]
    )
    columns = "stated_percent observed_frequency calibrated_probability"
    result = ask(
        "rain_probability_calibration", columns, forecast, current_readings=readings
    )
    assert result == [(0, 0.0, 0.0), (10, 1.0, 0.25), (20, 0.0, 0.25), (100, 1.0, 1.0)]


def test_as_of_join_includes_forecast_loaded_exactly_one_day_earlier(ask):
    documents = [
        make_noon_forecasts(
            [float(day)], first="2025-03-03", fetched=morning_timestamp(day)
        )
        for day in (1, 2)
    ]
    arrival_times = [
        "2025-03-02T05:59:59",
        "2025-03-03T05:59:59",
        "2025-03-03T06:00:00",
    ]
    readings = [
        make_reading(i, "2025-03-03T12:59", 50.0, received_at=parse_utc(arrival_time))
        for i, arrival_time in enumerate(arrival_times)
    ]
    readings += [readings[-1], make_reading(3, "2025-03-03T12:00", 50.0, location=None)]
    columns = "reading_id forecast_temperature lead_days"
    result = ask(
        "forecast_known_at_reading", columns, *documents, current_readings=readings
    )
    assert result == [(0, None, None), (1, 1.0, 2), (2, 2.0, 1), (3, None, None)]


def test_confusion_matrix_normalizes_by_row_and_column_and_includes_invalid_hours(ask):
    times = make_hour_range("2025-03-01")[:4]
    forecast = make_document(
        FETCHED_AT, hourly=make_hourly_block(times, 999.0, code=[1, 1, None, 61])
    )
    readings = [
        make_reading(i, times[i], 50.0, weather_code=code)
        for i, code in enumerate([1, 61, 61])
    ]
    columns = "forecast_family observed_family share_of_forecast share_of_observed"
    tables = {"current_readings": readings, "weather_codes": WEATHER_CODES}
    assert ask("condition_confusion", columns, forecast, **tables) == [
        ("clear", "clear", 0.5, 1.0),
        ("clear", "rain", 0.5, 0.5),
        ("unknown", "rain", 1.0, 0.5),
    ]


def test_dashboard_totals_count_distinct_locations_and_weight_days_equally(ask):
    documents = make_noon_forecasts(
        [10.0, 20.0], first="2025-02-28"
    ), make_noon_forecasts([60.0], "Birch")
    columns = "level region month locations mean_temperature"
    result = ask("region_dashboard", columns, *documents, locations=[place("Alder")])
    assert result[:5] == [
        ("all", "ALL", "ALL", 2, 30.0),
        ("month", "ALL", "2025-02", 1, 10.0),
        ("month", "ALL", "2025-03", 2, 40.0),
        ("region", "Vale", "ALL", 1, 15.0),
        ("region", "unknown", "ALL", 1, 60.0),
    ]


def test_location_comparison_ranks_ties_equally_and_excludes_null_region(ask):
    documents = [
        make_noon_forecasts([value], name)
        for name, value in zip("abcde", [50.2, 50.2, 50.1, 10.0, 99.0])
    ]
    locations = [*map(place, "abcd"), place("e", region=None)]
    columns = "location warmth_rank region_median difference"
    assert ask("location_comparison", columns, *documents, locations=locations) == [
        ("a", 1, 50.15, 0.05),
        ("b", 1, 50.15, 0.05),
        ("c", 3, 50.15, -0.05),
        ("d", 4, 50.15, -40.15),
    ]


def test_neighbours_match_across_antimeridian_and_break_ties_by_name(ask):
    locations = [
        place("a", 179.9),
        place("b", -179.9),
        place("c", -179.9),
        place("d", 180.1),
    ]
    result = ask(
        "nearby_locations",
        "location nearness neighbour distance_km",
        locations=locations,
    )
    assert result[:4] == [
        ("a", 1, "b", 22.238985),
        ("a", 2, "c", 22.238985),
        ("b", 1, "c", 0.0),
        ("b", 2, "a", 22.238985),
    ]


def test_outlier_requires_two_neighbours_and_difference_over_ten_degrees(ask):
    documents = (
        make_noon_forecasts([20.1, 20.1], "a"),
        make_noon_forecasts([40.2, 40.3], "b"),
        make_noon_forecasts([40.3, 40.3], "c"),
    )
    columns = "location neighbours difference is_outlier"
    assert ask(
        "neighbour_check", columns, *documents, locations=make_location_chain("abc")
    )[:4] == [
        ("a", 1, -20.2, False),
        ("a", 1, -20.1, False),
        ("b", 2, 10.0, False),
        ("b", 2, 10.1, True),
    ]


def test_neighbour_gap_fill_propagates_from_both_ends_using_only_earlier_rounds(ask):
    documents = (make_noon_forecasts([10.0], "a"), make_noon_forecasts([20.0], "e"))
    locations = make_location_chain("abcde")
    columns = "location avg_temperature fill_round"
    result = ask(
        "neighbour_gap_fill",
        columns,
        *documents,
        locations=[*locations, place("far", 90.0)],
    )
    assert result == [
        ("a", 10.0, 0),
        ("b", 10.0, 1),
        ("c", 15.0, 2),
        ("d", 20.0, 1),
        ("e", 20.0, 0),
    ]


def test_rain_systems_link_neighbours_on_consecutive_days_but_not_across_dry_day(ask):
    rain = {
        "a": [0.0, 1.0, 0.0, 1.0],
        "b": [1.0, 0.0, 0.0, 0.0],
        "c": [0.0, 0.0, 1.0, 0.0],
    }
    documents = [
        make_noon_forecasts([50.0] * 4, name, rain=amounts)
        for name, amounts in rain.items()
    ]
    columns = "location observation_date system_start system_location system_days"
    assert ask(
        "rain_systems", columns, *documents, locations=make_location_chain("abc")
    ) == [
        ("a", march_date(2), march_date(1), "b", 2),
        ("a", march_date(4), march_date(4), "a", 1),
        ("b", march_date(1), march_date(1), "b", 2),
        ("c", march_date(3), march_date(3), "c", 1),
    ]
