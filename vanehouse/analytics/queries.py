"""Report and analysis entry points, run against an installation or a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from vanehouse.analytics import (
    analogs,
    climate,
    events,
    hourly_series,
    neighbours,
    regions,
    reports,
    revisions,
    skill,
    verification,
)
from vanehouse.analytics.rain_systems import track_rain_systems
from vanehouse.data_folder import open_folder
from vanehouse.layers import gold
from vanehouse.layers.series import DAY_KEYS, HOURLY
from vanehouse.sources.tables import create_work_table

DAYS_BY_BAND_AND_WEATHER = """
    SELECT gold.temperature_category,
           coalesce(codes.family, 'unknown') AS family,
           count(*) AS days,
           count_if(gold.is_rainy_day) AS rainy_days,
           count(DISTINCT gold.location) AS locations
    FROM gold_daily AS gold
    LEFT JOIN silver_daily AS silver
           ON silver.location = gold.location
          AND to_date(silver.forecast_date) = gold.observation_date
    LEFT JOIN weather_codes AS codes ON codes.weather_code = silver.weather_code
    GROUP BY ALL
"""


# Standard reports.


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's average temperature with the previous and next day's averages.

    If dates are missing, the location's closest available dates are used instead.
    """
    daily_averages = open_folder(spark, data_dir).gold_daily.select(
        *DAY_KEYS, "avg_temperature"
    )
    return gold.with_trends(daily_averages).select(
        *DAY_KEYS,
        "day_number",
        "avg_temperature",
        "prev_day_avg_temp",
        "next_day_avg_temp",
        "temp_change_from_prev_day",
    )


def sorted_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily summaries in date order, with row numbers for paginating exports."""
    return reports.sorted_summaries(open_folder(spark, data_dir).gold_daily)


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest rows in hourly silver, which show the table's forecast horizon."""
    return reports.latest_observations(open_folder(spark, data_dir).silver_hourly)


def daily_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily highs, lows and precipitation as reported by the service, in date order."""
    return reports.get_daily_forecasts(open_folder(spark, data_dir).silver_daily)


def hottest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three days with the highest valid temperature across all locations."""
    return reports.hottest_days(open_folder(spark, data_dir).gold_daily)


def biggest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest absolute day-over-day changes in average temperature."""
    return reports.biggest_changes(open_folder(spark, data_dir).gold_daily)


def temperature_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days by absolute day-over-day change in average temperature."""
    return reports.temperature_swings(open_folder(spark, data_dir).gold_daily)


def rainy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all days with more than 0.1 inches of precipitation, wettest first."""
    return reports.rainy_days(open_folder(spark, data_dir).gold_daily)


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly temperatures and precipitation for all locations in chronological order."""
    return reports.weekly_report(open_folder(spark, data_dir).gold_weekly)


def iso_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize by full ISO week, so that weeks spanning a year boundary stay comparable."""
    return gold.build_iso_weekly_summaries(open_folder(spark, data_dir).gold_daily)


def sql_over_views(
    spark: SparkSession, data_dir: str, question: str = DAYS_BY_BAND_AND_WEATHER
) -> DataFrame:
    """Run SQL against the layers; by default, count days by temperature band and weather family.

    The query in ``question`` can reference any of the five layer tables and ``weather_codes``.
    """
    data = open_folder(spark, data_dir)
    return reports.run_sql_query(
        spark, question, data.layers() | {"weather_codes": data.weather_codes}
    )


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each location's latest current conditions from bronze, as no layer flattens them."""
    data = open_folder(spark, data_dir)
    return reports.current_conditions(data.bronze, data.weather_codes)


# Hourly silver time series.


def last_valid_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid temperature for hours whose latest forecast temperature is invalid.

    An invalid revision excludes its hour from gold. This shows the fallback value, if there is one.
    """
    data = open_folder(spark, data_dir)
    return hourly_series.find_fallback_temperatures(data.silver_hourly, data.spans)


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regular hourly temperature series, interpolating missing and invalid hours.

    Filled hours are flagged. Gaps over a day are skipped, as linear interpolation is unreliable.
    """
    return hourly_series.interpolate_gaps(open_folder(spark, data_dir).silver_hourly)


def daily_temperature_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's mean diurnal temperature cycle by month.

    Useful for disaggregating daily values to hours. A peak at night indicates a wrong time zone.
    """
    return hourly_series.compute_daily_cycle(open_folder(spark, data_dir).silver_hourly)


def hours_in_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert local forecast hours to UTC so that locations can be compared at the same instant."""
    data = open_folder(spark, data_dir)
    return hourly_series.with_utc_time(data.silver_hourly, data.locations).select(
        *HOURLY.keys, "timezone", "utc_timestamp", "temperature_fahrenheit"
    )


# Forecast revisions.


def revision_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of daily silver, with a validity interval per version.

    A load with unchanged values creates no version. The current version has a null ``valid_to``.
    """
    return revisions.build_version_history(open_folder(spark, data_dir).daily_reports)


def rain_flip_flops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with an unstable forecast that flipped between rainy and dry at least twice."""
    history = revisions.get_states_by_load(open_folder(spark, data_dir).daily_reports)
    return revisions.rain_flip_flops(history)


def forecast_lead_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each day's forecast high by lead time, from zero to six days ahead."""
    return revisions.pivot_highs_by_lead_time(
        open_folder(spark, data_dir).daily_reports
    )


def forecast_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, spread and latest value of each day's forecast highs.

    The service reports no temperature uncertainty, so the spread across forecasts is a proxy.
    """
    return revisions.compute_consensus(open_folder(spark, data_dir).daily_reports)


def revision_size_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size of revisions to hourly temperature forecasts, by lead time.

    This indicates how stable a silver value is without requiring observations.
    """
    data = open_folder(spark, data_dir)
    return revisions.compute_revision_sizes(data.spans, data.silver_hourly)


# Forecast verification against observations.


def observed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate readings to one observation per location and hour.

    Keeps the valid reading closest to the top of the hour, which is the forecast's valid time.
    """
    return open_folder(spark, data_dir).observed_hours


def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score temperature forecasts against observations, by region and lead time.

    Superseded forecasts are included to cover long lead times. A positive bias means too warm.
    """
    data = open_folder(spark, data_dir)
    pairs = verification.build_temperature_pairs(data.spans, data.observed_hours)
    return verification.compute_temperature_scores(pairs, data.locations)


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score temperature forecasts against a persistence (no-change) baseline, by lead time.

    Unlike the error alone, the skill score shows whether a forecast adds value.
    """
    data = open_folder(spark, data_dir)
    pairs = verification.build_temperature_pairs(data.spans, data.observed_hours)
    return skill.score_against_persistence(pairs, data.observed_hours)


def rain_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast rain probabilities with observed rain frequencies, by lead time."""
    data = open_folder(spark, data_dir)
    return verification.rain_reliability(
        verification.build_rain_pairs(data.spans, data.observed_hours)
    )


def rain_warning_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rain warning hits, misses and false alarms to help choose a probability threshold."""
    data = open_folder(spark, data_dir)
    return skill.score_rain_warnings(
        verification.build_rain_pairs(data.spans, data.observed_hours)
    )


def forecast_known_at_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to the forecast available one day before it arrived.

    Later loads are ignored, so decisions can be backtested without look-ahead bias.
    """
    data = open_folder(spark, data_dir)
    return verification.join_forecast_as_of(data.readings, data.spans)


def condition_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of forecast versus observed weather conditions."""
    data = open_folder(spark, data_dir)
    return verification.condition_confusion(
        data.silver_hourly, data.observed_hours, data.weather_codes
    )


# Weather events and per-location climate statistics.


def extreme_weather_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return one alert per heat wave, wet spell or prolonged frost.

    An alert requires three consecutive days. Reruns overwrite the table to avoid duplicate alerts.
    """
    table = create_work_table(spark, events.ALERTS_LAYOUT)
    table.replace(events.detect_alerts(open_folder(spark, data_dir).gold_daily))
    return table.rows()


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize wet hours into rain events, with their duration, total and peak precipitation.

    Daily totals split an overnight storm, whereas an event spans midnight and short dry gaps.
    """
    return events.rain_events(open_folder(spark, data_dir).silver_hourly)


def record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that set a location's record high, low or precipitation, with the prior record."""
    return climate.find_record_days(open_folder(spark, data_dir).gold_daily)


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's temperature z-score relative to the location's previous two weeks.

    Z-scores are comparable across climates. At least seven days of history are required.
    """
    return climate.score_anomalies(open_folder(spark, data_dir).gold_daily)


def monthly_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days and precipitation per location and month.

    Degree days sum the daily average's deviation from 65 degrees F and track energy demand.
    """
    return climate.compute_degree_days(open_folder(spark, data_dir).gold_daily)


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each location's daily temperature into a level and a trend, without look-ahead."""
    return climate.smooth_temperatures(open_folder(spark, data_dir).gold_daily)


def analog_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five earlier days with an hourly profile similar to each location's latest complete day.

    Matches can come from any location. The weather that followed them gives an analog forecast.
    """
    return analogs.find_analogs(
        analogs.get_complete_days(open_folder(spark, data_dir).silver_hourly)
    )


# Regions and neighbours.


def region_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily gold by region and month, with subtotals and a grand total.

    ``level`` identifies each row's grouping set, and rolled-up dimensions contain ``ALL``.
    """
    data = open_folder(spark, data_dir)
    return regions.build_dashboard(data.gold_daily, data.locations)


def location_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weekly temperatures within each region and compare them with the regional median."""
    data = open_folder(spark, data_dir)
    return regions.compare_within_region(data.gold_weekly, data.locations)


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature quantiles over the full forecast history, by region and month."""
    data = open_folder(spark, data_dir)
    return regions.estimate_temperature_quantiles(data.spans, data.locations)


def nearby_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each location's neighbours within 50 km, nearest first, for cross-checking forecasts."""
    return neighbours.rank_neighbours(open_folder(spark, data_dir).locations)


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily highs with those of nearby locations to detect outliers.

    A high is an outlier if it is more than 10 degrees F from the median of two or more neighbours.
    """
    data = open_folder(spark, data_dir)
    return neighbours.compare_highs_to_neighbours(data.gold_daily, data.locations)


def neighbour_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily temperatures by propagating values through neighbouring locations.

    ``fill_round`` counts the hops from a known value. More hops mean a less reliable estimate.
    """
    data = open_folder(spark, data_dir)
    return neighbours.fill_from_neighbours(data.gold_daily, data.locations)


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rainy days into connected components across nearby locations and consecutive dates.

    Each day is labelled with its system, whose extent distinguishes a weather front from a shower.
    """
    data = open_folder(spark, data_dir)
    return track_rain_systems(data.gold_daily, data.locations)
