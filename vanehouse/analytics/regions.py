"""Regional aggregates. Regions can be heavily skewed, so none is shuffled into a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    grouping_id,
    lit,
    percentile_approx,
    trunc,
)

from vanehouse.functions.decimals import denoised
from vanehouse.functions.weather import is_valid_temperature
from vanehouse.layers.dimensions import with_region
from vanehouse.layers.spans import reports
from vanehouse.operators.histograms import (
    median_positions,
    nth_smallest,
    with_cumulative_counts,
)
from vanehouse.operators.joins import prepare_lookup
from vanehouse.session import materialize

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def build_dashboard(gold_daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate daily gold by region and month, with subtotals for each and a grand total."""
    monthly_stats = gold_daily.groupBy(
        "location", date_format("observation_date", "yyyy-MM").alias("month")
    ).agg(
        count("*").alias("days"),
        count_if("is_hot_day").alias("hot_days"),
        count_if("is_rainy_day").alias("rainy_days"),
        F.sum("avg_temperature").alias("temperature_sum"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
    )
    grouping_level = lit(["region_month", "region", "month", "all"])[
        grouping_id().cast("int")
    ]
    cube = (
        with_region(monthly_stats, locations)
        .cube("region", "month")
        .agg(
            grouping_level.alias("level"),
            count_distinct("location").alias("locations"),
            *(F.sum(name).alias(name) for name in ("days", "hot_days", "rainy_days")),
            (F.sum("temperature_sum") / F.sum("days")).alias("mean_temperature"),
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
        )
    )
    return cube.select("level", *cube.drop("level").columns).fillna(
        "ALL", ["region", "month"]
    )


def compare_within_region(gold_weekly: DataFrame, locations: DataFrame) -> DataFrame:
    """Rank weekly temperatures within each region and compare them with its exact median."""
    group_keys = ["region", "year", "week_start_date"]
    value_column = "weekly_avg_temperature"
    regions = locations.select("location", "region").dropna()
    weekly_averages = materialize(
        gold_weekly.join(regions, "location").select(
            "location", *group_keys, value_column
        )
    )
    histogram = with_cumulative_counts(
        weekly_averages.groupBy(*group_keys, value_column).count(),
        group_keys,
        value_column,
    )
    lower, upper = (
        nth_smallest(value_column, position)
        for position in median_positions(col("total"))
    )
    medians = histogram.groupBy(*group_keys).agg(
        denoised((lower + upper) / 2).alias("region_median")
    )
    return weekly_averages.join(
        prepare_lookup(histogram.join(medians, group_keys)), [*group_keys, value_column]
    ).select(
        "location",
        "year",
        "week_start_date",
        "region",
        value_column,
        col("total").alias("peers"),
        (col("total") - col("at_most") + 1).cast("int").alias("warmth_rank"),
        "region_median",
        denoised(col(value_column) - col("region_median")).alias("difference"),
    )


def estimate_temperature_quantiles(
    spans: DataFrame, locations: DataFrame, accuracy: int = 200
) -> DataFrame:
    """Estimate valid forecast temperature quantiles, with relative rank error 1 / ``accuracy``."""
    temperature = col("temperature_fahrenheit")
    estimates = percentile_approx(temperature, list(QUANTILES.values()), accuracy)
    return (
        reports(with_region(spans, locations))
        .filter(is_valid_temperature(temperature))
        .groupBy("region", trunc("observation_date", "month").alias("month_start"))
        .agg(
            count("*").alias("reports"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
