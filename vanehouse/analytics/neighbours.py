"""Spatial neighbour search, with neighbour-based outlier detection and imputation.

Per-date computations run per ``spot``, a distinct coordinate pair. Locations that share coordinates
are therefore processed once, avoiding the quadratic cost of joining them to each other.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, lit, row_number, struct, when

from vanehouse.functions.decimals import denoised
from vanehouse.functions.geo import to_cartesian_km, distance_km, is_valid_coordinate
from vanehouse.layers.series import DAY_KEYS
from vanehouse.operators.grid import find_adjacent_pairs
from vanehouse.operators.histograms import (
    median_positions,
    nth_smallest,
    with_cumulative_counts,
)
from vanehouse.operators.joins import prepare_lookup
from vanehouse.operators.merge import anti_join
from vanehouse.session import materialize, materialize_with

NEIGHBOUR_RADIUS_KM = 50.0


def get_valid_locations(locations: DataFrame) -> DataFrame:
    """Return each ``location`` with valid coordinates, packed into a ``spot`` struct."""
    return locations.filter(
        is_valid_coordinate(col("latitude"), col("longitude"))
    ).select("location", struct("latitude", "longitude").alias("spot"))


def self_join_within_radius(points: DataFrame, radius_km: float) -> DataFrame:
    """Self-join on ``spot`` distance, including self-pairs, with the match in a ``near`` struct."""
    return (
        find_adjacent_pairs(points, to_cartesian_km(col("spot")), radius_km)
        .withColumn("distance_km", distance_km(col("spot"), col("near.spot")))
        .filter(col("distance_km") <= radius_km)
    )


def rank_neighbours(
    locations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Rank each location's neighbours by distance, nearest first."""
    distance_m = F.round(col("distance_km") * 1000)
    distance_window = Window.partitionBy("location").orderBy(distance_m, "neighbour")
    return (
        self_join_within_radius(get_valid_locations(locations), radius_km)
        .select("location", col("near.location").alias("neighbour"), "distance_km")
        .filter(col("location") != col("neighbour"))
        .withColumn("nearness", row_number().over(distance_window))
    )


def compare_highs_to_neighbours(
    gold_daily: DataFrame,
    locations: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    tolerance: float = 10,
) -> DataFrame:
    """Compare each daily high with the exact median of its neighbours' highs on that date.

    One histogram is built per spot and date, including the spot's own highs. Excluding one high
    shifts the median by at most one position, so each location's leave-one-out median needs only
    the values at and just after the median positions.
    """
    high = col("max_temperature")
    spot_day_keys = ["spot", "observation_date"]
    valid_locations = get_valid_locations(locations)
    daily_highs = materialize(
        gold_daily.join(valid_locations, "location").select(*DAY_KEYS, "spot", high)
    )
    neighbour_pairs = self_join_within_radius(
        valid_locations.select("spot").distinct(), radius_km
    ).select("spot", "near")
    histogram = (
        daily_highs.groupBy(*spot_day_keys, high)
        .count()
        .join(prepare_lookup(neighbour_pairs), "spot")
        .groupBy(col("near.spot").alias("spot"), "observation_date", high)
        .agg(F.sum("count").alias("count"))
    )

    def get_median_candidates(position: Column) -> Column:
        value, next_value = (
            nth_smallest("max_temperature", position + offset) for offset in (0, 1)
        )
        return struct(value.alias("at"), next_value.alias("after"))

    def exclude_own_high(candidates: Column) -> Column:
        return when(candidates["at"] < high, candidates["at"]).otherwise(
            candidates["after"]
        )

    lower, upper = median_positions(col("neighbours"))
    median_candidates = (
        with_cumulative_counts(histogram, spot_day_keys, "max_temperature")
        .withColumn("neighbours", col("total") - 1)
        .filter(col("neighbours") > 0)
        .groupBy(*spot_day_keys, "neighbours")
        .agg(
            get_median_candidates(lower).alias("lower"),
            get_median_candidates(upper).alias("upper"),
        )
    )
    median = denoised(
        (exclude_own_high(col("lower")) + exclude_own_high(col("upper"))) / 2
    )
    return (
        daily_highs.join(prepare_lookup(median_candidates), spot_day_keys)
        .select(*DAY_KEYS, high, "neighbours", median.alias("neighbour_median"))
        .withColumn("difference", denoised(high - col("neighbour_median")))
        .withColumn(
            "is_outlier", (col("neighbours") >= 2) & (F.abs("difference") > tolerance)
        )
    )


def fill_from_neighbours(
    gold_daily: DataFrame, locations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Impute missing daily averages with the neighbour mean, using breadth-first search.

    A newly visited spot can only take values from the previous frontier, and a revisited spot can
    only belong to the last two. Each iteration therefore processes frontiers, not the full dataset.
    """
    known_days = materialize(gold_daily.select(*DAY_KEYS, "avg_temperature"))
    valid_locations = get_valid_locations(locations)
    spots = valid_locations.groupBy("spot").agg(F.count("*").alias("names"))
    # Use a sort-merge join: a broadcast would collect and resend the pairs on every iteration.
    neighbour_pairs = materialize(
        self_join_within_radius(spots, radius_km).select("spot", "near")
    ).hint("merge")
    frontier = (
        known_days.join(valid_locations, "location")
        .groupBy("spot", "observation_date")
        .agg(
            F.count("*").alias("names"), avg("avg_temperature").alias("avg_temperature")
        )
    )
    frontiers: list[DataFrame] = []
    for fill_round in count(1):
        frontier, frontier_size = materialize_with(
            _expand_frontier(frontier, neighbour_pairs, frontiers[-2:]), F.count("*")
        )
        frontiers.append(frontier.withColumn("fill_round", lit(fill_round)))
        if not frontier_size:
            break
    estimates = reduce(DataFrame.union, frontiers).join(
        valid_locations.hint("merge"), "spot"
    )
    imputed_days = anti_join(estimates, known_days, DAY_KEYS).drop("spot", "names")
    return known_days.withColumn("fill_round", lit(0)).unionByName(imputed_days)


def _expand_frontier(
    frontier: DataFrame, neighbour_pairs: DataFrame, visited_frontiers: list[DataFrame]
) -> DataFrame:
    contributions = frontier.join(neighbour_pairs, "spot").select(
        "near.spot",
        "observation_date",
        "near.names",
        col("names").alias("weight"),
        "avg_temperature",
    )
    for visited in visited_frontiers:
        contributions = contributions.unionByName(
            visited.select("spot", "observation_date", "names"),
            allowMissingColumns=True,
        )
    weighted_mean = F.sum(col("weight") * col("avg_temperature")) / F.sum("weight")
    return (
        contributions.groupBy("spot", "observation_date", "names")
        .agg(
            weighted_mean.alias("avg_temperature"),
            bool_or(col("weight").isNull()).alias("is_reached"),
        )
        .filter(~col("is_reached"))
        .drop("is_reached")
    )
