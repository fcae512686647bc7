"""Find analog days: earlier days at any location with the most similar 24-hour temperature curve.

The search uses an inverted file index (Jégou, Douze and Schmid, "Product Quantization for Nearest
Neighbor Search", 2011). A sample of days serves as *pivots*, and every day is assigned to its
nearest pivot. A target is compared with all days assigned to nearby pivots. Distances are exact,
but the search is approximate: a close day under an unprobed pivot is missed, and the next best
match is returned instead.

The pivots are stored in a DataFrame and grouped into *cells* centred on a subset of them. The
numbers of cells, pivots per cell and days per pivot all grow with the cube root of the day count.
Only the cell centres are sent to every task, and they take 4 MB for a trillion days.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    minute,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from vanehouse.layers.series import DAY_KEYS, HOURLY
from vanehouse.layers.spans import HOURS_PER_DAY
from vanehouse.operators.tiles import salt_join_keys
from vanehouse.operators.versions import get_latest_per_key
from vanehouse.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, record
from vanehouse.session import materialize, materialize_with

# Maximum size of a task's distance matrix, and the corresponding number of rows per tile side.
_MAX_MATRIX_CELLS = 2**22
_TILE_ROWS = math.isqrt(_MAX_MATRIX_CELLS)
_MATCH_SCHEMA = record(
    location=STRING,
    target_date=DATE,
    analog_location=STRING,
    analog_date=DATE,
    distance=DOUBLE,
)


def get_complete_days(silver_hourly: DataFrame) -> DataFrame:
    """Return days with all 24 valid on-the-hour temperatures, collected into a ``curve`` array."""
    time_col = col(HOURLY.time_column)
    hourly_exprs = (
        f"max(IF(hour = {hour}, temperature_fahrenheit, NULL))"
        for hour in range(HOURS_PER_DAY)
    )
    return (
        silver_hourly.filter(col("is_valid_temperature") & (minute(time_col) == 0))
        .withColumn("hour", F.hour(time_col))
        .groupBy(*DAY_KEYS)
        .agg(
            F.count("*").alias("hours"),
            expr(f"array({', '.join(hourly_exprs)})").alias("curve"),
        )
        .filter(col("hours") == HOURS_PER_DAY)
        .drop("hours")
    )


def find_analogs(days: DataFrame, count: int = 5, probes: int = 12) -> DataFrame:
    """Find the ``count`` earlier days nearest to each location's latest day by Euclidean distance.

    Each target searches in order of distance until it has probed ``probes`` earlier-dated centres,
    then twice as many earlier-dated pivots within the probed cells. More probes improve recall.
    """
    days = materialize(days)
    probes = max(probes, count)
    candidates, total = materialize_with(
        _limit_duplicate_curves(days, count), F.count("*")
    )
    centres = _Days.of(
        _sample_days(candidates, 2 * math.cbrt(total) + 20, total)
        .orderBy(DAY_KEYS)
        .toArrow()
    )
    assigned_schema = record(days.schema, pivot=LONG)
    candidate_cells = materialize(
        candidates.mapInArrow(partial(_assign_nearest_pivot, centres), assigned_schema)
    )
    pivots = _sample_days(candidate_cells, math.cbrt(total) ** 2 + 21, total)
    pivots = materialize(
        pivots.select("*", xxhash64(*DAY_KEYS)).toDF(*assigned_schema.names, "name")
    )

    ranked_schema = record(assigned_schema, closeness=DOUBLE, is_earlier=BOOLEAN)
    candidate_pivots = _compare_cogrouped_tiles(
        candidate_cells, pivots, partial(_rank_pivots, 0), ranked_schema
    )
    targets = get_latest_per_key(days, ["location"], ["observation_date"])
    target_cells = materialize(
        targets.mapInArrow(partial(_probe_pivots, centres, probes), assigned_schema)
    )
    probe_window = Window.partitionBy("location").orderBy(desc("closeness"))
    probed_count = count_if("is_earlier").over(
        probe_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    target_pivots = (
        _compare_cogrouped_tiles(
            target_cells, pivots, partial(_rank_pivots, 2 * probes), ranked_schema
        )
        .withColumn("passed", probed_count)
        .filter(col("passed") < 2 * probes)
    )
    assigned_targets, assigned_candidates = (
        materialize(df.select(*assigned_schema.names))
        for df in (
            target_pivots,
            get_latest_per_key(candidate_pivots, DAY_KEYS, ["closeness", "pivot"]),
        )
    )

    rank_window = Window.partitionBy("location").orderBy(
        "distance", "analog_date", "analog_location"
    )
    return (
        _compare_cogrouped_tiles(
            assigned_targets,
            assigned_candidates,
            partial(_find_nearest_matches, count=count),
            _MATCH_SCHEMA,
        )
        .withColumn("nearness", row_number().over(rank_window))
        .filter(col("nearness") <= count)
        .select(
            "location",
            "target_date",
            "nearness",
            "analog_location",
            "analog_date",
            "distance",
        )
    )


def _limit_duplicate_curves(days: DataFrame, count: int) -> DataFrame:
    # Duplicate curves tie on distance, and the earliest are eligible whenever a later one is.
    curve_window = Window.partitionBy("fingerprint").orderBy(
        "observation_date", "location"
    )
    return (
        days.withColumn("fingerprint", xxhash64("curve"))
        .withColumn("place", row_number().over(curve_window))
        .filter(col("place") <= count)
        .select(*days.columns)
    )


@dataclass(frozen=True)
class _Days:
    """Dates and temperature curves for a batch of days, as NumPy arrays."""

    dates: np.ndarray
    curves: np.ndarray

    @classmethod
    def of(cls, days: pa.Table | pa.RecordBatch) -> "_Days":
        days = pa.table(days)
        temperatures = days["curve"].combine_chunks().flatten().to_numpy()
        return cls(
            days["observation_date"].to_numpy(), temperatures.reshape(-1, HOURS_PER_DAY)
        )

    def remoteness(self, other: "_Days") -> np.ndarray:
        """Return pairwise squared distances minus a per-row constant, for ranking within a row."""
        return (other.curves**2).sum(axis=1) - 2 * self.curves @ other.curves.T

    def is_after(self, other: "_Days") -> np.ndarray:
        """Return a boolean matrix with one row per day, marking the earlier days in ``other``."""
        return self.dates[:, np.newaxis] > other.dates


def _sample_days(days: DataFrame, sample_size: float, total: int) -> DataFrame:
    # Hash-based sampling is independent of partitioning, and larger samples contain smaller ones.
    # Deduplicate curves, keeping the earliest, so each sampled day is its own nearest neighbour.
    normalized_hash = xxhash64(*DAY_KEYS) / 2.0**64 + 0.5
    return _limit_duplicate_curves(
        days.filter(normalized_hash * total < sample_size), 1
    )


def _compare_cogrouped_tiles(
    left: DataFrame,
    right: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    left, right = (
        df.groupBy("tile") for df in salt_join_keys(left, right, "pivot", _TILE_ROWS)
    )
    return left.cogroup(right).applyInArrow(
        lambda left_tile, right_tile: compare(left_tile, right_tile), schema
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], pivots: _Days
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = _MAX_MATRIX_CELLS // len(pivots.dates)
        yield from (batch.slice(start, size) for start in range(0, len(batch), size))


def _assign_nearest_pivot(
    pivots: _Days, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for days in _split_batches(batches, pivots):
        nearest_idx = _Days.of(days).remoteness(pivots).argmin(axis=1)
        yield days.append_column("pivot", pa.array(nearest_idx))


def _probe_pivots(
    pivots: _Days, probes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _split_batches(batches, pivots):
        targets = _Days.of(chunk)
        target_idx, pivot_idx = _within_reach(
            targets.remoteness(pivots), targets.is_after(pivots), probes
        )
        yield chunk.take(target_idx).append_column("pivot", pa.array(pivot_idx))


def _within_reach(
    distance_scores: np.ndarray, is_eligible: np.ndarray, probes: int
) -> tuple[np.ndarray, ...]:
    # Pivots are a uniform sample, so counting only earlier ones widens the search radius for
    # targets with few candidates. If fewer than ``probes`` are eligible, all pivots are probed.
    eligible_scores = np.where(is_eligible, distance_scores, np.inf)
    padded = np.pad(eligible_scores, [(0, 0), (0, probes)], constant_values=np.inf)
    return np.nonzero(
        distance_scores <= np.partition(padded, probes - 1)[:, [probes - 1]]
    )


def _rank_pivots(probes: int, days: pa.Table, pivots: pa.Table) -> pa.Table:
    """Pair each day with the pivots in its search radius, or the nearest if ``probes`` is 0."""
    day_arrays = _Days.of(days)
    pivot_arrays = _Days.of(pivots)
    is_earlier = day_arrays.is_after(pivot_arrays)
    day_idx, pivot_idx = _within_reach(
        day_arrays.remoteness(pivot_arrays), is_earlier | (not probes), probes or 1
    )
    closeness = -np.linalg.norm(
        day_arrays.curves[day_idx] - pivot_arrays.curves[pivot_idx], axis=1
    )
    return (
        days.drop_columns("tile")
        .take(day_idx)
        .append_column("pivot", pivots["name"].take(pivot_idx))
        .append_column("closeness", pa.array(closeness))
        .append_column("is_earlier", pa.array(is_earlier[day_idx, pivot_idx]))
    )


def _find_nearest_matches(targets: pa.Table, days: pa.Table, count: int) -> pa.Table:
    target_arrays = _Days.of(targets)
    day_arrays = _Days.of(days)
    distance_scores = np.where(
        target_arrays.is_after(day_arrays), target_arrays.remoteness(day_arrays), np.inf
    )
    top_k = np.argpartition(distance_scores, min(count, len(days)) - 1)[:, :count]
    target_idx, top_k_idx = np.nonzero(
        np.isfinite(np.take_along_axis(distance_scores, top_k, axis=1))
    )
    match_idx = top_k[target_idx, top_k_idx]
    distance = np.linalg.norm(
        target_arrays.curves[target_idx] - day_arrays.curves[match_idx], axis=1
    )
    key_columns = [
        *targets.select(DAY_KEYS).take(target_idx).columns,
        *days.select(DAY_KEYS).take(match_idx).columns,
    ]
    return pa.table([*key_columns, distance], _MATCH_SCHEMA.names)
