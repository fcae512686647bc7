"""Rain systems: rainy days connected across neighbouring locations and consecutive dates.

The graph is contracted before computing connected components. All locations in a small grid cell
(``patch``) are neighbours, so each run of consecutive rainy dates in a cell (a rain spell) becomes
a single node. Edges are then only needed between neighbours in different cells.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
)

from vanehouse.analytics.neighbours import (
    NEIGHBOUR_RADIUS_KM,
    self_join_within_radius,
    get_valid_locations,
)
from vanehouse.functions.geo import to_cartesian_km
from vanehouse.layers.series import DAY_KEYS
from vanehouse.operators.components import connected_components
from vanehouse.operators.grid import grid_cell_id
from vanehouse.operators.joins import prepare_lookup
from vanehouse.operators.ordering import with_run_number
from vanehouse.session import materialize

# Side length as a fraction of the radius. Keeps a cubic cell's diagonal safely below the radius.
_GRID_CELL_SIDE = 0.55


def track_rain_systems(
    gold_daily: DataFrame, locations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Label each rainy day with its rain system's start date, first location and extent."""
    cell_id = grid_cell_id(to_cartesian_km(col("spot")), radius_km * _GRID_CELL_SIDE)
    location_cells = get_valid_locations(locations).withColumn("patch", cell_id)
    rainy_days = _with_rain_spell(
        gold_daily.filter("is_rainy_day")
        .select(*DAY_KEYS)
        .join(location_cells, "location", "left")
        .withColumn("patch", coalesce("patch", concat(lit("alone: "), "location")))
    )
    neighbour_pairs = self_join_within_radius(
        location_cells.select("spot", "patch").distinct(), radius_km
    )
    components = prepare_lookup(
        connected_components(_build_adjacency_edges(rainy_days, neighbour_pairs))
    )
    labelled_days = rainy_days.join(components, "node", "left").withColumn(
        "system", coalesce("component", "node")
    )
    system_stats = (
        labelled_days.groupBy("system", "location")
        .agg(F.min("observation_date").alias("first"), count("*").alias("days"))
        .groupBy("system")
        .agg(
            F.min("first").alias("system_start"),
            min_by("location", struct("first", "location")).alias("system_location"),
            F.sum("days").alias("system_days"),
            count("*").alias("system_locations"),
        )
    )
    return labelled_days.join(prepare_lookup(system_stats), "system").select(
        *DAY_KEYS, *system_stats.drop("system").columns
    )


def _with_rain_spell(rainy_days: DataFrame) -> DataFrame:
    rainy_days = materialize(rainy_days)
    cell_dates = rainy_days.select("patch", "observation_date").distinct()
    rain_spells = (
        with_run_number(cell_dates, ["patch"], "observation_date", max_gap=1)
        .groupBy("patch", "run")
        .agg(
            sequence(F.min("observation_date"), F.max("observation_date")).alias(
                "dates"
            )
        )
        .withColumn("node", monotonically_increasing_id())
        .select("patch", explode("dates").alias("observation_date"), "node")
    )
    return rainy_days.join(prepare_lookup(rain_spells), ["patch", "observation_date"])


def _build_adjacency_edges(
    rainy_days: DataFrame, neighbour_pairs: DataFrame
) -> DataFrame:
    spot_nodes = rainy_days.select(
        "spot", col("observation_date").alias("date"), "node"
    ).distinct()
    cross_cell_pairs = neighbour_pairs.filter(col("patch") < col("near.patch")).select(
        "spot", "near"
    )
    candidate_date = explode(sequence(date_sub("date", 1), date_add("date", 1)))
    return (
        spot_nodes.join(cross_cell_pairs.hint("merge"), "spot")
        .select("near.spot", candidate_date.alias("date"), col("node").alias("one"))
        .join(spot_nodes.hint("merge"), ["spot", "date"])
        .select("one", col("node").alias("other"))
    )
