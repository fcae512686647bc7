"""Grid-based spatial joins for finding nearby points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, explode, floor, sequence, struct

from vanehouse.operators.tiles import salt_join_keys

TILE_ROWS = 512


def grid_cell_id(coordinates: Sequence[Column], cell_width: float) -> Column:
    """Return the ID of the cell containing a point, in a uniform grid with the given cell width."""
    return concat_ws(
        " ", *(floor(coordinate / cell_width) for coordinate in coordinates)
    )


def find_adjacent_pairs(
    points: DataFrame,
    coordinates: Sequence[Column],
    cell_width: float,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Pair each point with the points in the same or adjacent cells, as a ``near`` struct.

    The matches include the point itself and every point within ``cell_width`` of it.
    """
    candidates = points.select(
        struct("*").alias("near"), grid_cell_id(coordinates, cell_width).alias("cell")
    )
    probes = points
    index_cols = [f"_index_{axis}" for axis in range(len(coordinates))]
    for index_col, coordinate in zip(index_cols, coordinates):
        cell_index = floor(coordinate / cell_width)
        probes = probes.withColumn(
            index_col, explode(sequence(cell_index - 1, cell_index + 1))
        )
    probes = probes.select(*points.columns, concat_ws(" ", *index_cols).alias("cell"))
    probes, candidates = salt_join_keys(probes, candidates, "cell", tile_rows)
    return probes.join(candidates.hint("merge"), "tile").drop("tile")
