"""Shuffle-free prefiltering of stored rows to those that may match a batch."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, to_date, xxhash64

from vanehouse.session import materialize

# Each cell is broadcast as a single hash, so this many fit within the default broadcast limit.
MAX_CELLS = 250_000


class BatchFootprint:
    """The *cells* covered by a batch, each a date of ``time`` and a hash bucket of ``key``.

    The bucket count is derived from ``dates``, the number of dates in the batch, to cap the cell
    count at :data:`MAX_CELLS` regardless of batch size. At worst, a cell covers an entire date.
    """

    def __init__(self, batch: DataFrame, key: str, time: str, dates: int):
        num_buckets = max(1, MAX_CELLS // max(1, dates))
        self._batch = batch
        self._cell = xxhash64(to_date(time), pmod(xxhash64(key), lit(num_buckets)))

    @cached_property
    def cells(self) -> DataFrame:
        """The batch's distinct cells, computed on first access."""
        return materialize(self._batch.select(self._cell.alias("_cell")).distinct())

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return rows matching the batch on key and time, plus false positives in their cells."""
        return self._joined(rows, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return rows outside the batch's cells, which cannot match any row in the batch."""
        return self._joined(rows, "left_anti")

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(broadcast(self.cells), self._cell == col("_cell"), how)
