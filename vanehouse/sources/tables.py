"""File-based partitioned tables, updated by appending or by swapping whole partitions.

New partitions are written to a staging directory. Once all are complete, the old partitions are
moved out and the new ones moved in. Readers see the previous state until the final rename commits
the swap, and a failed swap is rolled back. A merge reads and rewrites only the partitions present
in its source. Each table supports one writer at a time.

Nothing is deleted. Replaced partitions are archived in the table's ``_history`` directory, which is
never read and should have a retention policy.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, to_date, trunc, when
from pyspark.sql.types import DataType, StructType

from vanehouse.operators import merge
from vanehouse.operators.joins import prepare_lookup
from vanehouse.operators.reach import BatchFootprint
from vanehouse.schemas import DATE, record
from vanehouse.session import materialize_with, overridden, new_work_dir
from vanehouse.sources import folders

# Parquet has no statistics for Spark's default timestamp encoding, which prevents data skipping.
_WRITE_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Each task writes only a few partitions, so concurrent writers avoid a sort before the write.
_CLUSTERED_WRITE_CONF = {
    **_WRITE_CONF,
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}
# Sorting needs about 10x the shuffle size in memory, so stay below the default 64 MB per task.
_TASK_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_TASK_SIZE = "16m"
# Holds an in-progress swap: the ``new`` and ``old`` partitions, plus markers for ``added`` ones.
_SWAP_DIR = "_swap"


@dataclass(frozen=True)
class DerivedColumn:
    """A stored column that is computed from an expression unless the writer supplies it."""

    column: str
    value: Callable[[], Column]
    kind: DataType = DATE

    def added_to(self, df: DataFrame) -> DataFrame:
        """Add the derived column to ``df`` if it is missing."""
        return (
            df
            if self.column in df.columns
            else df.withColumn(self.column, self.value())
        )


class Partitioning(DerivedColumn):
    """A partition column.

    Values are calendar-based, so cardinality stays low regardless of table size.
    """

    def values(self, condition: Column | bool = True) -> Column:
        """Return an aggregate of the matching rows' distinct partition values, as strings."""
        return collect_set(when(lit(condition), self.value())).cast("array<string>")


def partition_by_day(column: str, time_column: str) -> Partitioning:
    """Partition by the date of ``time_column``."""
    return Partitioning(column, lambda: to_date(time_column))


def partition_by_week(column: str, time_column: str) -> Partitioning:
    """Partition by ``time_column`` truncated to the Monday of its week."""
    return Partitioning(column, lambda: trunc(time_column, "week"))


def partition_by_month(column: str, time_column: str) -> Partitioning:
    """Partition by ``time_column`` truncated to the first day of its month."""
    return Partitioning(column, lambda: trunc(time_column, "month"))


@dataclass(frozen=True)
class TableLayout:
    """A table's storage layout. Rows with the same key must map to the same partition."""

    schema: StructType
    keys: tuple[str, ...]
    partitioning: Partitioning
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    extras: tuple[DerivedColumn, ...] = ()

    @property
    def derived(self) -> tuple[DerivedColumn, ...]:
        """The extra columns and the partition column."""
        return (*self.extras, self.partitioning)

    @property
    def stored_schema(self) -> StructType:
        """The base schema followed by the derived columns."""
        return record(self.schema, **{col.column: col.kind for col in self.derived})


@dataclass(frozen=True)
class Table:
    """A partitioned table at ``path``. Reads return no rows before the first write.

    If ``catalog_name`` is set, partitions are synced to the catalog after each write.
    """

    spark: SparkSession
    path: str
    layout: TableLayout
    catalog_name: str | None = None

    def create(self) -> None:
        """Create the table directory and catalog entry if they don't exist."""
        folders.create(self.spark, self.path)
        self.recover()
        if not self.catalog_name:
            return
        columns_ddl = self.layout.stored_schema.toDDL()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) USING {self.layout.format}"
            f" PARTITIONED BY ({self._column}) LOCATION :path",
            {
                "name": self.catalog_name,
                "path": folders.get_qualified_path(self.spark, self.path),
            },
        )
        self._sync_catalog(added=self.partitions())

    def recover(self) -> None:
        """Roll back an interrupted partition swap, if any."""
        swap_dir = f"{self.path}/{_SWAP_DIR}"
        if not folders.exists(self.spark, swap_dir):
            return
        backed_up = self._values_in(f"{swap_dir}/old")
        existing = self._values_in(self.path)
        for value in backed_up | self._values_in(f"{swap_dir}/added"):
            if value in existing:
                self._move(value, self.path, f"{swap_dir}/new")
            if value in backed_up:
                self._move(value, f"{swap_dir}/old", self.path)
        folders.rename(self.spark, swap_dir, self._history_entry())

    def partitions(self) -> set[str]:
        """Return the table's partition values as strings."""
        return set().union(*self._holders().values())

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partition values of the rows in ``df`` as strings."""
        return set(df.agg(self.layout.partitioning.values()).first()[0])

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, including derived columns."""
        partitions_by_dir, dfs = self._holders(), []
        for base_dir, values in partitions_by_dir.items():
            selected = values if partitions is None else values & set(partitions)
            read_all = selected == values and len(partitions_by_dir) == 1
            paths = (
                [base_dir]
                if read_all
                else [self._folder(base_dir, v) for v in sorted(selected)]
            )
            if selected:
                reader = self.spark.read.format(self.layout.format).options(
                    **self.layout.options
                )
                dfs.append(
                    reader.load(
                        paths, schema=self.layout.stored_schema, basePath=base_dir
                    )
                )
        return reduce(DataFrame.union, dfs) if dfs else self._empty()

    def rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but without the derived columns."""
        return self.read(partitions).drop(*(col.column for col in self.layout.derived))

    def append(self, df: DataFrame, is_clustered: bool = False) -> None:
        """Append ``df`` without deduplicating. See :meth:`overwrite` for ``is_clustered``."""
        self.recover()
        previous_partitions = self.partitions() if self.catalog_name else None
        self._save(df, self.path, is_clustered)
        if self.catalog_name:
            self._sync_catalog(added=self.partitions() - previous_partitions)

    def overwrite(self, df: DataFrame, is_clustered: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Set ``is_clustered`` to skip the shuffle and sort when each task covers a short time range.
        """
        self._swap_in(df, set(), is_clustered)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        is_clustered: bool = False,
    ) -> None:
        """Replace the whole table, or the given partitions, with ``df``."""
        stale_partitions = self.partitions() if partitions is None else set(partitions)
        self._swap_in(df, stale_partitions, is_clustered)

    def amend(
        self, old_df: DataFrame, new_df: DataFrame, **audit_columns: Column
    ) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, rewriting only changed partitions.

        ``audit_columns`` supplies the columns missing from ``new_df``, set on changed rows only.
        """
        compare_columns = [
            name for name in self.layout.schema.names if name not in audit_columns
        ]
        diff = (
            new_df.select(*compare_columns, lit(1).alias("copies"))
            .union(old_df.select(*compare_columns, lit(-1)))
            .groupBy(*compare_columns)
            .agg(F.sum("copies").alias("surplus"))
        )
        partitions_agg = self.layout.partitioning.values()
        changes, changed_partitions = materialize_with(
            diff.filter("surplus != 0"), partitions_agg
        )
        if changed_partitions:
            unchanged = merge.anti_join(
                self.rows(changed_partitions), changes, self.layout.keys
            )
            upserts = (
                changes.filter("surplus > 0").drop("surplus").withColumns(audit_columns)
            )
            self.replace(unchanged.unionByName(upserts), changed_partitions)

    def merge(
        self,
        source: DataFrame,
        partitions: set[str] | None = None,
        size: int | None = None,
        footprint: BatchFootprint | None = None,
    ) -> "Merge":
        """Return a :class:`Merge` for ``source``. Call one of its methods to run the merge.

        If the source is already materialized, passing its ``partitions`` and its approximate row
        count as ``size`` saves one scan each. If ``footprint`` is given, target rows outside it
        aren't shuffled for comparison.
        """
        self.recover()
        extra_columns = [
            col.column for col in self.layout.extras if col.column in source.columns
        ]
        projected = source.select(*self.layout.schema.names, *extra_columns)
        return Merge(self, projected, partitions, size, footprint)

    @property
    def _column(self) -> str:
        return self.layout.partitioning.column

    def _folder(self, base_dir: str, value: str) -> str:
        return f"{base_dir}/{self._column}={value}"

    def _values_in(self, base_dir: str) -> set[str]:
        prefix = f"{self._column}="
        names = folders.list_subfolders(self.spark, base_dir)
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def _holders(self) -> dict[str, set[str]]:
        """Map base directories to partition values, using the pre-swap state during a swap."""
        swap_dir = f"{self.path}/{_SWAP_DIR}"
        existing = self._values_in(self.path)
        if not folders.exists(self.spark, swap_dir):
            return {self.path: existing}
        backed_up = self._values_in(f"{swap_dir}/old")
        added = self._values_in(f"{swap_dir}/added")
        return {self.path: existing - backed_up - added, f"{swap_dir}/old": backed_up}

    def _move(self, value: str, source_dir: str, target_dir: str) -> None:
        folders.rename(
            self.spark, self._folder(source_dir, value), self._folder(target_dir, value)
        )

    def _history_entry(self) -> str:
        folders.create(self.spark, f"{self.path}/_history")
        return (
            f"{self.path}/_history/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        )

    def _empty(self) -> DataFrame:
        schema = self.layout.stored_schema
        null_exprs = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
        )
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)

    def _arranged(self, df: DataFrame, is_clustered: bool) -> DataFrame:
        for derived in self.layout.derived:
            df = derived.added_to(df)
        df = df.select(*self.layout.stored_schema.names)
        if is_clustered:
            return df
        # Rebalancing splits large partitions across tasks and writes small ones as a single file.
        rebalanced = df.hint("rebalance", self._column)
        return rebalanced.sortWithinPartitions(self._column, *self.layout.keys)

    def _save(self, df: DataFrame, base_dir: str, is_clustered: bool) -> None:
        prepared = self._arranged(df, is_clustered)
        writer = (
            prepared.write.format(self.layout.format)
            .mode("append")
            .partitionBy(self._column)
        )
        write_conf = _CLUSTERED_WRITE_CONF if is_clustered else _WRITE_CONF
        advisory_size = df.sparkSession.conf.get(_TASK_SETTING, _TASK_SIZE)
        with overridden(df.sparkSession, {**write_conf, _TASK_SETTING: advisory_size}):
            writer.options(**self.layout.options).save(base_dir)

    def _swap_in(
        self, df: DataFrame, stale_partitions: set[str], is_clustered: bool
    ) -> None:
        history_dir = self._history_entry()
        swap_dir = f"{self.path}/{_SWAP_DIR}"
        self._save(df, f"{history_dir}/new", is_clustered)
        self.recover()
        existing = self._values_in(self.path)
        staged = self._values_in(f"{history_dir}/new")
        folders.create(self.spark, f"{history_dir}/old")
        folders.rename(self.spark, history_dir, swap_dir)
        try:
            for value in sorted(staged | (existing & stale_partitions)):
                if value in existing:
                    self._move(value, self.path, f"{swap_dir}/old")
                else:
                    folders.create(self.spark, self._folder(f"{swap_dir}/added", value))
                if value in staged:
                    self._move(value, f"{swap_dir}/new", self.path)
            folders.rename(self.spark, swap_dir, history_dir)
        finally:
            self.recover()
        self._sync_catalog(
            added=staged - existing, removed=(existing & stale_partitions) - staged
        )

    def _sync_catalog(
        self, added: Collection[str], removed: Collection[str] = ()
    ) -> None:
        if not self.catalog_name:
            return
        changes = [("ADD IF NOT EXISTS", " ", added), ("DROP IF EXISTS", ", ", removed)]
        for action, separator, values in changes:
            if specs := separator.join(
                f"PARTITION ({self._column} = '{v}')" for v in values
            ):
                statement = f"ALTER TABLE IDENTIFIER(:name) {action} {specs}"
                self.spark.sql(statement, {"name": self.catalog_name})
        self.spark.catalog.refreshTable(self.catalog_name)


class Merge:
    """A pending merge of a source DataFrame into a target table, matched on the table's keys.

    The source is staged in the shared directory when more than one step needs to read it.
    """

    def __init__(
        self,
        table: Table,
        source: DataFrame,
        partitions: set[str] | None = None,
        size: int | None = None,
        footprint: BatchFootprint | None = None,
    ):
        self._table = table
        self._keys = table.layout.keys
        self.source = source
        self._partitions = partitions
        self._size = size
        self._reach = footprint

    def stage(self) -> set[str]:
        """Materialize the source if needed and return the partitions the merge is limited to."""
        if self._partitions is None:
            partitions_agg = self._table.layout.partitioning.values()
            self.source, values = materialize_with(self.source, partitions_agg)
            self._partitions = set(values)
        return self._partitions

    def actions(self, precedence: Sequence[str] = ()) -> DataFrame:
        """Return the action a merge would take for each source key: insert, update or ignore."""
        target = self._within_reach(self._table.rows(self.stage()))
        return prepare_lookup(
            merge.merge_actions(target, self.source, self._keys, precedence)
        )

    def insert_new(self) -> None:
        """Insert source rows whose key isn't in the target. Existing rows are never updated."""
        if not self._table.partitions():
            self._table.append(self.source)
        elif partitions := self.stage():
            target = self._table.rows(partitions)
            self._table.append(merge.anti_join(self.source, target, self._keys))

    def upsert(self) -> None:
        """Update matched rows and insert the rest. Fails on duplicate or null source keys."""
        self.stage()
        merge.validate_merge_keys(self.source, self._keys)
        self.combine(partial(merge.upsert, keys=self._keys))

    def keep_newest(self, precedence: Sequence[str]) -> None:
        """Upsert one row per key, updating only if the source row ranks higher by ``precedence``.

        The source should be clustered, because new partitions are written without a shuffle.
        """
        partitioning = self._table.layout.partitioning
        overlapping = self.stage() & self._table.partitions()
        df = partitioning.added_to(self.source)
        if overlapping:
            keys = [partitioning.column, *self._keys]
            target = self._table.read(overlapping)
            num_tasks = merge.compute_task_count(
                target.count() + (self._size or self.source.count())
            )
            df = merge.keep_newest(
                self._within_reach(target), df, keys, precedence, num_tasks
            )
            if self._reach:
                # Coalesce, or one task per input file would leave more small files after each merge.
                df = self._reach.outside(target).coalesce(num_tasks).unionByName(df)
        self._table.overwrite(df, is_clustered=True)

    def combine(self, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Write the result of ``merge_fn(target, source)``. Source keys must be unique."""
        if not self._table.partitions():
            self._table.overwrite(self.source)
        elif partitions := self.stage():
            self._table.overwrite(merge_fn(self._table.rows(partitions), self.source))

    def _within_reach(self, target: DataFrame) -> DataFrame:
        return self._reach.inside(target) if self._reach else target


def create_work_table(spark: SparkSession, layout: TableLayout) -> Table:
    """Create an empty table in a new work directory."""
    return Table(spark, new_work_dir(spark, "table"), layout)
