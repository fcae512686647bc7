"""Table write tests: which rows and partitions each operation changes or preserves."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests import builders
from tests.comparison import rows
from vanehouse.operators.merge import InvalidMergeKeyError
from vanehouse.schemas import DATE, INT, STRING, record
from vanehouse.sources import folders
from vanehouse.sources.tables import TableLayout, Table, partition_by_month

LAYOUT = TableLayout(
    record(name=STRING, day=DATE, value=INT),
    ("name", "day"),
    partition_by_month("month", "day"),
)
JANUARY, FEBRUARY, MARCH = (date(2025, month, 9) for month in (1, 2, 3))
STORED_ROWS = [("a", JANUARY, 1), ("a", FEBRUARY, 2), ("b", FEBRUARY, 3)]


@pytest.fixture
def given(spark):
    return lambda *records: builders.table(spark, LAYOUT.schema.toDDL(), records)


@pytest.fixture
def table(spark, given, tmp_path):
    seeded_table = Table(spark, str(tmp_path / "a table"), LAYOUT)
    seeded_table.append(given(*STORED_ROWS))
    return seeded_table


def list_partition_files(table: Table, month: str = "*") -> set[Path]:
    return set(Path(table.path).glob(f"month={month}/*.parquet"))


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = Table(spark, str(tmp_path / "missing"), LAYOUT).rows()
    assert df.schema == LAYOUT.schema
    assert df.isEmpty()


def test_upsert_rewrites_only_partitions_present_in_source(table, given):
    unaffected_files = list_partition_files(table, "2025-01-01")
    for _ in range(2):
        table.merge(given(("a", FEBRUARY, None), ("c", MARCH, 4))).upsert()
        assert rows(table.rows()) == [
            STORED_ROWS[0],
            ("a", FEBRUARY, None),
            STORED_ROWS[2],
            ("c", MARCH, 4),
        ]
    assert list_partition_files(table, "2025-01-01") == unaffected_files


def test_insert_new_does_not_update_existing_rows(table, given):
    original_files = list_partition_files(table)
    table.merge(given(("a", JANUARY, 9), ("c", JANUARY, 4))).insert_new()
    assert rows(table.rows()) == [*STORED_ROWS, ("c", JANUARY, 4)]
    assert original_files < list_partition_files(table)


@pytest.mark.parametrize(
    "source", [[("a", MARCH, 1), ("a", MARCH, 2)], [(None, MARCH, 1)]]
)
def test_upsert_rejects_duplicate_or_null_merge_keys(table, given, source):
    with pytest.raises(InvalidMergeKeyError):
        table.merge(given(*source)).upsert()
    assert rows(table.rows()) == STORED_ROWS


def test_failed_write_preserves_existing_data(table, given):
    failing_expr = when(col("name") == "b", raise_error("the disk is full")).otherwise(
        9
    )
    with pytest.raises(Exception, match="the disk is full"):
        table.replace(
            given(*STORED_ROWS).repartition(3).withColumn("value", failing_expr)
        )
    assert rows(table.rows()) == STORED_ROWS


@pytest.mark.parametrize("is_fatal", [False, True])
@pytest.mark.parametrize("failing_rename", range(6))
def test_partition_swap_failure_at_any_step_preserves_existing_data(
    table, given, monkeypatch, failing_rename, is_fatal
):
    original_rename = folders.rename
    call_counter = count()
    original_files = list_partition_files(table)

    def flaky_rename(*args):
        call_index = next(call_counter)
        if call_index == failing_rename or (is_fatal and call_index > failing_rename):
            raise OSError("the storage is gone")
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="the storage is gone"
    ):
        patch.setattr(folders, "rename", flaky_rename)
        table.replace(given(("z", FEBRUARY, 8), ("z", MARCH, 9)))
    assert rows(table.rows()) == STORED_ROWS
    table.merge(given(("c", MARCH, 4))).upsert()
    assert rows(table.rows()) == [*STORED_ROWS, ("c", MARCH, 4)]
    assert original_files < list_partition_files(table)


def test_amend_rewrites_only_partitions_with_changed_rows(table, given):
    unaffected_files = list_partition_files(table, "2025-01-01")
    existing_df = table.rows().filter("name = 'a'")
    table.amend(existing_df, given(STORED_ROWS[0], ("a", MARCH, None)))
    assert rows(table.rows()) == [STORED_ROWS[0], ("a", MARCH, None), STORED_ROWS[2]]
    assert list_partition_files(table, "2025-01-01") == unaffected_files


def test_replace_clears_partitions_without_new_rows(table, given):
    table.replace(given(), partitions={"2025-01-01"})
    assert rows(table.rows()) == STORED_ROWS[1:]
    table.replace(given(("c", MARCH, 4)))
    assert rows(table.rows()) == [("c", MARCH, 4)]
    table.replace(table.rows().filter("value < 0"))
    assert table.rows().isEmpty()


def test_catalog_stays_in_sync_after_each_write(spark, table, given):
    catalog_table = Table(spark, table.path, LAYOUT, catalog_name="default.followed")
    catalog_table.create()
    assert rows(spark.table("followed"), *LAYOUT.schema.names) == STORED_ROWS
    catalog_table.merge(given(("b", FEBRUARY, 0), ("c", MARCH, 4))).upsert()
    catalog_table.create()
    assert rows(spark.sql("SELECT value FROM followed")) == [(0,), (1,), (2,), (4,)]
    catalog_table.replace(given(("c", MARCH, 5)))
    catalog_table.append(given(STORED_ROWS[0]))
    assert rows(spark.sql("SELECT value FROM followed")) == [(1,), (5,)]
