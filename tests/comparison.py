"""Helpers for comparing DataFrames with SQL definitions, Python values and other DataFrames."""

import io
import json
import math
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from vanehouse import schemas
from vanehouse.definitions import load_definition
from vanehouse.layers import gold, silver
from vanehouse.layers.series import DAILY, HOURLY
from vanehouse.plans.warehouse import Warehouse
from vanehouse.session import overridden

# These columns depend on when the job runs, so the SQL definitions cannot reproduce them.
PROCESSING_TIMESTAMP_COLUMNS = {
    "silver_processing_timestamp",
    "gold_processing_timestamp",
    "load_timestamp",
}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_definition(actual_df: DataFrame, name: str, data_dir: str) -> None:
    expected = run_sql(data_dir, load_definition(name))
    extra_columns = [
        column for column in actual_df.columns if column not in expected.column_names
    ]
    assert PROCESSING_TIMESTAMP_COLUMNS.issuperset(extra_columns), extra_columns
    assert_same_rows(actual_df.drop(*extra_columns).toArrow(), expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [_get_column_values(name, table[name]) for name in table.column_names]
    sort_key_indices = [
        index for index, dtype in enumerate(table.schema.types) if dtype != pa.float64()
    ]
    return sorted(
        zip(*columns),
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_key_indices],
    )


def _get_column_values(name: str, column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us")).to_pylist()
    if name == "raw_data":
        return [
            json.dumps(json.loads(value), sort_keys=True)
            for value in column.to_pylist()
        ]
    return column.to_pylist()


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    table = df.select(*columns or df.columns).toArrow()
    records = zip(*(_get_column_values("", column) for column in table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def parse_row_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp for comparison with the output of :func:`rows`."""
    return datetime.fromisoformat(text)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without truncating metadata strings."""
    explain_settings = {"spark.sql.maxMetadataStringLength": "10000"}
    with overridden(df.sparkSession, explain_settings), redirect_stdout(
        io.StringIO()
    ) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_layers_match_rebuild(warehouse: Warehouse) -> None:
    """Assert that each stored layer matches a full rebuild from its stored upstream layer."""
    bronze_df = warehouse.bronze.read()
    silver_hourly_df = warehouse.silver_hourly.read()
    gold_daily_df = warehouse.gold_daily.read()
    for stored_df, rebuilt_df, schema in [
        (
            silver_hourly_df,
            silver.get_latest_reports(bronze_df, HOURLY),
            schemas.SILVER_HOURLY_SCHEMA,
        ),
        (
            warehouse.silver_daily.read(),
            silver.get_latest_reports(bronze_df, DAILY),
            schemas.SILVER_DAILY_SCHEMA,
        ),
        (
            gold_daily_df,
            gold.build_daily_summaries(silver_hourly_df),
            schemas.GOLD_DAILY_SCHEMA,
        ),
        (
            warehouse.gold_weekly.read(),
            gold.build_weekly_summaries(gold_daily_df),
            schemas.GOLD_WEEKLY_SCHEMA,
        ),
    ]:
        assert rows(stored_df, *schema.names) == rows(rebuilt_df, *schema.names) != []
