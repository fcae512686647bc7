"""Tests for refreshing catalog tables created by another application."""

import pytest
from pyspark.sql import SparkSession

from tests.builders import bronze, forecast
from tests.comparison import rows
from vanehouse import schemas
from vanehouse.layers.series import DAILY, HOURLY
from vanehouse.layers.silver import get_latest_reports
from vanehouse.plans import adopted
from vanehouse.plans.warehouse import TableNames


def test_upserts_tables_by_name_and_preserves_history_and_format(spark, monkeypatch):
    spark.sql("CREATE SCHEMA inherited")
    names = adopted.qualify_table_names(
        TableNames("inherited", bronze="raw", gold_daily="days")
    )
    history_df = bronze(spark, forecast("2025-03-05", temperature=10.0))
    for name, series, schema in [
        (names.silver_hourly, HOURLY, schemas.SILVER_HOURLY_SCHEMA),
        (names.silver_daily, DAILY, schemas.SILVER_DAILY_SCHEMA),
    ]:
        get_latest_reports(history_df, series).select(
            *reversed(schema.names)
        ).write.saveAsTable(name, "orc")
    bronze(spark, forecast("2025-03-01", temperature=20.0)).write.saveAsTable(
        names.bronze
    )

    with monkeypatch.context() as patch:
        patch.delattr(SparkSession, "sparkContext")
        for _ in range(2):
            adopted.refresh(spark, names)
    daily_rows = rows(
        spark.table("inherited.days"),
        "day_number",
        "avg_temperature",
        "num_observations",
    )
    assert [row[1:] for row in daily_rows] == [(20.0, 24)] * 7 + [(10.0, 24)] * 4
    assert all(
        path.endswith(".orc") for path in spark.table(names.silver_daily).inputFiles()
    )

    spark.table(names.silver_hourly).write.saveAsTable(f"{names.silver_hourly}_staged")
    with pytest.raises(RuntimeError, match="was cut off"):
        adopted.refresh(spark, names)
