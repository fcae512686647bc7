"""Checks that the stored silver and gold layers are consistent with bronze."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from vanehouse.layers import gold, silver
from vanehouse.layers.series import DAILY, HOURLY
from vanehouse.plans.warehouse import Warehouse
from vanehouse.schemas import (
    GOLD_DAILY_SCHEMA,
    GOLD_WEEKLY_SCHEMA,
    SILVER_DAILY_SCHEMA,
    SILVER_HOURLY_SCHEMA,
)


def count_discrepancies(warehouse: Warehouse) -> DataFrame:
    """Count each layer's rows that a rebuild from its stored upstream layer would add or remove.

    A row with a wrong value counts as both missing and unexpected. Processing timestamps are ignored.
    """
    documents = warehouse.documents()
    table_names = warehouse.names
    silver_hourly = warehouse.silver_hourly.read()
    silver_daily = warehouse.silver_daily.read()
    gold_daily = warehouse.gold_daily.read()
    gold_weekly = warehouse.gold_weekly.read()
    comparisons = [
        _compare_layer(
            table_names.silver_hourly,
            SILVER_HOURLY_SCHEMA,
            silver_hourly,
            silver.get_latest_reports(documents, HOURLY),
        ),
        _compare_layer(
            table_names.silver_daily,
            SILVER_DAILY_SCHEMA,
            silver_daily,
            silver.get_latest_reports(documents, DAILY),
        ),
        _compare_layer(
            table_names.gold_daily,
            GOLD_DAILY_SCHEMA,
            gold_daily,
            gold.build_daily_summaries(silver_hourly),
        ),
        _compare_layer(
            table_names.gold_weekly,
            GOLD_WEEKLY_SCHEMA,
            gold_weekly,
            gold.build_weekly_summaries(gold_daily),
        ),
    ]
    return reduce(DataFrame.union, comparisons)


def _compare_layer(
    layer: str, schema: StructType, stored: DataFrame, rebuilt: DataFrame
) -> DataFrame:
    count_diff = col("surplus")
    return (
        stored.select(*schema.names, lit(1).alias("copies"))
        .union(rebuilt.select(*schema.names, lit(-1)))
        .groupBy(*schema.names)
        .agg(F.sum("copies").alias("surplus"))
        .agg(
            lit(layer).alias("layer"),
            count_if(count_diff < 0).alias("missing_rows"),
            count_if(count_diff > 0).alias("unexpected_rows"),
        )
    )
