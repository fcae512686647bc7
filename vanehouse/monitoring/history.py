"""Change history of the layers across loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from vanehouse.functions.weather import is_valid_temperature
from vanehouse.layers import spans
from vanehouse.layers.series import DAILY, DAY_KEYS, HOURLY
from vanehouse.operators.versions import build_version_history

RESTATED_MEASURES = ("avg_temperature", "max_temperature", "total_precipitation")


def find_restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Find the days ``added``, ``removed`` or ``changed`` between two versions of gold."""
    before = old.select(*DAY_KEYS, struct(*RESTATED_MEASURES).alias("old"))
    after = new.select(*DAY_KEYS, struct(*RESTATED_MEASURES).alias("new"))
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    measure_cols = (
        col(version)[measure].alias(f"{version}_{measure}")
        for measure in RESTATED_MEASURES
        for version in ("old", "new")
    )
    return (
        before.join(after, DAY_KEYS, "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*DAY_KEYS, change_type.alias("change"), *measure_cols)
    )


def count_silver_rows_per_document(
    bronze: DataFrame, silver_hourly: DataFrame, silver_daily: DataFrame
) -> DataFrame:
    """Count the current silver rows per source document. Documents with none can be archived."""

    def count_by_source_file(silver: DataFrame, alias: str) -> DataFrame:
        return silver.groupBy("source_file").agg(count("*").alias(alias)).hint("merge")

    return (
        bronze.select("source_file", "metadata.location")
        .join(count_by_source_file(silver_hourly, "hourly_rows"), "source_file", "left")
        .join(count_by_source_file(silver_daily, "daily_rows"), "source_file", "left")
        .fillna(0)
        .withColumn("is_superseded", col("hourly_rows") + col("daily_rows") == 0)
    )


def row_counts_by_load(bronze: DataFrame) -> DataFrame:
    """Compute each layer's row count as of every load date, without rebuilding it for each date.

    The counts are cumulative sums of each layer's row count deltas per load date.
    """
    bronze_changes = bronze.selectExpr(
        "to_date(load_timestamp) AS load_date", "1 AS files"
    )
    daily_changes = (
        spans.daily_reports(bronze)
        .groupBy(*DAILY.keys)
        .agg(F.min("load_date").alias("load_date"))
        .select("load_date", lit(1).alias("days"))
    )
    changes = (
        bronze_changes.unionByName(daily_changes, allowMissingColumns=True)
        .unionByName(_compute_hourly_changes(bronze), allowMissingColumns=True)
        .fillna(0)
        .groupBy("load_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("files", "hours", "days", "summaries")
            )
        )
    )
    # Only one row per load date remains, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("load_date")
    return changes.select(
        "load_date",
        col("files").alias("documents_loaded"),
        F.sum("files").over(cumulative_window).alias("bronze_rows"),
        F.sum("hours").over(cumulative_window).alias("silver_hourly_rows"),
        F.sum("days").over(cumulative_window).alias("silver_daily_rows"),
        F.sum("summaries").over(cumulative_window).alias("gold_daily_rows"),
    )


def _compute_hourly_changes(bronze: DataFrame) -> DataFrame:
    def build_delta(date_col: str, sign: int) -> Column:
        return struct(
            col(date_col).alias("load_date"), (sign * col("weight")).alias("change")
        )

    hour_keys = [*DAY_KEYS, HOURLY.time_column]
    versions = build_version_history(
        _build_candidate_reports(bronze), hour_keys, HOURLY.precedence, "load_date"
    )
    is_valid = (
        is_valid_temperature(col("temperature_fahrenheit"))
        .cast("int")
        .alias("is_valid")
    )
    deltas = array(build_delta("load_date", 1), build_delta("superseded_at", -1))
    change = col("change")
    changes = (
        versions.select(*DAY_KEYS, is_valid, inline(deltas))
        .filter(col("load_date").isNotNull())
        .groupBy(*DAY_KEYS, "load_date")
        .agg(
            F.sum(change).alias("hours"), F.sum(change * col("is_valid")).alias("valid")
        )
    )
    # A day is in gold for as long as it has at least one valid hour.
    valid_after = F.sum("valid").over(
        Window.partitionBy(*DAY_KEYS).orderBy("load_date")
    )
    valid_before = valid_after - col("valid")
    gold_delta = (valid_after > 0).cast("int") - (valid_before > 0).cast("int")
    return changes.select("load_date", "hours", gold_delta.alias("summaries"))


def _build_candidate_reports(bronze: DataFrame) -> DataFrame:
    """Return the reports for each load date, each representing ``weight`` hours.

    If every span for a day is complete, its hours are always superseded together. One report then
    represents all 24, with a valid temperature if any of them has one.
    """
    spans_per_load = spans.deduplicate_spans(
        spans.cut(bronze), HOURLY, within=["load_date"]
    )
    weighted_spans = spans_per_load.withColumn(
        "weight", F.min("length").over(Window.partitionBy(*DAY_KEYS))
    )
    collapsed_cols = {
        "length": (col("length") / col("weight")).cast("int"),
        "temperature_fahrenheit": F.filter(
            "temperature_fahrenheit", is_valid_temperature
        ),
    }
    return spans.reports(weighted_spans.withColumns(collapsed_cols))
