"""Silver layer: the current forecast per location and hour, and per location and day.

Rows retain their report's lineage, so later batches can be merged without rereading bronze.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from vanehouse.functions.weather import is_valid_percent, is_valid_temperature
from vanehouse.layers import spans
from vanehouse.layers.series import DAILY, Series


def get_latest_reports(bronze_df: DataFrame, series: Series) -> DataFrame:
    """Return the latest report per location and time.

    The whole report is kept, even if it has null or invalid values. Hourly rows get quality flags
    but are not filtered on them. Daily rows are not validated.
    """
    return unpack_best_spans(
        spans.deduplicate_spans(spans.cut(bronze_df, series), series), series
    )


def get_latest_reports_by_date(bronze_df: DataFrame, series: Series) -> DataFrame:
    """Like :func:`get_latest_reports`, but range-partition for writing before exploding spans."""
    deduped_df = spans.deduplicate_spans(spans.cut(bronze_df, series), series)
    return unpack_best_spans(
        deduped_df.repartitionByRange("observation_date", "location"), series
    )


def rejects(bronze_df: DataFrame, series: Series) -> DataFrame:
    """Return the bronze series and positions rejected from silver, each with its reason."""
    return spans.get_rejected_rows(spans.build_all_spans(bronze_df, series), series)


def get_best_and_rejected_spans(bronze_df: DataFrame, series: Series) -> DataFrame:
    """Return both the deduplicated spans and the rejected spans in a single pass over bronze."""
    # Give each rejected span its own key so that deduplication doesn't drop it.
    reject_key = when(isnull("start"), struct("source_file", "position"))
    all_spans_df = spans.build_all_spans(bronze_df, series).withColumn(
        "reject", reject_key
    )
    return spans.deduplicate_spans(all_spans_df, series, within=["reject"]).drop(
        "reject"
    )


def unpack_best_spans(best_spans_df: DataFrame, series: Series) -> DataFrame:
    """Explode valid, deduplicated spans into silver rows."""
    if series is DAILY:
        return spans.reports(best_spans_df, DAILY)
    return spans.reports(spans.mark_overlaps(best_spans_df)).withColumns(
        {
            "is_valid_temperature": is_valid_temperature(col("temperature_fahrenheit")),
            "is_valid_humidity": is_valid_percent(col("humidity_percent")),
        }
    )
