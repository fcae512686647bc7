"""The hourly and daily series of a document, stored as parallel arrays.

A *report* is the forecast for a single time, i.e. one index of those arrays.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from vanehouse.functions.times import fetch_date, parse_day, parse_hour

# Grouping key for daily summaries, and the shuffle key for hourly reports.
DAY_KEYS = ["location", "observation_date"]


@dataclass(frozen=True)
class Series:
    """A block of parallel arrays in a payload, where element i corresponds to ``time[i]``."""

    name: str
    time_column: str
    parse_time: Callable[[Column], Column]
    # Maps each payload array to its output column name.
    measures: Mapping[str, str]
    # Ordering columns used to deduplicate reports for the same location and time.
    precedence: tuple[str, ...]

    @property
    def keys(self) -> list[str]:
        """The key columns of a report: location and time."""
        return ["location", self.time_column]


# Keep the most recently fetched report for each hour, regardless of load order.
HOURLY = Series(
    name="hourly",
    time_column="observation_timestamp",
    parse_time=parse_hour,
    measures={
        "temperature_2m": "temperature_fahrenheit",
        "relative_humidity_2m": "humidity_percent",
        "precipitation": "precipitation_inches",
        "precipitation_probability": "precipitation_probability_percent",
        "weather_code": "weather_code",
    },
    precedence=("ingestion_timestamp", "load_timestamp", "source_file", "position"),
)

# Keep the most recently loaded report for each day, even if it was fetched earlier.
DAILY = Series(
    name="daily",
    time_column="forecast_date",
    parse_time=parse_day,
    measures={
        "temperature_2m_max": "max_temperature_fahrenheit",
        "temperature_2m_min": "min_temperature_fahrenheit",
        "precipitation_sum": "total_precipitation_inches",
        "weather_code": "weather_code",
    },
    precedence=("load_timestamp", "ingestion_timestamp", "source_file", "position"),
)


def documents(bronze_df: DataFrame, series: Series) -> DataFrame:
    """Select each bronze row's lineage, one series' arrays, and the longest array's ``size``.

    A series with a missing location or array is invalid as a whole. The reason is recorded in
    ``defect``, and the series is treated as a single position with a null time.
    """
    series_path = f"raw_data.{series.name}"
    array_columns = ["time", *series.measures.values()]
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in ["location", *array_columns]
    )
    max_size_sql = (
        f"greatest({', '.join(f'array_size({name})' for name in array_columns)})"
    )
    defect_sql = "IF(location IS NULL, 'no_location', 'missing_array')"
    return bronze_df.selectExpr(
        "source_file",
        "metadata.location",
        "metadata.ingestion_timestamp",
        "load_timestamp",
        "to_date(load_timestamp) AS load_date",
        f"{series_path}.time",
        *(
            f"{series_path}.{field} AS {column}"
            for field, column in series.measures.items()
        ),
    ).withColumns(
        {
            "fetch_date": fetch_date("ingestion_timestamp"),
            "defect": expr(f"IF({is_complete}, NULL, {defect_sql})"),
            "size": expr(f"IF({is_complete}, {max_size_sql}, 1)"),
            "time": expr(f"IF({is_complete}, time, NULL)"),
        }
    )
