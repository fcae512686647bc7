"""Test data builders. All locations, forecasts, API responses and log lines are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vanehouse import schemas

TABLES = {
    "locations": schemas.LOCATIONS_SCHEMA,
    "weather_codes": schemas.WEATHER_CODES_SCHEMA,
    "api_responses": schemas.RESPONSES_SCHEMA,
    "landing_files": schemas.LANDING_FILES_SCHEMA,
    "bronze_forecasts": schemas.BRONZE_SCHEMA,
    "audit_lines": schemas.AUDIT_LINES_SCHEMA,
    "current_readings": schemas.READINGS_SCHEMA,
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_date_range(start_date: str, days: int) -> list[str]:
    return [
        str(date.fromisoformat(start_date) + timedelta(days=offset))
        for offset in range(days)
    ]


def make_hour_range(start_date: str, days: int = 1) -> list[str]:
    return [
        f"{day}T{hour:02}:00"
        for day in make_date_range(start_date, days)
        for hour in range(24)
    ]


def _make_series_block(times: Sequence, **arrays: object) -> dict:
    """Build a time series block, repeating numeric scalars once per timestamp."""
    return {
        "time": list(times),
        **{
            name: [values] * len(times) if isinstance(values, (int, float)) else values
            for name, values in arrays.items()
        },
    }


def make_hourly_block(
    times, temperature=50.0, humidity=40, rain=0.0, probability=10, code=1
) -> dict:
    return _make_series_block(
        times,
        temperature_2m=temperature,
        relative_humidity_2m=humidity,
        precipitation=rain,
        precipitation_probability=probability,
        weather_code=code,
    )


def make_daily_block(times, high=60.0, low=40.0, rain=0.0, code=1) -> dict:
    return _make_series_block(
        times,
        temperature_2m_max=high,
        temperature_2m_min=low,
        precipitation_sum=rain,
        weather_code=code,
    )


def make_payload(start_date: str, days: int = 7, temperature: float = 50.0) -> dict:
    """Build a valid forecast API payload."""
    return {
        "current": {"temperature_2m": temperature, "weather_code": 1},
        "hourly": make_hourly_block(make_hour_range(start_date, days), temperature),
        "daily": make_daily_block(make_date_range(start_date, days), high=temperature),
    }


def make_document(
    fetched: str | None,
    location: str | None = "Alder",
    loaded: str | None = None,
    name: str | None = None,
    **raw_data: dict | None,
) -> dict:
    """Build a bronze row. The load timestamp defaults to the ingestion timestamp, ``fetched``."""
    return {
        "source_file": name or f"{location}_{fetched}.json",
        "metadata": {"ingestion_timestamp": fetched, "location": location},
        "raw_data": raw_data,
        "load_timestamp": parse_utc(loaded or fetched),
        "bronze_version": "1.0",
    }


def forecast(
    day: str, location: str = "Alder", temperature: float = 50.0, **options: str
) -> dict:
    """Build a bronze row for a valid seven-day forecast fetched at 06:00 on ``day``."""
    return make_document(
        f"{day}T06:00:00", location, **options, **make_payload(day, 7, temperature)
    )


def landed(bronze_row: dict) -> dict:
    """Build the landing file record that ``bronze_row`` would be loaded from."""
    content = {name: bronze_row[name] for name in schemas.DOCUMENT_SCHEMA.names}
    return {
        "file_path": bronze_row["source_file"],
        "modified_at": bronze_row["load_timestamp"],
        "content": json.dumps(content, indent=2),
    }


def make_response(
    attempt_id: int, event_time: str, location: str = "Alder", **fields: object
) -> dict:
    """Build a successful API response row. Use ``fields`` to override the defaults."""
    return {
        "attempt_id": attempt_id,
        "requested_at": parse_utc(event_time),
        "collector": "north",
        "location": location,
        "latitude": 10.5,
        "longitude": 20.25,
        "status_code": 200,
        "reason": "OK",
        "body": json.dumps(make_payload(event_time[:10])),
        **fields,
    }


def make_reading(
    reading_id: int, event_time: str, temperature: float | None, **fields: object
) -> dict:
    return {
        "reading_id": reading_id,
        "location": "Alder",
        "observed_at": parse_utc(event_time),
        "received_at": parse_utc(event_time),
        "temperature_2m": temperature,
        **fields,
    }


def make_log_line(
    line_no: int, event_time: str, error: str | None = None, **fields: object
) -> dict:
    entry = {
        "timestamp": event_time,
        "location": "Alder",
        "success": error is None,
        "file_path": None if error else f"Alder_{event_time}.json",
        "error_message": error,
        **fields,
    }
    log_file = f"north/logs/ingestion_log_{event_time[:10].replace('-', '')}.jsonl"
    return {"log_file": log_file, "line_no": line_no, "line_text": json.dumps(entry)}


def _to_arrow_table(schema: StructType, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, records: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def table(
    spark: SparkSession, schema_ddl: str, records: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"id int, name string"``."""
    schema = StructType.fromDDL(schema_ddl)
    return make_df(
        spark, schema, (dict(zip(schema.names, record)) for record in records)
    )


def bronze(spark: SparkSession, *documents: dict) -> DataFrame:
    return make_df(spark, schemas.BRONZE_SCHEMA, documents)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)
