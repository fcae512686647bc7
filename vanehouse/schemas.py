"""Declared schemas for the inputs, landing documents and warehouse layers."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``bases``, followed by the named nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Forecast document schemas. Field names under raw_data match the forecast API.

METADATA = record(
    ingestion_timestamp=STRING,
    source_api=STRING,
    location=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    ingestion_version=STRING,
)
CURRENT_BLOCK = record(
    temperature_2m=DOUBLE,
    relative_humidity_2m=LONG,
    apparent_temperature=DOUBLE,
    precipitation=DOUBLE,
    weather_code=LONG,
    wind_speed_10m=DOUBLE,
)
HOURLY_BLOCK = record(
    time=ArrayType(STRING),
    temperature_2m=ArrayType(DOUBLE),
    relative_humidity_2m=ArrayType(LONG),
    precipitation=ArrayType(DOUBLE),
    precipitation_probability=ArrayType(LONG),
    weather_code=ArrayType(LONG),
)
DAILY_BLOCK_SCHEMA = record(
    time=ArrayType(STRING),
    temperature_2m_max=ArrayType(DOUBLE),
    temperature_2m_min=ArrayType(DOUBLE),
    precipitation_sum=ArrayType(DOUBLE),
    weather_code=ArrayType(LONG),
)
DOCUMENT_SCHEMA = record(
    metadata=METADATA,
    raw_data=record(
        current=CURRENT_BLOCK, hourly=HOURLY_BLOCK, daily=DAILY_BLOCK_SCHEMA
    ),
)

# Input schemas.

LOCATIONS_SCHEMA = record(
    location=STRING, latitude=DOUBLE, longitude=DOUBLE, timezone=STRING, region=STRING
)
WEATHER_CODES_SCHEMA = record(weather_code=LONG, label=STRING, family=STRING)
FETCH_RESULT_SCHEMA = record(
    status_code=INT, reason=STRING, body=STRING, error_kind=STRING, error_detail=STRING
)
ATTEMPT_SCHEMA = record(
    attempt_id=LONG,
    requested_at=TIMESTAMP,
    collector=STRING,
    location=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
RESPONSES_SCHEMA = record(ATTEMPT_SCHEMA, FETCH_RESULT_SCHEMA)
LANDING_FILES_SCHEMA = record(file_path=STRING, modified_at=TIMESTAMP, content=STRING)
AUDIT_LINES_SCHEMA = record(log_file=STRING, line_no=INT, line_text=STRING)
READINGS_SCHEMA = record(
    record(
        reading_id=LONG, location=STRING, observed_at=TIMESTAMP, received_at=TIMESTAMP
    ),
    CURRENT_BLOCK,
)

# Medallion layer schemas. The persisted tables also have processing metadata and lineage columns.

BRONZE_SCHEMA = record(
    record(source_file=STRING),
    DOCUMENT_SCHEMA,
    load_timestamp=TIMESTAMP,
    bronze_version=STRING,
)
SILVER_HOURLY_SCHEMA = record(
    location=STRING,
    observation_timestamp=TIMESTAMP,
    temperature_fahrenheit=DOUBLE,
    humidity_percent=LONG,
    precipitation_inches=DOUBLE,
    precipitation_probability_percent=LONG,
    weather_code=LONG,
    is_valid_temperature=BOOLEAN,
    is_valid_humidity=BOOLEAN,
    ingestion_timestamp=STRING,
    load_timestamp=TIMESTAMP,
)
SILVER_DAILY_SCHEMA = record(
    location=STRING,
    load_timestamp=TIMESTAMP,
    forecast_date=TIMESTAMP,
    max_temperature_fahrenheit=DOUBLE,
    min_temperature_fahrenheit=DOUBLE,
    total_precipitation_inches=DOUBLE,
    weather_code=LONG,
)
REJECTS_SCHEMA = record(
    source_file=STRING, series=STRING, position=INT, reason=STRING, time_text=STRING
)
GOLD_DAILY_SCHEMA = record(
    location=STRING,
    observation_date=DATE,
    day_number=INT,
    avg_temperature=DOUBLE,
    min_temperature=DOUBLE,
    max_temperature=DOUBLE,
    temperature_range=DOUBLE,
    temperature_category=STRING,
    temp_change_from_prev_day=DOUBLE,
    avg_humidity=DOUBLE,
    min_humidity=LONG,
    max_humidity=LONG,
    total_precipitation=DOUBLE,
    is_hot_day=BOOLEAN,
    is_rainy_day=BOOLEAN,
    num_observations=LONG,
)
GOLD_WEEKLY_SCHEMA = record(
    location=STRING,
    year=INT,
    week_of_year=INT,
    week_start_date=TIMESTAMP,
    weekly_avg_temperature=DOUBLE,
    weekly_min_temperature=DOUBLE,
    weekly_max_temperature=DOUBLE,
    weekly_avg_humidity=DOUBLE,
    weekly_total_precipitation=DOUBLE,
    num_days_in_week=LONG,
)
