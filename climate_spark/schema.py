"""Column names, types and constants of the weather data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Daily archive variables, in request order, and the column each one lands in.
DAILY_VARIABLES = {
    "temperature_2m_mean": "temp_mean_c",
    "temperature_2m_max": "temp_max_c",
    "temperature_2m_min": "temp_min_c",
    "apparent_temperature_mean": "apparent_temp_mean_c",
    "precipitation_sum": "precipitation_sum_mm",
    "rain_sum": "rain_sum_mm",
    "snowfall_sum": "snowfall_sum_cm",
    "wind_speed_10m_max": "wind_speed_10m_max_kmh",
}

MEASURES = list(DAILY_VARIABLES.values())

# Units asked of the archive.
REQUEST_UNITS = {
    "temperature_unit": "celsius",
    "wind_speed_unit": "kmh",
    "precipitation_unit": "mm",
}

# Label stored in the `source` column of every ingested row.
DEFAULT_SOURCE = "historical-weather-archive"

# Zone whose calendar defines "yesterday" for scheduled daily runs.
SCHEDULE_ZONE = "Asia/Tokyo"

MASTER_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at_utc", T.TimestampType()),
    ]
)

MASTER_COLUMNS = [f.name for f in MASTER_SCHEMA.fields]

OBSERVATION_SCHEMA = T.StructType(
    MASTER_SCHEMA.fields
    + [
        T.StructField("location_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
    ]
)

OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields]

LOCATION_COLUMNS = ["location_id", "city", "country", "latitude", "longitude", "timezone"]

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Climate periods compared by the delta reports (inclusive years).
BASELINE_YEARS = (2000, 2009)
RECENT_YEARS = (2016, 2025)
