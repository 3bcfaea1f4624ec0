"""Declared schemas of the inputs and outputs; nothing is inferred at run time."""

from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

LOCATIONS = StructType([
    StructField("location_id", LongType()),
    StructField("city", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("timezone", StringType()),
])

API_RESPONSES = StructType([
    StructField("response_id", LongType()),
    StructField("location_id", LongType()),
    StructField("obs_date", DateType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
    StructField("fetched_at", TimestampType()),
])

LANDED_FILES = StructType([
    StructField("path", StringType()),
    StructField("content", StringType()),
    StructField("landed_at", TimestampType()),
])

#: The report and the history table: seven strings, bound by position.
REPORT_COLUMNS = [
    "Date", "City", "Max_temperature", "Min_temperature", "Avg_temperature",
    "Total_precipitation", "Avg_precipitation",
]
REPORT = StructType([StructField(c, StringType()) for c in REPORT_COLUMNS])
REPORT_HISTORY = REPORT

#: Report rows with the load that appended them.
HISTORY_LOADS = StructType([StructField("load_id", LongType()), StructField("loaded_at", TimestampType()), *REPORT_HISTORY])

API_CALLS = StructType([
    StructField("call_id", LongType()),
    StructField("url", StringType()),
    StructField("requested_at", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
])

#: One row per attempt to fetch a location-day; ``run`` names the run that made it.
ATTEMPTS = StructType([
    StructField("location_id", LongType()),
    StructField("url", StringType()),
    StructField("call_id", LongType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
    StructField("received_at", TimestampType()),
    StructField("obs_date", DateType()),
    StructField("run", StringType()),
    StructField("attempt", IntegerType()),
])

CSV_EXPORTS = StructType([
    StructField("export_dir", StringType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

#: The five daily metrics in report order.
METRICS = ["Max_temperature", "Min_temperature", "Avg_temperature",
           "Total_precipitation", "Avg_precipitation"]

DAILY = StructType([
    StructField("location_id", LongType()),
    StructField("city", StringType()),
    StructField("obs_date", DateType()),
] + [StructField(m, DoubleType()) for m in METRICS])

READINGS = StructType([
    StructField("location_id", LongType()),
    StructField("obs_date", DateType()),
    StructField("pos", IntegerType()),
    StructField("temperature_2m", DoubleType()),
    StructField("precipitation", DoubleType()),
])

SERIES = ArrayType(DoubleType())

REJECTS = StructType([
    StructField("response_id", LongType()),
    StructField("location_id", LongType()),
    StructField("obs_date", DateType()),
    StructField("reason", StringType()),
])
