"""Readers of the service's Parquet tables.

Every reader applies the declared schema (no inference) and returns a lazy
DataFrame, so Catalyst prunes columns and pushes filters into the scan.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wxrollup import schemas

_TABLES: dict[str, StructType] = {
    "locations": schemas.LOCATIONS,
    "api_responses": schemas.API_RESPONSES,
    "landed_files": schemas.LANDED_FILES,
    "report_history": schemas.REPORT_HISTORY,
    "csv_exports": schemas.CSV_EXPORTS,
    "api_calls": schemas.API_CALLS,
    "history_loads": schemas.HISTORY_LOADS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``data_dir`` with its declared schema."""
    schema = _TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of API replies: one row per fetch (copies share response_id)."""
    return read_table(spark, data_dir, "api_responses")


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location registry: one row per location_id."""
    return read_table(spark, data_dir, "locations")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files written to the landing folder, one row per landing."""
    return read_table(spark, data_dir, "landed_files")


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accumulated seven-column text history."""
    return read_table(spark, data_dir, "report_history")


def csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of report CSV export folders."""
    return read_table(spark, data_dir, "csv_exports")


def api_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The API client's call log: one row per request sent (copies share call_id)."""
    return read_table(spark, data_dir, "api_calls")


def history_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with the load that appended each to the history."""
    return read_table(spark, data_dir, "history_loads")
