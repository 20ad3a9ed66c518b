"""Schemas and readers for the six tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.numbers import replace_nan_with_null
from lanewise.schema import (
    MESSAGE_SCHEMA,
    OBSERVATION_SCHEMA,
    SERVING_SCHEMA,
    build_schema,
)

TABLE_SCHEMAS = {
    # The processed readings, with IDs assigned in load order.
    "observations": OBSERVATION_SCHEMA,
    # A re-export of some days, with corrections and late-arriving readings.
    "observation_reloads": OBSERVATION_SCHEMA,
    # The raw CSV files, one row per line.
    "csv_lines": build_schema(file_id="bigint", line_no="bigint", line="string"),
    # Messages recorded from the topic.
    "topic_messages": MESSAGE_SCHEMA,
    # The serving table.
    "served_predictions": SERVING_SCHEMA,
    # Dashboard filters saved by users.
    "report_filters": build_schema(
        filter_id="bigint",
        traffic_condition="string",
        start_date="date",
        end_date="date",
        threshold="double",
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path under ``data_dir``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table without converting NaN to null, preserving predicate pushdown on double columns."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``, converting NaN to null."""
    return replace_nan_with_null(scan_table(spark, data_dir, table_name))
