"""Enforce retention on the daily table by rolling up expired partitions into an hourly history table.

The aggregates are staged first. A single commit on the daily table then covers both appending them to the
history and deleting the raw readings, so an interruption at any point neither loses nor double-counts data.
"""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.numbers import ratio
from lanewise.functions.readings import is_heavy_traffic
from lanewise.functions.times import start_of_hour
from lanewise.schema import LOCATION_COLUMNS, build_schema
from lanewise.sources.parquet_table import DailyTable, ParquetTable

log = logging.getLogger(__name__)

# All measures are additive, so rows from different runs for the same hour and location can be summed.
HISTORY_SCHEMA = build_schema(
    hour_start="timestamp",
    latitude="double",
    longitude="double",
    n_rows="bigint",
    n_high="bigint",
    total_vehicles="bigint",
    total_accidents="bigint",
    total_speed="double",
    n_speeds="bigint",
)
_HISTORY_KEY_COLUMNS = ("hour_start", *LOCATION_COLUMNS)


def condense(readings: DataFrame) -> DataFrame:
    """Aggregate readings into history rows by hour and location. Null grouping keys are retained."""
    return readings.groupBy(
        start_of_hour("ts").alias("hour_start"), *LOCATION_COLUMNS
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_heavy_traffic()).alias("n_high"),
        F.sum("vehicle_count").alias("total_vehicles"),
        F.sum("accident_report").alias("total_accidents"),
        F.sum("traffic_speed_kmh").alias("total_speed"),
        F.count("traffic_speed_kmh").alias("n_speeds"),
    )


def aggregate_hourly_metrics(history_df: DataFrame) -> DataFrame:
    """Aggregate history rows into totals and average speed per hour and location."""
    totals = (
        F.sum(name).alias(name)
        for name in ("n_rows", "n_high", "total_vehicles", "total_accidents")
    )
    avg_speed = ratio(F.sum("total_speed"), F.sum("n_speeds")).alias("avg_speed_kmh")
    return history_df.groupBy(*_HISTORY_KEY_COLUMNS).agg(*totals, avg_speed)


def roll_up_expired_days(
    spark: SparkSession,
    table: DailyTable,
    history_path: str,
    cutoff_date: datetime.date,
    max_steps: int | None = None,
) -> ParquetTable:
    """Roll up partitions before ``cutoff_date`` into the history table, drop them, and return that table.

    Undated readings are retained, and other partitions' files are not read. Late-arriving readings for
    an expired day are rolled up by the next run. ``max_steps`` stops the job early.
    """
    history_table = ParquetTable(history_path, HISTORY_SCHEMA)
    history_table.create(spark)
    expired_days = [day for day in table.days(spark) if day and day < cutoff_date]
    if expired_days:
        table.move_days(spark, expired_days, condense, history_table, max_steps)
    log.info("Retired %d days of %s", len(expired_days), table.path)
    return history_table
