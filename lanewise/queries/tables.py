"""Profiling and maintenance queries for the processed table and the serving table."""

import datetime
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.execution import run_in_parallel
from lanewise.functions.times import date_from_parts
from lanewise.operators import profiling, reloads
from lanewise.operators.relational import null_safe_join
from lanewise.plans import maintenance, retention
from lanewise.queries.sql_views import (
    DATE_PARTS_SQL,
    HAS_LOCATION,
    OBSERVED_CTE,
    RELOADED_CTE,
    SERVED_CTE,
    SERVING_COLUMNS_SQL,
    EXCEEDS_TEXT_LIMITS,
)
from lanewise.schema import MEASURES, NUMERIC_FIELDS, OBSERVATION_SCHEMA
from lanewise.sources.dataset import read_table
from lanewise.sources.day_folders import load_of
from lanewise.sources.parquet_table import DailyTable, count_files_per_day
from lanewise.sources.serving import open_serving_table
from lanewise.workspace import materialize, new_scratch_path

_LATEST_VERSION = f"""WHERE ts IS NOT NULL AND {HAS_LOCATION}
    QUALIFY obs_id = max(obs_id) OVER (PARTITION BY ts, latitude, longitude)"""


def _write_daily_table(readings: DataFrame) -> DailyTable:
    table = DailyTable(
        new_scratch_path(readings.sparkSession, "readings"), readings.schema
    )
    table.replace(readings)
    return table


def preview_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five readings in load order."""
    return profiling.preview(read_table(spark, data_dir, "observations"), "obs_id")


PREVIEW_OBSERVATIONS_SQL = (
    f"WITH {OBSERVED_CTE} SELECT * FROM observed ORDER BY obs_id LIMIT 5"
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and non-null count of each column in the processed table."""
    return profiling.table_profile(read_table(spark, data_dir, "observations"))


TABLE_PROFILE_SQL = f"WITH {OBSERVED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{column.name}' AS column_name, '{column.dataType.simpleString()}' AS data_type,
        count(*) - count({column.name}) AS n_missing, count({column.name}) AS n_present
    FROM observed"""
    for column in OBSERVATION_SCHEMA
)


def profile_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric measures: null and distinct counts, min, max, mean and standard deviation."""
    readings = read_table(spark, data_dir, "observations")
    return profiling.numeric_profile(readings, [field.name for field in NUMERIC_FIELDS])


PROFILE_OBSERVATIONS_SQL = f"WITH {OBSERVED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type,
        count(*) - count({name}) AS n_missing, count({name}) AS n_present,
        count(DISTINCT {name}) AS n_distinct, min({name})::DOUBLE AS min_value,
        max({name})::DOUBLE AS max_value, avg({name}) AS mean_value,
        stddev_samp({name}) AS stddev_value
    FROM observed""" for name, _, data_type in NUMERIC_FIELDS
)


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine readings that would break training, serving or the map, and list the violated rules."""
    quarantined = maintenance.validate_readings(
        read_table(spark, data_dir, "observations"),
        new_scratch_path(spark, "passed"),
        new_scratch_path(spark, "quarantine"),
    )
    return quarantined.select("obs_id", "broken_rules", "n_broken")


VALIDATE_OBSERVATIONS_SQL = f"""
WITH {OBSERVED_CTE}
SELECT obs_id, concat_ws(',',
        if(ts IS NULL, 'no_time', NULL),
        if(traffic_condition IS NULL, 'no_label', NULL),
        if(weather_condition IS NULL, 'no_weather', NULL),
        if({HAS_LOCATION}, NULL, 'no_location'),
        if(abs(latitude) > 90 OR abs(longitude) > 180, 'off_globe', NULL),
        if(road_occupancy_percent NOT BETWEEN 0 AND 100, 'occupancy_range', NULL),
        if(least(vehicle_count, traffic_speed_kmh, ride_sharing_demand, parking_availability) < 0,
            'negative_amount', NULL),
        if({EXCEEDS_TEXT_LIMITS}, 'text_too_long', NULL)) AS broken_rules,
    len(string_split(broken_rules, ','))::INT AS n_broken
FROM observed WHERE broken_rules <> ''"""


def read_day_range(
    spark: SparkSession,
    data_dir: str,
    first: datetime.date = datetime.date(2023, 12, 28),
    last: datetime.date = datetime.date(2024, 1, 3),
) -> DataFrame:
    """Write the readings partitioned by day, then read a date range by scanning only its partitions."""
    return _write_daily_table(read_table(spark, data_dir, "observations")).read_days(
        spark, first, last
    )


READ_DAY_RANGE_SQL = f"""
WITH {OBSERVED_CTE}
SELECT *, {DATE_PARTS_SQL} FROM observed WHERE ts::DATE BETWEEN '2023-12-28' AND '2024-01-03'"""


def replace_reloaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the daily partitions present in the reloaded export."""
    stored = read_table(spark, data_dir, "observations").selectExpr(
        "'stored' AS origin", "*"
    )
    reloaded = read_table(spark, data_dir, "observation_reloads")
    table = _write_daily_table(stored)
    maintenance.replace_days(
        table,
        reloaded.selectExpr("'reloaded' AS origin", "*"),
        new_scratch_path(spark, "quarantine"),
    )
    return table.read(spark)


REPLACE_RELOADED_DAYS_SQL = f"""
WITH {OBSERVED_CTE}, {RELOADED_CTE}
SELECT 'stored' AS origin, *, {DATE_PARTS_SQL} FROM observed
WHERE NOT EXISTS (FROM reloaded WHERE reloaded.ts::DATE = observed.ts::DATE)
UNION ALL SELECT 'reloaded', *, {DATE_PARTS_SQL} FROM reloaded WHERE ts IS NOT NULL"""


def upsert_reloaded_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected and late-arriving readings from the reloaded export into the stored table."""
    merged = maintenance.merge_export(
        _write_daily_table(read_table(spark, data_dir, "observations")),
        read_table(spark, data_dir, "observation_reloads"),
        new_scratch_path(spark, "quarantine"),
    )
    return (
        merged.read(spark)
        .fillna({"outcome": "kept"})
        .select("outcome", *OBSERVATION_SCHEMA.names)
    )


UPSERT_RELOADED_OBSERVATIONS_SQL = f"""
WITH {OBSERVED_CTE}, {RELOADED_CTE}, winners AS (FROM reloaded {_LATEST_VERSION})
SELECT 'kept' AS outcome, * FROM observed ANTI JOIN winners USING (ts, latitude, longitude)
UNION ALL SELECT 'replaced', * FROM winners SEMI JOIN observed USING (ts, latitude, longitude)
UNION ALL SELECT 'added', * FROM winners ANTI JOIN observed USING (ts, latitude, longitude)"""


def reload_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per day that the reloaded export would add, drop, change or leave unchanged."""
    return reloads.summarise_changes(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "observation_reloads"),
    )


RELOAD_DIFFERENCES_SQL = f"""
WITH {OBSERVED_CTE}, {RELOADED_CTE},
pairs AS (
    SELECT ts::DATE AS obs_date, a.obs_id AS old_id, b.obs_id AS new_id,
        old_id IS NOT NULL AND new_id IS NOT NULL AS in_both,
        {" OR ".join(f"a.{name} IS DISTINCT FROM b.{name}" for name in MEASURES)} AS differs,
        a.traffic_condition IS DISTINCT FROM b.traffic_condition AS relabelled
    FROM (FROM observed {_LATEST_VERSION}) a
    FULL JOIN (FROM reloaded {_LATEST_VERSION}) b USING (ts, latitude, longitude))
SELECT obs_date, count(*) - count(old_id) AS n_added, count(*) - count(new_id) AS n_dropped,
    count(*) FILTER (in_both AND differs) AS n_changed,
    count(*) FILTER (in_both AND NOT differs) AS n_unchanged,
    count(*) FILTER (in_both AND relabelled) AS n_relabelled
FROM pairs GROUP BY obs_date HAVING count(new_id) > 0"""


def compact_daily_table(
    spark: SparkSession, data_dir: str, n_loads: int = 8
) -> DataFrame:
    """Append readings in several loads, compact them and return them with daily file counts before and after.

    This also exercises failure recovery. The first compaction is interrupted halfway through its renames,
    the last load is appended, and a second compaction reopens the table using only its path.
    """
    readings = read_table(spark, data_dir, "observations")
    table = DailyTable(new_scratch_path(spark, "readings"), readings.schema)

    def append_load(load_id: int) -> None:
        table.append(
            readings.where(F.pmod("obs_id", F.lit(n_loads)) == load_id), str(load_id)
        )

    def list_appended_files() -> set[str]:
        return {path for path in table.scan(spark).inputFiles() if load_of(path)}

    run_in_parallel(
        spark, [partial(append_load, load_id) for load_id in range(n_loads - 1)]
    )
    initial_files = list_appended_files()
    maintenance.compact_days(spark, table, max_steps=len(table.days(spark)) // 2 | 1)
    append_load(n_loads - 1)
    all_files = initial_files | list_appended_files()
    if all_files:
        maintenance.compact_days(spark, DailyTable.open(spark, table.path))

    appended_counts = count_files_per_day(spark, all_files).withColumnRenamed(
        "n_files", "files_appended"
    )
    file_counts = null_safe_join(appended_counts, table.layout(spark), ["obs_date"])
    file_counts = materialize(
        file_counts.selectExpr("obs_date", "files_appended", "n_files AS files_after")
    )
    compacted = table.read(spark).withColumn("obs_date", date_from_parts())
    # Safe to broadcast: file_counts has only one row per day.
    return null_safe_join(compacted, F.broadcast(file_counts), ["obs_date"]).drop(
        "obs_date"
    )


def retire_old_days(
    spark: SparkSession,
    data_dir: str,
    first_kept_day: datetime.date = datetime.date(2024, 2, 1),
) -> DataFrame:
    """Roll up expired partitions into the history table; return hourly metrics for it and the retained readings.

    This also exercises failure recovery: the job is interrupted after removing a few partitions, then rerun.
    """
    table = _write_daily_table(read_table(spark, data_dir, "observations"))
    history_path = new_scratch_path(spark, "history")
    retention.roll_up_expired_days(
        spark, table, history_path, first_kept_day, max_steps=3
    )
    history = retention.roll_up_expired_days(spark, table, history_path, first_kept_day)
    tiers = {
        "history": history.scan(spark),
        "readings": retention.condense(table.read(spark)),
    }
    historical, recent = (
        retention.aggregate_hourly_metrics(df).selectExpr(f"'{tier}' AS tier", "*")
        for tier, df in tiers.items()
    )
    return historical.unionByName(recent)


RETIRE_OLD_DAYS_SQL = f"""
WITH {OBSERVED_CTE}
SELECT if(ts < '2024-02-01', 'history', 'readings') AS tier, date_trunc('hour', ts) AS hour_start,
    latitude, longitude, count(*) AS n_rows, count(*) FILTER (traffic_condition = 'High') AS n_high,
    sum(vehicle_count)::BIGINT AS total_vehicles, sum(accident_report)::BIGINT AS total_accidents,
    avg(traffic_speed_kmh) AS avg_speed_kmh
FROM observed GROUP BY ALL"""


def sql_table_round_trip(
    spark: SparkSession,
    data_dir: str,
    address: str | None = None,
    name: str | None = None,
    credentials: dict[str, str] | None = None,
) -> DataFrame:
    """Append the served rows to a new SQL table in two loads (January, then the rest) and read it back.

    The table is created in the Spark catalog unless ``address`` points to a database.
    """
    table = open_serving_table(
        address or new_scratch_path(spark, "served"),
        name or f"served_{uuid.uuid4().hex}",
        credentials,
    )
    served = read_table(spark, data_dir, "served_predictions")
    quarantine_path = new_scratch_path(spark, "quarantine")
    in_january = F.col("month").eqNullSafe(1)
    maintenance.append_served_rows(
        served.where(in_january), table, quarantine_path, "january"
    )
    maintenance.append_served_rows(
        served.where(~in_january), table, quarantine_path, "other-months"
    )
    return table.read(spark)


SQL_TABLE_ROUND_TRIP_SQL = f"WITH {SERVED_CTE} SELECT {SERVING_COLUMNS_SQL} FROM served WHERE NOT {EXCEEDS_TEXT_LIMITS}"


def remove_replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate serving table rows replayed after restarts and count the copies of each row."""
    served = read_table(spark, data_dir, "served_predictions")
    return maintenance.remove_copies(served, new_scratch_path(spark, "served"))


REMOVE_REPLAYED_ROWS_SQL = f"""
WITH {SERVED_CTE} SELECT {SERVING_COLUMNS_SQL}, count(*) AS n_copies FROM served GROUP BY ALL"""
