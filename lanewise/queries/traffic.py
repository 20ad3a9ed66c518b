"""Time-series queries for traffic trends."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import risks, sketches, timelines, trends
from lanewise.queries.sql_views import (
    DATE_PARTS_SQL,
    HAS_LOCATION,
    IS_LABELLED,
    IS_WEEKEND,
    OBSERVED_CTE,
    SERVED_CTE,
)
from lanewise.schema import LABEL
from lanewise.sources.dataset import read_table


def hourly_vehicle_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vehicle counts by hour, with a 24-hour rolling mean and the value one week earlier."""
    return trends.hourly_vehicle_trend(
        read_table(spark, data_dir, "served_predictions")
    )


HOURLY_VEHICLE_TREND_SQL = f"""
WITH {SERVED_CTE}
SELECT hour_start, count(*) AS n_rows, min(vehicle_count) AS min_vehicle_count,
    max(vehicle_count) AS max_vehicle_count, avg(vehicle_count) AS avg_vehicle_count,
    sum(sum(vehicle_count)) OVER last_day / sum(count(vehicle_count)) OVER last_day AS avg_last_24h,
    max(avg(vehicle_count)) OVER week_before AS avg_week_before
FROM served WHERE hour_start IS NOT NULL GROUP BY hour_start
WINDOW last_day AS (ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING),
    week_before AS (ORDER BY hour_start
        RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 168 HOURS PRECEDING)"""


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up vehicle and accident totals and mean speed, emissions and fuel use by day, month and year."""
    return trends.calendar_rollup(read_table(spark, data_dir, "observations"))


CALENDAR_ROLLUP_SQL = f"""
WITH {OBSERVED_CTE}
SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
        ELSE 'all' END AS grain,
    year, month, day, count(*) AS n_rows, sum(vehicle_count)::BIGINT AS total_vehicles,
    sum(accident_report)::BIGINT AS total_accidents, avg(traffic_speed_kmh) AS avg_speed_kmh,
    avg(emission_levels_g_km) AS avg_emission_g_km, avg(energy_consumption_l_h) AS avg_energy_l_h
FROM (SELECT *, {DATE_PARTS_SQL} FROM observed WHERE ts IS NOT NULL)
GROUP BY ROLLUP (year, month, day)"""


def conditions_by_weather_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic condition distribution and median speed by weather, hour and weekend flag."""
    return trends.conditions_by_weather_and_hour(
        read_table(spark, data_dir, "observations")
    )


CONDITIONS_BY_WEATHER_AND_HOUR_SQL = f"""
WITH {OBSERVED_CTE}
SELECT weather_condition, {IS_WEEKEND} AS is_weekend, hour(ts)::INT AS hour,
    count(*) FILTER (traffic_condition = 'High') AS n_high,
    count(*) FILTER (traffic_condition = 'Medium') AS n_medium,
    count(*) FILTER (traffic_condition = 'Low') AS n_low,
    count(*) FILTER (traffic_condition NOT IN ('High', 'Medium', 'Low')) AS n_other,
    avg((traffic_condition = 'High')::INT) AS high_share,
    median(traffic_speed_kmh) AS median_speed_kmh
FROM observed WHERE {IS_LABELLED} GROUP BY ALL"""


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of vehicle count, speed, occupancy and emissions per condition."""
    measures = [
        "vehicle_count",
        "traffic_speed_kmh",
        "road_occupancy_percent",
        "emission_levels_g_km",
    ]
    return sketches.measure_quantiles(
        read_table(spark, data_dir, "observations"), LABEL, measures
    )


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize consecutive heavy-traffic readings per location, with start, end and peak vehicle count."""
    return timelines.find_congestion_episodes(
        read_table(spark, data_dir, "observations")
    )


CONGESTION_EPISODES_SQL = f"""
WITH {OBSERVED_CTE},
kept AS (
    FROM observed WHERE {IS_LABELLED} AND {HAS_LOCATION}
    QUALIFY obs_id = max(obs_id) OVER (PARTITION BY latitude, longitude, ts)),
marked AS (
    SELECT *, coalesce(lag(traffic_condition) OVER site <> 'High'
        OR ts > lag(ts) OVER site + INTERVAL 30 MINUTES, true) AS opens
    FROM kept WINDOW site AS (PARTITION BY latitude, longitude ORDER BY ts))
SELECT latitude, longitude, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings,
    max(vehicle_count) AS peak_vehicle_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY latitude, longitude ORDER BY ts) AS episode
      FROM marked)
WHERE traffic_condition = 'High' GROUP BY latitude, longitude, episode"""


def sensor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour between consecutive readings at each location."""
    return timelines.find_reading_gaps(read_table(spark, data_dir, "observations"))


SENSOR_SILENCES_SQL = f"""
WITH {OBSERVED_CTE}
SELECT latitude, longitude, ts AS last_seen,
    lead(ts) OVER (PARTITION BY latitude, longitude ORDER BY ts) AS next_seen,
    (epoch_us(next_seen) - epoch_us(ts)) // 1000000 AS silent_seconds
FROM observed WHERE ts IS NOT NULL AND {HAS_LOCATION} QUALIFY next_seen > ts + INTERVAL 1 HOUR"""


def accident_speed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a location's mean speed in the 30 minutes before and after each reported accident."""
    return timelines.speed_around_accidents(read_table(spark, data_dir, "observations"))


ACCIDENT_SPEED_IMPACT_SQL = f"""
WITH {OBSERVED_CTE}
SELECT a.obs_id, a.ts,
    count(r.traffic_speed_kmh) FILTER (r.ts < a.ts) AS n_before,
    avg(r.traffic_speed_kmh) FILTER (r.ts < a.ts) AS avg_speed_before,
    count(r.traffic_speed_kmh) FILTER (r.ts > a.ts) AS n_after,
    avg(r.traffic_speed_kmh) FILTER (r.ts > a.ts) AS avg_speed_after
FROM (FROM observed WHERE accident_report > 0) a JOIN observed r USING (latitude, longitude)
WHERE r.ts BETWEEN a.ts - INTERVAL 30 MINUTES AND a.ts + INTERVAL 30 MINUTES GROUP BY ALL"""


def unusual_traffic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a location's mean vehicle count is an outlier for that hour of day and day type."""
    return risks.detect_anomalous_hours(read_table(spark, data_dir, "observations"))


UNUSUAL_TRAFFIC_HOURS_SQL = f"""
WITH {OBSERVED_CTE},
hourly AS (
    SELECT latitude, longitude, date_trunc('hour', ts) AS hour_start, count(*) AS n_rows,
        avg(vehicle_count) AS avg_vehicle_count
    FROM observed WHERE ts IS NOT NULL AND vehicle_count IS NOT NULL AND {HAS_LOCATION} GROUP BY ALL)
SELECT *, count(*) OVER other_days AS n_other_days, avg(avg_vehicle_count) OVER other_days AS usual_vehicle_count,
    (avg_vehicle_count - usual_vehicle_count) / greatest(stddev(avg_vehicle_count) OVER other_days, 5) AS deviations
FROM hourly WINDOW other_days AS (
    PARTITION BY latitude, longitude, hour(hour_start), isodow(hour_start) >= 6
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY n_other_days >= 5 AND abs(deviations) >= 3"""
