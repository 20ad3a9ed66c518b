"""Geospatial queries: map layers, location rankings, congestion zones and site clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.readings import has
from lanewise.ml.clustering import cluster_sites, build_site_profiles
from lanewise.operators import maps, risks, sketches, zones
from lanewise.queries.sql_views import HAS_LOCATION, OBSERVED_CTE, SERVED_CTE
from lanewise.schema import LABEL, LOCATION_COLUMNS
from lanewise.sources.dataset import read_table

_ON_GLOBE = "abs(latitude) <= 90 AND abs(longitude) <= 180"


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the served rows into one map point per location."""
    return maps.location_summary(read_table(spark, data_dir, "served_predictions"))


LOCATION_SUMMARY_SQL = f"""
WITH {SERVED_CTE}
SELECT latitude, longitude, count(*) AS n_rows, avg(vehicle_count) AS avg_vehicle_count,
    first(prediction ORDER BY n_alike DESC, prediction) AS usual_prediction,
    min(hour_start) AS first_hour, max(hour_start) AS last_hour
FROM (SELECT *, count(prediction) OVER (PARTITION BY latitude, longitude, prediction) AS n_alike
      FROM served WHERE {HAS_LOCATION})
GROUP BY latitude, longitude"""


def map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the prediction map into grid cells at three zoom levels."""
    return maps.map_grid(read_table(spark, data_dir, "served_predictions"))


MAP_GRID_SQL = f"""
WITH {SERVED_CTE}
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_lat,
    floor(longitude * cells_per_degree)::INT AS cell_lon, prediction, count(*) AS n_rows,
    sum(vehicle_count)::BIGINT AS total_vehicles, avg(latitude) AS avg_latitude,
    avg(longitude) AS avg_longitude
FROM (SELECT *, unnest([10, 100, 1000]) AS cells_per_degree
      FROM served WHERE {_ON_GLOBE} AND prediction IS NOT NULL)
GROUP BY ALL"""


def daily_top_congested_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten locations per day by number of heavy-traffic predictions."""
    return maps.daily_top_congested(read_table(spark, data_dir, "served_predictions"))


DAILY_TOP_CONGESTED_LOCATIONS_SQL = f"""
WITH {SERVED_CTE},
counts AS (
    SELECT obs_date, latitude, longitude, count(*) FILTER (prediction = 0) AS n_predicted_high,
        count(*) AS n_rows
    FROM served WHERE obs_date IS NOT NULL AND {HAS_LOCATION} GROUP BY ALL)
SELECT obs_date, row_number() OVER (
        PARTITION BY obs_date ORDER BY n_predicted_high DESC, latitude, longitude)::INT AS day_rank,
    latitude, longitude, n_predicted_high, n_rows
FROM counts WHERE n_predicted_high > 0 QUALIFY day_rank <= 10"""


def sample_map_points(
    spark: SparkSession, data_dir: str, size: int = 1000
) -> DataFrame:
    """Randomly sample up to ``size`` map points per condition so a browser can render them."""
    served_df = read_table(spark, data_dir, "served_predictions").where(
        has(*LOCATION_COLUMNS)
    )
    row_key = F.struct(
        "_metadata.file_name", "_metadata.row_index", *LOCATION_COLUMNS
    ).alias("position")
    points_df = served_df.select(
        LABEL, *LOCATION_COLUMNS, "prediction", "vehicle_count", row_key
    )
    sampled_df = sketches.sample_per_group(points_df, LABEL, size, F.col("position"))
    return sampled_df.drop("position").withColumnRenamed(
        "n_group_rows", "n_condition_rows"
    )


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting locations per day, per month and overall."""
    return sketches.distinct_locations_by_period(
        read_table(spark, data_dir, "served_predictions")
    )


def approx_busiest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top twenty locations by number of readings. The counts are exact."""
    return sketches.busiest_locations(read_table(spark, data_dir, "observations"))


def congestion_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent grid cells with mostly heavy traffic into zones (connected components)."""
    return zones.congestion_zones(read_table(spark, data_dir, "observations"))


CONGESTION_ZONES_SQL = f"""
WITH RECURSIVE {OBSERVED_CTE},
cells AS (
    SELECT floor(latitude * 200)::INT AS cell_lat, floor(longitude * 200)::INT AS cell_lon,
        count(*) AS n_rows, count(*) FILTER (traffic_condition = 'High') AS n_high
    FROM observed WHERE traffic_condition IS NOT NULL AND {_ON_GLOBE}
    GROUP BY ALL HAVING 2 * n_high >= n_rows),
reach(cell_lat, cell_lon, to_lat, to_lon) AS (
    SELECT cell_lat, cell_lon, cell_lat, cell_lon FROM cells
    UNION SELECT reach.cell_lat, reach.cell_lon, cells.cell_lat, cells.cell_lon
    FROM reach JOIN cells ON cells.cell_lat BETWEEN to_lat - 1 AND to_lat + 1
        AND cells.cell_lon BETWEEN to_lon - 1 AND to_lon + 1)
SELECT cell_lat, cell_lon, n_rows, n_high, min(to_lat) AS zone_lat,
    first(to_lon ORDER BY to_lat, to_lon) AS zone_lon, count(*) AS zone_cells
FROM cells JOIN reach USING (cell_lat, cell_lon) GROUP BY ALL"""


def cluster_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the sensor sites into four clusters by typical vehicle count, speed and occupancy."""
    return cluster_sites(
        build_site_profiles(read_table(spark, data_dir, "observations"))
    )


def accident_risk_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations with more accidents than expected for their traffic and weather conditions."""
    return risks.accident_risk(read_table(spark, data_dir, "observations"))


ACCIDENT_RISK_BY_LOCATION_SQL = f"""
WITH {OBSERVED_CTE}
SELECT latitude, longitude, count(*) AS n_rows, count(*) FILTER (accident_report > 0) AS n_accidents,
    sum(rate) AS expected_accidents, (n_accidents + 2) / (expected_accidents + 2) AS relative_risk,
    CASE WHEN n_accidents > expected_accidents + 1e-6 THEN sqrt(
        2 * (n_accidents * ln(n_accidents / expected_accidents) - n_accidents + expected_accidents)
    ) END AS excess_score
FROM (SELECT *,
        avg((accident_report > 0)::INT) OVER (PARTITION BY weather_condition, traffic_condition) AS rate
      FROM observed WHERE {HAS_LOCATION} AND accident_report IS NOT NULL)
GROUP BY latitude, longitude HAVING n_accidents >= 2 AND excess_score >= 2.5"""
