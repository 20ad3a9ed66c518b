"""Queries for the dashboard's KPIs, charts and filtered views."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import panels
from lanewise.plans import dashboard
from lanewise.plans.dashboard import Filters
from lanewise.queries.sql_views import HAS_LOCATION, SERVED_CTE, SERVING_COLUMNS_SQL
from lanewise.sources.dataset import read_table, scan_table
from lanewise.workspace import new_scratch_path

_FILTERS = Filters.month_to_date(datetime.date(2024, 2, 20))
_IN_RANGE = "hour_start::DATE BETWEEN '2024-02-01' AND '2024-02-20'"
_MIDPOINT = "(SELECT (min(prediction) + max(prediction)) / 2 FROM served)"
_MAP_POINT = ", ".join(panels.MAP_POINT_COLUMNS)
_KPIS = f"""count(*) AS n_records,
    round_even(avg(vehicle_count) * 10, 0) / 10 AS avg_vehicle_count,
    round_even(max(prediction) * 100, 0) / 100 AS max_prediction,
    count(DISTINCT (latitude, longitude)) FILTER ({HAS_LOCATION}) AS n_locations"""


def _read_served_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "served_predictions")


def refresh_dashboard(
    spark: SparkSession, data_dir: str, filters: Filters = _FILTERS
) -> DataFrame:
    """Write each panel's dataset and return the KPIs and dataset row counts."""
    return dashboard.refresh_dashboard(
        _read_served_predictions(spark, data_dir),
        new_scratch_path(spark, "dashboard"),
        filters,
    )


REFRESH_DASHBOARD_SQL = f"""
WITH {SERVED_CTE}
SELECT {_KPIS}, {_MIDPOINT} AS threshold, count(hour_start) AS n_points,
    count(DISTINCT traffic_condition) AS n_conditions,
    count(*) FILTER (traffic_condition = 'High') AS n_for_condition,
    count(*) FILTER ({_IN_RANGE}) AS n_in_range, count(*) FILTER (prediction > {_MIDPOINT}) AS n_above
FROM served"""


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four overview KPIs in a single pass, without writing any output."""
    return panels.overview_kpis(_read_served_predictions(spark, data_dir))


OVERVIEW_KPIS_SQL = f"WITH {SERVED_CTE} SELECT {_KPIS} FROM served"


def condition_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the served rows per observed traffic condition."""
    return panels.condition_distribution(_read_served_predictions(spark, data_dir))


CONDITION_DISTRIBUTION_SQL = """
SELECT traffic_condition, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share
FROM served_predictions WHERE traffic_condition IS NOT NULL GROUP BY traffic_condition"""


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the condition filter options and the threshold slider's range and default."""
    return panels.get_filter_options(_read_served_predictions(spark, data_dir))


FILTER_CHOICES_SQL = f"""
WITH {SERVED_CTE}
SELECT DISTINCT traffic_condition, min(prediction) OVER () AS min_prediction,
    max(prediction) OVER () AS max_prediction, {_MIDPOINT} AS default_threshold
FROM served"""


def prediction_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every served row with an hourly timestamp derived from its date and hour columns."""
    return panels.prediction_detail(_read_served_predictions(spark, data_dir))


PREDICTION_DETAIL_SQL = (
    f"WITH {SERVED_CTE} SELECT {SERVING_COLUMNS_SQL}, hour_start FROM served"
)


def vehicle_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle-count time series in chronological order."""
    return panels.vehicle_series(_read_served_predictions(spark, data_dir))


VEHICLE_SERIES_SQL = f"""
WITH {SERVED_CTE}
SELECT hour_start, vehicle_count FROM served WHERE hour_start IS NOT NULL ORDER BY hour_start"""


def vehicle_series_in_range(
    spark: SparkSession, data_dir: str, filters: Filters = _FILTERS
) -> DataFrame:
    """Return the vehicle-count time series for an inclusive date range, by default month to date."""
    served_df = _read_served_predictions(spark, data_dir)
    return panels.vehicle_series_in_range(
        served_df, filters.first_day, filters.last_day
    )


VEHICLE_SERIES_IN_RANGE_SQL = f"""
WITH {SERVED_CTE}
SELECT hour_start, obs_date, vehicle_count FROM served WHERE {_IN_RANGE} ORDER BY hour_start"""


def locations_for_condition(
    spark: SparkSession, data_dir: str, filters: Filters = _FILTERS
) -> DataFrame:
    """Return the map points for one observed condition, by default heavy traffic."""
    return panels.locations_for_condition(
        _read_served_predictions(spark, data_dir), filters.condition
    )


LOCATIONS_FOR_CONDITION_SQL = f"""
WITH {SERVED_CTE} SELECT {_MAP_POINT} FROM served WHERE traffic_condition = 'High'"""


def locations_above_threshold(
    spark: SparkSession, data_dir: str, filters: Filters = _FILTERS
) -> DataFrame:
    """Return the map points whose prediction exceeds a threshold, by default the slider midpoint."""
    served_df = scan_table(spark, data_dir, "served_predictions")
    return panels.locations_above_threshold(served_df, filters.threshold)


LOCATIONS_ABOVE_THRESHOLD_SQL = f"""
WITH {SERVED_CTE}
SELECT {_MAP_POINT}, {_MIDPOINT} AS threshold FROM served WHERE prediction > {_MIDPOINT}"""


def saved_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the three filtered views for all saved filters in one query."""
    filters_df = read_table(spark, data_dir, "report_filters")
    return panels.saved_filter_totals(
        _read_served_predictions(spark, data_dir), filters_df
    )


SAVED_FILTER_TOTALS_SQL = f"""
WITH {SERVED_CTE},
settings AS (
    SELECT *, if(NOT isnan(threshold), threshold, {_MIDPOINT}) AS threshold_used
    FROM report_filters)
SELECT filter_id,
    (SELECT count(*) FROM served WHERE traffic_condition = settings.traffic_condition)
        AS n_for_condition,
    (SELECT count(hour_start) FROM served
     WHERE obs_date BETWEEN coalesce(start_date, obs_date) AND coalesce(end_date, obs_date))
        AS n_in_range,
    threshold_used, (SELECT count(*) FROM served WHERE prediction > threshold_used) AS n_above
FROM settings"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct locations above each candidate prediction threshold."""
    return panels.threshold_sweep(_read_served_predictions(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH {SERVED_CTE}
SELECT threshold, count(prediction) AS n_above,
    count(DISTINCT (latitude, longitude)) FILTER ({HAS_LOCATION}) AS n_locations,
    count(*) FILTER (traffic_condition = 'High') AS n_observed_high,
    avg(vehicle_count) AS avg_vehicle_count
FROM (SELECT DISTINCT prediction AS threshold FROM served WHERE prediction IS NOT NULL)
LEFT JOIN served ON prediction > threshold GROUP BY threshold"""
