"""Traffic aggregations by hour, by calendar period, and by weather and time of day."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from lanewise.functions.numbers import ratio, total
from lanewise.functions.readings import has
from lanewise.functions.times import (
    HOUR,
    timestamp_from_parts,
    time_bucket,
    time_features,
    timestamp_to_date,
)
from lanewise.operators.relational import with_lookback, with_exclusive_cumulative_sums
from lanewise.schema import CONDITIONS, DATE_PARTS, LABEL, WEATHER

_HOURS_PER_WEEK = 168
_SUM_COLUMNS = {"total_vehicles": "vehicle_count", "total_accidents": "accident_report"}
_AVG_COLUMNS = {
    "avg_speed_kmh": "traffic_speed_kmh",
    "avg_emission_g_km": "emission_levels_g_km",
    "avg_energy_l_h": "energy_consumption_l_h",
}


def hourly_vehicle_trend(serving_df: DataFrame) -> DataFrame:
    """Aggregate vehicle counts by the date and hour columns.

    Includes the 24-hour rolling average and the average for the same hour one week earlier.
    """
    hourly_df = (
        serving_df.groupBy(*DATE_PARTS, "hour")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("vehicle_count").alias("min_vehicle_count"),
            F.max("vehicle_count").alias("max_vehicle_count"),
            F.sum("vehicle_count").alias("vehicles"),
            F.count("vehicle_count").alias("counted"),
        )
        .withColumn("hour_start", timestamp_from_parts())
        .where(has("hour_start"))
    )

    def build_window_averages(window: WindowSpec) -> dict[str, Column]:
        def average_over_range(max_lag: int, min_lag: int) -> Column:
            frame = window.rangeBetween(-max_lag, -min_lag)
            return ratio(F.sum("vehicles").over(frame), F.sum("counted").over(frame))

        return {
            "avg_last_24h": average_over_range(23, 0),
            "avg_week_before": average_over_range(_HOURS_PER_WEEK, _HOURS_PER_WEEK),
        }

    return with_lookback(
        hourly_df,
        time_bucket("hour_start", HOUR),
        _HOURS_PER_WEEK,
        build_window_averages,
    ).select(
        "hour_start",
        "n_rows",
        "min_vehicle_count",
        "max_vehicle_count",
        ratio("vehicles", "counted").alias("avg_vehicle_count"),
        "avg_last_24h",
        "avg_week_before",
    )


def calendar_rollup(readings: DataFrame) -> DataFrame:
    """Roll up totals and averages by UTC day, month and year, with a grand total row.

    Readings are aggregated by day once, and the coarser grains are derived from the daily aggregates.
    """
    daily_df = (
        readings.where(has("ts"))
        .groupBy(timestamp_to_date("ts").alias("date"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.sum(measure).alias(measure)
                for measure in (*_SUM_COLUMNS.values(), *_AVG_COLUMNS.values())
            ),
            *(
                F.count(measure).alias(f"n_{measure}")
                for measure in _AVG_COLUMNS.values()
            ),
        )
        .selectExpr(
            "*", "year(date) AS year", "month(date) AS month", "day(date) AS day"
        )
    )
    agg_exprs = [
        total("n_rows").alias("n_rows"),
        *(F.sum(measure).alias(name) for name, measure in _SUM_COLUMNS.items()),
        *(
            ratio(F.sum(measure), F.sum(f"n_{measure}")).alias(name)
            for name, measure in _AVG_COLUMNS.items()
        ),
    ]
    grouping_sets = [DATE_PARTS[:length] for length in (3, 2, 1)]
    periods_df = daily_df.groupingSets(grouping_sets, *DATE_PARTS).agg(*agg_exprs)
    grand_total_df = daily_df.agg(*agg_exprs)
    grain = F.coalesce(
        *(F.when(has(part), part) for part in reversed(DATE_PARTS)), F.lit("all")
    )
    return periods_df.unionByName(grand_total_df, allowMissingColumns=True).select(
        grain.alias("grain"), "*"
    )


def conditions_by_weather_and_hour(readings: DataFrame) -> DataFrame:
    """Compute the condition distribution and exact median speed by weather, weekend flag and hour.

    The median is derived from cumulative counts over each group's distinct speeds, so no task holds
    a group's values in memory.
    """
    group_columns = [WEATHER, "is_weekend", "hour"]
    speed_column = "traffic_speed_kmh"
    label_predicates = {
        f"n_{condition.lower()}": F.col(LABEL) == condition for condition in CONDITIONS
    }
    label_predicates["n_other"] = ~F.col(LABEL).isin(*CONDITIONS)
    histogram_df = (
        readings.where(has("ts", LABEL))
        .withColumns(time_features())
        .groupBy(*group_columns, speed_column)
        .agg(
            F.count(speed_column).alias("n"),
            *(F.count_if(p).alias(name) for name, p in label_predicates.items()),
        )
    )
    # A median candidate has at most half of the group's values on either side.
    is_median_candidate = F.expr("abs(n_below - n_above) <= n")
    return (
        with_exclusive_cumulative_sums(histogram_df, speed_column, ["n"], group_columns)
        .groupBy(*group_columns)
        .agg(
            *(F.sum(name).alias(name) for name in label_predicates),
            (F.sum("n_high") / sum(F.sum(name) for name in label_predicates)).alias(
                "high_share"
            ),
            F.avg(F.when(is_median_candidate, F.col(speed_column))).alias(
                "median_speed_kmh"
            ),
        )
    )
