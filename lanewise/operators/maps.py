"""Aggregations of the serving table for map visualisations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.numbers import ratio
from lanewise.functions.readings import grid_cell, has, has_valid_coordinates
from lanewise.functions.times import date_from_parts, timestamp_from_parts
from lanewise.schema import CONDITIONS, HEAVY_TRAFFIC, LOCATION_COLUMNS

ZOOM_LEVELS = (10, 100, 1000)


def location_summary(serving_df: DataFrame) -> DataFrame:
    """Return each location's row count, mean vehicle count, most frequent prediction, and first and last hour."""
    prediction_stats = (
        serving_df.where(has(*LOCATION_COLUMNS))
        .withColumn("hour_start", timestamp_from_parts())
        .groupBy(*LOCATION_COLUMNS, "prediction")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("vehicle_count").alias("vehicles"),
            F.count("vehicle_count").alias("counted"),
            F.min("hour_start").alias("first_hour"),
            F.max("hour_start").alias("last_hour"),
        )
    )
    frequency_sort_key = F.when(
        has("prediction"), F.struct(-F.col("n_rows"), "prediction")
    )
    return prediction_stats.groupBy(*LOCATION_COLUMNS).agg(
        F.sum("n_rows").alias("n_rows"),
        ratio(F.sum("vehicles"), F.sum("counted")).alias("avg_vehicle_count"),
        F.min_by("prediction", frequency_sort_key).alias("usual_prediction"),
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
    )


def map_grid(
    serving_df: DataFrame, zoom_levels: tuple[int, ...] = ZOOM_LEVELS
) -> DataFrame:
    """Aggregate row count, total vehicles and centroid by zoom level (cells per degree), cell and prediction."""
    return (
        serving_df.where(has_valid_coordinates() & has("prediction"))
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .withColumns(grid_cell(F.col("cells_per_degree")))
        .groupBy("cells_per_degree", "cell_lat", "cell_lon", "prediction")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("vehicle_count").alias("total_vehicles"),
            F.avg("latitude").alias("avg_latitude"),
            F.avg("longitude").alias("avg_longitude"),
        )
    )


def daily_top_congested(
    serving_df: DataFrame,
    top_n: int = 10,
    heavy_prediction: int = CONDITIONS.index(HEAVY_TRAFFIC),
) -> DataFrame:
    """Return the ``top_n`` locations per observation date, ranked by number of heavy traffic predictions.

    Spark also applies the rank limit before the shuffle, so no single task has to process all of a day's locations.
    """
    counts = (
        serving_df.where(has(*LOCATION_COLUMNS))
        .groupBy(date_from_parts().alias("obs_date"), *LOCATION_COLUMNS)
        .agg(
            F.count_if(F.col("prediction") == heavy_prediction).alias(
                "n_predicted_high"
            ),
            F.count("*").alias("n_rows"),
        )
        .where(has("obs_date") & (F.col("n_predicted_high") > 0))
    )
    rank_window = Window.partitionBy("obs_date").orderBy(
        F.desc("n_predicted_high"), *LOCATION_COLUMNS
    )
    return (
        counts.withColumn("day_rank", F.row_number().over(rank_window))
        .where(F.col("day_rank") <= top_n)
        .select("obs_date", "day_rank", *LOCATION_COLUMNS, "n_predicted_high", "n_rows")
    )
