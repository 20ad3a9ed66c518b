"""KPIs and datasets for the dashboard panels, computed from the serving table.

The three filters (condition, dates, threshold) are independent: each applies to the full table.
A prediction is a label's frequency rank, so "above the threshold" selects the rarer conditions.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.numbers import (
    replace_nan_with_null,
    ratio,
    round_half_even,
    total,
)
from lanewise.functions.readings import has, is_heavy_traffic
from lanewise.functions.times import (
    date_parts_between,
    timestamp_from_parts,
    timestamp_to_date,
)
from lanewise.operators.relational import with_exclusive_cumulative_sums
from lanewise.schema import LABEL, LOCATION_COLUMNS
from lanewise.workspace import materialize

MAP_POINT_COLUMNS = (*LOCATION_COLUMNS, "prediction", "vehicle_count", LABEL)


def partial_kpi_aggregates() -> list[Column]:
    """Return partial aggregates for the KPIs, which can be merged across groups."""
    return [
        F.count("*").alias("n_records"),
        F.sum("vehicle_count").alias("vehicles"),
        F.count("vehicle_count").alias("n_counted"),
        F.max("prediction").alias("top_prediction"),
    ]


def final_kpi_aggregates() -> list[Column]:
    """Merge ``partial_kpi_aggregates`` into the record count, mean vehicle count and maximum prediction."""
    return [
        total("n_records").alias("n_records"),
        round_half_even(ratio(F.sum("vehicles"), F.sum("n_counted")), 1).alias(
            "avg_vehicle_count"
        ),
        round_half_even(F.max("top_prediction"), 2).alias("max_prediction"),
    ]


def overview_kpis(served: DataFrame) -> DataFrame:
    """Return one row with the KPIs and the exact count of distinct locations."""
    location_stats = served.groupBy(*LOCATION_COLUMNS).agg(*partial_kpi_aggregates())
    return location_stats.agg(
        *final_kpi_aggregates(), F.count_if(has(*LOCATION_COLUMNS)).alias("n_locations")
    )


def prediction_range(served: DataFrame) -> DataFrame:
    """Return one row with the threshold slider's bounds and their midpoint as its default."""
    low = F.min("prediction")
    high = F.max("prediction")
    return served.agg(
        low.alias("min_prediction"),
        high.alias("max_prediction"),
        ((low + high) / 2).alias("default_threshold"),
    )


def default_threshold(served: DataFrame) -> Column:
    """Return the slider's default threshold as a scalar subquery."""
    return prediction_range(served).select("default_threshold").scalar()


def get_filter_options(served: DataFrame) -> DataFrame:
    """Return each distinct observed condition, including null, with the table-wide ``prediction_range``."""
    bounds = F.array(F.min("prediction"), F.max("prediction")).alias("ends")
    label_bounds = materialize(served.groupBy(LABEL).agg(bounds))
    slider_range = prediction_range(
        label_bounds.select(F.explode("ends").alias("prediction"))
    )
    return label_bounds.select(
        LABEL, F.inline(F.array(slider_range.select(F.struct("*")).scalar()))
    )


def condition_distribution(served: DataFrame) -> DataFrame:
    """Return each observed condition's row count and share of the labelled rows."""
    counts = served.where(has(LABEL)).groupBy(LABEL).agg(F.count("*").alias("n_rows"))
    return counts.withColumn(
        "row_share", F.col("n_rows") / counts.agg(F.sum("n_rows")).scalar()
    )


def prediction_detail(served: DataFrame) -> DataFrame:
    """Add ``hour_start`` from the date parts and hour, or null if they do not form a valid timestamp."""
    return served.withColumn("hour_start", timestamp_from_parts())


def vehicle_series(served: DataFrame) -> DataFrame:
    """Return ``hour_start`` and ``vehicle_count`` for each row with a valid hour, sorted by time.

    The secondary sort keys are only there to let Spark split a skewed hour across tasks.
    """
    points = prediction_detail(served).where(has("hour_start"))
    points = points.select(
        "hour_start", "vehicle_count", F.spark_partition_id().alias("source")
    )
    return points.orderBy("hour_start", "vehicle_count", "source").drop("source")


def vehicle_series_in_range(
    served: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Return the ``vehicle_series`` for an inclusive date range, with each point's date."""
    return vehicle_series(
        served.where(date_parts_between(start_date, end_date))
    ).select(
        "hour_start", timestamp_to_date("hour_start").alias("obs_date"), "vehicle_count"
    )


def locations_for_condition(served: DataFrame, condition: str) -> DataFrame:
    """Return the map points whose observed label is ``condition``."""
    return served.where(F.col(LABEL) == condition).select(*MAP_POINT_COLUMNS)


def locations_above_threshold(
    served: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Return the map points with a prediction strictly above ``threshold`` (the slider's default if omitted).

    ``served`` may contain NaN. Pass the table untransformed so the filter is pushed down to the data source.
    """
    if threshold is None:
        threshold = prediction_range(replace_nan_with_null(served)).first()[
            "default_threshold"
        ]
    threshold_lit = F.lit(threshold).cast("double")
    filtered = served.where(
        (F.col("prediction") > threshold_lit) & ~F.isnan("prediction")
    )
    return replace_nan_with_null(filtered.select(*MAP_POINT_COLUMNS)).withColumn(
        "threshold", threshold_lit
    )


def threshold_sweep(served: DataFrame) -> DataFrame:
    """Summarise the map points above each threshold, using every distinct prediction as a threshold.

    A location stays on the map until the threshold reaches its maximum prediction. Counting it once at
    that value turns the distinct location count into a cumulative sum, like the other metrics.
    """
    predicted = served.where(has("prediction"))
    stats = predicted.groupBy("prediction").agg(
        F.count("*").alias("rows"),
        F.count_if(is_heavy_traffic()).alias("heavy"),
        F.sum("vehicle_count").alias("vehicles"),
        F.count("vehicle_count").alias("counted"),
    )
    maxima = (
        predicted.where(has(*LOCATION_COLUMNS))
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.max("prediction").alias("top"))
    )
    location_counts = maxima.groupBy(F.col("top").alias("prediction")).agg(
        F.count("*").alias("sites")
    )
    value_cols = ["rows", "heavy", "vehicles", "counted", "sites"]
    return with_exclusive_cumulative_sums(
        stats.join(location_counts, "prediction", "left"), "prediction", value_cols
    ).select(
        F.col("prediction").alias("threshold"),
        F.col("rows_above").alias("n_above"),
        F.col("sites_above").alias("n_locations"),
        F.col("heavy_above").alias("n_observed_high"),
        ratio("vehicles_above", "counted_above").alias("avg_vehicle_count"),
    )


def saved_filter_totals(served: DataFrame, filters: DataFrame) -> DataFrame:
    """Count the rows in each saved filter's condition, date range and threshold views.

    The table is scanned once and aggregated by label, day and prediction. Date bounds and thresholds
    are unioned with those counts and resolved from cumulative sums, which avoids the
    O(filters * rows) cost of a range join.
    """
    epoch_day = (
        F.unix_date(timestamp_to_date(timestamp_from_parts()))
        .cast("double")
        .alias("day_no")
    )
    counts = materialize(
        served.groupBy(LABEL, epoch_day, "prediction").agg(F.count("*").alias("n"))
    )
    threshold = F.coalesce("threshold", default_threshold(counts))
    resolved_filters = filters.withColumn("threshold_used", threshold)

    # Widen each date range by half a day on both sides so that no row falls exactly on a bound.
    bounds = resolved_filters.selectExpr(
        "filter_id",
        """stack(3,
            'start', 'day_no', coalesce(unix_date(start_date) - 0.5D, double('-inf')),
            'end', 'day_no', coalesce(unix_date(end_date) + 0.5D, double('inf')),
            'threshold', 'prediction', threshold_used
        ) AS (role, axis, position)""",
    )
    histogram = counts.unpivot("n", ["day_no", "prediction"], "axis", "position")
    histogram = histogram.unionByName(
        bounds.select("axis", "position"), allowMissingColumns=True
    )
    histogram = (
        histogram.where(has("position"))
        .groupBy("axis", "position")
        .agg(total("n").alias("n"))
    )
    bound_counts = bounds.join(
        with_exclusive_cumulative_sums(histogram, "position", ["n"], ["axis"]),
        ["axis", "position"],
    )

    def count_at_bound(role: str, count_col: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col(count_col)))

    filter_counts = bound_counts.groupBy("filter_id").agg(
        F.greatest(
            count_at_bound("end", "n_below") - count_at_bound("start", "n_below"),
            F.lit(0),
        ).alias("n_in_range"),
        count_at_bound("threshold", "n_above").alias("n_above"),
    )
    label_counts = counts.groupBy(LABEL).agg(F.sum("n").alias("n_for_condition"))
    return (
        resolved_filters.join(label_counts, LABEL, "left")
        .join(filter_counts, "filter_id")
        .fillna(0, ["n_for_condition", "n_above"])
        .select(
            "filter_id", "n_for_condition", "n_in_range", "threshold_used", "n_above"
        )
    )
