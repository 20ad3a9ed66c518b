"""Feature drift between a model's training data and its serving data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.numbers import ratio
from lanewise.functions.readings import has
from lanewise.functions.times import date_from_parts
from lanewise.operators.relational import null_safe_join, with_group_aggregates
from lanewise.schema import WEATHER
from lanewise.workspace import materialize

BIN_WIDTHS = {"vehicle_count": 25, "road_occupancy_percent": 10}


def weekly_drift(serving_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compute the total variation distance from the training histogram, per observation week and feature.

    The distance is half the sum of the absolute differences in bin proportions. Both distributions sum to 1,
    so this equals the sum of the week's positive differences, and bins absent from that week need no rows.
    """
    week_start = F.date_sub(date_from_parts(), F.weekday(date_from_parts()))
    dated_df = serving_df.withColumn("week_start", week_start).where(has("week_start"))
    weekly_df = _build_histogram(dated_df, ["week_start"])
    baseline_df = _build_histogram(training_df, []).select(
        "feature", "bin", F.col("share").alias("usual_share")
    )
    positive_diff = F.greatest(
        F.col("share") - F.coalesce("usual_share", F.lit(0.0)), F.lit(0.0)
    )
    return (
        null_safe_join(weekly_df, baseline_df, ["feature", "bin"], "left")
        .groupBy("week_start", "feature", "n_rows")
        .agg(F.least(F.sum(positive_diff), F.lit(1.0)).alias("distance"))
    )


def _bin_columns() -> dict[str, Column]:
    numeric_bins = {
        name: F.floor(F.col(name) / width) for name, width in BIN_WIDTHS.items()
    }
    return {**numeric_bins, WEATHER: F.col(WEATHER)}


def _build_histogram(df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return one row per group, ``feature`` and ``bin``, with the group's ``n_rows`` and the bin's ``share``."""
    bins = _bin_columns()
    counts = materialize(
        df.groupBy(*group_keys, *(value.alias(name) for name, value in bins.items()))
        .agg(F.count("*").alias("n"))
        .withColumns({name: F.col(name).cast("string") for name in bins})
        .unpivot([*group_keys, "n"], list(bins), "feature", "bin")
        .groupBy(*group_keys, "feature", "bin")
        .agg(F.sum("n").alias("n"))
    )
    counts_with_totals = with_group_aggregates(
        counts, [*group_keys, "feature"], "bin", {"n_rows": F.sum("n")}
    )
    return counts_with_totals.withColumn("share", ratio("n", "n_rows"))
