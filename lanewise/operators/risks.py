"""Accident risk scoring by location and anomaly detection for hourly traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.numbers import ratio
from lanewise.functions.readings import has
from lanewise.functions.times import start_of_hour, time_features
from lanewise.operators.relational import (
    exclusive_cumulative_sums,
    with_group_aggregates,
)
from lanewise.schema import LABEL, LOCATION_COLUMNS, TIME_FEATURES, WEATHER
from lanewise.workspace import materialize


def accident_risk(
    readings: DataFrame,
    min_score: float = 2.5,
    min_accidents: int = 2,
    prior_accidents: float = 2.0,
) -> DataFrame:
    """Find locations with significantly more accident readings than expected.

    Expected counts use the overall accident rate of each (weather, traffic condition) stratum.
    ``excess_score`` is the square root of the Poisson deviance of a location's count, which is roughly
    standard normal under the null hypothesis; a location must reach both ``min_score`` and
    ``min_accidents``. ``relative_risk`` is the observed-to-expected ratio, smoothed by adding
    ``prior_accidents`` to both counts so that a few accidents at a low-volume location do not rank first.
    """
    counts = materialize(
        readings.where(has(*LOCATION_COLUMNS, "accident_report"))
        .groupBy(
            F.struct(*LOCATION_COLUMNS).alias("site"),
            F.struct(WEATHER, LABEL).alias("circumstances"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("accident_report") > 0).alias("accidents"),
        )
    )
    with_rates = with_group_aggregates(
        counts, ["circumstances"], "site", {"rate": F.sum("accidents") / F.sum("n")}
    )
    location_stats = with_rates.groupBy(
        *(f"site.{name}" for name in LOCATION_COLUMNS)
    ).agg(
        F.sum("n").alias("n_rows"),
        F.sum("accidents").alias("n_accidents"),
        F.sum(F.col("n") * F.col("rate")).alias("expected_accidents"),
    )
    observed = F.col("n_accidents")
    expected = F.col("expected_accidents")
    deviance = 2 * (observed * F.log(ratio(observed, expected)) - observed + expected)
    high_risk = location_stats.where(
        (observed > expected) & (observed >= min_accidents) & (deviance >= min_score**2)
    )
    return high_risk.withColumns(
        {
            "relative_risk": (observed + prior_accidents)
            / (expected + prior_accidents),
            "excess_score": F.sqrt(deviance),
        }
    )


def detect_anomalous_hours(
    readings: DataFrame,
    min_z_score: float = 3.0,
    min_history: int = 5,
    min_stddev: float = 5.0,
) -> DataFrame:
    """Find hours whose mean vehicle count has an absolute z-score of at least ``min_z_score``.

    The baseline is the same location and hour on other days of the same type (weekday or weekend), and
    needs at least ``min_history`` days. Its mean and standard deviation are leave-one-out. The standard
    deviation is floored at ``min_stddev`` vehicles so that a low-variance history does not flag trivial
    changes. Each window partition has one row per day, however many readings the location sends.
    """
    hourly = (
        readings.where(has("ts", *LOCATION_COLUMNS, "vehicle_count"))
        .groupBy(*LOCATION_COLUMNS, start_of_hour("ts").alias("hour_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("vehicle_count").alias("avg_vehicle_count"),
        )
    )
    volume = F.col("avg_vehicle_count")
    moment_terms = {"days": F.lit(1), "loads": volume, "squares": volume * volume}
    with_sums = hourly.withColumns(
        time_features("hour_start") | moment_terms
    ).withColumns(
        exclusive_cumulative_sums(
            [*LOCATION_COLUMNS, *TIME_FEATURES], "hour_start", list(moment_terms)
        )
    )
    n_days, sum_volume, sum_squares = (
        F.col(f"{name}_below") + F.col(f"{name}_above") for name in moment_terms
    )
    baseline_mean = ratio(sum_volume, n_days)
    stddev = F.sqrt(
        F.greatest(
            ratio(sum_squares - sum_volume * baseline_mean, n_days - 1),
            F.lit(min_stddev**2),
        )
    )
    scored = with_sums.select(
        *hourly.columns,
        n_days.alias("n_other_days"),
        baseline_mean.alias("usual_vehicle_count"),
        ratio(volume - baseline_mean, stddev).alias("deviations"),
    )
    return scored.where(
        (F.col("n_other_days") >= min_history) & (F.abs("deviations") >= min_z_score)
    )
