"""Per-location time series operators.

Readings can be heavily skewed towards one location, so no step sorts all of a location's readings
in a single partition. Time is split into buckets that are processed independently. Data needed across
a bucket boundary is either replicated to the adjacent bucket or pre-aggregated to a row or two per bucket.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lanewise.functions.numbers import floor_div, ratio
from lanewise.functions.readings import has, is_heavy_traffic
from lanewise.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    micros,
    micros_between,
    time_bucket,
)
from lanewise.operators.relational import (
    explode_salts,
    salt_bit,
    exclusive_cumulative_sums,
)
from lanewise.operators.reloads import READING_KEY, get_latest_versions
from lanewise.schema import LABEL, LOCATION_COLUMNS

HALF_HOUR = 30 * MINUTE


def find_reading_gaps(
    readings: DataFrame, gap_threshold: datetime.timedelta = HOUR
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between consecutive readings at each location.

    No such gap fits inside a bucket of that width, so each bucket's min and max timestamps suffice.
    """
    buckets_df = (
        readings.where(has(*READING_KEY))
        .groupBy(*LOCATION_COLUMNS, time_bucket("ts", gap_threshold))
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    )
    next_seen = F.lead("first_seen").over(
        Window.partitionBy(*LOCATION_COLUMNS).orderBy("last_seen")
    )
    gap_micros = micros_between("last_seen", "next_seen")
    return (
        buckets_df.select(*LOCATION_COLUMNS, "last_seen", next_seen.alias("next_seen"))
        .where(gap_micros > micros(gap_threshold))
        .withColumn("silent_seconds", floor_div(gap_micros, micros(SECOND)))
    )


def find_congestion_episodes(
    readings: DataFrame, max_gap: datetime.timedelta = HALF_HOUR
) -> DataFrame:
    """Sessionize each location's consecutive heavy-traffic readings into episodes.

    A different label or a gap longer than ``max_gap`` ends an episode. Readings are deduplicated to
    their latest version. Runs are found within each time bucket, and only those at a bucket boundary
    are then merged across the location's buckets.
    """

    def is_within_max_gap(earlier: Column, later: Column) -> Column:
        return micros_between(earlier, later) <= micros(max_gap)

    labelled_df = readings.where(has(LABEL)).withColumn("heavy", is_heavy_traffic())
    # xxhash64 is injective in its last 64-bit input, so bucket IDs cannot collide within a location.
    bucket_id = F.xxhash64(*LOCATION_COLUMNS, time_bucket("ts", 2 * max_gap))
    bucketed_df = get_latest_versions(
        labelled_df, ["heavy", "vehicle_count"], bucket_id
    )

    ts, start_ts = F.col("ts"), F.col("start_ts")
    bucket_window = Window.partitionBy("block", *LOCATION_COLUMNS).orderBy("ts")
    previous_ts = F.lag(ts).over(bucket_window)
    next_ts = F.lead(ts).over(bucket_window)
    flagged_df = bucketed_df.withColumns(
        {
            "joins_previous": F.lag("heavy").over(bucket_window)
            & is_within_max_gap(previous_ts, ts),
            "joins_next": F.lead("heavy").over(bucket_window)
            & is_within_max_gap(ts, next_ts),
            "first_ts": F.min(ts).over(bucket_window),
            "closes": next_ts.isNull(),
        }
    )
    heavy_df = flagged_df.where("heavy").withColumns(
        {"start_ts": ts, "n_readings": F.lit(1)}
    )
    segments_df = _merge_adjacent_runs(heavy_df, bucket_window).withColumn(
        "opens", start_ts == F.col("first_ts")
    )

    # A segment in the interior of its bucket is a complete episode, so it gets its own window partition.
    keyed_df = segments_df.withColumn(
        "chain", F.expr("if(opens OR closes, NULL, start_ts)")
    )
    merge_window = Window.partitionBy(*LOCATION_COLUMNS, "chain").orderBy("ts")
    previous_end = F.when(
        F.lag("closes").over(merge_window), F.lag(ts).over(merge_window)
    )
    next_start = F.when(
        F.lead("opens").over(merge_window), F.lead(start_ts).over(merge_window)
    )
    linked_df = keyed_df.withColumns(
        {
            "joins_previous": F.col("opens")
            & is_within_max_gap(previous_end, start_ts),
            "joins_next": F.col("closes") & is_within_max_gap(ts, next_start),
        }
    )
    return _merge_adjacent_runs(linked_df, merge_window).select(
        # Adding zero normalizes -0.0 to 0.0, which is the same coordinate.
        *((F.col(name) + 0).alias(name) for name in LOCATION_COLUMNS),
        "start_ts",
        ts.alias("end_ts"),
        "n_readings",
        F.col("vehicle_count").alias("peak_vehicle_count"),
    )


def _merge_adjacent_runs(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Collapse each run to its last row, with the run's ``start_ts``, ``n_readings`` and peak ``vehicle_count``.

    Cumulative windows reuse the existing sort order. Grouping by the double-typed location columns
    would trigger another shuffle.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def get_run_start_value(value: Column) -> Column:
        return F.last(
            F.when(F.col("joins_previous"), None).otherwise(value), ignorenulls=True
        ).over(cumulative_window)

    cumulative_df = segments_df.withColumn(
        "n_so_far", F.sum("n_readings").over(cumulative_window)
    )
    n_before = get_run_start_value(F.col("n_so_far") - F.col("n_readings"))
    runs_df = cumulative_df.withColumns(
        {
            "start_ts": get_run_start_value(F.col("start_ts")),
            "n_readings": F.col("n_so_far") - n_before,
        }
    )
    # The current run has the latest start_ts, so comparing on it first limits the peak to that run.
    peak = F.max_by("vehicle_count", F.struct("start_ts", "vehicle_count")).over(
        cumulative_window
    )
    return runs_df.withColumn("vehicle_count", peak).where("joins_next IS NOT TRUE")


def speed_around_accidents(
    readings: DataFrame, span: datetime.timedelta = HALF_HOUR
) -> DataFrame:
    """Count and average the speeds at each accident's location within ``span`` before and after it.

    With buckets of width ``span``, each of the two intervals is a suffix of one bucket plus a prefix
    of the next. Each accident therefore emits marker rows at its timestamp and one ``span`` either
    side, where cumulative sums are evaluated. This avoids a range join between accidents and readings.
    Sums are never subtracted, so an outlier affects only the intervals that contain it.
    """
    salted_df = readings.where(has(*READING_KEY)).withColumn("salt", salt_bit("obs_id"))
    is_accident = F.col("accident_report") > 0
    span_micros = micros(span)

    shifts = F.when(is_accident, F.lit([-1, 0, 1])).otherwise(F.lit([0]))
    shift = F.col("shift")
    speed = F.col("traffic_speed_kmh")
    observed_speed = F.when(shift == 0, speed)
    timeline_df = (
        salted_df.withColumn("shift", F.explode(shifts.cast("array<bigint>")))
        .groupBy(
            *LOCATION_COLUMNS, (F.unix_micros("ts") + shift * span_micros).alias("at")
        )
        .agg(
            F.count(observed_speed).alias("n"),
            F.coalesce(F.sum(observed_speed), F.lit(0.0)).alias("speed"),
            F.max(shift == -1).alias("is_start"),
            F.bit_or(F.when((shift == 0) & is_accident, F.col("salt"))).alias("salts"),
            F.max(shift == 1).alias("is_end"),
        )
        .withColumns(
            {"block": floor_div("at", span_micros), "is_accident": has("salts")}
        )
    )
    cumulative_df = timeline_df.withColumns(
        exclusive_cumulative_sums([*LOCATION_COLUMNS, "block"], "at", ["n", "speed"])
    )
    markers_df = cumulative_df.where("is_start OR is_accident OR is_end").selectExpr(
        *LOCATION_COLUMNS,
        f"""stack(3,
            is_start, at + {span_micros}, n + n_above, speed + speed_above, 0L, 0D, 0L,
            is_accident, at, n_below, speed_below, n_above, speed_above, salts,
            is_end, at - {span_micros}, 0L, 0D, n_below + n, speed_below + speed, 0L
        ) AS (is_mark, accident_at, n_before, speed_before, n_after, speed_after, salts)""",
    )
    speed_stats_df = (
        markers_df.where("is_mark")
        .groupBy(*LOCATION_COLUMNS, "accident_at")
        .agg(
            F.sum("n_before").alias("n_before"),
            ratio(F.sum("speed_before"), F.sum("n_before")).alias("avg_speed_before"),
            F.sum("n_after").alias("n_after"),
            ratio(F.sum("speed_after"), F.sum("n_after")).alias("avg_speed_after"),
            F.bit_or("salts").alias("salts"),
        )
        .select(
            "*",
            F.timestamp_micros("accident_at").alias("ts"),
            explode_salts("salts").alias("salt"),
        )
    )
    return (
        salted_df.where(is_accident)
        .join(speed_stats_df, [*READING_KEY, "salt"])
        .select(
            "obs_id", "ts", "n_before", "avg_speed_before", "n_after", "avg_speed_after"
        )
    )


def with_future_reading(
    readings: DataFrame,
    columns: Sequence[str],
    min_horizon: datetime.timedelta = HALF_HOUR,
    max_horizon: datetime.timedelta = HOUR,
) -> DataFrame:
    """Add a ``target`` struct with the ``ts`` and ``columns`` of a later reading (forward as-of join).

    Each reading matches its location's first reading from ``min_horizon`` to ``max_horizon`` later,
    and unmatched rows are dropped. ``readings`` must be unique by location and timestamp. Probe rows
    are unioned with the candidates, ordered by the start of their search range, and backfilled from
    the next candidate. Candidates near the start of a bucket are replicated to the previous bucket.
    """
    tolerance = micros(max_horizon - min_horizon)
    bucket_width = max(2 * tolerance, micros(HALF_HOUR))
    ts_micros = F.unix_micros("ts")
    target = F.struct("ts", *columns).alias("target")
    candidates_df = readings.select(
        *LOCATION_COLUMNS,
        ts_micros.alias("_at"),
        F.explode(
            F.sequence(
                floor_div(ts_micros - tolerance, bucket_width),
                floor_div(ts_micros, bucket_width),
            )
        ).alias("_block"),
        target,
    )
    search_start = ts_micros + micros(min_horizon)
    probes_df = readings.withColumns(
        {"_at": search_start, "_block": floor_div(search_start, bucket_width)}
    )
    backfill_window = (
        Window.partitionBy(*LOCATION_COLUMNS, "_block")
        .orderBy(F.desc("_at"), F.isnull("target"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        probes_df.unionByName(candidates_df, allowMissingColumns=True)
        .withColumn("target", F.last("target", ignorenulls=True).over(backfill_window))
        .where(micros_between("ts", "target.ts") <= micros(max_horizon))
        .drop("_at", "_block")
    )


def merge_bursts(bursts_df: DataFrame, max_gap: datetime.timedelta) -> DataFrame:
    """Merge each location's bursts that overlap or are at most ``max_gap`` apart.

    Pre-aggregate individual reports with ``aggregate_bursts_by_bucket``, so that each location's row
    count is bounded by the time range it covers.
    """
    window = Window.partitionBy(*LOCATION_COLUMNS).orderBy("start_ts")
    max_previous_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = micros_between(max_previous_end, "start_ts") <= micros(max_gap)
    return (
        bursts_df.withColumn(
            "burst", F.when(is_continuation, None).otherwise(F.col("start_ts"))
        )
        .withColumn("start_ts", F.max("burst").over(window))
        .groupBy(*LOCATION_COLUMNS, "start_ts")
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("n_messages").alias("n_messages"),
            F.max("peak_vehicle_count").alias("peak_vehicle_count"),
        )
    )


def aggregate_bursts_by_bucket(
    reports_df: DataFrame, max_gap: datetime.timedelta
) -> DataFrame:
    """Aggregate reports into one burst per location and time bucket.

    Buckets are ``max_gap`` wide, so no gap within a bucket can exceed ``max_gap``.
    """
    return (
        reports_df.groupBy(*LOCATION_COLUMNS, time_bucket("ts", max_gap).alias("block"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_messages"),
            F.max("vehicle_count").alias("peak_vehicle_count"),
        )
        .drop("block")
    )
