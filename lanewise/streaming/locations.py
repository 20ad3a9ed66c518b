"""Streaming jobs that track traffic load and heavy-traffic bursts per location.

Nearly every message creates a window or a burst, which is too much to keep in the state store
indefinitely, and evicting state with a watermark would drop out-of-order messages. Instead, the output
table serves as the state: each micro-batch reads only the affected day partitions and merges into them.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.execution import persisted
from lanewise.functions.numbers import ratio
from lanewise.functions.readings import has, is_heavy_traffic
from lanewise.functions.times import MINUTE, micros, micros_between
from lanewise.operators.messages import is_timely, decode_valid_readings
from lanewise.operators.timelines import aggregate_bursts_by_bucket, merge_bursts
from lanewise.schema import LOCATION_COLUMNS, build_schema
from lanewise.streaming.live_table import LiveTable, collect_day_ranges
from lanewise.streaming.runner import Batch, StreamRun

WINDOW_SCHEMA = build_schema(
    latitude="double",
    longitude="double",
    window_start="timestamp",
    n_messages="bigint",
    avg_vehicle_count="double",
    max_occupancy_percent="double",
    vehicles="bigint",
    n_counted="bigint",
)
BURST_SCHEMA = build_schema(
    latitude="double",
    longitude="double",
    start_ts="timestamp",
    end_ts="timestamp",
    n_messages="bigint",
    peak_vehicle_count="int",
    is_alert="boolean",
)


def sliding_load(
    messages: DataFrame,
    path: str,
    run: StreamRun,
    length: str = "30 minutes",
    slide: str = "10 minutes",
) -> LiveTable:
    """Aggregate on-time messages into message count, mean vehicle count and peak occupancy per location and sliding window.

    ``vehicles`` and ``n_counted`` are the mean's numerator and denominator, stored for incremental updates.
    """
    key_columns = [*LOCATION_COLUMNS, "window_start"]
    table = LiveTable(path, WINDOW_SCHEMA, key_columns, dated_by="window_start")

    def write_batch(readings: DataFrame, batch: Batch) -> None:
        by_window = readings.groupBy(
            *LOCATION_COLUMNS,
            F.window("ts", length, slide).start.alias(key_columns[-1]),
        )
        batch_metrics = by_window.agg(
            F.count("*").alias("n_messages"),
            F.max("road_occupancy_percent").alias("max_occupancy_percent"),
            F.sum("vehicle_count").alias("vehicles"),
            F.count("vehicle_count").alias("n_counted"),
        )
        with persisted(batch_metrics):
            existing_metrics = table.read(
                readings.sparkSession,
                batch,
                collect_day_ranges(batch_metrics, key_columns[-1], key_columns[-1]),
            )
            combined = batch_metrics.withColumn("arrived", F.lit(True)).unionByName(
                existing_metrics, True
            )
            merged = combined.groupBy(*key_columns).agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_messages", "vehicles", "n_counted")
                ),
                *(
                    F.max(name).alias(name)
                    for name in ("max_occupancy_percent", "arrived")
                ),
                ratio(F.sum("vehicles"), F.sum("n_counted")).alias("avg_vehicle_count"),
            )
            table.upsert(merged.where("arrived"), batch)

    input_columns = ["ts", *LOCATION_COLUMNS, "vehicle_count", "road_occupancy_percent"]
    run.consume(_get_on_time_readings(messages).select(*input_columns), write_batch)
    return table


def congestion_alerts(
    messages: DataFrame,
    path: str,
    run: StreamRun,
    max_gap: datetime.timedelta = 15 * MINUTE,
    min_length: datetime.timedelta = 15 * MINUTE,
) -> LiveTable:
    """Sessionize each location's on-time heavy-traffic readings into bursts with gaps of at most ``max_gap``.

    ``is_alert`` is set from the batch in which a burst reaches ``min_length``, and the burst can keep growing.
    If a late reading connects two bursts, they are merged into one row.
    """
    key_columns = [*LOCATION_COLUMNS, "start_ts"]
    table = LiveTable(
        path, BURST_SCHEMA, key_columns, dated_by="start_ts", until="end_ts"
    )
    is_alert = micros_between("start_ts", "end_ts") >= micros(min_length)

    def write_batch(readings: DataFrame, batch: Batch) -> None:
        with persisted(aggregate_bursts_by_bucket(readings, max_gap)) as batch_bursts:
            day_ranges = collect_day_ranges(
                batch_bursts, F.col("start_ts") - max_gap, F.col("end_ts") + max_gap
            )
            existing_bursts = table.read(readings.sparkSession, batch, day_ranges)
            merged = merge_bursts(
                batch_bursts.unionByName(existing_bursts.drop("is_alert")), max_gap
            )
            table.revise(
                existing_bursts, merged.withColumn("is_alert", is_alert), batch
            )

    heavy_traffic = _get_on_time_readings(messages).where(is_heavy_traffic())
    run.consume(
        heavy_traffic.select("ts", *LOCATION_COLUMNS, "vehicle_count"), write_batch
    )
    return table


def _get_on_time_readings(messages: DataFrame) -> DataFrame:
    return decode_valid_readings(messages).where(has(*LOCATION_COLUMNS) & is_timely())
