"""Alerts for locations that have stopped reporting.

The table stores each location's outages: the long gaps between its reports, the open-ended gap after its
last report, and the gap before its first. A new report can only split the outage that contains it, so
these rows are the only state needed, and reports can arrive arbitrarily late.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.execution import persisted, create_small_dataframe
from lanewise.functions.readings import has
from lanewise.functions.times import DAY, HOUR, micros, time_bucket
from lanewise.operators.messages import decode_messages, is_timely
from lanewise.schema import LOCATION_COLUMNS, build_schema
from lanewise.streaming.live_table import UNDATED_EPOCH_DAY, LiveTable
from lanewise.streaming.runner import Batch, StreamRun

OUTAGE_SCHEMA = build_schema(
    latitude="double",
    longitude="double",
    last_seen="timestamp",
    alert_at="timestamp",
    next_seen="timestamp",
    is_alert="boolean",
)
_CLOCK_SCHEMA = build_schema(micros="bigint")
# Sentinel for an unbounded timestamp, in microseconds. Twice this value still fits in a bigint.
_INFINITY_MICROS = 2**61


def offline_alerts(
    messages: DataFrame, path: str, run: StreamRun, patience: datetime.timedelta = HOUR
) -> LiveTable:
    """Track outages per location and flag those longer than ``patience`` as alerts.

    The stream clock is the maximum ``sent_at`` across all messages. An open outage has ``is_alert`` set
    from the batch in which the clock passes its ``alert_at``, and ``next_seen`` set when the location
    reports again. A timely report that arrives out of order retracts, shifts or splits an alert.
    """
    table = LiveTable(
        path, OUTAGE_SCHEMA, [*LOCATION_COLUMNS, "next_seen"], dated_by="next_seen"
    )
    clock_table = LiveTable(f"{path}/clock", _CLOCK_SCHEMA, keys=[])

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        # A gap within one bucket is too short to alert, so only its first and last reports are needed.
        buckets = batch_df.groupBy(*LOCATION_COLUMNS, time_bucket("ts", patience)).agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            F.max("sent_at").alias("sent_at"),
        )
        with persisted(buckets):
            max_sent, first_day = buckets.agg(
                F.unix_micros(F.max("sent_at")), F.min(time_bucket("first", DAY))
            ).first()
            prev_clock = clock_table.read(spark, before=batch).first()
            clock = max(
                -_INFINITY_MICROS if max_sent is None else max_sent,
                prev_clock.micros if prev_clock else -_INFINITY_MICROS,
            )
            stored_df = table.read(
                spark,
                batch,
                [
                    (
                        UNDATED_EPOCH_DAY if first_day is None else first_day,
                        UNDATED_EPOCH_DAY,
                    )
                ],
            )
            table.revise(
                stored_df,
                _split_outages(stored_df, buckets.where(has("first")), patience, clock),
                batch,
            )
        clock_table.upsert(
            create_small_dataframe(spark, [{"micros": clock}], _CLOCK_SCHEMA), batch
        )

    is_valid_report = has(*LOCATION_COLUMNS) & is_timely()
    report_columns = (
        F.when(is_valid_report, F.col(name)).alias(name)
        for name in ("ts", *LOCATION_COLUMNS)
    )
    run.consume(
        decode_messages(messages).select("sent_at", *report_columns), write_batch
    )
    return table


def _split_outages(
    stored_df: DataFrame, buckets: DataFrame, patience: datetime.timedelta, clock: int
) -> DataFrame:
    """Split the stored outages at the new reports. A new location starts with one unbounded outage."""

    def explode_boundaries(df: DataFrame, *points: tuple[Column, int]) -> DataFrame:
        structs = (
            F.struct(ts.alias("at"), F.lit(step).alias("step")) for ts, step in points
        )
        return df.select(*LOCATION_COLUMNS, F.inline(F.array(*structs)))

    neg_inf = F.lit(-_INFINITY_MICROS)
    pos_inf = F.lit(_INFINITY_MICROS)
    outage_bounds = explode_boundaries(
        stored_df,
        (F.coalesce(F.unix_micros("last_seen"), neg_inf), 1),
        (F.coalesce(F.unix_micros("next_seen"), pos_inf), -1),
    )
    report_bounds = explode_boundaries(
        buckets,
        (neg_inf, 0),
        (F.unix_micros("first"), 0),
        (F.unix_micros("last"), 0),
        (pos_inf, 0),
    )
    boundaries = (
        outage_bounds.union(report_bounds)
        .groupBy(*LOCATION_COLUMNS, "at")
        .agg(F.sum("step").alias("step"))
    )

    location_window = Window.partitionBy(*LOCATION_COLUMNS)
    was_offline = (F.sum("step").over(location_window.orderBy("at")) > 0) | (
        F.max("step").over(location_window) == 0
    )
    gaps = boundaries.withColumns(
        {
            "was_silent": was_offline,
            "next": F.lead("at").over(location_window.orderBy("at")),
        }
    )
    start = F.nullif(F.col("at"), neg_inf)
    end = F.nullif(F.col("next"), pos_inf)
    alert_at = start + micros(patience)
    return gaps.where(
        F.col("was_silent") & (F.col("next") - F.col("at") > micros(patience))
    ).select(
        *LOCATION_COLUMNS,
        F.timestamp_micros(start).alias("last_seen"),
        F.timestamp_micros(alert_at).alias("alert_at"),
        F.timestamp_micros(end).alias("next_seen"),
        F.coalesce(F.coalesce(end, F.lit(clock)) > alert_at, F.lit(False)).alias(
            "is_alert"
        ),
    )
