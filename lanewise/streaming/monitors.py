"""Live tables for the monitoring panels.

Each is a streaming aggregation whose changed rows are upserted after every micro-batch. None uses a
watermark: it would drop messages that arrive days late, and clocks that run decades ahead would
advance it too far. State is one row per hour, day or location.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.numbers import floor_div, ratio, total
from lanewise.functions.readings import has
from lanewise.functions.times import SECOND, micros, start_of_hour, timestamp_to_date
from lanewise.ml.model import ConditionModel
from lanewise.operators.messages import (
    MAX_DELAY,
    decode_messages,
    delay_micros,
    decode_valid_readings,
)
from lanewise.operators.metrics import is_correct
from lanewise.operators.panels import final_kpi_aggregates, partial_kpi_aggregates
from lanewise.schema import (
    LABEL,
    LOCATION_COLUMNS,
    MEASURES,
    READING_COLUMNS,
    build_schema,
)
from lanewise.streaming.live_table import LiveTable
from lanewise.streaming.runner import Batch, StreamRun
from lanewise.streaming.state import (
    is_new_group,
    with_batch_time,
    normalize_negative_zeros,
)

KPI_SCHEMA = build_schema(
    n_records="bigint",
    avg_vehicle_count="double",
    max_prediction="double",
    n_locations="bigint",
)


def hourly_conditions(messages: DataFrame, path: str, run: StreamRun) -> LiveTable:
    """Track message count, total vehicles and mean speed per event hour and observed condition."""
    by_hour = decode_valid_readings(messages).groupBy(
        start_of_hour("ts").alias("hour_start"), LABEL
    )
    metrics = by_hour.agg(
        F.count("*").alias("n_messages"),
        F.sum("vehicle_count").alias("total_vehicles"),
        F.avg("traffic_speed_kmh").alias("avg_speed_kmh"),
    )
    return _maintain_live_table(metrics, ["hour_start", LABEL], path, run)


def feed_health(messages: DataFrame, path: str, run: StreamRun) -> LiveTable:
    """Track volume, maximum delay and invalid, late and future-dated messages per ``sent_at`` hour."""
    by_hour = decode_messages(messages).groupBy(
        start_of_hour("sent_at").alias("hour_start")
    )
    metrics = by_hour.agg(
        F.count("*").alias("n_messages"),
        total(F.octet_length("value")).alias("n_bytes"),
        F.count_if(F.isnull("ts")).alias("n_invalid"),
        F.count_if(delay_micros() > micros(MAX_DELAY)).alias("n_late"),
        F.count_if(delay_micros() < 0).alias("n_ahead"),
        floor_div(F.max(delay_micros()), micros(SECOND)).alias("max_delay_seconds"),
    )
    return _maintain_live_table(metrics, ["hour_start"], path, run)


def latest_per_location(messages: DataFrame, path: str, run: StreamRun) -> LiveTable:
    """Track the latest reading, with all its columns, and the message count for each location.

    Readings timestamped after they were sent are ignored, as they could remain the latest indefinitely.
    """
    readings = decode_valid_readings(messages).where(
        has(*LOCATION_COLUMNS) & (delay_micros() >= 0)
    )
    by_location = normalize_negative_zeros(readings, LOCATION_COLUMNS).groupBy(
        *LOCATION_COLUMNS
    )
    latest_readings = by_location.agg(
        F.max(F.struct("ts", "msg_offset", *MEASURES)).alias("newest"),
        F.count("*").alias("n_messages"),
    )
    columns = (f"newest.{name}" for name in ("msg_offset", *READING_COLUMNS))
    return _maintain_live_table(
        latest_readings.select(*columns, "n_messages"), LOCATION_COLUMNS, path, run
    )


def live_accuracy(
    messages: DataFrame, model: ConditionModel, path: str, run: StreamRun
) -> LiveTable:
    """Track correct predictions and recall on labelled messages per day and observed condition."""
    scored = model.score(decode_valid_readings(messages).where(has(LABEL)))
    counts = scored.groupBy(timestamp_to_date("ts").alias("obs_date"), LABEL).agg(
        F.count("*").alias("n_messages"), F.count_if(is_correct()).alias("n_correct")
    )
    metrics = counts.withColumn("recall", ratio("n_correct", "n_messages"))
    return _maintain_live_table(metrics, ["obs_date", LABEL], path, run)


def overview_kpis(served_rows: DataFrame, path: str, run: StreamRun) -> LiveTable:
    """Maintain the dashboard's four KPIs from a stream of served rows.

    A single aggregation keeps a grand total row and one row per location. Each batch emits the total and
    the updated locations, and locations seen for the first time are added to the stored count.
    """
    table = LiveTable(path, KPI_SCHEMA, keys=[])
    rows = with_batch_time(normalize_negative_zeros(served_rows, LOCATION_COLUMNS))
    changes = rows.groupingSets([LOCATION_COLUMNS, []], *LOCATION_COLUMNS).agg(
        F.when(F.grouping_id() > 0, F.struct(*partial_kpi_aggregates())).alias(
            "totals"
        ),
        is_new_group().alias("is_new"),
    )

    def write_batch(batch_changes: DataFrame, batch: Batch) -> None:
        previous_kpis = table.read(batch_changes.sparkSession, before=batch).first()
        n_new_locations = F.count_if(F.col("is_new") & has(*LOCATION_COLUMNS))
        n_locations = (
            n_new_locations + (previous_kpis.n_locations if previous_kpis else 0)
        ).alias("n_locations")
        kpis = batch_changes.select("totals.*", "*").agg(
            *final_kpi_aggregates(), n_locations
        )
        # An empty batch emits no totals and must not overwrite the stored KPIs.
        table.upsert(kpis.where("n_records > 0") if previous_kpis else kpis, batch)

    run.consume(changes, write_batch)
    return table


def _maintain_live_table(
    aggregate: DataFrame, keys: Sequence[str], path: str, run: StreamRun
) -> LiveTable:
    table = LiveTable(path, aggregate.schema, keys)
    run.consume(aggregate, table.upsert)
    return table
