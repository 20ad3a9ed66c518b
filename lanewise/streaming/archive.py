"""Streaming jobs that archive live readings and new files for later model training."""

from pyspark.sql import DataFrame

from lanewise.operators.messages import decode_valid_readings
from lanewise.plans.ingest import append_lines
from lanewise.schema import (
    MESSAGE_KEY_SCHEMA,
    READING_COLUMNS,
    READING_SCHEMA,
    build_schema,
)
from lanewise.sources.csv_files import with_batch_layouts
from lanewise.sources.parquet_table import DailyTable, ParquetTable
from lanewise.streaming.runner import Batch, StreamRun
from lanewise.streaming.scoring import append_stream
from lanewise.streaming.state import (
    is_new_group,
    with_batch_time,
    normalize_negative_zeros,
)

ARCHIVE_SCHEMA = build_schema(MESSAGE_KEY_SCHEMA, READING_SCHEMA)


def archive_messages(messages: DataFrame, path: str, run: StreamRun) -> DailyTable:
    """Append valid messages to the daily table, partitioned by event date."""
    rows = decode_valid_readings(messages).select(*ARCHIVE_SCHEMA.names)
    return append_stream(rows, DailyTable(path, ARCHIVE_SCHEMA), run)


def ingest_new_files(
    lines: DataFrame, path: str, quarantine_path: str, run: StreamRun
) -> DailyTable:
    """Append readings from a stream of CSV lines to the daily table and quarantine malformed lines."""
    table = DailyTable(path)
    table.create(lines.sparkSession)

    def write_batch(batch_lines: DataFrame, batch: Batch) -> None:
        append_lines(
            with_batch_layouts(batch_lines), path, quarantine_path, batch.load_id
        )

    run.consume(lines, write_batch)
    return table


def drop_resent_messages(
    messages: DataFrame, path: str, run: StreamRun
) -> ParquetTable:
    """Deduplicate and append readings, regardless of how often or how late they are resent.

    Uses an aggregation instead of ``dropDuplicates``, which would shuffle every duplicate of a reading to
    the same task.
    """
    readings = with_batch_time(
        normalize_negative_zeros(decode_valid_readings(messages), READING_COLUMNS)
    )
    distinct_readings = readings.groupBy(*READING_COLUMNS).agg(
        is_new_group().alias("is_new")
    )
    return append_stream(
        distinct_readings.where("is_new"), ParquetTable(path, READING_SCHEMA), run
    )
