"""Ingest sensor CSV files into the daily table.

Each line is parsed once and nothing is cached: a single write stages both the readings, partitioned by
day, and the malformed lines. The table is modified only after every file has been read.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.times import date_parts
from lanewise.operators.csv_rows import is_well_formed, parse_lines
from lanewise.schema import DATE_PARTS, READING_COLUMNS, build_schema
from lanewise.sources.csv_files import scan_csv_lines
from lanewise.sources.day_folders import Change, finish_pending_changes
from lanewise.sources.filesystem import Folder
from lanewise.sources.parquet_table import ParquetTable, write_once

log = logging.getLogger(__name__)

BAD_LINE_SCHEMA = build_schema(
    source_file="string", fault="string", bad_column="string", line="string"
)


class LoadCounts(NamedTuple):
    """The number of rows that a job loaded and quarantined."""

    loaded: int
    quarantined: int


def ingest_csv(
    spark: SparkSession,
    csv_path: str,
    table_path: str,
    quarantine_path: str,
    keep_source_file: bool = False,
) -> LoadCounts:
    """Overwrite the daily table with the readings in the CSV files, and quarantine malformed lines.

    Columns missing from a file are filled with nulls, and extra columns are kept as strings. If
    ``keep_source_file`` is set, a ``source_file`` column records where each reading came from.
    """
    table_dir = Folder(spark, table_path)
    finish_pending_changes(table_dir)
    change = Change.swap(table_dir)
    staged_df = _stage_csv_lines(
        scan_csv_lines(spark, csv_path), change, keep_source_file
    )
    counts = LoadCounts(
        *staged_df.agg(
            F.count_if(~F.col("_malformed")), F.count_if("_malformed")
        ).first()
    )
    log.info("Read %d rows and %d malformed lines from %s", *counts, csv_path)
    ParquetTable(quarantine_path, BAD_LINE_SCHEMA).replace(
        _select_malformed_lines(staged_df)
    )
    _commit_staged_readings(change, replaced=table_dir.paths("year=*"))
    return counts


def append_lines(
    lines_df: DataFrame, table_path: str, quarantine_path: str, load_id: str
) -> None:
    """Parse CSV data lines and append the readings to the daily table. Idempotent per ``load_id``."""
    change = Change.load(Folder(lines_df.sparkSession, table_path), load_id)
    if not change.is_committed():
        ParquetTable(quarantine_path, BAD_LINE_SCHEMA).append(
            _select_malformed_lines(_stage_csv_lines(lines_df, change)), load_id
        )
    _commit_staged_readings(change, replaced=[])


def _stage_csv_lines(
    lines_df: DataFrame, change: Change, keep_source_file: bool = False
) -> DataFrame:
    data_columns = [
        *READING_COLUMNS,
        "extra.*",
        *(["source_file"] if keep_source_file else []),
    ]
    is_malformed = ~is_well_formed()
    error_details = F.when(is_malformed, F.struct(*BAD_LINE_SCHEMA.names))
    date_columns = (
        value.alias(name)
        for name, value in date_parts(F.when(~is_malformed, F.col("ts"))).items()
    )
    parsed_df = parse_lines(lines_df).select(
        *data_columns,
        error_details.alias("_evidence"),
        is_malformed.alias("_malformed"),
        *date_columns
    )
    staging_dir = change.folder / "lines"
    partition_columns = ("_malformed", *DATE_PARTS)
    write_once(
        parsed_df.hint("rebalance", *partition_columns), staging_dir, partition_columns
    )
    return lines_df.sparkSession.read.schema(parsed_df.schema).parquet(staging_dir.path)


def _select_malformed_lines(staged_df: DataFrame) -> DataFrame:
    return staged_df.where("_malformed").select("_evidence.*")


def _commit_staged_readings(change: Change, replaced: list[str]) -> None:
    readings_dir = change.folder / "lines/_malformed=false"
    if readings_dir.exists():
        readings_dir.move_to(change.staged)
    change.commit(replaced)
    change.finish()
