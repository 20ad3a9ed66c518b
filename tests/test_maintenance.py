"""Tests for daily table maintenance, including repeated and interrupted runs."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from lanewise.operators.reloads import collect_distinct_dates, filter_by_dates
from lanewise.plans import retention
from lanewise.queries import tables
from lanewise.schema import DATE_PARTS, OBSERVATION_SCHEMA
from lanewise.sources.dataset import read_table
from lanewise.sources.day_folders import Change
from lanewise.sources.parquet_table import DailyTable
from tests import samples
from tests.compare import assert_same_rows, collect_tuples
from tests.costs import collect_operator_metrics
from tests.samples import at, make_reading, to_naive_utc

MINUTES_PER_DAY = 24 * 60
STORED_READINGS = [
    make_reading(ts=at(0), vehicle_count=1),
    make_reading(ts=at(0), vehicle_count=2),
    make_reading(ts=at(5), vehicle_count=3),
    make_reading(ts=at(MINUTES_PER_DAY), vehicle_count=4),
    make_reading(ts=None, vehicle_count=5),
]
EXPORT_READINGS = [
    make_reading(ts=at(0), vehicle_count=10),
    make_reading(ts=at(0), vehicle_count=None),
    make_reading(ts=at(2 * MINUTES_PER_DAY), vehicle_count=30),
    make_reading(ts=None, vehicle_count=40),
]
MERGED_COUNTS = [(None,), (3,), (4,), (5,), (30,)]


@pytest.fixture
def table(spark, tmp_path):
    daily_table = DailyTable(str(tmp_path / "table"), OBSERVATION_SCHEMA)
    daily_table.replace(samples.make_observations_df(spark, STORED_READINGS))
    return daily_table


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def get_other_partition_mtimes(table):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(table.path).glob("*/*/day=[2_]*/part-*")
    }


def test_compaction_query_reports_file_counts_per_partition(spark, awkward_data):
    result = tables.compact_daily_table(spark, awkward_data)
    assert_same_rows(
        result.select(*OBSERVATION_SCHEMA.names),
        read_table(spark, awkward_data, "observations"),
    )
    days = result.groupBy(*DATE_PARTS, "files_appended", "files_after").agg(
        F.expr("count(DISTINCT pmod(obs_id, 8))")
    )
    assert all(
        appended >= n_loads and after == 1
        for *_, appended, after, n_loads in collect_tuples(days)
    )


def test_compaction_query_counts_files_without_scanning_rows(
    spark, tmp_path, monkeypatch
):
    readings_df = samples.make_observations_df(
        spark, [make_reading(ts=at(0))] * 4 + [make_reading(ts=None)] * 4
    )
    readings_df.union(readings_df).write.parquet(str(tmp_path / "observations.parquet"))
    scan_row_counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **options):
        scan_row_counts.extend(
            collect_operator_metrics(writer._df, "Scan parquet", "numOutputRows")
        )
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    result = tables.compact_daily_table(spark, str(tmp_path), n_loads=2)
    assert_same_rows(
        result.select("day", "files_appended", "files_after"),
        [(at(0).day, 2, 1), (None, 2, 1)] * 8,
    )
    # The appends scan the 16 rows twice. Compaction counts and rewrites 8 rows, then 16, looking up 2 days each time.
    assert 0 < sum(scan_row_counts) <= 2 * 16 + 2 * (8 + 16) + 2 * 2


def test_layout_excludes_partial_commit_and_counts_files_without_scan(
    spark, table, monkeypatch
):
    file_sizes = [
        (file.stat().st_size,) for file in Path(table.path).glob("year=*/*/*/part-*")
    ]
    original_finish = Change.finish
    monkeypatch.setattr(Change, "finish", lambda change: original_finish(change, 1))
    table.append(samples.make_observations_df(spark, STORED_READINGS), "stopped")
    layout = table.layout(spark)
    assert_same_rows(
        layout.drop("n_bytes"),
        [(at(0).date(), 3, 1), (at(MINUTES_PER_DAY).date(), 1, 1), (None, 1, 1)],
    )
    assert_same_rows(layout.select("n_bytes"), file_sizes)
    assert (
        collect_operator_metrics(
            layout.select("obs_date", "n_files"), "Scan parquet", "numOutputRows"
        )
        == []
    )


def test_compaction_query_handles_empty_table(spark, empty_data):
    assert tables.compact_daily_table(spark, empty_data, n_loads=2).isEmpty()


@pytest.mark.parametrize("n_renames", [0, 1, 2])
def test_rollup_counts_each_reading_once_after_interruption_and_late_data(
    spark, table, tmp_path, n_renames
):
    rollup_args = (spark, table, str(tmp_path / "history"), at(MINUTES_PER_DAY).date())
    mtimes_before = get_other_partition_mtimes(table)
    retention.roll_up_expired_days(*rollup_args, max_steps=n_renames)
    table.append(
        samples.make_observations_df(
            spark, [make_reading(ts=at(9), traffic_speed_kmh=10.0)]
        ),
        "late",
    )
    for _ in range(2):
        history_df = retention.aggregate_hourly_metrics(
            retention.roll_up_expired_days(*rollup_args).read(spark)
        )
        assert_same_rows(
            history_df, [(to_naive_utc(at(0)), 41.0, -0.5, 4, 4, 106, 0, 40.0)]
        )
    assert_same_rows(table.read(spark).select("vehicle_count"), [(4,), (5,)])
    assert get_other_partition_mtimes(table) == mtimes_before


@pytest.mark.parametrize("n_days", [0, 3, 60])
def test_filter_by_dates_returns_exactly_the_matching_rows(spark, n_days):
    rows = [make_reading(ts=at(12 * 60 * n)) for n in range(300)]
    days = [at(2 * MINUTES_PER_DAY * n).date() for n in range(n_days)]
    filtered_df = filter_by_dates(samples.make_observations_df(spark, rows), days)
    assert collect_distinct_dates(filtered_df) == days
    assert filtered_df.count() == sum(row["ts"].date() in days for row in rows)
