"""Tests for the physical plan properties that determine whether a query scales to large tables."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from lanewise.operators import messages, reloads, timelines
from lanewise.queries import (
    csv_export,
    dashboard,
    features,
    monitoring,
    places,
    tables,
    traffic,
)
from lanewise.queries.catalog import all_queries
from lanewise.sources.dataset import read_table

REPORT_MODULES = {
    module.__name__ for module in (dashboard, monitoring, places, traffic)
}
REPORT_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ in REPORT_MODULES
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_BROADCAST_OR_AQE_CONF = NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_scanned_columns(plan):
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_need_no_broadcast_cartesian_product_or_python_udf(
    spark, settings, capsys, tiny_data, name
):
    with settings(NO_BROADCAST_CONF):
        plan = capture_plan(REPORT_QUERIES[name](spark, tiny_data), capsys)
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan)


def test_scans_prune_unused_columns(spark, capsys, tiny_data):
    plan = capture_plan(dashboard.condition_distribution(spark, tiny_data), capsys)
    assert get_scanned_columns(plan) == {"traffic_condition"}
    plan = capture_plan(traffic.sensor_silences(spark, tiny_data), capsys)
    assert get_scanned_columns(plan) == {"ts", "latitude", "longitude"}
    plan = capture_plan(features.split_exact(spark, tiny_data), capsys)
    assert get_scanned_columns(plan) == {"obs_id"} and "Exchange" not in plan


def test_dashboard_filters_are_pushed_down(spark, capsys, tiny_data):
    plan = capture_plan(dashboard.locations_for_condition(spark, tiny_data), capsys)
    assert re.search(r"PushedFilters: .*EqualTo\(traffic_condition,High\)", plan)
    plan = capture_plan(dashboard.vehicle_series_in_range(spark, tiny_data), capsys)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(day,20\)", plan)
    plan = capture_plan(dashboard.locations_above_threshold(spark, tiny_data), capsys)
    assert re.search(r"PushedFilters: .*GreaterThan\(prediction,1.0\)", plan)


def test_busiest_locations_uses_single_scan(spark, capsys, tiny_data):
    plan = capture_plan(places.approx_busiest_locations(spark, tiny_data), capsys)
    assert plan.count("ReadSchema") == 1 and "observations" in plan


def test_date_filter_is_pushed_down_for_any_number_of_dates(spark, capsys, tiny_data):
    readings_df = read_table(spark, tiny_data, "observations")
    start_date = datetime.date(2023, 1, 1)
    for day_offsets in (range(365, 425), range(0, 600, 2)):
        dates = [start_date + datetime.timedelta(offset) for offset in day_offsets]
        filtered_df = reloads.filter_by_dates(readings_df, dates)
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(ts,",
            capture_plan(filtered_df, capsys),
        )
        assert reloads.collect_distinct_dates(filtered_df) == [
            day for day in reloads.collect_distinct_dates(readings_df) if day in dates
        ]


def test_daily_ranking_applies_limit_before_shuffle(spark, capsys, tiny_data):
    plan = capture_plan(places.daily_top_congested_locations(spark, tiny_data), capsys)
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_filters_do_not_duplicate_parsing(spark, capsys, tiny_data):
    messages_df = read_table(spark, tiny_data, "topic_messages")
    unfiltered_plan = capture_plan(messages.decode_messages(messages_df), capsys)
    filtered_plan = capture_plan(
        messages.find_date_mismatches(messages.decode_valid_readings(messages_df)),
        capsys,
    )
    assert filtered_plan.count("from_json") == unfiltered_plan.count("from_json") > 0
    assert (
        capture_plan(csv_export.csv_line_faults(spark, tiny_data), capsys).count(
            "split("
        )
        == 1
    )


@pytest.fixture
def mostly_copies(spark):
    return spark.range(60_000, numPartitions=8).select(
        F.col("id").alias("obs_id"),
        F.timestamp_seconds(F.least("id", F.lit(100))).alias("ts"),
        *(
            (F.least("id", F.lit(1)) / 1).alias(name)
            for name in ("latitude", "longitude")
        ),
        *(F.lit(1).alias(name) for name in ("accident_report", "traffic_speed_kmh")),
    )


def count_rows_per_partition(df):
    return [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]


def test_upsert_spreads_skewed_key_across_partitions(settings, mostly_copies):
    with settings(NO_BROADCAST_OR_AQE_CONF):
        partition_sizes = count_rows_per_partition(
            reloads.upsert(mostly_copies, mostly_copies.where("obs_id = 5"))
        )
        assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 30_000
        assert (
            reloads.upsert(mostly_copies, mostly_copies.where("obs_id = 500")).count()
            == 101
        )


def test_duplicate_accidents_do_not_skew_partitions(settings, mostly_copies):
    with settings(NO_BROADCAST_OR_AQE_CONF):
        partition_sizes = count_rows_per_partition(
            timelines.speed_around_accidents(mostly_copies)
        )
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 30_000


def test_reload_differences_pushes_down_date_filter(spark, capsys, tiny_data):
    plan = capture_plan(tables.reload_differences(spark, tiny_data), capsys)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts,", plan)
