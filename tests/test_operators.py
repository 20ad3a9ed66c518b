"""Tests for operators that partition their work, using naive unpartitioned computations as the reference."""

import datetime
import itertools
import math
import random
import statistics
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from lanewise.execution import create_small_dataframe
from lanewise.operators import (
    metrics,
    panels,
    profiling,
    relational,
    risks,
    splits,
    timelines,
    zones,
)
from lanewise.operators.reloads import get_latest_versions
from lanewise.schema import CONDITIONS, build_schema
from lanewise.sources.dataset import read_table
from tests import samples
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.costs import collect_operator_metrics
from tests.samples import at, make_reading, make_served_row, to_naive_utc


def test_exclusive_cumulative_sums_across_buckets_signs_and_magnitudes(spark):
    rng = random.Random(1)
    sort_values = [rng.gauss(0, 1) * 10 ** rng.randint(-3, 3) for _ in range(150)]
    sort_values += [0.0, 1.0, 1.0001, 1.0002, math.inf, -math.inf, 1e308, -1e308]
    rows = [
        {"g": g, "x": x, "n": rng.randrange(9)}
        for g in ("a", None)
        for x in sort_values
    ]
    df = create_small_dataframe(
        spark, rows, build_schema(g="string", x="double", n="bigint")
    )
    expected = [
        (
            *row.values(),
            sum(r["n"] for r in rows if r["g"] == row["g"] and r["x"] < row["x"]),
            sum(r["n"] for r in rows if r["g"] == row["g"] and r["x"] > row["x"]),
        )
        for row in rows
    ]
    assert_same_rows(
        relational.with_exclusive_cumulative_sums(df, "x", ["n"], ["g"]), expected
    )


def test_row_index_is_contiguous_across_sorted_partitions(spark, settings):
    df = spark.range(500).selectExpr(
        "string(id % 3 = 0) AS g", "md5(string(id)) AS word"
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df = relational.with_row_index(df, "g", [F.desc("word")], "place")
    groups = itertools.groupby(
        sorted(collect_tuples(df), reverse=True), key=lambda row: row[0]
    )
    assert_same_rows(
        indexed_df, [(*row, n) for _, group in groups for n, row in enumerate(group)]
    )


def test_with_future_reading_joins_first_reading_30_to_60_minutes_later(
    spark, awkward_data
):
    latest_df = get_latest_versions(read_table(spark, awkward_data, "observations"), [])
    rows = sorted(collect_dicts(latest_df), key=lambda row: row["ts"])
    min_horizon = datetime.timedelta(minutes=30)
    max_horizon = datetime.timedelta(minutes=60)
    expected = []
    for row in rows:
        candidate_ids = [
            other["obs_id"]
            for other in rows
            if (other["latitude"], other["longitude"])
            == (row["latitude"], row["longitude"])
            and min_horizon <= other["ts"] - row["ts"] <= max_horizon
        ]
        expected += [(row["obs_id"], target) for target in candidate_ids[:1]]
    joined_df = timelines.with_future_reading(latest_df, ["obs_id"])
    assert len(expected) > 100
    assert_same_rows(
        joined_df.selectExpr("obs_id", "target.obs_id AS target"), expected
    )


def test_episode_spans_time_buckets_until_label_changes(spark):
    rows = [make_reading(ts=at(30 * n), vehicle_count=n) for n in range(100)]
    rows.append(make_reading(ts=at(30 * 60 + 1), traffic_condition="Low"))
    episodes_df = timelines.find_congestion_episodes(
        samples.make_observations_df(spark, rows)
    )
    assert_same_rows(
        episodes_df.select("n_readings", "peak_vehicle_count"), [(61, 60), (39, 99)]
    )


def test_episodes_shuffle_readings_and_partial_episodes_once_each(spark):
    rows = [make_reading(ts=at(10 * n)) for n in range(600)]
    episodes_df = timelines.find_congestion_episodes(
        samples.make_observations_df(spark, rows)
    )
    assert sorted(
        collect_operator_metrics(episodes_df, "Exchange", "shuffleRecordsWritten")
    ) == [100, 600]


def test_episodes_deduplicate_readings_before_shuffle(spark):
    rows = [make_reading(ts=at(10), vehicle_count=5000 - n) for n in range(5000)]
    rows += [make_reading(ts=at(minute), vehicle_count=0) for minute in (0, 20)]
    episodes_df = timelines.find_congestion_episodes(
        samples.make_observations_df(spark, rows)
    )
    assert (
        sum(collect_operator_metrics(episodes_df, "Exchange", "shuffleRecordsWritten"))
        < 20
    )
    assert_same_rows(episodes_df.select("n_readings", "peak_vehicle_count"), [(3, 1)])


def test_latest_versions_are_independent_of_time_bucketing(spark, awkward_data):
    stored_df = read_table(spark, awkward_data, "observations")
    readings_df = stored_df.union(stored_df).withColumn(
        "obs_id", F.expr("if(obs_id % 7 = 0, NULL, obs_id)")
    )
    columns = ["traffic_condition", "vehicle_count"]
    bucketed_df = get_latest_versions(readings_df, columns, F.hour("ts"))
    assert_same_rows(
        bucketed_df.drop("block"), get_latest_versions(readings_df, columns)
    )


def test_episodes_handle_corrections_nulls_and_signed_zeros(spark):
    rows = [
        make_reading(ts=at(0), latitude=-0.0, vehicle_count=99),
        make_reading(ts=at(0), latitude=0.0, vehicle_count=None),
        make_reading(ts=at(30), latitude=-0.0, vehicle_count=None),
        make_reading(ts=at(30), latitude=0.0, traffic_condition=None),
        make_reading(ts=at(60), latitude=-0.0, vehicle_count=None),
        make_reading(ts=at(70), latitude=0.0),
        make_reading(ts=at(70), latitude=0.0, traffic_condition="Low"),
        make_reading(ts=at(80), latitude=-0.0, vehicle_count=7),
        make_reading(ts=None, latitude=0.0),
        make_reading(ts=at(5), latitude=None),
    ]
    readings_df = samples.make_observations_df(spark, rows)
    episodes_df = timelines.find_congestion_episodes(readings_df.union(readings_df))
    actual = episodes_df.selectExpr(
        "string(latitude)", "n_readings", "peak_vehicle_count"
    )
    assert_same_rows(actual, [("0.0", 3, None), ("0.0", 1, 7)])
    assert timelines.find_congestion_episodes(readings_df.limit(0)).isEmpty()


def test_speed_outlier_affects_only_the_window_containing_it(spark):
    speeds = {-25: math.inf, -10: 30.0, 10: 1e300, 11: 0.1, 40: 0.2, 41: math.inf}
    rows = [
        make_reading(
            ts=at(minute), traffic_speed_kmh=speed, accident_report=int(minute == 10)
        )
        for minute, speed in speeds.items()
    ]
    impact_df = timelines.speed_around_accidents(
        samples.make_observations_df(spark, rows)
    )
    assert_same_rows(impact_df.drop("obs_id", "ts"), [(1, 30.0, 2, 0.15)])


def test_anomaly_baseline_uses_same_hour_and_day_type(spark):
    timestamps = [at(24 * 60 * day) for day in range(28)]
    rows = [
        make_reading(ts=ts, vehicle_count=20 if ts.weekday() >= 5 else 200)
        for ts in timestamps[1:]
    ]
    rows += [
        make_reading(ts=timestamps[0], vehicle_count=20),
        make_reading(ts=at(60), vehicle_count=900),
    ]
    anomalies_df = risks.detect_anomalous_hours(
        samples.make_observations_df(spark, rows)
    )
    assert collect_tuples(anomalies_df.select("hour_start", "usual_vehicle_count")) == [
        (to_naive_utc(timestamps[0]), 200.0)
    ]


def test_outlier_hour_is_detected_with_ten_samples_but_not_five(spark):
    workdays = [at(7 * 24 * 60 * week) for week in range(10)]
    counts = [1_000_000, 90, 100, 110, 90, 100, 110, 90, 100, 110]
    rows = [
        make_reading(ts=ts, vehicle_count=count) for ts, count in zip(workdays, counts)
    ]
    rows += [row | {"latitude": 5.0} for row in rows[:5]]
    assert_same_rows(
        risks.detect_anomalous_hours(samples.make_observations_df(spark, rows)),
        [
            (
                41.0,
                -0.5,
                to_naive_utc(workdays[0]),
                1,
                1e6,
                9,
                100.0,
                999_900 / math.sqrt(75),
            )
        ],
    )


def test_accident_risk_flags_only_sites_above_weather_adjusted_baseline(spark):
    sites = {
        1.0: ("Clear", 20),
        2.0: ("Clear", 0),
        3.0: ("Clear", 3),
        4.0: ("Clear", 1),
        5.0: (None, 40),
    }
    rows = [
        make_reading(
            latitude=site,
            weather_condition=weather,
            accident_report=int(i < n_accidents),
        )
        for site, (weather, n_accidents) in sites.items()
        for i in range(100)
    ]
    score = math.sqrt(2 * (20 * math.log(20 / 6) - 14))
    assert_same_rows(
        risks.accident_risk(samples.make_observations_df(spark, rows)),
        [(1.0, -0.5, 100, 20, 6.0, 2.75, score)],
    )


def flood_fill(cells):
    unvisited, expected = set(cells), []
    while unvisited:
        zone = [unvisited.pop()]
        for row, column in zone:
            neighbours = {
                (row + i, column + j) for i in (-1, 0, 1) for j in (-1, 0, 1)
            } & unvisited
            unvisited -= neighbours
            zone.extend(neighbours)
        expected += [(*cell, *min(zone), len(zone)) for cell in zone]
    return expected


@pytest.mark.parametrize("tiling", [{}, {"tile": 4, "growth": 5}])
def test_zones_connect_across_tiles_but_not_across_antimeridian(spark, tiling):
    rng = random.Random(2)
    cells = {
        (row, column)
        for row in range(-20, 20)
        for column in range(-30, 30)
        if rng.random() < 0.4
    }
    cells |= {(50 + abs(column % 14 - 7), column) for column in range(-180, 180)}
    cells |= {(-60, -180), (-60, 179), (-59, -180), (-61, 179)}
    rows = [
        make_reading(latitude=row + 0.5, longitude=column + 0.5)
        for row, column in cells
    ]
    zones_df = zones.congestion_zones(
        samples.make_observations_df(spark, rows), cells_per_degree=1, **tiling
    )
    assert_same_rows(zones_df.drop("n_rows", "n_high"), flood_fill(cells))


def test_correlations_are_numerically_stable_with_large_offset(spark):
    rng = random.Random(3)
    xs = [rng.random() for _ in range(200)]
    ys = [x + rng.random() for x in xs]
    rows = [{"x": x + 1e8, "y": y} for x, y in zip(xs, ys)]
    df = create_small_dataframe(spark, rows, build_schema(x="double", y="double"))
    (result,) = collect_dicts(profiling.correlations(df, {"x": df.x, "y": df.y}))
    assert result["correlation"] == pytest.approx(
        statistics.correlation(xs, ys), abs=1e-7
    )


def test_accuracy_and_f1_match_spark_evaluator(spark):
    rng = random.Random(4)
    pairs = [(rng.choice([0, 0, 1, 2]), rng.choice([0, 1])) for _ in range(200)]
    rows = [
        make_served_row(traffic_condition=CONDITIONS[a], hour=a, prediction=float(p))
        for a, p in pairs
    ]
    served_df = samples.make_served_df(spark, rows)
    evaluator = MulticlassClassificationEvaluator(labelCol="hour")
    serving_metrics = metrics.compute_serving_metrics(served_df).first()
    assert serving_metrics.weighted_f1 == pytest.approx(evaluator.evaluate(served_df))
    assert serving_metrics.accuracy == pytest.approx(
        evaluator.setMetricName("accuracy").evaluate(served_df)
    )


def test_vehicle_series_is_sorted_by_time_and_splits_skewed_hour(spark, settings):
    served_df = spark.range(9000, numPartitions=12).selectExpr(
        "2024 AS year",
        "2 AS month",
        "1 AS day",
        "int(if(id % 3 = 0, id % 24, 5)) AS hour",
        "7 AS vehicle_count",
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        points = collect_tuples(
            panels.vehicle_series(served_df).withColumn("task", F.spark_partition_id())
        )
    assert len(points) == 9000 and points == sorted(points)
    assert max(Counter(partition_id for *_, partition_id in points).values()) < 4000


def test_constant_predictions_do_not_exceed_default_threshold(spark):
    served_df = samples.make_served_df(spark, [make_served_row(prediction=1.0)] * 3)
    assert panels.locations_above_threshold(served_df).isEmpty()
    assert panels.locations_above_threshold(served_df, 0).count() == 3


@pytest.mark.parametrize("n_rows", [0, 1, 10, 11, 30_000])
def test_exact_split_holds_out_30_percent_rounded_up(spark, n_rows):
    df = spark.range(n_rows).toDF("obs_id")
    split = splits.split_exact(df)
    assert split.n_test == df.where(split.is_test).count() == -(-3 * n_rows // 10)
    assert split.n_train == n_rows - split.n_test


def test_exact_split_is_uniform_and_independent_of_execution_strategy(spark):
    df = spark.range(30_000).toDF("obs_id")
    holdout_df = df.where(splits.split_exact(df).is_test)
    narrowed_split = splits.split_exact(
        df.repartition(7), test_share=0.3, sortable_rows=0
    )
    assert_same_rows(df.where(narrowed_split.is_test), holdout_df)
    bucket_counts = Counter(key // 1000 for (key,) in collect_tuples(holdout_df))
    assert all(
        abs(count / 1000 - 0.3) < 2.5 / math.sqrt(1000)
        for count in bucket_counts.values()
    )
    assert (
        holdout_df.intersect(df.where(splits.split_exact(df, seed=1).is_test)).count()
        < 3200
    )


def test_hash_splits_are_nested_and_cover_all_rows(spark):
    df = spark.range(10_000).toDF("obs_id")
    train_df, test_df = splits.split_by_key(df)
    assert (
        train_df.count() + test_df.count() == 10_000
        and abs(train_df.count() - 7000) < 200
    )
    assert test_df.where(splits.is_in_hash_sample(Fraction(1, 2))).isEmpty()


def test_row_keys_are_unique_for_duplicates_and_independent_of_partitioning(spark):
    rows = (
        [{"a": 1, "b": None}] * 47 + [{"a": None, "b": 1}] * 10 + [{"a": 2, "b": 3}, {}]
    )
    df = create_small_dataframe(spark, rows, build_schema(a="int", b="int"))
    keyed_df = splits.with_row_key(df)
    assert keyed_df.select("obs_id").distinct().count() == len(rows)
    assert_same_rows(keyed_df.drop("obs_id"), df)
    assert_same_rows(
        splits.with_row_key(df.repartition(5), copies_per_run=10), keyed_df
    )
