"""Check approximate aggregations and samples against exact counts."""

import bisect
import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lanewise.operators import sketches
from lanewise.queries import places, traffic
from lanewise.sources.dataset import read_table
from tests.compare import assert_same_rows, collect_dicts, collect_tuples

DATA_FIXTURES = ["sample_data", "awkward_data", "empty_data"]


@pytest.fixture(params=DATA_FIXTURES)
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_rows_with_location(spark, data_dir, table_name):
    return collect_dicts(
        read_table(spark, data_dir, table_name).dropna(subset=["latitude", "longitude"])
    )


def test_approx_distinct_locations_is_within_five_percent(spark, data_dir):
    locations_by_period = defaultdict(list, {("all", None): []})
    for row in read_rows_with_location(spark, data_dir, "served_predictions"):
        try:
            day = datetime.date(row["year"], row["month"], row["day"])
        except (TypeError, ValueError):
            continue
        for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            locations_by_period[period].append((row["latitude"], row["longitude"]))
    estimates = collect_tuples(places.approx_distinct_locations(spark, data_dir))
    assert len(estimates) == len(locations_by_period)
    for grain, period_start, n_rows, estimate in estimates:
        exact_count = len(set(locations_by_period[grain, period_start]))
        assert n_rows == len(locations_by_period[grain, period_start])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    served_df = spark.range(60_000, numPartitions=1).selectExpr(
        "id / 1e4 AS latitude",
        "0D AS longitude",
        "2024 AS year",
        "2 AS month",
        "1 AS day",
    )
    shuffled_df = (
        served_df.union(served_df)
        .repartition(5)
        .sortWithinPartitions(F.desc("latitude"))
    )
    baseline_df = sketches.distinct_locations_by_period(served_df).drop("n_rows")
    assert_same_rows(
        sketches.distinct_locations_by_period(shuffled_df).drop("n_rows"), baseline_df
    )
    assert baseline_df.first().approx_locations == pytest.approx(60_000, rel=0.05)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    measures = [
        "vehicle_count",
        "traffic_speed_kmh",
        "road_occupancy_percent",
        "emission_levels_g_km",
    ]
    groups = defaultdict(list)
    for row in collect_dicts(read_table(spark, data_dir, "observations")):
        for measure in measures:
            if row[measure] is not None:
                groups[row["traffic_condition"], measure].append(row[measure])
    estimates = collect_tuples(traffic.approx_measure_quantiles(spark, data_dir))
    assert len(estimates) == 6 * len(groups)
    for label, measure, pct, n_values, value in estimates:
        values = sorted(groups[label, measure])
        min_rank = bisect.bisect_left(values, value) + 1
        max_rank = bisect.bisect_right(values, value)
        tolerance = 0.002 * n_values + 1
        assert n_values == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= n_values * pct / 100 <= max_rank + tolerance


def assert_busiest(ranking, exact_counts):
    n_total = sum(exact_counts.values())
    assert [rank for rank, *_ in ranking] == list(
        range(1, min(20, len(exact_counts)) + 1)
    )
    assert ranking == sorted(ranking, key=lambda row: (-row[3], row[1], row[2]))
    unranked_counts = exact_counts - Counter({row[1:3]: n_total for row in ranking})
    for _, latitude, longitude, estimate, total in ranking:
        exact_count = exact_counts[latitude, longitude]
        assert (
            total == n_total
            and exact_count > 0
            and abs(estimate - exact_count) <= 0.0005 * n_total
        )
        assert max(unranked_counts.values(), default=0) <= exact_count + 0.001 * n_total


def test_busiest_locations_are_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        (r["latitude"], r["longitude"])
        for r in read_rows_with_location(spark, data_dir, "observations")
    )
    assert_busiest(
        sorted(collect_tuples(places.approx_busiest_locations(spark, data_dir))),
        exact_counts,
    )


@pytest.mark.parametrize("site", ["id", "if(id % 2 = 0, -id % 60, id)"])
def test_busiest_locations_when_cardinality_exceeds_sketch_capacity(spark, site):
    readings_df = spark.range(120_000).selectExpr(
        f"{site} / 7e3 AS latitude", "0D AS longitude"
    )
    assert_busiest(
        sorted(collect_tuples(sketches.busiest_locations(readings_df))),
        Counter(collect_tuples(readings_df)),
    )


def test_map_sample_has_exact_size_and_preserves_distribution(spark, data_dir):
    columns = [
        "traffic_condition",
        "latitude",
        "longitude",
        "prediction",
        "vehicle_count",
    ]
    points = [
        tuple(r[c] for c in columns)
        for r in read_rows_with_location(spark, data_dir, "served_predictions")
    ]
    sample = collect_tuples(places.sample_map_points(spark, data_dir))
    assert Counter(point[:-1] for point in sample) <= Counter(
        p for p in points if p[0] is not None
    )
    for label in {point[0] for point in points} - {None}:
        stratum, stratum_sample = (
            [p for p in rows if p[0] == label] for rows in (points, sample)
        )
        assert len(stratum_sample) == min(1000, len(stratum)) and {
            p[-1] for p in stratum_sample
        } == {len(stratum)}
        for column_slice in (slice(1, 3), slice(3, 4)):
            sample_counts = Counter(point[column_slice] for point in stratum_sample)
            for value, count in Counter(
                point[column_slice] for point in stratum
            ).items():
                assert (
                    abs(
                        sample_counts[value] / len(stratum_sample)
                        - count / len(stratum)
                    )
                    <= 0.08
                )
