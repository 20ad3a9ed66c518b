"""Edge-case tests for reports, using small synthetic inputs and hand-computed expected results."""

import datetime
from datetime import date

import pytest

from lanewise.queries import (
    csv_export,
    dashboard,
    messages,
    monitoring,
    places,
    streams,
    tables,
    traffic,
)
from lanewise.sources.csv_files import HEADER
from tests import samples
from tests.compare import assert_same_rows
from tests.samples import (
    MICROSECOND,
    NAN,
    NOON,
    at,
    csv_line,
    make_payload,
    make_reading,
    make_served_row,
    to_naive_utc,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query against a data directory containing only the given rows."""
    return lambda query, **rows_by_table: query(
        spark, samples.write_data_folder(tmp_path, rows_by_table, files=1)
    )


def with_obs_ids(*readings):
    return [{"obs_id": obs_id, **row} for obs_id, row in enumerate(readings, 1)]


def sent(*payloads):
    return [
        {"msg_offset": offset, "sent_at": at(offset), "value": payload}
        for offset, payload in enumerate(payloads)
    ]


def when(minutes):
    return to_naive_utc(at(minutes))


def test_monthly_rollup_averages_rows_not_daily_averages(run):
    rows = [make_reading(traffic_speed_kmh=speed) for speed in (10.0, 20.0, NAN)]
    rows += [
        make_reading(
            ts=at(MINUTES_PER_DAY / 2), traffic_speed_kmh=60.0, vehicle_count=None
        ),
        make_reading(ts=None),
    ]
    overall_metrics = (4, 300, 0, 30.0, 200.0, 12.5)
    assert_same_rows(
        run(traffic.calendar_rollup, observations=with_obs_ids(*rows)),
        [
            ("day", 2024, 2, 1, 3, 300, 0, 15.0, 200.0, 12.5),
            ("day", 2024, 2, 2, 1, None, 0, 60.0, 200.0, 12.5),
            ("month", 2024, 2, None, *overall_metrics),
            ("year", 2024, None, None, *overall_metrics),
            ("all", None, None, None, *overall_metrics),
        ],
    )


def test_hourly_trend_uses_23_hour_lookback_and_one_week_lag(run):
    counts = [(1, 12, 10), (1, 12, 30), (2, 11, 50), (2, 12, 70), (8, 12, None)]
    rows = [
        make_served_row(day=day, hour=hour, vehicle_count=count)
        for day, hour, count in counts
    ]
    assert_same_rows(
        run(traffic.hourly_vehicle_trend, served_predictions=rows),
        [
            (when(0), 2, 10, 30, 20.0, 20.0, None),
            (when(MINUTES_PER_DAY - 60), 1, 50, 50, 50.0, 30.0, None),
            (when(MINUTES_PER_DAY), 1, 70, 70, 70.0, 60.0, None),
            (when(7 * MINUTES_PER_DAY), 1, None, None, None, None, 20.0),
        ],
    )


def test_median_speed_is_interpolated_for_even_count(run):
    cases = [
        ("High", 10.0),
        ("high", 20.0),
        ("Low", 50.0),
        ("Medium", 90.0),
        ("High", NAN),
        (None, 1.0),
    ]
    rows = [
        make_reading(traffic_condition=label, traffic_speed_kmh=speed)
        for label, speed in cases
    ]
    rows.append(make_reading(weather_condition=None, traffic_speed_kmh=None))
    assert_same_rows(
        run(traffic.conditions_by_weather_and_hour, observations=with_obs_ids(*rows)),
        [("Clear", 0, 12, 2, 1, 1, 1, 0.4, 35.0), (None, 0, 12, 1, 0, 0, 0, 1.0, None)],
    )


def test_sensor_silences_excludes_gap_of_exactly_one_hour(run):
    timestamps = [at(0), at(60), at(60), at(120) + MICROSECOND]
    assert_same_rows(
        run(
            traffic.sensor_silences,
            observations=with_obs_ids(*(make_reading(ts=ts) for ts in timestamps)),
        ),
        [(41.0, -0.5, when(60), when(120) + MICROSECOND, 3600)],
    )


def test_prediction_mode_breaks_ties_by_smallest_value(run):
    rows = [
        make_served_row(prediction=value, hour=hour)
        for hour, value in enumerate((2.0, 2.0, 1.0, 1.0, NAN))
    ]
    rows += [
        make_served_row(latitude=41.000001, prediction=None, hour=24),
        make_served_row(latitude=NAN),
    ]
    assert_same_rows(
        run(places.location_summary, served_predictions=rows),
        [
            (41.0, -0.5, 5, 100.0, 1.0, when(-720), when(-480)),
            (41.000001, -0.5, 1, 100.0, None, None, None),
        ],
    )


def test_map_grid_floors_negative_coordinates_and_excludes_latitude_above_90(run):
    rows = [
        make_served_row(latitude=90.0, longitude=-0.0005),
        make_served_row(latitude=90.1),
        make_served_row(prediction=NAN),
    ]
    assert_same_rows(
        run(places.map_grid, served_predictions=rows),
        [(zoom, 90 * zoom, -1, 0.0, 1, 100, 90.0, -0.0005) for zoom in (10, 100, 1000)],
    )


def test_daily_ranking_breaks_ties_by_location_and_keeps_top_ten(run):
    rows = [make_served_row(latitude=float(latitude)) for latitude in (*range(12), 11)]
    rows += [
        make_served_row(latitude=11.0, prediction=1.0, hour=None),
        make_served_row(day=2, prediction=2.0),
    ]
    assert_same_rows(
        run(places.daily_top_congested_locations, served_predictions=rows),
        [(date(2024, 2, 1), 1, 11.0, -0.5, 2, 3)]
        + [
            (date(2024, 2, 1), latitude + 2, float(latitude), -0.5, 1, 1)
            for latitude in range(9)
        ],
    )


def test_saved_filters_with_reversed_open_and_single_day_ranges(run):
    rows = [
        make_served_row(day=1, hour=23),
        make_served_row(day=2, prediction=1.0),
        make_served_row(hour=24, prediction=2.0),
    ]
    feb_1, feb_2 = date(2024, 2, 1), date(2024, 2, 2)
    filter_values = [
        (1, "High", feb_2, feb_1, None),
        (2, None, None, None, 2.0),
        (3, "high", feb_1, feb_1, -1.0),
    ]
    columns = ("filter_id", "traffic_condition", "start_date", "end_date", "threshold")
    filters = [dict(zip(columns, values)) for values in filter_values]
    assert_same_rows(
        run(
            dashboard.saved_filter_totals,
            served_predictions=rows,
            report_filters=filters,
        ),
        [(1, 3, 0, 1.0, 1), (2, 0, 2, 2.0, 0), (3, 0, 1, -1.0, 3)],
    )


def test_threshold_sweep_counts_rows_strictly_above_each_threshold(run):
    rows = [
        make_served_row(),
        make_served_row(prediction=1.0, vehicle_count=10),
        make_served_row(prediction=NAN),
    ]
    rows += [
        make_served_row(prediction=2.0, traffic_condition="Low"),
        make_served_row(prediction=2.0, latitude=None),
    ]
    assert_same_rows(
        run(dashboard.threshold_sweep, served_predictions=rows),
        [(0.0, 3, 1, 2, 70.0), (1.0, 2, 1, 1, 100.0), (2.0, 0, 0, 0, None)],
    )


def test_drift_bins_round_down_and_weeks_start_on_monday(run):
    observations = with_obs_ids(
        *(make_reading(vehicle_count=count) for count in (0, 24, -1, None))
    )
    served_rows = [
        make_served_row(day=4, vehicle_count=10),
        make_served_row(day=5, vehicle_count=25, weather_condition="clear"),
    ]
    distances = {date(2024, 1, 29): (0.5, 0.0, 0.0), date(2024, 2, 5): (1.0, 0.0, 1.0)}
    features = ("vehicle_count", "road_occupancy_percent", "weather_condition")
    assert_same_rows(
        run(
            monitoring.feature_drift,
            observations=observations,
            served_predictions=served_rows,
        ),
        [
            (week, name, 1, value)
            for week, values in distances.items()
            for name, value in zip(features, values)
        ],
    )


def make_prediction_rows(*cases):
    return [
        make_served_row(day=day, traffic_condition=label, prediction=prediction)
        for day, label, prediction in cases
    ]


def test_rolling_weekly_accuracy_includes_six_preceding_days(run):
    rows = make_prediction_rows(
        (1, "High", 0.0),
        (1, "high", 0.0),
        (7, "Low", 2.0),
        (8, "Low", 7.0),
        (8, "Low", NAN),
    )
    assert_same_rows(
        run(monitoring.daily_model_quality, served_predictions=rows),
        [
            (date(2024, 2, 1), 2, 1, 0.5, 1 / 3, 0.5),
            (date(2024, 2, 7), 1, 1, 1.0, 1.0, 2 / 3),
            (date(2024, 2, 8), 1, 0, 0.0, 0.0, 0.5),
        ],
    )


def test_quality_by_slice_keeps_null_slice_and_recall_requires_high_label(run):
    rows = [
        make_served_row(),
        make_served_row(traffic_condition="Low", hour=None, road_occupancy_percent=NAN),
    ]
    assert_same_rows(
        run(monitoring.model_quality_by_slice, served_predictions=rows),
        [
            ("weather_condition", "Clear", 2, 0.5, 1.0),
            ("is_weekend", "0", 2, 0.5, 1.0),
            ("hour", "12", 1, 1.0, 1.0),
            ("hour", None, 1, 0.0, None),
            ("missing_input", "no", 1, 1.0, 1.0),
            ("missing_input", "yes", 1, 0.0, None),
        ],
    )


def test_confusion_matrix_shares_equal_recall_and_precision(run):
    rows = make_prediction_rows(
        *[(1, "High", 0.0)] * 3, (1, "Low", 0.0), (1, "High", 0.5), (1, None, 0.0)
    )
    assert_same_rows(
        run(monitoring.served_confusion_matrix, served_predictions=rows),
        [
            ("High", 0.0, "High", 3, 0.75, 0.75),
            ("Low", 0.0, "High", 1, 1.0, 0.25),
            ("High", 0.5, None, 1, 0.25, 1.0),
        ],
    )


def test_reload_differences_uses_latest_versions_and_treats_nan_as_null(run):
    stored = [
        make_reading(sentiment_score=NAN),
        make_reading(ts=at(1)),
        make_reading(ts=at(2)),
        make_reading(ts=at(MINUTES_PER_DAY)),
    ]
    reloaded = [
        make_reading(vehicle_count=1),
        make_reading(sentiment_score=None),
        make_reading(ts=at(3)),
    ]
    reloaded += [
        make_reading(ts=at(1), traffic_condition=None),
        make_reading(ts=at(MINUTES_PER_DAY), latitude=None),
    ]
    assert_same_rows(
        run(
            tables.reload_differences,
            observations=with_obs_ids(*stored),
            observation_reloads=with_obs_ids(*reloaded),
        ),
        [(date(2024, 2, 1), 1, 1, 1, 1, 1)],
    )


def test_csv_line_faults_reports_first_error_and_leftmost_invalid_number(run):
    multi_error_line = csv_line(
        make_reading(ts="never", vehicle_count=" 1", parking_availability="full")
    )
    valid_line = csv_line(make_reading(latitude=NAN, vehicle_count=None))
    bad_time_line = csv_line(make_reading(ts="2024-02-30 10:00:00"))
    lines = [
        "not a header",
        " ",
        valid_line,
        multi_error_line,
        f"{multi_error_line},",
        bad_time_line,
        HEADER,
    ]
    rows = [
        {"file_id": 3, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(
        run(csv_export.csv_line_faults, csv_lines=rows),
        [
            (3, 4, "bad_number", "Vehicle_Count", multi_error_line),
            (3, 5, "field_count", None, f"{multi_error_line},"),
            (3, 6, "bad_time", "Timestamp", bad_time_line),
            (3, 7, "bad_number", "Latitude", HEADER),
        ],
    )


def test_weather_is_unseen_if_null_or_absent_from_labelled_readings(run):
    observations = with_obs_ids(
        make_reading(),
        make_reading(weather_condition=None),
        make_reading(weather_condition="", ts=None),
    )
    payloads = [
        make_payload(make_reading(weather_condition=weather))
        for weather in ("Clear", "", None, "")
    ]
    assert_same_rows(
        run(
            messages.unseen_weather_values,
            observations=observations,
            topic_messages=sent(*payloads, b"{"),
        ),
        [("", 2, 0.5, when(1), when(3)), (None, 1, 0.25, when(2), when(2))],
    )


def test_producer_local_date_is_mismatch_when_utc_date_differs(run):
    local_reading = make_reading(
        ts=NOON.astimezone(datetime.timezone(datetime.timedelta(hours=13)))
    )
    payloads = [
        make_payload(local_reading, year=2024, month=2, day=day)
        for day in (1, 2, 30, None)
    ]
    assert_same_rows(
        run(messages.message_date_mismatches, topic_messages=sent(*payloads)),
        [
            (1, when(0), 2024, 2, 2, "other_day", 1),
            (2, when(0), 2024, 2, 30, "impossible", None),
            (3, when(0), 2024, 2, None, "missing", None),
        ],
    )


def test_delay_of_exactly_one_hour_is_not_late(run):
    timestamps = [at(-60), at(-59) - MICROSECOND, at(2) + MICROSECOND]
    payloads = [*(make_payload(make_reading(ts=ts)) for ts in timestamps), b"[]"]
    assert_same_rows(
        run(streams.stream_feed_health, topic_messages=sent(*payloads, None)),
        [(when(0), 5, sum(map(len, payloads)), 2, 1, 1, 3600)],
    )
