"""Tests for streaming jobs: crash recovery, out-of-order data and parity with batch scoring."""

import datetime
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lanewise.execution import create_small_dataframe
from lanewise.ml.features import prepare_labelled_readings
from lanewise.operators.messages import decode_messages, decode_valid_readings
from lanewise.queries import streams
from lanewise.queries.inputs import topic_replay, train_default_forest
from lanewise.schema import (
    LABEL,
    MESSAGE_SCHEMA,
    PREDICTED,
    SERVING_COLUMNS,
    SERVING_SCHEMA,
    build_schema,
)
from lanewise.sources.dataset import read_table
from lanewise.sources.parquet_table import ParquetTable
from lanewise.sources.topics import FolderTopic
from lanewise.streaming import archive, locations, monitors, outages
from lanewise.streaming.live_table import LiveTable
from lanewise.streaming.replay import CrashingRun
from lanewise.streaming.runner import Batch, StreamRun
from tests import samples
from tests.compare import (
    assert_beats_majority_baseline,
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_tuples,
)
from tests.samples import at, make_message, make_reading, make_served_row, to_naive_utc


class TopicFeeder:
    """Test helper that publishes messages to a file-backed topic, one batch at a time."""

    def __init__(self, spark, folder):
        self.spark, self.sent = spark, 0
        self.log = ParquetTable(str(folder / "topic"), MESSAGE_SCHEMA)
        self.log.create(spark)
        self.stream = FolderTopic(self.log.path).subscribe(spark)
        self.run = StreamRun(str(folder / "checkpoint"), state_partitions=2)
        self.output = str(folder / "output")

    def send(self, readings):
        batch = [
            make_message(offset, row) for offset, row in enumerate(readings, self.sent)
        ]
        self.sent += len(batch)
        self.log.append(
            create_small_dataframe(self.spark, batch, MESSAGE_SCHEMA), str(self.sent)
        )


@pytest.fixture
def feed(spark, tmp_path):
    return TopicFeeder(spark, tmp_path)


@pytest.fixture(scope="module")
def batch_scored(spark, sample_data):
    decoded_df = decode_messages(read_table(spark, sample_data, "topic_messages"))
    return train_default_forest(spark, sample_data).score(
        decoded_df.dropna(subset="ts")
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (archive.drop_resent_messages, streams.STREAM_DROP_RESENT_MESSAGES_SQL),
        (monitors.hourly_conditions, streams.STREAM_HOURLY_CONDITIONS_SQL),
        (locations.sliding_load, streams.STREAM_SLIDING_LOCATION_LOAD_SQL),
    ],
    ids=["appending", "upserting", "merging"],
)
def test_crash_after_each_write_does_not_change_output(
    spark, awkward_data, tmp_path, job, sql
):
    messages_df, replay = topic_replay(spark, awkward_data)
    for _ in replay.arrivals():
        job(
            messages_df,
            str(tmp_path),
            CrashingRun(replay.run.checkpoint, state_partitions=2),
        )
        table = job(messages_df, str(tmp_path), replay.run)
    assert_matches_sql(
        table.read(spark).drop("vehicles", "n_counted"), sql, awkward_data
    )


def test_late_reading_merges_two_bursts_into_one_alert(spark, feed):
    def send_and_get_bursts(*minutes):
        feed.send(
            [make_reading(ts=at(minute), vehicle_count=minute) for minute in minutes]
        )
        table = locations.congestion_alerts(feed.stream, feed.output, feed.run)
        return table.read(spark).drop("latitude", "longitude")

    def make_burst(start_minute, end_minute, n_messages, is_alert):
        return (
            to_naive_utc(at(start_minute)),
            to_naive_utc(at(end_minute)),
            n_messages,
            end_minute,
            is_alert,
        )

    assert_same_rows(
        send_and_get_bursts(0, 30, 45),
        [make_burst(0, 0, 1, False), make_burst(30, 45, 2, True)],
    )
    assert_same_rows(send_and_get_bursts(15), [make_burst(0, 45, 4, True)])
    assert_same_rows(
        send_and_get_bursts(60, 76),
        [make_burst(0, 60, 5, True), make_burst(76, 76, 1, False)],
    )


def test_overview_kpis_are_correct_after_each_batch(spark, feed, tmp_path):
    served_table = ParquetTable(str(tmp_path / "served"), SERVING_SCHEMA)

    def append_and_get_kpis(load_id, rows):
        served_table.append(samples.make_served_df(spark, rows), load_id)
        stream_df = served_table.read_stream(spark)
        monitors.overview_kpis(
            stream_df, feed.output, CrashingRun(feed.run.checkpoint, None, 2)
        )
        return collect_tuples(
            monitors.overview_kpis(stream_df, feed.output, feed.run).read(spark)
        )

    assert append_and_get_kpis(
        "a", [make_served_row(), make_served_row(latitude=None)]
    ) == [(2, 100.0, 0.0, 1)]
    assert append_and_get_kpis("b", []) == [(2, 100.0, 0.0, 1)]
    new_rows = [
        make_served_row(vehicle_count=1),
        make_served_row(latitude=5.0, prediction=2.0),
    ]
    assert append_and_get_kpis("c", new_rows) == [(4, 75.2, 2.0, 2)]


def test_live_table_keeps_latest_rows_after_compaction(spark, tmp_path):
    schema = build_schema(key="string", n="int")
    table, expected = (
        LiveTable(str(tmp_path), schema, ["key"], compact_every=2, grace_batches=1),
        {},
    )
    batches = [
        {"a": 1, None: 2, "b": 3},
        {"a": 4},
        {"b": None},
        {None: 5, "a": None},
        {"b": 6},
    ]
    for batch_id, changes in enumerate(batches):
        rows = [
            {"key": key, "n": n, "_removed": n is None} for key, n in changes.items()
        ]
        table.upsert(
            create_small_dataframe(
                spark, rows, build_schema(schema, _removed="boolean")
            ),
            Batch("s", batch_id),
        )
        assert_same_rows(
            table.read(spark, before=Batch("s", batch_id)), list(expected.items())
        )
        expected = {key: n for key, n in (expected | changes).items() if n is not None}
    (tmp_path / "changes-000000000009").mkdir()
    current_df = LiveTable.open(spark, table.path).read(spark)
    assert_same_rows(current_df, list(expected.items()))
    assert all("whole-000000000004" in file for file in current_df.inputFiles())
    assert (
        not (tmp_path / "changes-000000000000").exists()
        and (tmp_path / "whole-000000000002").exists()
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        table.upsert(current_df, Batch("other", 0))


def test_batch_and_compaction_skip_unchanged_partitions(spark, feed, monkeypatch):
    monkeypatch.setattr(locations, "LiveTable", partial(LiveTable, compact_every=1))
    minutes_per_week = 7 * 24 * 60
    feed.send([make_reading(ts=at(week * minutes_per_week)) for week in range(3)])
    locations.sliding_load(feed.stream, feed.output, feed.run)
    (middle_day_file,) = Path(feed.output).glob(
        f"*/epoch_day={int(at(minutes_per_week).timestamp()) // 86_400}/part-*"
    )
    original_bytes = middle_day_file.read_bytes()
    middle_day_file.write_bytes(b"not Parquet")
    feed.send([make_reading(ts=at(0)), make_reading(ts=at(2 * minutes_per_week))])
    table = locations.sliding_load(feed.stream, feed.output, feed.run)
    middle_day_file.write_bytes(original_bytes)
    assert Counter(row["n_messages"] for row in collect_dicts(table.read(spark))) == {
        2: 6,
        1: 3,
    }
    assert sum("whole-" in file for file in table.read(spark).inputFiles()) == 2


def test_new_reading_extends_multi_day_burst(spark, feed):
    for minutes in (range(0, 4000, 10), [4005]):
        feed.send([make_reading(ts=at(minute)) for minute in minutes])
        table = locations.congestion_alerts(feed.stream, feed.output, feed.run)
    assert collect_tuples(table.read(spark).select("n_messages", "end_ts")) == [
        (401, to_naive_utc(at(4005)))
    ]


def test_offline_alerts_are_raised_closed_split_and_retracted(spark, feed):
    def send_and_get_alerts(*readings):
        feed.send(readings)
        outages.offline_alerts(
            feed.stream, feed.output, CrashingRun(feed.run.checkpoint)
        )
        alerts_df = (
            outages.offline_alerts(feed.stream, feed.output, feed.run)
            .read(spark)
            .where("is_alert")
        )
        intervals = collect_tuples(
            alerts_df.select("last_seen", "next_seen").orderBy("last_seen")
        )
        return [
            tuple(ts and (ts - to_naive_utc(at(0))).seconds // 60 for ts in interval)
            for interval in intervals
        ]

    assert (
        send_and_get_alerts(
            make_reading(ts=at(0)), make_reading(ts=at(60), latitude=None)
        )
        == []
    )
    assert send_and_get_alerts(make_reading(ts=at(61), latitude=None)) == [(0, None)]
    assert send_and_get_alerts(make_reading(ts=at(200)), make_reading(ts=at(200))) == [
        (0, 200)
    ]
    assert send_and_get_alerts(make_reading(ts=at(100))) == [(0, 100), (100, 200)]
    assert send_and_get_alerts(make_reading(ts=at(60)), make_reading(ts=at(110))) == [
        (110, 200)
    ]


def test_stream_leaves_session_conf_unchanged(spark, feed):
    feed.send([make_reading()])
    original_conf = spark.conf.getAll
    monitors.feed_health(feed.stream, feed.output, feed.run)
    assert spark.conf.getAll == original_conf and not spark.streams.active


def test_stream_scoring_matches_batch_scoring(spark, sample_data, batch_scored):
    valid_df = batch_scored.where("reason IS NULL")
    served_df = streams.stream_score_to_sql_table(spark, sample_data)
    assert_same_rows(served_df, valid_df.select(*SERVING_COLUMNS))
    assert_beats_majority_baseline(collect_dicts(valid_df))


def test_live_accuracy_matches_batch_accuracy(spark, sample_data, batch_scored):
    rows = collect_dicts(batch_scored.dropna(subset=LABEL))
    total_counts = Counter((row["ts"].date(), row[LABEL]) for row in rows)
    correct_counts = Counter(
        (row["ts"].date(), row[LABEL]) for row in rows if row[LABEL] == row[PREDICTED]
    )
    expected = [
        (*key, n, correct_counts[key], correct_counts[key] / n)
        for key, n in total_counts.items()
    ]
    assert_same_rows(streams.stream_live_accuracy(spark, sample_data), expected)


def test_rollover_scores_each_message_once_with_model_active_at_send_time(
    spark, sample_data
):
    scored_df = streams.stream_model_rollover(spark, sample_data)
    rollover_ts = F.lit(datetime.datetime(2024, 2, 1, tzinfo=datetime.UTC))
    expected_df = decode_valid_readings(
        read_table(spark, sample_data, "topic_messages")
    ).select(
        "msg_offset", F.when(F.col("sent_at") < rollover_ts, 1).otherwise(2), LABEL
    )
    assert_same_rows(scored_df.drop(PREDICTED), expected_df)
    assert_beats_majority_baseline(collect_dicts(scored_df))


def test_retrained_model_serves_only_if_it_outperforms_incumbent(spark, tiny_data):
    history = collect_dicts(
        streams.stream_continuous_retraining(spark, tiny_data).orderBy("model_version")
    )
    serving_version = 0
    for row in history[1:]:
        assert row["incumbent_version"] == serving_version
        assert row["promoted"] == (row["weighted_f1"] > row["incumbent_f1"])
        assert row["promoted"] or row["n_served"] == 0
        serving_version = row["model_version"] if row["promoted"] else serving_version
    n_labelled = prepare_labelled_readings(
        decode_valid_readings(read_table(spark, tiny_data, "topic_messages"))
    ).count()
    assert (
        sum(row["n_served"] for row in history)
        == history[-1]["n_labelled"]
        == n_labelled
    )
