"""Streaming jobs run against the recorded tables. Each returns its final output table.

When a recording is replayed in several deliveries, the job stops after each one and restarts
from its checkpoint.
"""

import datetime
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.execution import run_in_parallel
from lanewise.functions.times import start_of_day, timestamp_to_date
from lanewise.ml.classifiers import TrainingSet
from lanewise.ml.features import Encoder, prepare_labelled_readings
from lanewise.ml.model import ConditionModel
from lanewise.operators.metrics import compute_metrics
from lanewise.queries.dashboard import OVERVIEW_KPIS_SQL
from lanewise.queries.features import NUMBER_SLOTS, TIME_SLOTS
from lanewise.queries.inputs import (
    open_recorded_stream,
    train_and_save_forest,
    topic_replay,
)
from lanewise.queries.sql_views import (
    CSV_READINGS_CTE,
    DATE_PARTS_SQL,
    HAS_LOCATION,
    IS_LABELLED,
    IS_WEEKEND,
    MESSAGES_CTE,
    OBSERVED_CTE,
    READING_COLUMNS_SQL,
    EXCEEDS_TEXT_LIMITS,
)
from lanewise.schema import LABEL, SERVING_SCHEMA
from lanewise.sources.csv_files import stream_csv_lines
from lanewise.sources.dataset import read_table
from lanewise.sources.parquet_table import ParquetTable
from lanewise.sources.topics import FolderTopic
from lanewise.streaming import archive, locations, monitors, outages, scoring
from lanewise.streaming.live_table import LiveTable
from lanewise.streaming.replay import CrashingRun, Replay
from lanewise.streaming.retraining import ModelRegistry, retrain_continuously
from lanewise.streaming.runner import StreamRun
from lanewise.workspace import new_scratch_path

_IS_TIMELY = f"{HAS_LOCATION} AND delay BETWEEN 0 AND 3600000000"
_TRAINING_ENDS = (datetime.date(2024, 1, 15), datetime.date(2024, 2, 1))


def _run_replay_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, str, StreamRun], ParquetTable | LiveTable],
) -> DataFrame:
    """Call ``job(messages, output_path, run)`` after each delivery and return the final output table."""
    messages, replay = topic_replay(spark, data_dir)
    output_path = new_scratch_path(spark, "output")
    for _ in replay.arrivals():
        table = job(messages, output_path, replay.run)
    return table.read(spark)


def stream_prepare_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the message stream into typed rows with the model's time features."""
    messages, run = open_recorded_stream(spark, data_dir)
    prepared = scoring.prepare_messages(
        messages, new_scratch_path(spark, "prepared"), run
    )
    return prepared.read(spark).drop("msg_partition")


STREAM_PREPARE_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT msg_offset, {READING_COLUMNS_SQL}, year, month, day, hour(ts)::INT AS hour, {IS_WEEKEND} AS is_weekend
FROM valid_messages"""


def stream_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cannot be served, with the rejection reason and raw payload."""
    accepted_path = new_scratch_path(spark, "accepted")

    def job(messages: DataFrame, quarantine_path: str, run: StreamRun) -> ParquetTable:
        return scoring.quarantine_messages(
            messages, accepted_path, quarantine_path, run
        )

    return _run_replay_job(spark, data_dir, job).selectExpr(
        "msg_offset",
        "sent_at",
        "reason",
        "octet_length(value) AS n_bytes",
        "hex(value) AS value_hex",
    )


STREAM_REJECTED_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT msg_offset, sent_at,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN ts IS NULL THEN 'bad_time'
        WHEN {EXCEEDS_TEXT_LIMITS} THEN 'too_long' END AS reason,
    octet_length(value)::INT AS n_bytes, hex(value) AS value_hex
FROM decoded WHERE reason IS NOT NULL"""


def stream_score_to_sql_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream with the saved random forest and write to the serving table."""
    model = ConditionModel.load(train_and_save_forest(spark, data_dir))
    messages, replay = topic_replay(spark, data_dir)
    table = ParquetTable(new_scratch_path(spark, "served"), SERVING_SCHEMA)
    quarantine_path = new_scratch_path(spark, "quarantine")
    for _ in replay.arrivals():
        scoring.score_to_serving_table(
            messages, model, table, quarantine_path, replay.run
        )
    return table.read(spark)


def stream_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode live messages using the imputation means and weather categories fitted on the readings."""
    encoder = Encoder(
        prepare_labelled_readings(read_table(spark, data_dir, "observations"))
    )
    messages, run = open_recorded_stream(spark, data_dir)
    vectors = scoring.encode_vectors(
        messages, encoder, new_scratch_path(spark, "vectors"), run
    )
    return encoder.spell_out(vectors.read(spark)).selectExpr(
        "msg_offset", *NUMBER_SLOTS, "weather_slots", *TIME_SLOTS, "n_slots"
    )


STREAM_FEATURE_VECTORS_SQL = f"""
WITH {MESSAGES_CTE}, {OBSERVED_CTE}, train AS (FROM observed WHERE {IS_LABELLED}),
weathers AS (
    SELECT weather_condition, row_number() OVER (ORDER BY count(*) DESC, weather_condition) AS place,
        count(*) OVER () AS k
    FROM train WHERE weather_condition IS NOT NULL GROUP BY weather_condition)
SELECT msg_offset, coalesce(vehicle_count, (SELECT avg(vehicle_count) FROM train)) AS vehicle_slot,
    coalesce(road_occupancy_percent, (SELECT avg(road_occupancy_percent) FROM train))
        AS occupancy_slot,
    coalesce(repeat('0', place - 1) || '1' || repeat('0', k - place),
        (SELECT repeat('0', count(*)) FROM weathers)) AS weather_slots,
    hour(ts)::INT AS hour_slot, {IS_WEEKEND} AS weekend_slot,
    (SELECT count(*) + 4 FROM weathers)::INT AS n_slots
FROM valid_messages LEFT JOIN weathers USING (weather_condition)"""


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a retrained model in February by restarting the scoring stream."""
    labelled = prepare_labelled_readings(read_table(spark, data_dir, "observations"))
    after_restart = F.col("sent_at") >= start_of_day(_TRAINING_ENDS[-1])
    replay = Replay.of_rows(
        read_table(spark, data_dir, "topic_messages"), after_restart.cast("int"), 2
    )
    messages = FolderTopic(replay.inbox).subscribe(spark)
    model_path = new_scratch_path(spark, "model")
    output_path = new_scratch_path(spark, "scored")
    for delivery_index in replay.arrivals():
        training_data = labelled.where(
            F.col("ts") < start_of_day(_TRAINING_ENDS[delivery_index])
        )
        TrainingSet(training_data).fit().save(model_path)
        table = scoring.label_with_saved_model(
            messages, model_path, delivery_index + 1, output_path, replay.run
        )
    return table.read(spark).drop("msg_partition")


def stream_continuous_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain as labelled messages arrive; return champion/challenger results and serving metrics per model.

    ``n_served`` and ``served_accuracy`` cover the labelled messages that a model scored live. Scoring
    and training run concurrently, and each delivery is scored by the model deployed when it arrived.
    """
    labelled = prepare_labelled_readings(read_table(spark, data_dir, "observations"))
    registry = ModelRegistry(spark, new_scratch_path(spark, "models"))
    build_replay = partial(topic_replay, spark, data_dir, deliveries=3)
    (messages, replay), _ = run_in_parallel(
        spark, [build_replay, lambda: registry.release(0, TrainingSet(labelled).fit())]
    )
    trainer_run = StreamRun(new_scratch_path(spark, "checkpoint"))
    scored_path = new_scratch_path(spark, "scored")
    trainer_path = new_scratch_path(spark, "trainer")
    train = partial(
        retrain_continuously, messages, labelled, registry, trainer_path, trainer_run
    )

    def score(deployed_model: tuple[int, ConditionModel]) -> ParquetTable:
        return scoring.label_messages(
            messages, lambda: deployed_model, scored_path, replay.run
        )

    for _ in replay.arrivals():
        scored, evaluations = run_in_parallel(
            spark, [partial(score, registry.newest()), train]
        )
    serving_metrics = compute_metrics(
        scored.read(spark).dropna(subset=LABEL), ["model_version"]
    ).selectExpr("model_version", "n_rows AS n_served", "accuracy AS served_accuracy")
    return (
        evaluations.read(spark)
        .join(serving_metrics, "model_version", "full")
        .fillna({"n_served": 0})
    )


def stream_archive_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive live readings by day, recovering from a simulated crash between a batch's write and commit."""
    messages, replay = topic_replay(spark, data_dir, deliveries=3)
    output_path = new_scratch_path(spark, "readings")
    runs = (replay.run, CrashingRun(replay.run.checkpoint), replay.run)
    for delivery_index in replay.arrivals():
        archive.archive_messages(messages, output_path, runs[delivery_index])
    return (
        archive.archive_messages(messages, output_path, replay.run)
        .read(spark)
        .drop("msg_partition")
    )


STREAM_ARCHIVE_WITH_RESTART_SQL = f"""
WITH {MESSAGES_CTE} SELECT msg_offset, {READING_COLUMNS_SQL}, {DATE_PARTS_SQL} FROM valid_messages"""


def stream_ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into the daily table as they arrive and return daily aggregates."""
    replay = Replay.of_csv_lines(read_table(spark, data_dir, "csv_lines"), deliveries=2)
    lines = stream_csv_lines(spark, replay.inbox)
    output_path = new_scratch_path(spark, "readings")
    quarantine_path = new_scratch_path(spark, "quarantine")
    for _ in replay.arrivals():
        table = archive.ingest_new_files(
            lines, output_path, quarantine_path, replay.run
        )
    grouped_by_day = table.read(spark).groupBy(
        timestamp_to_date("ts").alias("obs_date")
    )
    return grouped_by_day.agg(
        F.count("*").alias("n_rows"),
        F.sum("vehicle_count").alias("total_vehicles"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


STREAM_INGEST_NEW_FILES_SQL = f"""
WITH {CSV_READINGS_CTE}
SELECT ts::DATE AS obs_date, count(*) AS n_rows, sum(vehicle_count)::BIGINT AS total_vehicles,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM csv_readings GROUP BY obs_date"""


def stream_drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings resent by publisher retries."""
    return _run_replay_job(spark, data_dir, archive.drop_resent_messages)


STREAM_DROP_RESENT_MESSAGES_SQL = (
    f"WITH {MESSAGES_CTE} SELECT DISTINCT {READING_COLUMNS_SQL} FROM valid_messages"
)


def stream_overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the four overview KPIs as rows are appended to the serving table."""
    served = read_table(spark, data_dir, "served_predictions")
    replay = Replay.of_rows(served, (F.xxhash64("*") < 0).cast("int"), deliveries=2)
    served_stream = ParquetTable(replay.inbox, SERVING_SCHEMA).read_stream(spark)
    output_path = new_scratch_path(spark, "figures")
    for _ in replay.arrivals():
        table = monitors.overview_kpis(served_stream, output_path, replay.run)
    return table.read(spark)


STREAM_OVERVIEW_KPIS_SQL = OVERVIEW_KPIS_SQL


def stream_hourly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message count, vehicles and mean speed per hour and condition, including late messages."""
    return _run_replay_job(spark, data_dir, monitors.hourly_conditions)


STREAM_HOURLY_CONDITIONS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT date_trunc('hour', ts) AS hour_start, traffic_condition, count(*) AS n_messages,
    sum(vehicle_count)::BIGINT AS total_vehicles, avg(traffic_speed_kmh) AS avg_speed_kmh
FROM valid_messages GROUP BY ALL"""


def stream_latest_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest reading per location for the live map."""
    return _run_replay_job(spark, data_dir, monitors.latest_per_location)


STREAM_LATEST_PER_LOCATION_SQL = f"""
WITH {MESSAGES_CTE}
SELECT msg_offset, {READING_COLUMNS_SQL}, count(*) OVER (PARTITION BY latitude, longitude) AS n_messages
FROM valid_messages WHERE {HAS_LOCATION} AND delay >= 0
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY ts DESC, msg_offset DESC) = 1"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the topic's hourly volume, invalid messages, latency and clock skew."""
    messages, run = open_recorded_stream(spark, data_dir)
    return monitors.feed_health(messages, new_scratch_path(spark, "health"), run).read(
        spark
    )


STREAM_FEED_HEALTH_SQL = f"""
WITH {MESSAGES_CTE}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS n_messages,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS n_bytes, count(*) - count(ts) AS n_invalid,
    count(*) FILTER (delay > 3600000000) AS n_late, count(*) FILTER (delay < 0) AS n_ahead,
    floor(max(delay) / 1000000)::BIGINT AS max_delay_seconds
FROM decoded GROUP BY hour_start"""


def stream_live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the saved random forest's accuracy per day and condition as labelled messages arrive."""
    model = ConditionModel.load(train_and_save_forest(spark, data_dir))
    return _run_replay_job(
        spark,
        data_dir,
        lambda messages, path, run: monitors.live_accuracy(messages, model, path, run),
    )


def stream_sliding_location_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vehicle count and occupancy per location over 30-minute windows sliding every 10 minutes."""
    return _run_replay_job(spark, data_dir, locations.sliding_load).drop(
        "vehicles", "n_counted"
    )


STREAM_SLIDING_LOCATION_LOAD_SQL = f"""
WITH {MESSAGES_CTE}
SELECT latitude, longitude, time_bucket(INTERVAL 10 MINUTES, ts) - to_minutes(age) AS window_start,
    count(*) AS n_messages, avg(vehicle_count) AS avg_vehicle_count,
    max(road_occupancy_percent) AS max_occupancy_percent
FROM (SELECT *, unnest([0, 10, 20]) AS age FROM valid_messages WHERE {_IS_TIMELY}) GROUP BY ALL"""


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per session of heavy-traffic readings that lasts at least 15 minutes."""
    return (
        _run_replay_job(spark, data_dir, locations.congestion_alerts)
        .where("is_alert")
        .drop("is_alert")
    )


STREAM_CONGESTION_ALERTS_SQL = f"""
WITH {MESSAGES_CTE},
reports AS (
    SELECT *, coalesce(ts > lag(ts) OVER site + INTERVAL 15 MINUTES, true) AS opens
    FROM valid_messages WHERE {_IS_TIMELY} AND traffic_condition = 'High'
    WINDOW site AS (PARTITION BY latitude, longitude ORDER BY ts))
SELECT latitude, longitude, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_messages,
    max(vehicle_count) AS peak_vehicle_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY latitude, longitude ORDER BY ts) AS burst
      FROM reports)
GROUP BY latitude, longitude, burst HAVING max(ts) >= min(ts) + INTERVAL 15 MINUTES"""


def stream_sensor_offline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a location sends no readings for an hour, and resolve it when readings resume."""
    return (
        _run_replay_job(spark, data_dir, outages.offline_alerts)
        .where("is_alert")
        .drop("is_alert")
    )


STREAM_SENSOR_OFFLINE_ALERTS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT latitude, longitude, ts AS last_seen, ts + INTERVAL 60 MINUTES AS alert_at,
    lead(ts) OVER (PARTITION BY latitude, longitude ORDER BY ts) AS next_seen
FROM (SELECT DISTINCT latitude, longitude, ts FROM valid_messages WHERE {_IS_TIMELY})
QUALIFY coalesce(next_seen, (SELECT max(sent_at) FROM decoded)) > alert_at"""
