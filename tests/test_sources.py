"""Tests for reading and writing files, tables and topics."""

import datetime
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from lanewise import workspace
from lanewise.execution import create_small_dataframe
from lanewise.plans.ingest import ingest_csv
from lanewise.queries import tables
from lanewise.schema import OBSERVATION_SCHEMA, READING_COLUMNS, build_schema
from lanewise.sources import parquet_table
from lanewise.sources.csv_files import (
    HEADER,
    scan_csv_lines,
    stream_csv_lines,
    write_csv_files,
)
from lanewise.sources.dataset import TABLE_SCHEMAS
from lanewise.sources.filesystem import Folder
from lanewise.sources.parquet_table import DailyTable
from lanewise.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from lanewise.streaming.archive import ingest_new_files
from lanewise.streaming.runner import StreamRun
from tests import samples
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.samples import at, csv_line, make_reading

MINUTES_PER_DAY = 24 * 60


def list_partition_dirs(path):
    return sorted(
        str(directory.relative_to(path))
        for directory in Path(path).glob("year=*/month=*/day=*")
    )


@pytest.fixture
def database():
    """Return the JDBC URL of an empty in-memory Derby database."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_ingest_loads_or_quarantines_every_data_line_and_overwrites_table(
    spark, settings, tmp_path
):
    paths = [str(tmp_path / name) for name in ("export.csv", "table", "quarantine")]
    # These malformed lines are synthetic.
    malformed_lines = [
        HEADER,
        "junk",
        "," * 30_000,
        csv_line(make_reading(vehicle_count="err")),
    ]
    lines = [
        HEADER,
        csv_line(make_reading()),
        "",
        *malformed_lines,
        "  ",
        csv_line(make_reading(ts="clock not set")),
    ]
    Path(paths[0]).write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    assert ingest_csv(spark, *paths) == (2, 4)
    assert sorted(row.line for row in spark.read.parquet(paths[2]).collect()) == sorted(
        malformed_lines
    )
    assert len(list_partition_dirs(paths[1])) == 2

    Path(paths[0]).write_text(
        "\n".join([HEADER, csv_line(make_reading(ts=at(MINUTES_PER_DAY)))])
    )
    with settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert ingest_csv(spark, *paths) == (1, 0)
    assert list_partition_dirs(paths[1]) == ["year=2024/month=2/day=2"]


@pytest.mark.parametrize("streamed", [False, True])
def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path, streamed):
    files = {
        "plain.csv": [HEADER, csv_line(make_reading())],
        "quoted [1] 50%.csv": [
            ",".join(f'"{name}"' for name in HEADER.split(",")),
            csv_line(make_reading(latitude=1.0)),
        ],
        "other.csv": [
            "",
            "Lane No.,longitude, LATITUDE ,year",
            "left,3,2,1999",
            "x,3",
            "x,3,north,1",
        ],
        "headless.csv": [csv_line(make_reading()), "a"],
        "doubled.csv": ["Latitude,latitude", "b"],
    }
    csv_path, table_path, quarantine_path = (
        str(tmp_path / name) for name in ("csv", "table", "quarantine")
    )
    Path(csv_path).mkdir()
    for name, lines in files.items():
        Path(csv_path, name).write_text("\n".join(lines))
    if streamed:
        ingest_new_files(
            stream_csv_lines(spark, csv_path),
            table_path,
            quarantine_path,
            StreamRun(str(tmp_path / "run")),
        )
    else:
        ingest_csv(spark, csv_path, table_path, quarantine_path)
    stored_df = DailyTable.open(spark, table_path).read(spark)
    assert_same_rows(
        stored_df.select(
            "latitude", "longitude", "vehicle_count", "lane_no", "stated_year"
        ),
        [
            (41.0, -0.5, 100, None, None),
            (1.0, -0.5, 100, None, None),
            (2.0, 3.0, None, "left", "1999"),
        ],
    )
    assert_same_rows(
        spark.read.parquet(quarantine_path).select("line", "fault"),
        [
            ("x,3", "field_count"),
            ("x,3,north,1", "bad_number"),
            ("a", "bad_header"),
            ("b", "bad_header"),
        ],
    )


def test_csv_scan_preserves_special_characters_and_applies_header_to_all_splits(
    spark, settings, tmp_path
):
    special_chars = [
        "\ufdd0",
        "\ufdd1",
        "\uffff",
        "\x00",
        "\\",
        "#",
        '"',
        " ",
        "\t",
        "\x85",
        "\u2028",
    ]
    lines = [f"{char}Hi{char}gh,{i}{char}" for char in special_chars for i in range(30)]
    (tmp_path / "export.csv").write_text(
        "\n".join(["Traffic_Condition,Note", *lines]), encoding="utf-8"
    )
    with settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        scanned_df = scan_csv_lines(spark, str(tmp_path)).select("line", "layout.width")
        assert_same_rows(scanned_df, [(line, 2) for line in lines])


def test_scan_parquet_accepts_csv_export_column_names(spark, tmp_path):
    readings_df = samples.make_observations_df(spark, [make_reading()]).drop("obs_id")
    readings_df.toDF(*HEADER.split(",")).write.parquet(str(tmp_path / "table"))
    assert collect_dicts(
        parquet_table.scan_parquet(spark, str(tmp_path / "table"))
    ) == collect_dicts(readings_df)


def test_long_csv_file_is_written_in_ordered_parts_with_headers(spark, tmp_path):
    lines = [
        {"file_id": 1, "line_no": n, "line": f"line {n:02}"} for n in range(25, 0, -1)
    ]
    output_dir = tmp_path / "csv"
    write_csv_files(
        create_small_dataframe(spark, lines, TABLE_SCHEMAS["csv_lines"]),
        str(output_dir),
        lines_per_file=10,
    )
    parts = [
        file.read_text().splitlines() for file in sorted(output_dir.rglob("part-*"))
    ]
    assert [part[0] for part in parts] == ["line 01"] * 3
    assert [line for part in parts for line in part[1:]] == [
        f"line {n:02}" for n in range(2, 26)
    ]
    assert scan_csv_lines(spark, str(output_dir)).count() == 24


def test_read_days_prunes_partitions_outside_date_range(spark, tmp_path):
    table = DailyTable(str(tmp_path), OBSERVATION_SCHEMA)
    table.replace(
        samples.make_observations_df(
            spark, [make_reading(ts=at(n * MINUTES_PER_DAY)) for n in range(-2, 3)]
        )
    )
    for file in tmp_path.glob("year=2024/month=2/day=[23]/part-*"):
        file.write_bytes(b"not Parquet")
    result_df = DailyTable(table.path, OBSERVATION_SCHEMA).read_days(
        spark, datetime.date(2024, 1, 31), datetime.date(2024, 2, 1)
    )
    assert_same_rows(
        result_df.select("obs_id", "year", "month", "day"),
        [(2, 2024, 1, 31), (3, 2024, 2, 1)],
    )


def test_large_daily_partition_is_written_by_multiple_tasks(spark, settings, tmp_path):
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "timestamp_seconds(id) AS ts"
    )
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        DailyTable(str(tmp_path), df.schema).replace(df)
    assert len(list(tmp_path.glob("year=1970/month=1/day=1/part-*"))) >= 4


def test_retry_completes_partial_append_idempotently(spark, monkeypatch, tmp_path):
    table = DailyTable(str(tmp_path))
    df = samples.make_observations_df(
        spark, [make_reading(ts=at(n * MINUTES_PER_DAY)) for n in range(3)]
    )
    table.replace(df)
    original_move_to = Folder.move_to
    completed_moves = []

    def fail_after_first_move(source, target):
        if completed_moves:
            raise OSError("lost the connection")
        completed_moves.append(original_move_to(source, target))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", fail_after_first_move)
        table.append(df, "evening")
    assert (table.read(spark).count(), spark.read.parquet(table.path).count()) == (3, 4)
    table.append(df, "evening")
    table.append(df, "evening")
    stored_df = DailyTable.open(spark, table.path).read(spark)
    assert_same_rows(
        stored_df.select(*READING_COLUMNS), df.union(df).select(*READING_COLUMNS)
    )


def test_folder_topic_assigns_increasing_offsets(spark, tmp_path):
    topic = open_topic(str(tmp_path))
    for value in (b"a", b"b"):
        topic.publish(
            create_small_dataframe(
                spark, [{"value": value}] * 5, build_schema(value="binary")
            )
        )
    messages = collect_tuples(
        topic.read(spark).orderBy("msg_offset").select("msg_offset", "value")
    )
    assert isinstance(topic, FolderTopic)
    assert list(dict(messages).values()) == [b"a"] * 5 + [b"b"] * 5


def test_kafka_url_is_parsed_into_connector_options():
    topic = open_topic("kafka://a:9092,b:9092/readings", {"maxOffsetsPerTrigger": "10"})
    assert topic == KafkaTopic(
        "a:9092,b:9092", "readings", {"maxOffsetsPerTrigger": "10"}
    )
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "readings",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
    }
    assert (
        topic.write_options().items()
        >= {"topic": "readings", "kafka.acks": "all"}.items()
    )
    with pytest.raises(ValueError):
        open_topic("kafka://a:9092")


def test_from_kafka_records_preserves_partition(spark):
    kafka_df = spark.sql(
        "SELECT 3 AS `partition`, 7L AS offset, now() AS timestamp, x'00' AS value, 't' AS topic"
    )
    assert collect_tuples(from_kafka_records(kafka_df).drop("sent_at")) == [
        (3, 7, b"\x00")
    ]


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    assert (
        workspace.get_shared_dir(make_stub_session("yarn", "hdfs:///scratch/"))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_stub_session("yarn", None))
    local_session = make_stub_session("local[2]", None)
    assert workspace.get_shared_dir(local_session) == workspace.get_shared_dir(
        local_session
    )


def test_csv_listing_limits_task_count_for_many_directories(spark, tmp_path):
    for sensor_id in range(200):
        (tmp_path / f"sensor-{sensor_id}").mkdir()
        (tmp_path / f"sensor-{sensor_id}" / "readings.csv").write_text(
            f"{HEADER}\n{sensor_id}\n"
        )
    context = spark.sparkContext
    original_conf = spark.conf.getAll
    context.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        lines_df = scan_csv_lines(spark, str(tmp_path))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(tmp_path.name)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(tracker.getStageInfo(stage).numTasks for stage in stages)
        <= 4 * context.defaultParallelism
    )
    assert sorted(
        int(row["line"]) for row in lines_df.select("line").collect()
    ) == list(range(200))
    assert spark.conf.getAll == original_conf
