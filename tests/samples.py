"""Test data builders. All data is synthetic, including the corrupted lines and messages."""

import csv
import datetime
import io
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lanewise.execution import create_small_dataframe
from lanewise.schema import FIELDS, MESSAGE_SCHEMA, OBSERVATION_SCHEMA, SERVING_SCHEMA
from lanewise.sources.csv_files import HEADER
from lanewise.sources.dataset import TABLE_SCHEMAS, table_path

NAN = float("nan")
NOON = datetime.datetime(2024, 2, 1, 12, tzinfo=datetime.UTC)
MICROSECOND = datetime.timedelta(microseconds=1)


def at(minutes: float) -> datetime.datetime:
    """Return the timestamp ``minutes`` after noon UTC on Thursday, 1 February 2024."""
    return NOON + datetime.timedelta(minutes=minutes)


def to_naive_utc(ts: datetime.datetime) -> datetime.datetime:
    return ts.astimezone(datetime.UTC).replace(tzinfo=None)


def make_reading(**overrides) -> dict:
    """Build a reading from valid defaults and the given field overrides."""
    defaults = (
        NOON,
        41.0,
        -0.5,
        100,
        50.0,
        40.0,
        "Green",
        "Clear",
        0,
        0.25,
        10,
        5,
        200.0,
        12.5,
        "High",
    )
    return {field.name: value for field, value in zip(FIELDS, defaults)} | overrides


def make_observations_df(spark: SparkSession, readings: list[dict]) -> DataFrame:
    rows = [{"obs_id": obs_id, **row} for obs_id, row in enumerate(readings, 1)]
    return create_small_dataframe(spark, rows, OBSERVATION_SCHEMA)


def make_served_row(**overrides) -> dict:
    defaults = {
        "year": 2024,
        "month": 2,
        "day": 1,
        "hour": 12,
        "is_weekend": 0,
        "prediction": 0.0,
    }
    return make_reading(**defaults | overrides)


def make_served_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_small_dataframe(spark, rows, SERVING_SCHEMA)


def make_payload(row: dict, **overrides) -> bytes:
    payload = {
        field.source_name: row[field.name]
        for field in FIELDS
        if row[field.name] is not None
    }
    payload = {
        name: "NaN" if value != value else value for name, value in payload.items()
    }
    return json.dumps(payload | overrides, default=datetime.datetime.isoformat).encode()


def make_message(offset: int, row: dict, delay_minutes: float = 0) -> dict:
    sent_at = row["ts"] + datetime.timedelta(minutes=delay_minutes)
    return {"msg_offset": offset, "sent_at": sent_at, "value": make_payload(row)}


def make_messages_df(spark: SparkSession, values: list[bytes | None]) -> DataFrame:
    rows = [
        {"msg_offset": offset, "sent_at": NOON, "value": value}
        for offset, value in enumerate(values)
    ]
    return create_small_dataframe(spark, rows, MESSAGE_SCHEMA)


def csv_line(row: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    values = (
        "NaN" if row[field.name] != row[field.name] else row[field.name]
        for field in FIELDS
    )
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_learnable_readings(count: int, seed: int = 1) -> list[dict]:
    """Generate readings ten minutes apart, with labels derived from vehicle count and occupancy."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        vehicle_count = rng.randrange(300)
        occupancy = rng.uniform(0, 100)
        congestion = vehicle_count + 2 * occupancy + rng.gauss(0, 15)
        rows.append(
            make_reading(
                ts=at(10 * i),
                vehicle_count=vehicle_count if rng.random() > 0.02 else None,
                road_occupancy_percent=occupancy if rng.random() > 0.02 else None,
                weather_condition=rng.choice(
                    ["Clear", "Clear", "Rain", "Fog", "", None]
                ),
                traffic_condition=(
                    "High"
                    if congestion > 280
                    else "Medium" if congestion > 170 else "Low"
                ),
            )
        )
    return rows


def make_edge_case_readings(count: int, seed: int) -> list[dict]:
    """Generate readings with boundary and near-boundary values, skewed to a few locations and times."""
    rng = random.Random(seed)
    days = [(1969, 12, 31), (2023, 12, 27), (2023, 12, 31), (2024, 1, 3), (2024, 2, 20)]
    locations = [(41.0, -0.5)] * 8 + [
        (41.000001, -0.5),
        (41.005, -0.495),
        (0.0, 0.0),
        (-0.0, 0.0),
    ]
    locations += [
        (90.0, 180.0),
        (-90.0, -180.0),
        (91.0, None),
        (None, 1.0),
        (NAN, 1.0),
        (12.0, 181.0),
    ]
    weather_values = [
        "",
        " Clear",
        'Fog "dense"',
        "Rain, light",
        "Grêle",
        "Grêle",
        "Ａ",
    ]
    weather_values += ["\U0001f327" * 20, "x" * 21, "null", "__unknown", "it's", None]
    rows = []
    for _ in range(count):
        start_ts = datetime.datetime(*rng.choice(days), 20, tzinfo=datetime.UTC)
        ts = start_ts + datetime.timedelta(minutes=15 * rng.randrange(32))
        latitude, longitude = rng.choice(locations)
        rows.append(
            make_reading(
                ts=(
                    None
                    if rng.random() < 0.05
                    else ts + rng.choice([0, 0, 0, 1, -1]) * MICROSECOND
                ),
                latitude=latitude,
                longitude=longitude,
                vehicle_count=rng.choice(
                    [None, -1, 0, 24, 25, 999, rng.randrange(300)]
                ),
                traffic_speed_kmh=rng.choice(
                    [None, NAN, -1.0, 0.0, 50.0, rng.uniform(0, 130)]
                ),
                road_occupancy_percent=rng.choice(
                    [None, NAN, -0.5, 0.0, 100.0, 127.5, 1 / 3]
                ),
                traffic_light_state=rng.choice(
                    ["Red"] * 8 + ["Red       ", "Red        ", None]
                ),
                weather_condition=rng.choice(
                    ["Clear", "Clear", "Rain", rng.choice(weather_values)]
                ),
                accident_report=rng.choice([None, -1, 0, 0, 1, 2]),
                ride_sharing_demand=rng.choice([3, 2**31 - 1]),
                emission_levels_g_km=rng.choice([None, NAN]),
                energy_consumption_l_h=rng.uniform(1e-7, 2e-7),
                traffic_condition=rng.choice(
                    ["High"] * 6 + ["Medium", "Low", "high", "", None]
                ),
            )
        )
    return rows + [make_reading(ts=at(0), accident_report=1)] * (count // 2)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build a full dataset from ``make_edge_case_readings``. A third of the readings duplicate one row."""
    return {
        "observations": [
            {"obs_id": 7 * i - 50, **row}
            for i, row in enumerate(make_edge_case_readings(600, 1))
        ],
        "observation_reloads": [
            {"obs_id": 2**40 - i, **row}
            for i, row in enumerate(
                make_edge_case_readings(100, 1) + make_edge_case_readings(200, 2)
            )
            if row["ts"] is None or row["ts"].day != 28
        ],
        "csv_lines": _make_edge_case_lines(),
        "topic_messages": _make_edge_case_messages(),
        "served_predictions": _make_edge_case_served_rows(),
        "report_filters": _make_edge_case_filters(),
    }


def _make_edge_case_lines() -> list[dict]:
    valid_line = csv_line(make_reading())
    corrupted = [
        "",
        " \t ",
        HEADER,
        valid_line[:30],
        valid_line + ",extra",
        "," * 14,
        "," * 30_000,
        "#" + valid_line,
    ]
    corrupted += [
        valid_line.replace("High", '"'),
        valid_line.replace("High", '"High'),
        '"' + valid_line,
        "\\" + valid_line,
    ]
    for value in (" 1", "1.0", 2**31, "+7", "NaN", "err"):
        corrupted.append(csv_line(make_reading(vehicle_count=value)))
    for value in ("1e3", ".5", "5.", "1.5d", "Infinity", "nan", "37,5"):
        corrupted.append(csv_line(make_reading(traffic_speed_kmh=value)))
    corrupted.append(
        csv_line(
            make_reading(ts="never", longitude="east", parking_availability="full")
        )
    )
    for value in (
        "2024-02-30 10:00:00",
        "2024-02-01",
        "2024-02-01T23:59:59.5-03:30",
        "1706788800",
    ):
        corrupted.append(csv_line(make_reading(ts=value)))
    files = [
        [csv_line(row) for row in make_edge_case_readings(150, 3)],
        [csv_line(row, csv.QUOTE_ALL) for row in make_edge_case_readings(50, 4)],
        corrupted,
        [],
        [
            csv_line(
                make_reading(
                    vehicle_count=2**31, latitude=41, accident_report=2**63, ts=None
                )
            )
        ],
    ]
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate([HEADER, *lines], 1)
    ]


def _make_edge_case_messages() -> list[dict]:
    rng = random.Random(5)
    hour = datetime.timedelta(hours=1)
    delays = [0 * hour] * 4 + [hour, hour + MICROSECOND, -MICROSECOND, 72 * hour]
    messages = []
    for row in make_edge_case_readings(500, 5):
        ts = row["ts"] or NOON
        date_fields = {"year": ts.year, "month": ts.month, "day": ts.day}
        date_fields |= rng.choice(
            [{}] * 6 + [{"day": None}, {"month": 13}, {"year": 0}, {"day": 2}]
        )
        messages.append((ts + rng.choice(delays), make_payload(row, **date_fields)))
    corrupted = [
        None,
        b"",
        b"{}",
        b"[]",
        b"\xff\xfe",
        make_payload(make_reading())[:-1],
    ]
    corrupted += [
        make_payload(make_reading(), Vehicle_Count=1.0),
        make_payload(make_reading(), Weather_Condition=5),
    ]
    messages += [(at(100_000), value) for value in corrupted]
    rng.shuffle(messages)
    return [
        {"msg_offset": 3 * i, "sent_at": sent_at, "value": value}
        for i, (sent_at, value) in enumerate(messages)
    ]


def _make_edge_case_served_rows() -> list[dict]:
    rng = random.Random(6)
    dates = [(2024, 2, day) for day in (1, 2, 7, 8, 9, 20, 21, 29, 30)]
    dates += [
        (2024, 1, 31),
        (1969, 12, 31),
        (0, 1, 1),
        (10_000, 1, 1),
        (2024, None, 1),
        (2024, 2, 0),
    ]
    return [
        {
            **row,
            **dict(zip(("year", "month", "day"), rng.choice(dates))),
            "hour": rng.choice([0, 0, 1, 23, 23, 24, -1, None]),
            "is_weekend": rng.choice([0, 1, None]),
            "prediction": rng.choice(
                [0.0, 0.0, 1.0, 2.0, None, NAN, round(rng.uniform(-3, 3), 1)]
            ),
        }
        for row in make_edge_case_readings(500, 6)
    ]


def _make_edge_case_filters() -> list[dict]:
    rng = random.Random(7)
    days = [None, *(datetime.date(2024, 2, day) for day in (1, 3, 8, 20))]
    return [
        {
            "filter_id": filter_id,
            "traffic_condition": rng.choice([None, "High", "high", "", "Gridlock"]),
            "start_date": rng.choice(days),
            "end_date": rng.choice(days),
            "threshold": rng.choice([None, NAN, -9.0, -0.0, 1.0, 1.001, 9.0]),
        }
        for filter_id in range(60)
    ]


def write_data_folder(
    folder: Path, tables: dict[str, list[dict]], files: int = 2
) -> str:
    """Write each table as a directory of Parquet files under ``folder``. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = Path(table_path(str(folder), name))
        table_dir.mkdir(parents=True)
        for part in range(files):
            arrow_table = pa.Table.from_pylist(
                tables.get(name, [])[part::files], to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, table_dir / f"part-{part}.parquet")
    return str(folder)
