"""Tests for column functions, using plain Python as the reference."""

import csv
import datetime
import itertools

import pytest
from pyspark.sql import functions as F

from lanewise.execution import create_small_dataframe
from lanewise.functions import numbers, text, times
from lanewise.schema import build_schema
from tests.compare import collect_tuples
from tests.samples import MICROSECOND, NOON, to_naive_utc


def apply(spark, column_fn, values, data_type="string"):
    df = create_small_dataframe(
        spark, [{"x": value} for value in values], build_schema(x=data_type)
    )
    return [
        result
        for (result,) in collect_tuples(df.select(column_fn(F.col("x")).alias("y")))
    ]


def test_split_csv_line_matches_csv_module(spark):
    lines = [
        "".join(chars)
        for n in range(1, 7)
        for chars in itertools.product('a," ', repeat=n)
    ]
    assert apply(spark, text.split_csv_line, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_split_csv_line_handles_long_quoted_field_without_stack_overflow(spark):
    field = 'a,""' * 100_000
    assert apply(spark, text.split_csv_line, [f'"{field}",b']) == [
        [field.replace('""', '"'), "b"]
    ]


@pytest.mark.parametrize(
    "data_type, readable, unreadable",
    [
        (
            "int",
            {"+7": 7, "-0": 0, "007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", " 1", "٣"],
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808", "1e3", "1\n"]),
        (
            "double",
            {"1e3": 1e3, ".5": 0.5, "5.": 5.0, "-1": -1.0},
            ["1.5d", "0x1p3", "inf", ".", "1 "],
        ),
    ],
)
def test_numeric_parsing_is_strict(spark, data_type, readable, unreadable):
    parsed = apply(
        spark, lambda x: text.parse_as(x, data_type), [*readable, *unreadable, "", None]
    )
    assert parsed == [*readable.values(), *[None] * (len(unreadable) + 2)]


def test_parse_timestamp_assumes_utc_unless_offset_is_given(spark):
    inputs = [
        "2024-02-01 12:00:00",
        "2024-02-01T12:00:00.000Z",
        "2024-02-01T08:30:00-03:30",
    ]
    assert apply(spark, text.parse_timestamp, inputs) == [to_naive_utc(NOON)] * 3
    assert apply(spark, text.parse_timestamp, ["2024-02-01 12:00:00.000001"]) == [
        to_naive_utc(NOON + MICROSECOND)
    ]


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    inputs = [
        "2024",
        "2024-02-01",
        "2024-2-1 12:00:00",
        "2023-02-29 12:00:00",
        "now",
        "",
        None,
    ]
    inputs += [
        "2024-02-01 24:00:00",
        "2024-02-01 12:00:60",
        "2024-02-01 12:00:00.1234567",
    ]
    inputs += [
        " 2024-02-01 12:00:00",
        "2024-02-01 12:00:00+0100",
        "2024-02-01 12:00:00+01:75",
    ]
    inputs += ["0000-01-01 00:00:00", "2024-02-01 12:00:00 UTC"]
    assert apply(spark, text.parse_timestamp, inputs) == [None] * len(inputs)


def test_calendar_fields_use_utc(spark):
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)
    timestamps = [
        epoch - MICROSECOND,
        epoch,
        *(NOON + n * 7 * times.HOUR for n in range(30)),
    ]
    df = create_small_dataframe(
        spark, [{"ts": ts} for ts in [*timestamps, None]], build_schema(ts="timestamp")
    )
    fields_df = df.withColumns(
        {**times.date_parts("ts"), **times.time_features()}
    ).drop("ts")
    expected = [
        (t.year, t.month, t.day, t.hour, int(t.weekday() >= 5)) for t in timestamps
    ]
    assert collect_tuples(fields_df) == [*expected, (None, None, None, None, 0)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamp_from_invalid_parts_is_null_without_rollover(spark, settings, ansi):
    parts = [
        (2024, 2, 29, 23),
        (1, 1, 1, 0),
        (2023, 2, 29, 0),
        (2024, 1, 1, 24),
        (2024, 13, 1, 0),
    ]
    parts += [
        (0, 1, 1, 0),
        (10_000, 1, 1, 0),
        (2024, 1, None, 0),
        (2024, 1, 1, 2**31 - 1),
    ]
    schema = build_schema(year="int", month="int", day="int", hour="int")
    df = create_small_dataframe(
        spark, [dict(zip(schema.names, row)) for row in parts], schema
    )
    with settings({"spark.sql.ansi.enabled": ansi}):
        hours = [
            hour for (hour,) in collect_tuples(df.select(times.timestamp_from_parts()))
        ]
    assert hours == [
        datetime.datetime(2024, 2, 29, 23),
        datetime.datetime(1, 1, 1),
        *[None] * 7,
    ]


def test_date_parts_between_is_inclusive(spark):
    days = [datetime.date(2022, 11, 1) + n * times.DAY for n in range(600)]
    schema = build_schema(year="int", month="int", day="int")
    df = create_small_dataframe(
        spark, [dict(zip(schema.names, day.timetuple())) for day in days], schema
    )
    for first, last in [(40, 500), (55, 65), (100, 100), (200, 150)]:
        filtered_rows = collect_tuples(
            df.where(times.date_parts_between(days[first], days[last]))
        )
        assert [datetime.date(*day) for day in filtered_rows] == days[first : last + 1]


def test_round_half_even_rounds_after_scaling(spark):
    assert apply(
        spark, lambda x: numbers.round_half_even(x, 1), [0.25, 0.75], "double"
    ) == [0.2, 0.8]
    assert apply(spark, lambda x: numbers.round_half_even(x, 2), [1.015], "double") == [
        1.01
    ]


def test_floor_div_is_exact_beyond_double_precision(spark):
    values = [-7, -1, 0, 7, 2**62 + 1]
    assert apply(spark, lambda x: numbers.floor_div(x, 3), values, "bigint") == [
        v // 3 for v in values
    ]
