"""Tests for the message format, using Python's JSON parser as the reference. Corrupt payloads are synthetic."""

import hashlib
import json
import random

from lanewise.functions.payloads import PAYLOAD_FIELDS, json_decode
from lanewise.operators.messages import decode_messages, encode_messages
from lanewise.queries.messages import publish_observations
from lanewise.schema import READING_COLUMNS
from lanewise.sources.dataset import read_table
from tests import samples
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.samples import MICROSECOND, NOON, make_payload, make_reading


def refuse(constant):
    raise ValueError(constant)


def decode_in_python(payload: bytes | None) -> dict | None:
    try:
        document = json.loads((payload or b"").decode("utf-8"), parse_constant=refuse)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    fields = {}
    for name, source_name, data_type in PAYLOAD_FIELDS:
        value = document.get(source_name)
        if value is None or (data_type == "double" and value == "NaN"):
            fields[name] = None
        elif data_type == "double" and type(value) in (int, float):
            fields[name] = float(value)
        elif data_type == "int" and type(value) is int and -(2**31) <= value < 2**31:
            fields[name] = value
        elif data_type in ("string", "timestamp") and isinstance(value, str):
            fields[name] = value
        else:
            return None
    return fields


def assert_decoded_as_in_python(spark, payloads):
    messages_df = samples.make_messages_df(spark, payloads)
    for payload, (decoded,) in zip(
        payloads, collect_tuples(messages_df.select(json_decode().alias("x")))
    ):
        assert decoded == decode_in_python(payload), payload


def test_json_decode_matches_python_for_all_value_and_field_types(spark):
    literals = [
        "null",
        "1",
        "-0",
        "1.0",
        "1e2",
        "1E400",
        "2147483647",
        "2147483648",
        "-2147483648",
    ]
    literals += [
        "1" + "0" * 40,
        "0.1234567890123456789012345678901234567890123",
        "true",
        "[1]",
        "{}",
    ]
    literals += [
        '"1"',
        '""',
        '"NaN"',
        '"N\\u0061N"',
        '"nan"',
        '"Infinity"',
        "NaN",
        "Infinity",
        "01",
    ]
    literals += [
        "+1",
        ".5",
        "'a'",
        '"a\tb"',
        '"\\x"',
        '"\\u00e9\\n\\"\\\\"',
        '{"a":1,"a":2}',
        "[1,]",
    ]
    names = [
        "Latitude",
        "Road_Occupancy_\\u0025",
        "day",
        "Weather_Condition",
        "latitude",
        "other",
    ]
    documents = [f'{{"{name}":{literal}}}' for name in names for literal in literals]
    with_nan = [document[:-1] + ', "Longitude": "NaN"}' for document in documents]
    assert_decoded_as_in_python(
        spark, [document.encode() for document in documents + with_nan]
    )


def test_json_decode_uses_last_value_for_duplicate_keys(spark):
    literals = ["2", "null", '"x"', '"NaN"', "[3]"]
    documents = [
        f'{{"{name}":{first},"{name}":{second}}}'.encode()
        for name in ("Latitude", "day", "Weather_Condition")
        for first in literals
        for second in literals
    ]
    assert_decoded_as_in_python(spark, documents)


def test_json_decode_requires_single_utf8_object(spark):
    valid = b'{"day":1}'
    payloads = [
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b'"x"',
        b"[]",
        b"[" + valid + b"]",
        b" \n" + valid + b"\r\n",
    ]
    payloads += [
        valid + suffix
        for suffix in (
            b"x",
            b"}",
            b"]",
            b"]}",
            b",",
            valid,
            b"," + valid,
            b"," + valid + b"]}",
        )
    ]
    payloads += [
        valid + b',{"<end>":""}]} junk',
        valid + b',{"<end>":"%s"}]}' % hashlib.md5(valid).hexdigest().encode(),
    ]
    payloads += [
        b"\xef\xbb\xbf" + valid,
        b'{"other":"\xff"}',
        b'{"other":"\xed\xa0\x80"}',
        valid + b"\x00",
    ]
    payloads += [
        valid.decode().encode("utf-16-le"),
        b'{"unparsed":"x","items":1,"<end>":[1]}',
    ]
    assert_decoded_as_in_python(spark, payloads)


def test_json_decode_handles_truncated_and_corrupt_payloads(spark):
    rng = random.Random(1)
    valid = make_payload(
        make_reading(latitude=samples.NAN),
        unit={"day": "x", "list": [1, {"year": None}]},
    )
    payloads = [valid[:end] for end in range(len(valid) + 1)]
    for _ in range(2000):
        offset = rng.randrange(len(valid))
        noise = rng.choice(
            ['"', "\\", ",", ":", "{", "}", "[", "]", "1", ".", "e", " ", "-", ""]
        )
        payloads.append(
            valid[:offset] + noise.encode() + valid[offset + rng.randrange(2) :]
        )
    assert_decoded_as_in_python(spark, payloads)


def test_rejection_reason_precedence(spark):
    long_text = {"weather_condition": "x" * 21}
    payloads = [
        make_payload(make_reading(ts=None, **long_text), day="x"),
        make_payload(make_reading(ts=None, **long_text)),
        make_payload(make_reading(**long_text)),
        make_payload(
            make_reading(weather_condition="\U0001f327" * 20, vehicle_count=None),
            unknown=[1],
        ),
    ]
    reasons = collect_tuples(
        decode_messages(samples.make_messages_df(spark, payloads)).select("reason")
    )
    assert reasons == [("malformed",), ("bad_time",), ("too_long",), (None,)]


def test_encode_decode_round_trip_is_lossless(spark):
    doubles = [
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        1e21,
        float("inf"),
        float("-inf"),
        None,
    ]
    strings = ["", '"\\\n\x00', "Grêle \U0001f327", '","Latitude":"Infinity"', None]
    rows = [
        make_reading(ts=NOON + MICROSECOND, latitude=number, weather_condition=text)
        for number in doubles
        for text in strings
    ]
    readings_df = samples.make_observations_df(
        spark, [*rows, dict.fromkeys(READING_COLUMNS)]
    )
    decoded_df = decode_messages(encode_messages(readings_df))
    assert collect_tuples(decoded_df.select(*READING_COLUMNS)) == collect_tuples(
        readings_df.select(*READING_COLUMNS)
    )


def test_publish_emits_one_well_formed_message_per_row(spark, awkward_data):
    published_df = publish_observations(spark, awkward_data)
    readings_df = read_table(spark, awkward_data, "observations")
    assert_same_rows(
        published_df.select(*READING_COLUMNS), readings_df.select(*READING_COLUMNS)
    )
    for row in collect_dicts(published_df):
        document = json.loads(row["value"], parse_constant=refuse)
        assert set(document) == {
            field.source_name for field in PAYLOAD_FIELDS if row[field.name] is not None
        }
        assert row["n_members"] == len(document)
        if row["ts"]:
            assert (
                document["Timestamp"]
                == row["ts"].isoformat(timespec="microseconds") + "Z"
            )
            assert (row["year"], row["month"], row["day"]) == row["ts"].timetuple()[:3]
