"""Encode, decode and audit reading messages in batch or streaming DataFrames."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.execution import evaluate_once
from lanewise.functions.payloads import PAYLOAD_FIELDS, json_decode, json_encode
from lanewise.functions.readings import exceeds_text_limits, has
from lanewise.functions.text import parse_timestamp
from lanewise.functions.times import (
    HOUR,
    date_parts,
    micros,
    micros_between,
    date_from_parts,
    time_features,
    timestamp_to_date,
)
from lanewise.schema import DATE_PARTS, WEATHER
from lanewise.workspace import materialize

MAX_DELAY = HOUR


def encode_messages(readings: DataFrame) -> DataFrame:
    """Serialize each reading to a JSON ``value``, with UTC date parts derived from ``ts``."""
    return readings.withColumns(date_parts("ts")).select(json_encode().alias("value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse ``value`` and add its 18 payload fields, the time features and a rejection ``reason``.

    ``reason`` is ``malformed``, ``bad_time`` (missing or unparseable timestamp), ``too_long`` (exceeds
    the serving table's text limits) or null for valid messages. ``ts`` is null if and only if one of
    the first two applies. Year, month and day are passed through unchanged.
    """
    parsed = evaluate_once(messages, {"_members": json_decode()})
    timestamped = evaluate_once(parsed, {"ts": parse_timestamp(F.col("_members.ts"))})
    flattened = timestamped.select(
        "*", *(f"_members.{field.name}" for field in PAYLOAD_FIELDS[1:])
    )
    reason = (
        F.when(F.isnull("_members"), "malformed")
        .when(F.isnull("ts"), "bad_time")
        .when(exceeds_text_limits(), "too_long")
    )
    return flattened.withColumns({**time_features(), "reason": reason}).drop("_members")


def decode_valid_readings(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those that are well-formed and have a valid timestamp."""
    return decode_messages(messages).where(has("ts")).drop("value", "reason")


def delay_micros() -> Column:
    """Return the delay from a decoded message's event time to its send time, in microseconds."""
    return micros_between("ts", "sent_at")


def is_timely(max_delay: datetime.timedelta = MAX_DELAY) -> Column:
    """Return whether a decoded message's send delay is between zero and ``max_delay``, inclusive."""
    return delay_micros().between(0, micros(max_delay))


def find_date_mismatches(readings: DataFrame) -> DataFrame:
    """Find decoded messages whose date parts are ``missing``, ``impossible`` or differ from ``ts`` (``other_day``)."""
    compared = readings.withColumn(
        "days_off", F.datediff(date_from_parts(), timestamp_to_date("ts"))
    )
    mismatch = (
        F.when(~has(*DATE_PARTS), "missing")
        .when(F.isnull("days_off"), "impossible")
        .otherwise("other_day")
    )
    return compared.where(~F.col("days_off").eqNullSafe(0)).select(
        "msg_offset", "ts", *DATE_PARTS, mismatch.alias("mismatch"), "days_off"
    )


def find_unseen_weather(readings: DataFrame, training: DataFrame) -> DataFrame:
    """Find weather values in decoded messages, including null, that have no match in ``training``."""
    weather_stats = materialize(
        readings.groupBy(WEATHER).agg(
            F.count("*").alias("n_messages"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    share = F.col("n_messages") / weather_stats.agg(F.sum("n_messages")).scalar()
    return weather_stats.join(
        training.select(WEATHER).distinct(), WEATHER, "left_anti"
    ).select(
        WEATHER,
        "n_messages",
        share.alias("message_share"),
        "first_sent_at",
        "last_sent_at",
    )
