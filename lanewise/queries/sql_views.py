"""DuckDB common table expressions shared by the queries' SQL equivalents.

The CTEs normalise timestamps to timezone-naive UTC and NaN to null.
"""

from lanewise.functions.payloads import PAYLOAD_FIELDS
from lanewise.schema import (
    FIELDS,
    NUMERIC_FIELDS,
    READING_COLUMNS,
    SERVING_COLUMNS,
    TEXT_LIMITS,
    Field,
)

READING_COLUMNS_SQL = ", ".join(READING_COLUMNS)
SERVING_COLUMNS_SQL = ", ".join(SERVING_COLUMNS)
HAS_LOCATION = "latitude IS NOT NULL AND longitude IS NOT NULL"
IS_LABELLED = "ts IS NOT NULL AND traffic_condition IS NOT NULL"
IS_TRAINING_ROW = "md5('42:' || obs_id) < 'b3333333'"
DATE_PARTS_SQL = "year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day"
IS_WEEKEND = "coalesce(isodow(ts) >= 6, false)::INT"
EXCEEDS_TEXT_LIMITS = "coalesce({}, false)".format(
    " OR ".join(f"length({name}) > {limit}" for name, limit in TEXT_LIMITS.items())
)

_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN",
    "timestamp": r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?",
}
_NAN_TO_NULL_SQL = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}"
    for name, _, data_type in FIELDS
    if data_type == "double"
)


def strict_cast_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts the string expression ``expr`` to ``data_type``, or null if malformed."""
    if data_type == "string":
        return expr
    cast_expr = f"try_cast({expr} AS {data_type})"
    if data_type == "timestamp":
        tz_aware_expr = (
            rf"{expr} || if(regexp_matches({expr}, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')"
        )
        cast_expr = f"timezone('UTC', try_cast({tz_aware_expr} AS TIMESTAMPTZ))"
    return f"CASE WHEN regexp_full_match({expr}, '{_TYPE_PATTERNS[data_type]}') THEN {cast_expr} END"


OBSERVED_CTE = f"""observed AS (
    SELECT * REPLACE (timezone('UTC', ts) AS ts, {_NAN_TO_NULL_SQL}) FROM observations)"""

RELOADED_CTE = f"""reloaded AS (
    SELECT * REPLACE (timezone('UTC', ts) AS ts, {_NAN_TO_NULL_SQL}) FROM observation_reloads)"""

SERVED_CTE = f"""served AS (
    SELECT * REPLACE ({_NAN_TO_NULL_SQL}, if(isnan(prediction), NULL, prediction) AS prediction),
        CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS obs_date,
        CASE WHEN hour BETWEEN 0 AND 23 THEN obs_date + to_hours(hour) END AS hour_start
    FROM served_predictions)"""

CSV_FIELDS_CTE = r"""csv_fields AS (
    SELECT file_id, line_no, line, [
        nullif(if(raw[1] = '"', replace(regexp_replace(raw, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'),
                  raw), '')
        FOR raw IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*)?[^,]*)', 1)] AS fields
    FROM csv_lines WHERE line_no > 1 AND regexp_matches(line, '[^\s\pZ]'))"""

_RAW_FIELD_EXPRS = {field: f"fields[{index}]" for index, field in enumerate(FIELDS, 1)}
_TYPED_FIELDS_SQL = ", ".join(
    f"{strict_cast_sql(expr, field.data_type)} AS {field.name}"
    for field, expr in _RAW_FIELD_EXPRS.items()
)
_INVALID_NUMBER_CASES = " ".join(
    f"WHEN {_RAW_FIELD_EXPRS[field]} IS NOT NULL AND {field.name} IS NULL THEN '{field.source_name}'"
    for field in NUMERIC_FIELDS
)
CSV_READINGS_CTE = f"""{CSV_FIELDS_CTE},
csv_values AS (
    SELECT *, CASE {_INVALID_NUMBER_CASES} END AS bad_number FROM (SELECT *, {_TYPED_FIELDS_SQL} FROM csv_fields)),
csv_readings AS (
    SELECT * REPLACE ({_NAN_TO_NULL_SQL}) FROM csv_values WHERE len(fields) = 15 AND bad_number IS NULL)"""


def _json_field_text_sql(member: Field) -> str:
    return f"""(doc ->> '$."{member.source_name}"')"""


def _json_field_is_valid_sql(member: Field) -> str:
    type_expr = f"""coalesce(json_type(doc, '$."{member.source_name}"'), 'NULL')"""
    text_expr = _json_field_text_sql(member)
    type_check = {
        "int": f"{type_expr} IN ('BIGINT', 'UBIGINT') AND try_cast({text_expr} AS INT) IS NOT NULL",
        "double": f"{type_expr} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR {text_expr} = 'NaN'",
    }.get(member.data_type, f"{type_expr} = 'VARCHAR'")
    return f"({type_expr} = 'NULL' OR {type_check})"


_TYPED_JSON_FIELDS_SQL = ", ".join(
    f"{strict_cast_sql(_json_field_text_sql(field), field.data_type)} AS {field.name}"
    for field in PAYLOAD_FIELDS
)
MESSAGES_CTE = f"""json_texts AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS doc
    FROM topic_messages),
json_objects AS (
    SELECT * REPLACE (CASE WHEN json_type(doc) = 'OBJECT'
        AND {" AND ".join(map(_json_field_is_valid_sql, PAYLOAD_FIELDS))} THEN doc END AS doc) FROM json_texts),
decoded AS (
    SELECT * REPLACE (timezone('UTC', sent_at) AS sent_at, {_NAN_TO_NULL_SQL}),
        epoch_us(sent_at) - epoch_us(ts) AS delay
    FROM (SELECT *, {_TYPED_JSON_FIELDS_SQL} FROM json_objects)),
valid_messages AS (SELECT * FROM decoded WHERE ts IS NOT NULL)"""
