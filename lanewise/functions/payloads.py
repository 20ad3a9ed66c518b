"""The wire format of a reading: one UTF-8 JSON object with 18 known fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.schema import DATE_PARTS, FIELDS, Field

PAYLOAD_FIELDS = FIELDS + tuple(Field(name, name, "int") for name in DATE_PARTS)
_NUMERIC_PAYLOAD_FIELDS = tuple(
    field for field in PAYLOAD_FIELDS if field.data_type in ("int", "double")
)

_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}
_READ_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unparsed')"""

# SQL templates for each data type: (variant type check, cast).
_VARIANT_RULES = {
    "string": ("{kind} = 'STRING'", "try_cast({value} AS string)"),
    "int": (
        "({kind} = 'BIGINT' AND try_cast({value} AS int) IS NOT NULL)",
        "try_cast({value} AS int)",
    ),
    "double": (
        "{kind} RLIKE '^(BIGINT|DECIMAL|DOUBLE)' OR try_cast({value} AS string) = 'NaN'",
        "nanvl(try_cast({value} AS double), NULL)",
    ),
}


def json_encode() -> Column:
    """Serialize a row's 18 payload columns to JSON bytes, omitting null fields."""
    payload_struct = F.struct(
        *(F.col(field.name).alias(field.source_name) for field in PAYLOAD_FIELDS)
    )
    json_text = F.to_json(payload_struct, _WRITE_OPTIONS)
    # Spark serializes infinity as a string; the only numeric form in JSON is an out-of-range number.
    double_fields = [field for field in PAYLOAD_FIELDS if field.data_type == "double"]
    name_pattern = "|".join(field.source_name for field in double_fields)
    has_infinity = F.greatest(*(F.abs(field.name) for field in double_fields)) == float(
        "inf"
    )
    normalized_json = F.regexp_replace(
        json_text, f'("(?:{name_pattern})":)"(-?)Infinity"', r"$1$2\1e999"
    )
    return F.when(has_infinity, normalized_json).otherwise(json_text).cast("binary")


def json_decode(payload_col: str = "value") -> Column:
    """Parse the JSON in ``payload_col`` into a struct, or null for a malformed message.

    A valid message is exactly one UTF-8 JSON object whose known fields are absent, null or of the
    expected type. For duplicate keys, the last value is used. A double may be the string ``"NaN"``,
    which is read as null. Struct fields use the column names; the timestamp remains a string.

    Nearly all messages take a fast path that parses numeric fields with their declared types. Only
    failures are reparsed as variants, to distinguish ``"NaN"`` and duplicate keys from invalid data.
    """
    json_expr = f"string(`{payload_col}`)"
    fast_sql = _build_parse_sql(json_expr, typed=_NUMERIC_PAYLOAD_FIELDS)
    fallback_sql = _build_parse_sql(json_expr, typed=())
    return F.expr(
        f"if(is_valid_utf8({json_expr}), coalesce({fast_sql}, {fallback_sql}), NULL)"
    )


def _build_parse_sql(json_expr: str, typed: tuple[Field, ...]) -> str:
    """Build SQL that parses the ``typed`` fields directly and the rest as type-checked variants.

    Spark's parser ignores trailing content after the first value. Wrapping the input in an array
    that ends with a sentinel verifies that it is exactly one complete value. The sentinel is a hash
    of the input, so the input cannot contain it.
    """
    fields_ddl = ", ".join(
        f"`{field.source_name}`: {field.data_type if field in typed else 'variant'}"
        for field in PAYLOAD_FIELDS
    )
    schema = f"items array<struct<{fields_ddl}, `<end>`: string>>, unparsed string"
    wrapped_json = f"""concat('{{"items":[', {json_expr}, ',{{"<end>":"', md5({json_expr}), '"}}]}}')"""
    checks = [
        "parsed.unparsed IS NULL",
        "size(parsed.items) = 2",
        "get(parsed.items, 0) IS NOT NULL",
        f"get(parsed.items, 1).`<end>` = md5({json_expr})",
    ]
    struct_args = []
    for field in PAYLOAD_FIELDS:
        value = f"get(parsed.items, 0).`{field.source_name}`"
        if field not in typed:
            check_template, cast_template = _VARIANT_RULES.get(
                field.data_type, _VARIANT_RULES["string"]
            )
            variant_type = f"coalesce(schema_of_variant({value}), 'VOID')"
            checks.append(
                f"({check_template.format(kind=variant_type, value=value)} OR {variant_type} = 'VOID')"
            )
            value = cast_template.format(value=value)
        struct_args.append(f"'{field.name}', {value}")
    result = f"if({' AND '.join(checks)}, named_struct({', '.join(struct_args)}), NULL)"
    # Transforming a one-element array binds the parsed value to a variable, so it is evaluated only once.
    parsed = f"from_json({wrapped_json}, '{schema}', {_READ_OPTIONS})"
    return f"transform(array({parsed}), parsed -> {result})[0]"
