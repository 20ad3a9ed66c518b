"""Parsing, validation and profiling of CSV data lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.execution import evaluate_once
from lanewise.functions.numbers import replace_nan_with_null
from lanewise.functions.text import is_blank, parse_as, split_csv_line
from lanewise.schema import FIELDS, NUMERIC_FIELDS, READING_COLUMNS, Field

_INFERRED_TYPES = ("int", "bigint", "double", "timestamp", "string")


def is_data_line() -> Column:
    """Return whether a numbered ``line`` is neither its file's header nor blank."""
    return (F.col("line_no") > 1) & ~is_blank(F.col("line"))


def is_well_formed() -> Column:
    """Return whether a parsed line can be loaded. An invalid timestamp does not prevent loading."""
    return F.col("fault").isNull() | (F.col("fault") == "bad_time")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding its 15 typed fields, its first ``fault`` and the ``bad_column``.

    The fault codes are ``bad_header`` (the file's columns cannot be resolved), ``field_count`` (the field
    count differs from the header's), ``bad_number`` (a numeric field is unparseable) and ``bad_time`` (the
    timestamp is empty or unparseable). Empty fields, missing fields and NaN become null. Additional columns
    are kept as strings in the ``extra`` struct. Lines without a ``layout`` use the standard layout.
    """
    unparseable_names = (
        F.when(_is_unparseable(field), field.source_name) for field in NUMERIC_FIELDS
    )
    fault = (
        F.when(F.isnull("_fields"), "bad_header")
        .when(~_has_all_fields(), "field_count")
        .when(F.isnotnull("_bad_number"), "bad_number")
        .when(F.isnull("ts"), "bad_time")
    )
    bad_column = F.when(fault == "bad_number", F.col("_bad_number")).when(
        fault == "bad_time", FIELDS[0].source_name
    )
    parsed_df = _with_parsed_fields(lines).withColumn(
        "_bad_number", F.coalesce(*unparseable_names)
    )
    parsed_df = parsed_df.withColumns({"fault": fault, "bad_column": bad_column})
    return replace_nan_with_null(parsed_df.drop("_fields", "_bad_number"))


def parse_readings(lines: DataFrame) -> DataFrame:
    """Return the 15 typed fields of each well-formed line."""
    return parse_lines(lines).where(is_well_formed()).select(*READING_COLUMNS)


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the numbered lines that are malformed or lack a valid timestamp, with the reason."""
    invalid_df = parse_lines(lines.where(is_data_line())).where(F.isnotnull("fault"))
    return invalid_df.select("file_id", "line_no", "fault", "bad_column", "line")


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count each field's missing, unparseable and present values in the 15-field lines."""
    field_stats = []
    for index, field in enumerate(FIELDS):
        n_rows = F.count("*")
        n_present = F.count(field.name)
        n_unparseable = F.count_if(f"unreadable_{index}")
        field_stats.append(
            F.struct(
                *_field_metadata(index),
                n_rows.alias("n_rows"),
                (n_rows - n_unparseable - n_present).alias("n_missing"),
                n_unparseable.alias("n_unreadable"),
                n_present.alias("n_present"),
            )
        )
    flags = {
        f"unreadable_{index}": _is_unparseable(field)
        for index, field in enumerate(FIELDS)
    }
    flagged_df = replace_nan_with_null(
        _with_parsed_fields(lines).where(_has_all_fields()).withColumns(flags)
    )
    return flagged_df.agg(F.array(*field_stats).alias("fields")).select(
        F.inline("fields")
    )


def infer_types(lines: DataFrame, file: str) -> DataFrame:
    """Infer the narrowest type that fits every value in the 15-field lines, per ``file`` and field.

    Each value is ranked by its own narrowest type, so only the minimum and maximum rank are needed:
    numeric types are widened, and any other mix falls back to string. Other lines, including null ones,
    pass through with empty values so that files with no usable lines still appear in the output.
    """
    fields = F.when(_has_all_fields(), F.col("_fields")).otherwise(
        F.array_repeat(F.lit(""), len(FIELDS))
    )
    split_df = evaluate_once(lines, {"_texts": split_csv_line(F.col("line"))})
    split_df = evaluate_once(
        split_df, {"_fields": _reorder_fields(lines, F.col("_texts"))}
    )
    values_df = split_df.select(file, F.posexplode(fields).alias("place", "text"))
    text = F.col("text")
    candidate_ranks = (
        F.when(parse_as(text, data_type).isNotNull(), rank)
        for rank, data_type in enumerate(_INFERRED_TYPES)
    )
    ranked_df = values_df.withColumn(
        "rank", F.when(text != "", F.coalesce(*candidate_ranks))
    )
    rank_ranges = ranked_df.groupBy(file, "place").agg(
        F.count("rank").alias("n_values"),
        F.min("rank").alias("low"),
        F.max("rank").alias("high"),
    )
    max_rank = F.col("high")
    is_compatible = (max_rank <= _INFERRED_TYPES.index("double")) | (
        F.col("low") == max_rank
    )
    inferred_type = F.when(
        is_compatible, F.lit(list(_INFERRED_TYPES))[max_rank]
    ).otherwise("string")
    declared_field = F.array(
        *(F.struct(*_field_metadata(i)) for i in range(len(FIELDS)))
    )[F.col("place")]
    return rank_ranges.select(
        file,
        declared_field["column_no"].alias("column_no"),
        declared_field["column_name"].alias("column_name"),
        "n_values",
        inferred_type.alias("inferred_type"),
        (inferred_type != declared_field["data_type"]).alias("differs"),
    )


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add each line's raw string ``_fields`` and a typed column for each field.

    Parsing inside a generator and a lambda runs once per line and bypasses whole-stage code
    generation, which would otherwise produce a method too large for the JVM to compile.
    """
    extra_names = (
        lines.select("layout.extra.*").columns if "layout" in lines.columns else []
    )

    def apply_layout(tokens: Column) -> Column:
        extras = (
            parse_as(F.get(tokens, F.col("layout.extra")[name]), "string").alias(name)
            for name in extra_names
        )
        return F.struct(
            _reorder_fields(lines, tokens).alias("_fields"),
            F.struct(*extras).alias("extra"),
        )

    def cast_fields(line: Column) -> Column:
        values = (
            parse_as(F.get(line["_fields"], i), f.data_type).alias(f.name)
            for i, f in enumerate(FIELDS)
        )
        return F.struct(
            line["_fields"].alias("_fields"), line["extra"].alias("extra"), *values
        )

    split_line = F.array(split_csv_line(F.col("line")))
    return lines.select(
        "*", F.inline(F.transform(F.transform(split_line, apply_layout), cast_fields))
    )


def _reorder_fields(lines: DataFrame, tokens: Column) -> Column:
    """Reorder tokens by the line's layout. The result is empty for a wrong field count and null for a bad header."""
    if "layout" not in lines.columns:
        return tokens
    reordered = F.transform(
        "layout.places", lambda index: F.coalesce(F.get(tokens, index), F.lit(""))
    )
    matches_layout = F.isnull("layout.places") | (
        F.size(tokens) == F.col("layout.width")
    )
    return (
        F.when(F.isnull("layout"), tokens)
        .when(matches_layout, reordered)
        .otherwise(F.array())
    )


def _has_all_fields() -> Column:
    return F.size("_fields") == len(FIELDS)


def _is_unparseable(field: Field) -> Column:
    return F.expr(f"{field.name} IS NULL AND get(_fields, {FIELDS.index(field)}) != ''")


def _field_metadata(index: int) -> list[Column]:
    field = FIELDS[index]
    return [
        F.lit(index + 1).alias("column_no"),
        F.lit(field.source_name).alias("column_name"),
        F.lit(field.data_type).alias("data_type"),
    ]
