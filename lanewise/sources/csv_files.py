"""Read and write sensor CSV files, resolving columns by name from each file's header."""

import re
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.execution import get_task_slots, evaluate_once, settings_in_force
from lanewise.functions.numbers import floor_div
from lanewise.functions.text import is_blank, split_csv_line
from lanewise.schema import DATE_PARTS, FIELDS, READING_COLUMNS
from lanewise.workspace import materialize

HEADER = ",".join(field.source_name for field in FIELDS)

# Use Spark's CSV reader only to discover and split files and skip headers. Its field parser fails the job
# on a malformed line with too many commas, and discards the raw text needed to quarantine a line.
# The separator and quote are set to a line terminator, which no line can contain, so lines are read whole.
_LINE_OPTIONS = {
    "header": "true",
    "sep": "\r",
    "quote": "\r",
    "recursiveFileLookup": "true",
}
_SOURCE_FILE_EXPR = "_metadata.file_path AS source_file"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = threading.Lock()


def scan_csv_lines(
    spark: SparkSession, path: str, max_extra_columns: int = 1000
) -> DataFrame:
    """Return ``source_file``, ``line`` and ``layout`` for each data line in the CSV files under ``path``.

    Headers may use source or column names, in any order and any case, quoted or unquoted.
    ``layout`` holds the file's column count (``width``), the indices of the 15 fields (``places``) and
    the indices of the extra columns found across all files (``extra``). It is null for the standard
    header. ``places`` is null if the header contains no known field or repeats one.
    Raises ``ValueError`` if there are more than ``max_extra_columns`` distinct extra columns.
    """
    with _limit_listing_parallelism(spark):
        lines = spark.read.options(**_LINE_OPTIONS).csv(path, "line string")
    return _with_layouts(_select_data_lines(lines), [path], max_extra_columns)


def stream_csv_lines(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the data lines of each new file once. Pass every micro-batch to ``with_batch_layouts``."""
    reader = spark.readStream.options(
        **_LINE_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _select_data_lines(reader.csv(path, "line string"))


def with_batch_layouts(lines: DataFrame, max_extra_columns: int = 1000) -> DataFrame:
    """Add the ``layout`` column described in ``scan_csv_lines`` to a ``stream_csv_lines`` micro-batch."""
    files = (
        unquote(file) for (file,) in lines.select("source_file").distinct().collect()
    )
    return _with_layouts(
        lines,
        [re.sub(r"([][{}*?\\])", r"\\\1", file) for file in files],
        max_extra_columns,
    )


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Limit file listing to four tasks per task slot, unless the session sets the parallelism explicitly.

    By default Spark launches one task per directory, which costs far more than the listing itself.
    """
    with _LISTING_LOCK:
        parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY, None) or str(
            4 * get_task_slots(spark)
        )
        with settings_in_force(spark, {_LISTING_PARALLELISM_KEY: parallelism}):
            yield


def _select_data_lines(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(_SOURCE_FILE_EXPR, "line").where(~is_blank(F.col("line")))


def _with_layouts(
    lines: DataFrame, paths: Sequence[str], max_extra_columns: int
) -> DataFrame:
    headers = materialize(_read_nonstandard_headers(lines.sparkSession, paths))
    names = headers.where("is_usable").select(F.explode("names").alias("name"))
    unknown_names = (
        names.where(~F.col("name").isin("", *READING_COLUMNS))
        .distinct()
        .limit(max_extra_columns + 1)
    )
    extra_columns = sorted(name for (name,) in unknown_names.collect())
    if len(extra_columns) > max_extra_columns:
        raise ValueError(
            f"the CSV files have more than {max_extra_columns} extra columns"
        )

    def get_column_index(name: str) -> Column:
        return (
            (F.nullif(F.array_position("names", name), F.lit(0)) - 1)
            .cast("int")
            .alias(name)
        )

    layout = F.struct(
        F.size("names").alias("width"),
        F.when(
            F.col("is_usable"), F.array(*map(get_column_index, READING_COLUMNS))
        ).alias("places"),
        F.struct(*map(get_column_index, extra_columns)).alias("extra"),
    )
    return lines.join(
        headers.select("source_file", layout.alias("layout")), "source_file", "left"
    )


def _read_nonstandard_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the column ``names`` of each file whose first non-blank line is not the standard header."""
    with _limit_listing_parallelism(spark):
        lines = spark.read.text(list(paths), recursiveFileLookup=True)
    first_splits = lines.where(
        F.expr("_metadata.file_block_start = 0") & F.col("value").rlike(r"[^\x00-\x20]")
    )
    numbered = first_splits.selectExpr(
        _SOURCE_FILE_EXPR, "value", "monotonically_increasing_id() AS position"
    )
    headers = numbered.groupBy("source_file").agg(
        F.min_by("value", "position").alias("header")
    )
    names = F.transform(split_csv_line(F.col("header")), _normalize_column_name)
    parsed_headers = evaluate_once(
        headers.where(F.col("header") != HEADER), {"names": names}
    )
    known_names = F.filter("names", lambda name: name.isin(*READING_COLUMNS))
    is_valid_header = (F.size(known_names) > 0) & (
        F.size(known_names) == F.size(F.array_distinct(known_names))
    )
    return parsed_headers.select(
        "source_file", "names", is_valid_header.alias("is_usable")
    )


def _normalize_column_name(title: Column) -> Column:
    """Map a header name to its canonical column name.

    Unknown names are lowercased and sanitized, and prefixed with ``stated_`` if they would collide
    with a column added during ingestion.
    """
    name_map = F.create_map(
        *(
            F.lit(name)
            for field in FIELDS
            for name in (field.source_name.lower(), field.name)
        )
    )
    cleaned = F.btrim(
        F.regexp_replace(F.lower(title), r"[^\p{L}\p{N}]+", "_"), F.lit("_")
    )
    fallback = F.when(
        cleaned.isin(*DATE_PARTS, "source_file"), F.concat(F.lit("stated_"), cleaned)
    ).otherwise(cleaned)
    return F.coalesce(F.try_element_at(name_map, F.lower(F.trim(title))), fallback)


def write_csv_files(
    lines: DataFrame,
    path: str,
    folders: tuple[str, ...] = (),
    lines_per_file: int = 1_000_000,
) -> None:
    """Reconstruct CSV files from a DataFrame of ``file_id``, ``line_no`` and ``line``.

    Files longer than ``lines_per_file`` are split into parts, each repeating line 1 as its header,
    so that no single task writes a very large file. If line 1 is missing or blank, the standard
    header is used. ``folders`` lists the columns to partition the output by.
    """
    part_keys = [*folders, "file_id", "part"]
    parts = lines.select(
        *folders,
        "file_id",
        floor_div("line_no", lines_per_file).alias("part"),
        "line_no",
        "line",
    )
    first_lines = lines.where((F.col("line_no") == 1) & ~is_blank(F.col("line")))
    file_headers = first_lines.groupBy("file_id").agg(F.max("line").alias("line"))
    part_headers = (
        parts.select(*part_keys)
        .distinct()
        .join(file_headers, "file_id", "left")
        .fillna({"line": HEADER})
    )
    output_lines = parts.where(F.col("line_no") > 1).unionByName(
        part_headers.withColumn("line_no", F.lit(1))
    )
    (
        output_lines.withColumn("file", F.concat_ws("-", "file_id", "part"))
        .repartition(*folders, "file")
        .sortWithinPartitions(*folders, "file", "line_no")
        .select(*folders, "file", "line")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(*folders, "file")
        .text(path)
    )
