"""Queries that ingest and profile the raw CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators import csv_rows
from lanewise.plans.ingest import ingest_csv
from lanewise.queries.inputs import restore_csv_files
from lanewise.queries.sql_views import (
    CSV_FIELDS_CTE,
    CSV_READINGS_CTE,
    DATE_PARTS_SQL,
    READING_COLUMNS_SQL,
    strict_cast_sql,
)
from lanewise.schema import FIELDS
from lanewise.sources.csv_files import scan_csv_lines
from lanewise.sources.dataset import read_table
from lanewise.sources.parquet_table import DailyTable
from lanewise.workspace import new_scratch_path

_DECLARED = "declared(column_no, column_name, data_type) AS (VALUES {})".format(
    ", ".join(
        f"({position}, '{field.source_name}', '{field.data_type}')"
        for position, field in enumerate(FIELDS, 1)
    )
)


def ingest_csv_to_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a typed table partitioned by day, and read it back."""
    table = DailyTable(new_scratch_path(spark, "readings"))
    ingest_csv(
        spark,
        restore_csv_files(spark, data_dir),
        table.path,
        new_scratch_path(spark, "quarantine"),
    )
    return table.read(spark)


INGEST_CSV_TO_DAILY_TABLE_SQL = f"""
WITH {CSV_READINGS_CTE} SELECT {READING_COLUMNS_SQL}, {DATE_PARTS_SQL} FROM csv_readings"""


def profile_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each CSV column's present, missing and unparseable values."""
    return csv_rows.profile_fields(
        scan_csv_lines(spark, restore_csv_files(spark, data_dir))
    )


PROFILE_CSV_EXPORT_SQL = f"""
WITH {CSV_FIELDS_CTE}, {_DECLARED},
cells AS (
    SELECT unnest(fields) AS text, unnest(range(1, 16)) AS column_no
    FROM csv_fields WHERE len(fields) = 15),
states AS (
    SELECT column_no, CASE
        WHEN text IS NULL OR (data_type = 'double' AND text = 'NaN') THEN 'missing'
        WHEN data_type = 'int' AND {strict_cast_sql("text", "int")} IS NULL THEN 'unreadable'
        WHEN data_type = 'double' AND {strict_cast_sql("text", "double")} IS NULL THEN 'unreadable'
        WHEN data_type = 'timestamp' AND {strict_cast_sql("text", "timestamp")} IS NULL THEN 'unreadable'
        ELSE 'present' END AS state
    FROM cells JOIN declared USING (column_no))
SELECT column_no::INT AS column_no, column_name, data_type, count(state) AS n_rows,
    count(*) FILTER (state = 'missing') AS n_missing,
    count(*) FILTER (state = 'unreadable') AS n_unreadable,
    count(*) FILTER (state = 'present') AS n_present
FROM declared LEFT JOIN states USING (column_no) GROUP BY ALL"""


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types, and flag those that differ from the declared schema."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    data_lines_df = lines_df.withColumn(
        "line", F.when(csv_rows.is_data_line(), F.col("line"))
    )
    return csv_rows.infer_types(data_lines_df, file="file_id")


INFER_CSV_TYPES_SQL = f"""
WITH {CSV_FIELDS_CTE}, {_DECLARED},
cells AS (
    SELECT file_id, unnest(range(1, 16)) AS column_no, unnest(fields) AS text
    FROM csv_fields WHERE len(fields) = 15
    UNION ALL SELECT DISTINCT file_id, unnest(range(1, 16)), NULL FROM csv_lines),
inferred AS (
    SELECT file_id, column_no, count(text) AS n_values, CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count({strict_cast_sql("text", "int")}) THEN 'int'
        WHEN count({strict_cast_sql("text", "bigint")}) THEN 'bigint'
        WHEN count({strict_cast_sql("text", "double")}) THEN 'double'
        WHEN count({strict_cast_sql("text", "timestamp")}) THEN 'timestamp'
        ELSE 'string' END AS inferred_type
    FROM cells GROUP BY file_id, column_no)
SELECT file_id, column_no::INT AS column_no, column_name, n_values, inferred_type,
    inferred_type <> data_type AS differs
FROM inferred JOIN declared USING (column_no)"""


def csv_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List CSV lines that are malformed or lack a valid timestamp, for upstream producers to fix."""
    return csv_rows.find_invalid_lines(read_table(spark, data_dir, "csv_lines"))


CSV_LINE_FAULTS_SQL = f"""
WITH {CSV_READINGS_CTE}
SELECT file_id, line_no,
    CASE WHEN len(fields) <> 15 THEN 'field_count' WHEN bad_number IS NOT NULL THEN 'bad_number'
        WHEN ts IS NULL THEN 'bad_time' END AS fault,
    CASE fault WHEN 'bad_number' THEN bad_number WHEN 'bad_time' THEN 'Timestamp' END AS bad_column,
    line
FROM csv_values WHERE fault IS NOT NULL"""
