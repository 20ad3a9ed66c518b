"""Helpers for comparing Spark results with expected rows and with DuckDB."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lanewise.schema import LABEL, PREDICTED


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with naive UTC timestamps regardless of the system time zone."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return _strip_timezones(table).to_pylist()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(record.values()) for record in collect_dicts(data)]


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows are equal as multisets, tolerating floating-point error from summation order."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(data) if isinstance(data, DataFrame) else data,
            key=_row_sort_key,
        )
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        rows_match = left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        )
        assert rows_match, f"{left} != {right}"


def assert_beats_majority_baseline(
    predictions: list[dict], margin: float = 0.15
) -> None:
    """Assert that every row has a prediction and accuracy beats the majority-class baseline by ``margin``."""
    assert all(row[PREDICTED] is not None for row in predictions)
    label_counts = Counter(row[LABEL] for row in predictions if row[LABEL] is not None)
    num_correct = sum(row[LABEL] == row[PREDICTED] for row in predictions)
    assert (
        num_correct / label_counts.total()
        >= max(label_counts.values()) / label_counts.total() + margin
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    actual = _strip_timezones(df.toArrow())
    expected = _strip_timezones(run_sql(sql, data_dir))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _row_sort_key(row: tuple) -> list:
    """Sort by non-float columns first, so that floating-point rounding cannot reorder rows."""
    exact_key = [
        (v is not None, v) if not isinstance(v, float) else (True, 0) for v in row
    ]
    return exact_key + [float(f"{v:.10g}") for v in row if isinstance(v, float)]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return one == other
