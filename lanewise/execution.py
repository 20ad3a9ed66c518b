"""Helpers that control how Spark executes a plan without changing its result."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 10


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings_in_force(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def evaluate_once(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Predicate pushdown copies a projected expression into every filter pushed below the projection.
    Spark cannot push a filter below the generator that produces the column.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the session can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_dataframe(
    spark: SparkSession, records: list[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few precomputed records, using Arrow to avoid Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = _MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions, up to ``max_workers`` concurrently, and return results in input order."""
    with ThreadPoolExecutor(min(max_workers, _MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
