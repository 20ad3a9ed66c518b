"""Helpers for stateful streaming aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_negative_zeros(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace -0.0 with 0.0 in ``keys``, because the state store compares keys bytewise."""
    double_columns = [
        name for name, data_type in df.dtypes if name in keys and data_type == "double"
    ]
    return df.withColumns({name: F.col(name) + 0.0 for name in double_columns})


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch start time as ``batch_time``. The value is stable across retries."""
    return stream.withColumn("batch_time", F.current_timestamp())


def is_new_group() -> Column:
    """Return an aggregate that is true only in a group's first batch. Requires ``with_batch_time``."""
    return F.min("batch_time") == F.max("batch_time")
