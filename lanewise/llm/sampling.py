"""Bounded-size sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(
    df: DataFrame, key_columns: list[str], n_rows: int, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` of ``n_rows`` rows, ordered by a hash of the unique key ``key_columns``.

    The sample is independent of partitioning. In total, tasks emit about twice ``sample_size`` rows.
    """
    bucket = F.pmod(F.xxhash64(*key_columns, F.lit(sample_size)), F.lit(max(1, n_rows)))
    return (
        df.where(bucket < 2 * sample_size + 16)
        .orderBy(bucket, *key_columns)
        .limit(sample_size)
    )
