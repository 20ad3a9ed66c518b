"""Deterministic train/test splits that are independent of row order and file layout."""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.execution import get_task_slots
from lanewise.operators.reloads import count_duplicates

SEED = 42
TRAIN_SHARE = Fraction(7, 10)
KEY = "obs_id"

_DUPLICATES_PER_CHUNK = 10_000
_BITS_PER_PASS = 12


def is_in_hash_sample(
    share: Fraction = TRAIN_SHARE, key: str = KEY, seed: int = SEED
) -> Column:
    """Return whether the key's seeded MD5 hash falls in the first ``share`` of the hash range.

    The sample is reproducible in any SQL engine, and adding or removing rows never reassigns other rows.
    """
    if not 0 <= share < 1:
        raise ValueError(f"share must be at least 0 and below 1, got {share}")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return digest < f"{math.floor(share * 16**8):08x}"


def split_by_key(
    df: DataFrame, share: Fraction = TRAIN_SHARE, key: str = KEY, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (about ``share`` of the rows) and a test set, without a shuffle."""
    is_train = is_in_hash_sample(share, key, seed)
    return df.where(is_train), df.where(~is_train)


class ExactSplit(NamedTuple):
    """A predicate that selects the test rows, and the row counts of both subsets."""

    is_test: Column
    n_train: int
    n_test: int


def split_exact(
    df: DataFrame,
    test_share: Fraction = 1 - TRAIN_SHARE,
    key: str = KEY,
    seed: int = SEED,
    sortable_rows: int = 50_000,
) -> ExactSplit:
    """Hold out exactly ``test_share`` of the rows, rounded up. ``key`` must be a unique bigint.

    The rows with the lowest key hashes form the test set. The cutoff is found by radix selection:
    count hashes by their leading bits and narrow to one prefix, until at most ``sortable_rows``
    are left to sort. Each pass reads only the key column, and input rows are never shuffled.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    hashes_df = df.select(key_hash.alias("draw"))
    shift = 64 - _BITS_PER_PASS
    counts = _prefix_counts(hashes_df, shift)
    n_rows = sum(count for _, count in counts)
    n_test = rank = math.ceil(n_rows * Fraction(str(test_share)))
    if n_test == 0:
        return ExactSplit(F.lit(False), n_rows, 0)
    while True:
        prefix, rank = _locate_rank(counts, rank)
        hashes_df = hashes_df.where(F.shiftright("draw", shift) == prefix)
        if rank <= sortable_rows or shift == 0:
            break
        shift = max(shift - _BITS_PER_PASS, 0)
        counts = _prefix_counts(hashes_df, shift)
    cutoff = hashes_df.orderBy("draw").limit(rank).agg(F.max("draw")).first()[0]
    return ExactSplit(key_hash <= cutoff, n_rows - n_test, n_test)


def _prefix_counts(hashes_df: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(hashes_df.groupBy(F.shiftright("draw", shift)).count().collect())


def _locate_rank(counts: list[tuple[int, int]], rank: int) -> tuple[int, int]:
    """Return the prefix of the hash at ``rank``, and the hash's rank within that prefix."""
    for prefix, count in counts:
        if rank <= count:
            return prefix, rank
        rank -= count
    raise ValueError("cannot hold out more rows than there are")


def with_row_key(
    df: DataFrame, key: str = KEY, copies_per_run: int = _DUPLICATES_PER_CHUNK
) -> DataFrame:
    """Add a deterministic surrogate key: a hash of each row's values and its duplicate index.

    Identical rows are counted and then exploded again. To avoid skew, heavily duplicated rows are
    exploded in chunks of ``copies_per_run`` that are repartitioned across the cluster.
    """
    counts_df = count_duplicates(df)
    n_copies = F.col("n_copies")
    unskewed_df = counts_df.where(n_copies <= copies_per_run).withColumn(
        "_first", F.lit(1).cast("bigint")
    )
    chunk_starts = F.explode(F.sequence(F.lit(1), n_copies, F.lit(copies_per_run)))
    skewed_df = counts_df.where(n_copies > copies_per_run).withColumn(
        "_first", chunk_starts
    )
    chunks_df = unskewed_df.unionByName(
        skewed_df.repartition(get_task_slots(df.sparkSession), "_first", *df.columns)
    )
    copy_indices = F.sequence(
        "_first", F.least(n_copies, F.col("_first") + (copies_per_run - 1))
    )
    # xxhash64 skips nulls, so without these flags (x, NULL) and (NULL, x) would collide.
    null_flags = (F.isnull(name) for name in df.columns)
    return chunks_df.withColumn("_copy", F.explode(copy_indices)).select(
        F.xxhash64("_copy", *df.columns, *null_flags).alias(key), *df.columns
    )
