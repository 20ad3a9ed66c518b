"""Skew-resistant joins, cumulative sums and ranking that avoid shuffling a whole group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lanewise.functions.numbers import floor_div
from lanewise.functions.readings import all_of
from lanewise.workspace import materialize

_BUCKETS_PER_LOG_UNIT = 256
_KEY_BUCKETS = 4096
_MIN_HOT_ROWS = 1000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null predicate that matches all rows with a hot key, plus a few false positives.

    Runs one pass over ``df`` to count rows in a fixed number of hash buckets.
    """
    bucket = F.pmod(F.hash(*keys), F.lit(_KEY_BUCKETS))
    counts = dict(df.groupBy(bucket).count().collect())
    threshold = max(2 * sum(counts.values()) / _KEY_BUCKETS, _MIN_HOT_ROWS)
    return bucket.isin(
        [bucket_id for bucket_id, count in counts.items() if count > threshold]
    )


def salt_bit(row_id: str) -> Column:
    """Return one of 64 salts, encoded as a single bit, to distribute the rows of a hot join key.

    ``bit_or`` combines a key's salts into a bitmask. ``explode_salts`` then replicates the other side of
    the join for only those salts, so non-skewed keys cost no more than they would without salting.
    """
    return F.expr(f"shiftleft(1L, pmod(hash({row_id}), 64))")


def explode_salts(salt_mask: str) -> Column:
    """Explode a salt bitmask into one row per set bit."""
    all_bits = "transform(sequence(0, 63), place -> shiftleft(1L, place))"
    set_bits = f"filter({all_bits}, bit -> (bit & {salt_mask}) != 0)"
    return F.explode(
        F.expr(f"if(bit_count({salt_mask}) = 1, array({salt_mask}), {set_bits})")
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregates: dict[str, Column],
    having: Column | str = "true",
) -> DataFrame:
    """Add group-level ``aggregates`` to each row, keeping only the groups that satisfy ``having``.

    Aggregates are combined map-side and joined back with a salt derived from ``salt_by``,
    so no task receives a whole group. Rows with a null key are dropped.
    """
    salted = df.withColumn("_salt", salt_bit(salt_by))
    group_stats = salted.groupBy(*keys).agg(
        F.bit_or("_salt").alias("_salts"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return _join_salted(salted, group_stats.where(having), keys, "inner")


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key, replicating that row for each salt in use."""
    salted = df.withColumn("_salt", salt_bit(salt_by))
    salt_masks = salted.groupBy(*keys).agg(F.bit_or("_salt").alias("_salts"))
    return _join_salted(salted, salt_masks.join(lookup, list(keys)), keys, how)


def _join_salted(
    salted: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    replicated = lookup.withColumn("_salt", explode_salts("_salts")).drop("_salts")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def exclusive_cumulative_sums(
    group_cols: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> dict[str, Column]:
    """Return ``<value>_below`` and ``<value>_above``, the sums over all preceding and all following rows.

    These are plain window functions, intended for groups of bounded size. The ``_above`` sum uses a
    descending sort because Spark recomputes an UNBOUNDED FOLLOWING frame for every row.
    """
    sums = {}
    for suffix, sort_order in (
        ("below", F.asc(order_col)),
        ("above", F.desc(order_col)),
    ):
        frame = Window.partitionBy(*group_cols).orderBy(sort_order)
        frame = frame.rowsBetween(Window.unboundedPreceding, -1)
        for value_col in value_cols:
            sums[f"{value_col}_{suffix}"] = F.coalesce(
                F.sum(value_col).over(frame), F.lit(0)
            )
    return sums


def with_exclusive_cumulative_sums(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``exclusive_cumulative_sums`` for groups of any size. ``order_col`` must be numeric and unique per group.

    ``order_col`` is split into log-scale buckets about 0.4% wide; fewer than 400,000 cover all doubles.
    Cumulative sums within each bucket are added to cumulative sums over the bucket totals.
    """
    order_value = F.col(order_col)
    bucket = F.floor(
        F.signum(order_value) * F.log1p(F.abs(order_value)) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed = materialize(df).withColumn("_band", bucket)
    keys = [*group_cols, "_band"]
    offsets = exclusive_cumulative_sums(group_cols, "_band", value_cols)
    buckets = bucketed.groupBy(*keys).agg(
        *(F.sum(value_col).alias(value_col) for value_col in value_cols)
    )
    buckets = buckets.select(
        *keys, *(offset.alias(f"_{name}") for name, offset in offsets.items())
    )
    joined = null_safe_join(
        bucketed.withColumns(exclusive_cumulative_sums(keys, order_col, value_cols)),
        buckets,
        keys,
    )
    return joined.select(
        *df.columns,
        *((F.col(name) + F.col(f"_{name}")).alias(name) for name in offsets),
    )


def with_row_index(
    df: DataFrame, group_col: str, order_cols: Sequence[Column], index_col: str
) -> DataFrame:
    """Add a zero-based row index within each group, using a distributed sort on ``order_cols``.

    Each sorted partition indexes its own rows, offset by the group's row count in preceding partitions.
    """
    id_cols = {
        "_part": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(group_col, *order_cols).withColumns(id_cols))
    partitions = sorted_df.groupBy(group_col, "_part").agg(
        F.count("*").alias("n"), F.min("_place").alias("first")
    )
    offset = exclusive_cumulative_sums([group_col], "_part", ["n"])["n_below"] - F.col(
        "first"
    )
    joined = null_safe_join(
        sorted_df,
        partitions.select(group_col, "_part", offset.alias("_shift")),
        [group_col, "_part"],
    )
    return joined.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(index_col)
    )


def with_lookback(
    series: DataFrame,
    step: Column,
    lookback: int,
    build_window_cols: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that look back at most ``lookback`` steps along a series.

    The series is split into buckets that are windowed independently. Rows near the end of a bucket are
    replicated into the next, so that its first rows have a complete lookback window.
    """
    bucket_width = 4 * lookback
    indexed = series.withColumn("_step", step)
    own_bucket = floor_div("_step", bucket_width)
    last_bucket = floor_div(F.col("_step") + lookback, bucket_width)
    replicated = indexed.withColumn(
        "_stretch", F.explode(F.sequence(own_bucket, last_bucket))
    )
    windowed = replicated.withColumns(
        build_window_cols(Window.partitionBy("_stretch").orderBy("_step"))
    )
    return windowed.where(F.col("_stretch") == own_bucket).drop("_step", "_stretch")
