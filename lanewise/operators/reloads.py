"""Change detection, upserts and deduplication for readings reloaded from a later export."""

import datetime
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.execution import get_shuffle_partitions
from lanewise.functions.readings import any_of, has
from lanewise.functions.times import start_of_day, date_from_parts, timestamp_to_date
from lanewise.operators.relational import explode_salts, has_hot_key, salt_bit
from lanewise.schema import DATE_PARTS, LABEL, LOCATION_COLUMNS, MEASURES

# Natural key: rows that match on these columns are versions of the same reading.
READING_KEY = ("ts", *LOCATION_COLUMNS)


def get_latest_versions(
    readings: DataFrame, columns: Sequence[str], block: Column | None = None
) -> DataFrame:
    """Return the highest ``obs_id`` and that row's ``columns``, including nulls, per fully non-null reading key.

    Using an aggregate deduplicates hot keys map-side, before the shuffle.

    If given, ``block`` must be a number derived from the key. It is added as a column and used to partition
    the result, so windows by block and location ordered by time need no further shuffle or sort. Deduplication
    then uses such a window, and only hot keys are pre-aggregated.
    """
    keyed = readings.where(has(*READING_KEY))
    if block is None:
        latest_values = (F.max_by(name, "obs_id").alias(name) for name in columns)
        return keyed.groupBy(*READING_KEY).agg(
            F.max("obs_id").alias("obs_id"), *latest_values
        )

    is_hot = has_hot_key(keyed, READING_KEY)
    # Match max_by above: a row with a null obs_id contributes no values.
    values = (F.when(has("obs_id"), F.col(name)).alias(name) for name in columns)
    non_skewed = keyed.where(~is_hot).select(*READING_KEY, "obs_id", *values)
    versions = non_skewed.unionByName(get_latest_versions(keyed.where(is_hot), columns))
    # Pin the partition count: readings compress well, so AQE's size-based coalescing would cause larger sorts.
    versions = versions.repartition(
        get_shuffle_partitions(readings.sparkSession), block
    ).withColumn("block", block)
    next_ts = F.lead("ts").over(
        Window.partitionBy("block", *LOCATION_COLUMNS).orderBy("ts", "obs_id")
    )
    return (
        versions.withColumn("_is_latest", ~next_ts.eqNullSafe(F.col("ts")))
        .where("_is_latest")
        .drop("_is_latest")
    )


def collect_distinct_dates(readings: DataFrame) -> list[datetime.date]:
    """Return the sorted, distinct UTC dates of the readings. One row per day is small enough to collect."""
    dates = readings.where(has("ts")).select(timestamp_to_date("ts")).distinct()
    return sorted(day for (day,) in dates.collect())


def filter_by_dates(readings: DataFrame, dates: Sequence[datetime.date]) -> DataFrame:
    """Filter readings to ``dates`` with predicates that allow partition pruning or row group skipping."""
    if set(DATE_PARTS) <= set(readings.columns):
        return readings.where(date_from_parts().isin(*dates))
    indexed_dates = enumerate(sorted(set(dates)))
    runs = [
        [day for _, day in run]
        for _, run in groupby(indexed_dates, lambda pair: pair[1].toordinal() - pair[0])
    ]
    bounds = ((start_of_day(run[0]), start_of_day(F.lit(run[-1]) + 1)) for run in runs)
    return readings.where(
        any_of((F.col("ts") >= start) & (F.col("ts") < end) for start, end in bounds)
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its number of occurrences as ``n_copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("n_copies"))


def upsert(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, which must have one row per reading key, replacing all stored rows with that key.

    Each upserted row gets an ``outcome`` of ``replaced`` or ``added``. Unmatched stored rows are unchanged.
    To handle hot keys, stored rows are salted by ``obs_id``, or by all columns if that column is absent.
    """
    salted = stored.withColumn(
        "_salt", salt_bit("obs_id" if "obs_id" in stored.columns else "*")
    )
    stored_keys = salted.groupBy(*READING_KEY).agg(F.bit_or("_salt").alias("_salts"))
    joined = updates.join(stored_keys, list(READING_KEY), "left")
    replaced_keys = joined.where(has("_salts")).select(
        *READING_KEY, explode_salts("_salts").alias("_salt")
    )
    unchanged = salted.join(replaced_keys, [*READING_KEY, "_salt"], "left_anti").drop(
        "_salt"
    )
    upserted = joined.withColumn(
        "outcome", F.when(has("_salts"), "replaced").otherwise("added")
    ).drop("_salts")
    return unchanged.unionByName(upserted, allowMissingColumns=True)


def summarise_changes(stored: DataFrame, reloaded: DataFrame) -> DataFrame:
    """Count the added, dropped, changed, unchanged and relabelled readings for each date in an export.

    Only stored rows for those dates are read, and both sides are compared in a single aggregation.
    """

    def tag_source(readings: DataFrame, is_new: bool) -> DataFrame:
        return readings.where(has(*READING_KEY)).select(
            timestamp_to_date("ts").alias("obs_date"),
            *READING_KEY,
            "obs_id",
            F.struct(*MEASURES).alias("measures"),
            F.lit(is_new).alias("is_new"),
        )

    incoming = tag_source(reloaded, is_new=True)
    combined = tag_source(
        filter_by_dates(stored, collect_distinct_dates(incoming)), is_new=False
    ).unionByName(incoming)
    is_new, obs_id = F.col("is_new"), F.col("obs_id")
    version_pairs = combined.groupBy("obs_date", *READING_KEY).agg(
        F.max_by("measures", F.when(~is_new, obs_id)).alias("old"),
        F.max_by("measures", F.when(is_new, obs_id)).alias("new"),
    )
    old, new = F.col("old"), F.col("new")
    return version_pairs.groupBy("obs_date").agg(
        F.count_if(old.isNull()).alias("n_added"),
        F.count_if(new.isNull()).alias("n_dropped"),
        F.count_if(old != new).alias("n_changed"),
        F.count_if(old == new).alias("n_unchanged"),
        F.count_if(has("old", "new") & ~old[LABEL].eqNullSafe(new[LABEL])).alias(
            "n_relabelled"
        ),
    )
