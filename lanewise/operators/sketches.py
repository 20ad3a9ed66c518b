"""Approximate aggregates and sampling for tables too large to count exactly or plot in full on each refresh."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.numbers import total
from lanewise.functions.readings import has
from lanewise.functions.times import date_from_parts
from lanewise.operators.relational import (
    explode_salts,
    salt_bit,
    exclusive_cumulative_sums,
)
from lanewise.operators.splits import SEED
from lanewise.schema import LOCATION_COLUMNS
from lanewise.workspace import materialize

PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Limits the relative rank error of each percentile to 1/2000.
_QUANTILE_ACCURACY = 2_000


def distinct_locations_by_period(served: DataFrame) -> DataFrame:
    """Count rows and estimate distinct locations per day, per month and overall, using the date part columns.

    One HyperLogLog sketch is built per day, and the daily sketches are merged for longer periods.
    """
    daily_sketches = (
        served.where(has(*LOCATION_COLUMNS))
        .select(
            date_from_parts().alias("date"), F.xxhash64(*LOCATION_COLUMNS).alias("site")
        )
        .where(has("date"))
        .groupBy("date")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("site", _DISTINCT_SKETCH_BITS).alias("sites"),
        )
    )
    # Union the sketch with itself, because the estimate of a never-merged sketch depends on input order.
    merged_sketch = F.hll_union_agg("sites")
    aggregates = [
        total("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch)).alias(
            "approx_locations"
        ),
    ]
    periods = daily_sketches.selectExpr(
        "*",
        "stack(2, 'day', date, 'month', trunc(date, 'month')) AS (grain, period_start)",
    )
    overall = daily_sketches.agg(F.lit("all").alias("grain"), *aggregates)
    by_period = periods.groupBy("grain", "period_start").agg(*aggregates)
    return by_period.unionByName(overall, allowMissingColumns=True)


def measure_quantiles(
    df: DataFrame,
    group_col: str,
    measures: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles of each measure per group. Each estimate is an actual input value."""
    fractions = [pct / 100 for pct in percentiles]
    sketches = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n_values"),
            F.percentile_approx(
                F.col(name).cast("double"), fractions, _QUANTILE_ACCURACY
            ).alias("at"),
        )
        for name in measures
    )
    per_measure = (
        df.groupBy(group_col)
        .agg(F.array(*sketches).alias("all"))
        .select(group_col, F.inline("all"))
    )
    per_percentile = per_measure.select(
        "*", F.posexplode("at").alias("place", "approx_value")
    )
    pct = F.lit(list(percentiles))[F.col("place")].alias("pct")
    return per_percentile.select(group_col, "measure", pct, "n_values", "approx_value")


def busiest_locations(readings: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` locations by row count, with the total across all locations, in one scan.

    Each map task emits one partial count per location, and each reducer only its local top N. This
    costs little more than a sketch, which could not rank locations with similar counts.
    """
    counts = readings.where(has(*LOCATION_COLUMNS)).groupingSets(
        [LOCATION_COLUMNS, []], *LOCATION_COLUMNS
    )
    counts = counts.agg((-F.count("*")).alias("order"))
    # The grand total has the highest count and a null location, so it sorts first.
    top_counts = counts.orderBy("order", *LOCATION_COLUMNS).limit(top_n + 1)
    ranking = top_counts.agg(
        F.sort_array(F.collect_list(F.struct("order", *LOCATION_COLUMNS))).alias("all")
    )
    ranked = ranking.select(
        "all", F.posexplode("all").alias("busy_rank", "site")
    ).where("busy_rank > 0")
    return ranked.selectExpr(
        "busy_rank",
        "site.latitude",
        "site.longitude",
        "-site.order AS approx_rows",
        "-all[0].order AS n_total",
    )


def sample_per_group(
    df: DataFrame, group_col: str, sample_size: int, row_id: Column, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``sample_size`` rows per group, or all rows of a smaller group, and add ``n_group_rows``.

    Selects the rows with the lowest hashes of ``row_id``, which must be unique even for duplicate rows.
    A first pass counts each group's hashes by bit length. This gives a cutoff that is guaranteed
    to retain the sample and leaves only about twice ``sample_size`` candidates to rank.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id), 1)
    hashed = df.where(has(group_col)).withColumn("_draw", row_hash)
    hashed = hashed.withColumn("_digits", F.floor(F.log2(F.col("_draw") + 1.0)))
    counts = hashed.groupBy(group_col, "_digits").agg(F.count("*").alias("n"))
    counts = counts.withColumns(
        exclusive_cumulative_sums([group_col], "_digits", ["n"])
    )
    cutoffs = counts.groupBy(group_col).agg(
        F.max(F.when(F.col("n_below") < sample_size, F.col("_digits"))).alias(
            "_cutoff"
        ),
        F.sum("n").alias("n_group_rows"),
    )
    salted_cutoffs = materialize(cutoffs).withColumn("_salt", explode_salts("-1L"))
    candidates = hashed.withColumn("_salt", salt_bit("_draw")).join(
        salted_cutoffs, [group_col, "_salt"]
    )
    candidates = candidates.where("_digits <= _cutoff")
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy("_draw"))
    sampled = candidates.withColumn("_place", row_number).where(
        F.col("_place") <= sample_size
    )
    return sampled.select(*df.columns, "n_group_rows")
