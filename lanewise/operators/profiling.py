"""Data profiling: row previews, null counts, summary statistics and correlations."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.numbers import ratio, total


def preview(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows ordered by a unique column. Each task emits only its local top ``n``."""
    return df.orderBy(order_col).limit(n)


def table_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, null count and non-null count, in one pass."""
    return _profile_columns(df, df.columns, lambda name: [])


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extend ``table_profile`` for numeric columns with exact distinct count, min, max, mean and stddev."""
    statistics = {"min": F.min, "max": F.max, "mean": F.avg, "stddev": F.stddev_samp}
    summary = _profile_columns(
        df,
        columns,
        lambda name: [
            agg_fn(name).cast("double").alias(f"{stat}_value")
            for stat, agg_fn in statistics.items()
        ],
    )
    values = F.array(*(F.col(name).cast("double") for name in columns))
    distinct_values = df.select(F.posexplode(values).alias("place", "value")).distinct()
    column_name = F.lit(list(columns))[F.col("place")].alias("column_name")
    distinct_counts = distinct_values.groupBy(column_name).agg(
        F.count("value").alias("n_distinct")
    )
    return summary.join(distinct_counts, "column_name", "left").select(
        "column_name",
        "data_type",
        "n_missing",
        "n_present",
        F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
        *(f"{statistic}_value" for statistic in statistics),
    )


def _profile_columns(
    df: DataFrame, columns: Sequence[str], build_extra_stats
) -> DataFrame:
    dtypes = dict(df.dtypes)
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtypes[name]).alias("data_type"),
            (F.count("*") - F.count(name)).alias("n_missing"),
            F.count(name).alias("n_present"),
            *build_extra_stats(name),
        )
        for name in columns
    )
    return df.agg(F.array(*column_stats).alias("figures")).select(F.inline("figures"))


def correlations(df: DataFrame, variables: dict[str, Column]) -> DataFrame:
    """Compute the Pearson correlation of each pair of variables over the rows where both are non-null.

    Rows are pre-aggregated by null pattern. Each pair then merges the groups in which both variables
    are non-null, which is far cheaper than one aggregate per pair. Values are mean-centred first
    to avoid catastrophic cancellation when computing the variance from sums of squares.
    """
    names = sorted(variables)
    values = df.select(*(variables[name].cast("double").alias(name) for name in names))
    means = values.agg(*(F.avg(name) for name in names)).first()
    centres = [
        mean if mean is not None and math.isfinite(mean) else 0.0 for mean in means
    ]
    indices = range(len(names))
    pairs = list(itertools.combinations(indices, 2))

    centred = values.select(
        *((F.col(names[i]) - centres[i]).alias(f"x{i}") for i in indices)
    )
    non_null_mask = F.expr(
        " + ".join(f"if(x{i} IS NULL, 0, {1 << i})" for i in indices)
    )
    agg_exprs = [f"sum(x{i} * x{j}) AS product{i}_{j}" for i, j in pairs]
    agg_exprs += [
        f"named_struct('sum', sum(x{i}), 'squares', sum(x{i} * x{i}), "
        f"'low', min(x{i}), 'high', max(x{i})) AS sums{i}"
        for i in indices
    ]
    group_stats = centred.groupBy(non_null_mask).agg(
        F.count("*").alias("n"), *map(F.expr, agg_exprs)
    )

    pair_structs = ", ".join(
        f"struct({pair} AS pair, sums{i} AS a, sums{j} AS b, product{i}_{j} AS product)"
        for pair, (i, j) in enumerate(pairs)
    )
    pair_stats = group_stats.selectExpr("n", f"inline(array({pair_structs}))").where(
        F.isnotnull("product")
    )
    n = F.sum("n")
    sum_a = F.sum("a.sum")
    sum_b = F.sum("b.sum")
    co_moment = F.sum("product") - sum_a * sum_b / n
    norm_a = F.sqrt(F.sum("a.squares") - sum_a * sum_a / n)
    norm_b = F.sqrt(F.sum("b.squares") - sum_b * sum_b / n)
    both_vary = (F.min("a.low") < F.max("a.high")) & (F.min("b.low") < F.max("b.high"))
    named_pairs = df.sparkSession.range(len(pairs), numPartitions=1).select(
        F.col("id").alias("pair"),
        F.lit([names[i] for i, _ in pairs])[F.col("id")].alias("variable_a"),
        F.lit([names[j] for _, j in pairs])[F.col("id")].alias("variable_b"),
    )
    return (
        named_pairs.join(pair_stats, "pair", "left")
        .groupBy("variable_a", "variable_b")
        .agg(
            total("n").alias("n_pairs"),
            F.when(both_vary, ratio(co_moment, norm_a * norm_b)).alias("correlation"),
        )
    )
