"""Classification metrics for predicted traffic conditions.

Scored rows have the observed ``traffic_condition`` and a ``predicted_condition``; a null prediction
counts as incorrect. Metrics are derived from row counts per (label, prediction) pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from lanewise.functions.numbers import ratio, total
from lanewise.functions.readings import has, is_heavy_traffic
from lanewise.functions.times import date_from_parts
from lanewise.operators.relational import with_lookback
from lanewise.schema import CONDITIONS, LABEL, PREDICTED, WEATHER
from lanewise.workspace import materialize


def is_correct() -> Column:
    """Return whether the predicted label matches the observed label."""
    return F.col(LABEL) == F.col(PREDICTED)


def class_counts(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the actual, predicted and correctly predicted rows for each class."""
    pair_counts = scored.groupBy(*group_cols, LABEL, PREDICTED).agg(
        F.count("*").alias("n")
    )
    unpivoted = pair_counts.selectExpr(
        *group_cols,
        f"""stack(2,
            {LABEL}, n, 0L, if({LABEL} = {PREDICTED}, n, 0L),
            {PREDICTED}, 0L, n, 0L
        ) AS ({LABEL}, n_actual, n_predicted, n_correct)""",
    )
    sums = (
        F.sum(name).alias(name) for name in ("n_actual", "n_predicted", "n_correct")
    )
    return unpivoted.where(has(LABEL)).groupBy(*group_cols, LABEL).agg(*sums)


def accuracy() -> Column:
    """Aggregate ``class_counts`` output into the fraction of correct predictions."""
    return ratio(F.sum("n_correct"), F.sum("n_actual"))


def weighted_f1() -> Column:
    """Aggregate ``class_counts`` output into the support-weighted F1 score.

    Terms are summed as decimals so that identical predictions tie exactly, regardless of summation order.
    """
    term = F.expr("try_divide(2D * n_correct, n_actual + n_predicted) * n_actual")
    return ratio(F.sum(term.cast("decimal(38, 20)")).cast("double"), F.sum("n_actual"))


def compute_metrics(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``n_correct``, ``accuracy`` and ``weighted_f1``, overall or per group."""
    return (
        class_counts(scored, group_cols)
        .groupBy(*group_cols)
        .agg(
            total("n_actual").alias("n_rows"),
            total("n_correct").alias("n_correct"),
            accuracy().alias("accuracy"),
            weighted_f1().alias("weighted_f1"),
        )
    )


def decode_predictions(
    served: DataFrame, labels: Sequence[str] = CONDITIONS
) -> DataFrame:
    """Map each ``prediction`` index to its label, dropping rows with a null label or prediction."""
    label_cases = (
        F.when(F.col("prediction") == index, label)
        for index, label in enumerate(labels)
    )
    return served.where(has(LABEL, "prediction")).withColumn(
        PREDICTED, F.coalesce(*label_cases)
    )


def compute_serving_metrics(
    served: DataFrame, labels: Sequence[str] = CONDITIONS
) -> DataFrame:
    """Compute metrics for the serving table and count rows skipped for a null label or prediction."""
    n_skipped = served.agg(F.count("*")).scalar() - F.col("n_rows")
    return compute_metrics(decode_predictions(served, labels)).select(
        "n_rows", n_skipped.alias("n_skipped"), "n_correct", "accuracy", "weighted_f1"
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count rows per label and ``prediction``. On the diagonal, the two shares are recall and precision."""
    cells = materialize(
        scored.groupBy(LABEL, "prediction", PREDICTED).agg(F.count("*").alias("n_rows"))
    )
    label_counts = cells.groupBy(LABEL).agg(F.sum("n_rows").alias("n_actual"))
    prediction_counts = cells.groupBy("prediction").agg(
        F.sum("n_rows").alias("n_predicted")
    )
    return (
        cells.join(label_counts, LABEL)
        .join(prediction_counts, "prediction")
        .select(
            *cells.columns,
            ratio("n_rows", "n_actual").alias("share_of_actual"),
            ratio("n_rows", "n_predicted").alias("share_of_predicted"),
        )
    )


def compute_daily_metrics(scored: DataFrame) -> DataFrame:
    """Compute metrics and trailing 7-day accuracy per date, using the year, month and day columns."""

    def rolling_accuracy(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(-6, 0)
        return {
            "accuracy_last_7d": ratio(
                F.sum("n_correct").over(frame), F.sum("n_rows").over(frame)
            )
        }

    dated = scored.withColumn("obs_date", date_from_parts()).where(has("obs_date"))
    return with_lookback(
        compute_metrics(dated, ["obs_date"]),
        F.unix_date("obs_date"),
        6,
        rolling_accuracy,
    )


def compute_slice_metrics(scored: DataFrame) -> DataFrame:
    """Compute accuracy and heavy-traffic recall by weather, hour, weekend and missing model inputs."""
    has_inputs = has("vehicle_count", "road_occupancy_percent")
    slice_cols = [WEATHER, "hour", "is_weekend", "missing_input"]
    counts = {
        "n_rows": F.count("*"),
        "n_correct": F.count_if(is_correct()),
        "n_heavy": F.count_if(is_heavy_traffic()),
        "n_heavy_found": F.count_if(is_heavy_traffic() & is_correct()),
    }
    return (
        scored.withColumn("missing_input", F.when(has_inputs, "no").otherwise("yes"))
        .groupBy(*slice_cols)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumns(
            {slice_col: F.col(slice_col).cast("string") for slice_col in slice_cols}
        )
        .unpivot(list(counts), slice_cols, "slice_by", "slice_value")
        .groupBy("slice_by", "slice_value")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            ratio(F.sum("n_correct"), F.sum("n_rows")).alias("accuracy"),
            ratio(F.sum("n_heavy_found"), F.sum("n_heavy")).alias("high_recall"),
        )
    )


def calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the mean predicted ``probability`` and the observed accuracy per probability bin."""
    bin_index = F.least(F.floor(F.col("probability") * n_bins), F.lit(n_bins - 1))
    return scored.groupBy((bin_index / n_bins).alias("probability_from")).agg(
        F.count("*").alias("n_rows"),
        F.avg("probability").alias("avg_probability"),
        (F.count_if(is_correct()) / F.count("*")).alias("accuracy"),
    )
