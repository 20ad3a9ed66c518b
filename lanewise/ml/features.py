"""Feature engineering for readings: mean imputation, one-hot encoding and vector assembly."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lanewise.execution import evaluate_once
from lanewise.functions.readings import all_of, any_of, has
from lanewise.functions.times import time_features
from lanewise.operators.relational import with_row_index
from lanewise.operators.splits import KEY
from lanewise.schema import LABEL, TIME_FEATURES, WEATHER

NUMERIC_FEATURES = ("vehicle_count", "road_occupancy_percent")


@dataclass(frozen=True)
class FeatureSpec:
    """Feature vector layout: ``numbers``, one-hot ``categories``, then ``as_is`` passthrough columns.

    Missing ``numbers`` are imputed with their training mean; with ``whole_means``, an int column's
    mean is truncated toward zero. Each category value seen in training gets an indicator, ordered by
    descending frequency, then code point. With ``alphabetical``, values are ordered by code point alone
    and null is encoded as the last value. ``drop`` selects the one value that gets no indicator.

    Category values and labels are sent to every task as part of the model. Fitting therefore fails,
    rather than dropping any, if their total exceeds ``max_values`` or the labels exceed ``max_labels``.
    """

    numbers: tuple[str, ...] = NUMERIC_FEATURES
    categories: tuple[str, ...] = (WEATHER,)
    as_is: tuple[str, ...] = TIME_FEATURES
    whole_means: bool = False
    alphabetical: bool = False
    drop: Literal["first", "last"] | None = None
    max_values: int = 1_000_000
    max_labels: int = 1_000

    @property
    def inputs(self) -> tuple[str, ...]:
        """The distinct input columns of the feature vector."""
        return tuple(dict.fromkeys((*self.numbers, *self.categories, *self.as_is)))


# Every known weather value has an indicator, so all zeros means "unknown".
SERVING_FEATURES = FeatureSpec()
# The smallest vector for tree models. Assumes that every weather value is known.
COMPACT_FEATURES = FeatureSpec(whole_means=True, drop="last")
# Omits time features and drops one weather value as the reference category for linear models.
COMPARISON_FEATURES = FeatureSpec(as_is=(), alphabetical=True, drop="first")


def select_training_columns(readings: DataFrame) -> DataFrame:
    """Select the key, the five predictors and the label of every reading."""
    return readings.withColumns(time_features()).select(
        KEY, *SERVING_FEATURES.inputs, LABEL
    )


def prepare_labelled_readings(readings: DataFrame) -> DataFrame:
    """Filter to readings with a timestamp and a label, and add the time features."""
    return readings.where(has("ts", LABEL)).withColumns(time_features())


def training_means(
    train: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> dict[str, float]:
    """Return the mean of each column. Raises ``ValueError`` if a column has no non-null values."""
    return _validate_means(
        train.agg(*(F.avg(name).alias(name) for name in columns)).first().asDict()
    )


def _validate_means(means: dict[str, float | None]) -> dict[str, float]:
    for name, mean in means.items():
        if mean is None:
            raise ValueError(f"the training rows have no value of {name}")
    return means


def category_indexes(
    df: DataFrame, is_train: Column, columns: Sequence[str]
) -> DataFrame:
    """Index each column's values by descending training frequency, with train and test row counts.

    Ties are broken by code point, and values unseen in training have a null index. The result is a
    DataFrame, so it scales to high-cardinality columns such as free text.
    """
    counts = (
        df.withColumn("trains", is_train)
        .unpivot("trains", list(columns), "column_name", "category")
        .where(has("category"))
        .groupBy("column_name", "category")
        .agg(
            F.count_if("trains").alias("n_train"),
            F.count_if(~F.col("trains")).alias("n_test"),
        )
    )
    indexed_df = with_row_index(
        counts, "column_name", [F.desc("n_train"), F.asc("category")], "place"
    )
    index = F.when(F.col("n_train") > 0, F.col("place").cast("int")).alias(
        "category_index"
    )
    return indexed_df.select("column_name", "category", index, "n_train", "n_test")


class Encoder:
    """Feature encoder holding the fitted means, category values, labels and preprocessing pipeline.

    All statistics are computed in a single aggregation over the training data.
    """

    def __init__(self, train: DataFrame, spec: FeatureSpec = SERVING_FEATURES):
        self.spec = spec
        counts = _value_counts(train, spec)
        label_stats = counts.pop(LABEL)
        self.n_rows = sum(row["n"] for row in label_stats)
        self.label_counts = {
            row["value"]: row["n"] for row in label_stats if row["value"] is not None
        }
        self.labels = list(self.label_counts)
        if len(self.labels) > spec.max_labels:
            raise ValueError(
                f"{LABEL} has more than {spec.max_labels} values; clean it before training"
            )
        self.means = _validate_means(
            {name: _mean(label_stats, name) for name in spec.numbers}
        )
        for name, data_type in train.dtypes:
            if spec.whole_means and name in self.means and data_type == "int":
                self.means[name] = float(math.trunc(self.means[name]))
        self.values = {
            name: _ordered_values(rows, spec) for name, rows in counts.items()
        }
        indicator_slice = {
            "first": slice(1, None),
            "last": slice(-1),
            None: slice(None),
        }[spec.drop]
        self.indicators = {
            name: values[indicator_slice] for name, values in self.values.items()
        }
        mode_counts = (row["n"] for rows in counts.values() for row in rows[:1])
        self.largest_indicator_share = max(mode_counts, default=0) / max(self.n_rows, 1)
        self.pipeline = Pipeline(stages=self._stages()).fit(train)

    @property
    def slot_sources(self) -> list[str]:
        """The source column of each slot in the feature vector."""
        indicator_sources = [
            name for name, values in self.indicators.items() for _ in values
        ]
        return [*self.spec.numbers, *indicator_sources, *self.spec.as_is]

    @property
    def number_columns(self) -> list[str]:
        """The ``pipeline`` output columns that hold the imputed numeric and passthrough features."""
        return [*(f"_{name}" for name in self.spec.numbers), *self.spec.as_is]

    @property
    def indicator_columns(self) -> list[str]:
        """The ``pipeline`` output columns that hold one-hot vectors."""
        return [f"_{name}_slots" for name, values in self.indicators.items() if values]

    def indicator_place(self, category: str) -> str:
        """Return SQL for a category's one-hot index in the ``pipeline`` output (past the end if none is set)."""
        return f"int(_{category}_index)" if self.indicators[category] else "0"

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector and a ``known`` flag, true if all category values were seen in training."""
        is_known = all_of(
            (F.expr(self.indicator_place(name)) < len(encoded_values))
            | any_of(
                F.col(name).cast("string").eqNullSafe(v)
                for v in set(self.values[name]) - set(encoded_values)
            )
            for name, encoded_values in self.indicators.items()
        )
        return self.pipeline.transform(df).select(
            *df.columns, "features", is_known.alias("known")
        )

    def label_index(self) -> Column:
        """Return the label's index by descending training frequency, or null for an unseen label."""
        position = F.array_position(F.lit(self.labels), F.col(LABEL))
        return F.when(position > 0, position - 1).cast("int")

    def spell_out(
        self, df: DataFrame, indicator_column: str = "weather_slots"
    ) -> DataFrame:
        """Expand ``features`` into a ``<column>_slot`` per numeric feature and a bit string of the indicators."""
        slots = F.col("_slots")
        indicator_start = len(self.spec.numbers)
        n_indicators = sum(map(len, self.indicators.values()))
        columns = {
            f"{source}_slot": slots[index]
            for index, source in enumerate(self.slot_sources)
            if not indicator_start <= index < indicator_start + n_indicators
        }
        columns[indicator_column] = F.array_join(
            F.slice(slots, indicator_start + 1, n_indicators).cast("array<int>"), ""
        )
        unpacked_df = evaluate_once(df, {"_slots": vector_to_array("features")})
        return unpacked_df.withColumns({**columns, "n_slots": F.size(slots)}).drop(
            "_slots"
        )

    def _stages(self) -> list:
        imputations = [
            f"coalesce(nanvl(double({name}), NULL), double('{mean!r}')) AS _{name}"
            for name, mean in self.means.items()
        ]
        # Map values to tokens because Spark ML rejects null and empty strings as indicator names.
        tokens = [
            f"coalesce(concat('=', {name}), 'null') AS _{name}_token"
            for name in self.indicators
        ]
        stages = [
            SQLTransformer(
                statement=f"SELECT {', '.join(['*', *imputations, *tokens])} FROM __THIS__"
            )
        ]
        for name, values in self.indicators.items():
            if values:
                vocabulary = [
                    "null" if value is None else f"={value}" for value in values
                ]
                stages.append(
                    StringIndexerModel.from_labels(
                        vocabulary, f"_{name}_token", f"_{name}_index", "keep"
                    )
                )
                stages.append(
                    OneHotEncoder(inputCol=f"_{name}_index", outputCol=f"_{name}_slots")
                )
        input_columns = [
            *(f"_{name}" for name in self.means),
            *self.indicator_columns,
            *self.spec.as_is,
        ]
        return [
            *stages,
            VectorAssembler(
                inputCols=input_columns, outputCol="features", handleInvalid="keep"
            ),
        ]


def _value_counts(train: DataFrame, spec: FeatureSpec) -> dict[str, list[Row]]:
    """Count label and category values, most frequent first, with sums and counts of the numeric features."""
    columns = [LABEL, *spec.categories]
    entries = (
        F.struct(F.lit(name).alias("column"), F.col(name).cast("string").alias("value"))
        for name in columns
    )
    grouped = train.select(F.inline(F.array(*entries)), *spec.numbers).groupBy(
        "column", "value"
    )
    rows = grouped.agg(
        F.count("*").alias("n"),
        *(F.sum(name).alias(f"sum_{name}") for name in spec.numbers),
        *(F.count(name).alias(f"n_{name}") for name in spec.numbers),
    ).take(spec.max_values + 1)
    if len(rows) > spec.max_values:
        raise ValueError(
            f"{', '.join(columns)} have more than {spec.max_values} values"
        )
    rows.sort(key=lambda row: (-row["n"], row["value"] or ""))
    return {name: [row for row in rows if row["column"] == name] for name in columns}


def _mean(totals: list[Row], name: str) -> float | None:
    count = sum(row[f"n_{name}"] for row in totals)
    return sum(row[f"sum_{name}"] or 0 for row in totals) / count if count else None


def _ordered_values(counts: list[Row], spec: FeatureSpec) -> list[str | None]:
    values = [row["value"] for row in counts]
    if spec.alphabetical:
        return sorted(values, key=lambda value: (value is None, value))
    return [value for value in values if value is not None]
