"""Model training, holdout evaluation, hyperparameter tuning and backtesting."""

import datetime
import logging
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lanewise.execution import run_in_parallel, persisted, create_small_dataframe
from lanewise.functions.numbers import ratio, total
from lanewise.functions.readings import has
from lanewise.functions.times import start_of_day
from lanewise.ml.classifiers import Classifier, Forest, LinearSvm, Logistic, TrainingSet
from lanewise.ml.features import (
    COMPARISON_FEATURES,
    SERVING_FEATURES,
    FeatureSpec,
    prepare_labelled_readings,
)
from lanewise.ml.model import ConditionModel
from lanewise.operators.metrics import accuracy, class_counts, weighted_f1
from lanewise.operators.splits import (
    KEY,
    is_in_hash_sample,
    split_by_key,
    split_exact,
    with_row_key,
)
from lanewise.schema import LABEL, NUMERIC_FIELDS, PREDICTED, WEATHER, build_schema
from lanewise.workspace import materialize

log = logging.getLogger(__name__)

CANDIDATES: dict[str, Classifier] = {
    "Random Forest": Forest(row_sampling=1.0),
    "Logistic Regression": Logistic(),
    "Support Vector Machine": LinearSvm(),
}
FOREST_GRID = tuple(Forest(trees, depth) for trees in (10, 30) for depth in (5, 8))
FEATURE_SETS = (
    SERVING_FEATURES,
    FeatureSpec(
        tuple(field.name for field in NUMERIC_FIELDS), (WEATHER, "traffic_light_state")
    ),
    FeatureSpec(
        numbers=(), categories=(WEATHER, "traffic_light_state", "hour"), as_is=()
    ),
)

_SCORE_SCHEMA = build_schema(
    n_train="bigint",
    n_test="bigint",
    baseline="double",
    accuracy="double",
    weighted_f1="double",
)


def evaluate(model: ConditionModel, test: DataFrame) -> Row:
    """Return ``n_test``, ``accuracy``, ``weighted_f1`` and the majority-class ``baseline`` accuracy."""
    majority_class_count = F.when(F.col(LABEL) == model.labels[0], F.col("n_actual"))
    metrics_df = class_counts(model.score(test)).agg(
        total("n_actual").alias("n_test"),
        ratio(total(majority_class_count), F.sum("n_actual")).alias("baseline"),
        accuracy().alias("accuracy"),
        weighted_f1().alias("weighted_f1"),
    )
    return metrics_df.first()


def evaluate_models(models: Sequence[ConditionModel], test: DataFrame) -> list[Row]:
    """Evaluate several models in parallel on the same test set."""
    return run_in_parallel(
        test.sparkSession, [partial(evaluate, model, test) for model in models]
    )


def best_model_index(scores: Sequence[Row]) -> int:
    """Return the index of the highest weighted F1 score, taking the first on a tie."""
    return max(
        range(len(scores)), key=lambda index: scores[index]["weighted_f1"] or 0.0
    )


def train_and_report(
    df: DataFrame, classifier: Classifier = Forest()
) -> tuple[ConditionModel, DataFrame]:
    """Train on 70% of the labelled rows and return the model with a per-label holdout report."""
    train, test = split_by_key(df)
    training_set = TrainingSet(train)
    model = training_set.fit(classifier)
    train_counts = create_small_dataframe(
        df.sparkSession,
        [
            {LABEL: label, "n_train": n}
            for label, n in training_set.encoder.label_counts.items()
        ],
        build_schema(traffic_condition="string", n_train="bigint"),
    )
    test_counts = materialize(class_counts(model.score(test)))
    metrics = test_counts.agg(
        accuracy().alias("accuracy"), weighted_f1().alias("weighted_f1")
    ).first()
    log.info("On the held-out rows, accuracy is %s and weighted F1 is %s", *metrics)
    metric_columns = {
        name: F.lit(value).cast("double") for name, value in metrics.asDict().items()
    }
    counts = (
        train_counts.join(test_counts, LABEL, "full")
        .fillna(0)
        .withColumnRenamed("n_actual", "n_test")
    )
    return model, counts.withColumns(metric_columns)


def holdout_predictions(
    readings: DataFrame,
    classifier: Classifier,
    spec: FeatureSpec = COMPARISON_FEATURES,
    with_probability: bool = False,
) -> DataFrame:
    """Train on 70% of the labelled readings and return predictions for the holdout set."""
    train, test = split_by_key(readings.where(has(LABEL)))
    scored_df = TrainingSet(train, spec).fit(classifier).score(test, with_probability)
    return scored_df.select(
        KEY, LABEL, PREDICTED, *(["probability"] if with_probability else [])
    )


def compare_models(
    readings: DataFrame, candidates: dict[str, Classifier] = CANDIDATES
) -> DataFrame:
    """Compare the candidates on the same exact 70/30 split, without time features, and flag the best."""
    inputs_df = readings.where(has(LABEL)).select(*COMPARISON_FEATURES.inputs, LABEL)
    keyed_df = materialize(with_row_key(inputs_df))
    split = split_exact(keyed_df)
    training_set = TrainingSet(keyed_df.where(~split.is_test), COMPARISON_FEATURES)
    scores = evaluate_models(
        training_set.fit_all(list(candidates.values())), keyed_df.where(split.is_test)
    )
    records = [
        {
            "model_no": index + 1,
            "model": name,
            "n_train": split.n_train,
            **score.asDict(),
            "is_best": index == best_model_index(scores),
        }
        for index, (name, score) in enumerate(zip(candidates, scores))
    ]
    schema = build_schema(
        build_schema(model_no="int", model="string"), _SCORE_SCHEMA, is_best="boolean"
    )
    return create_small_dataframe(readings.sparkSession, records, schema)


def compare_feature_sets(
    readings: DataFrame,
    specs: Sequence[FeatureSpec] = FEATURE_SETS,
    classifier: Classifier = Forest(),
) -> DataFrame:
    """Train a classifier on each feature set, using the same 70/30 split, and flag the best set."""
    spark = readings.sparkSession
    train, test = split_by_key(prepare_labelled_readings(readings))
    training_sets = run_in_parallel(
        spark, [partial(TrainingSet, train, spec) for spec in specs]
    )

    def fit_and_evaluate(training_set: TrainingSet) -> dict:
        sizes = {
            "n_features": len(training_set.encoder.slot_sources),
            "n_train": training_set.encoder.n_rows,
        }
        return sizes | evaluate(training_set.fit(classifier), test).asDict()

    parallelism = min((dataset.fits_at_once for dataset in training_sets), default=1)
    scores = run_in_parallel(
        spark,
        [partial(fit_and_evaluate, dataset) for dataset in training_sets],
        parallelism,
    )
    records = [
        {"set_no": index + 1, **score, "is_best": index == best_model_index(scores)}
        for index, score in enumerate(scores)
    ]
    schema = build_schema(
        build_schema(set_no="int", n_features="int"), _SCORE_SCHEMA, is_best="boolean"
    )
    return create_small_dataframe(spark, records, schema).drop("baseline")


def tune_forest(
    readings: DataFrame, grid: Sequence[Forest] = FOREST_GRID
) -> tuple[ConditionModel, DataFrame]:
    """Run a random forest grid search with a 50/20/30 train/validation/test split.

    Returns the best model and one row per forest. Order the grid from simplest to most complex,
    because ties go to the earliest entry.
    """
    train_validation, test = split_by_key(prepare_labelled_readings(readings))
    is_train = is_in_hash_sample(Fraction(1, 2))
    training_set = TrainingSet(train_validation.where(is_train))
    models = training_set.fit_all(grid)
    with persisted(
        train_validation.where(~is_train).select(*SERVING_FEATURES.inputs, LABEL)
    ) as validation:
        scores = evaluate_models(models, validation)
    best_index = best_model_index(scores)
    test_score = evaluate(models[best_index], test)
    records = [
        {
            "n_trees": forest.n_trees,
            "max_depth": forest.max_depth,
            "n_train": training_set.encoder.n_rows,
            "n_validation": score["n_test"],
            "n_test": test_score["n_test"],
            "validation_f1": score["weighted_f1"],
            "is_best": index == best_index,
            "test_accuracy": test_score["accuracy"] if index == best_index else None,
        }
        for index, (forest, score) in enumerate(zip(grid, scores))
    ]
    schema = build_schema(
        n_trees="int",
        max_depth="int",
        n_train="bigint",
        n_validation="bigint",
        n_test="bigint",
        validation_f1="double",
        is_best="boolean",
        test_accuracy="double",
    )
    return models[best_index], create_small_dataframe(
        readings.sparkSession, records, schema
    )


def monthly_backtest(
    readings: DataFrame,
    months: Sequence[datetime.date],
    classifier: Classifier = Forest(),
) -> DataFrame:
    """Backtest each month, given by its first day, with a model trained on all earlier readings."""
    labelled_df = prepare_labelled_readings(readings)
    ts = F.col("ts")

    def backtest_month(month: datetime.date) -> dict:
        start = start_of_day(month)
        end = start_of_day(F.add_months(F.lit(month), 1))
        train = labelled_df.where(ts < start)
        test = labelled_df.where((ts >= start) & (ts < end))
        if train.isEmpty():
            return {"month_start": month, "n_train": 0, "n_test": test.count()}
        training_set = TrainingSet(train)
        score = evaluate(training_set.fit(classifier), test)
        return {
            "month_start": month,
            "n_train": training_set.encoder.n_rows,
            **score.asDict(),
        }

    spark = readings.sparkSession
    records = run_in_parallel(
        spark, [partial(backtest_month, month) for month in months]
    )
    return create_small_dataframe(
        spark, records, build_schema(build_schema(month_start="date"), _SCORE_SCHEMA)
    )


def feature_importance(readings: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Return each input column's impurity-based importance, summing over the one-hot weather features."""
    training_set = TrainingSet(prepare_labelled_readings(readings))
    slot_importances = (
        training_set.fit(forest).pipeline.stages[-2].featureImportances.toArray()
    )
    importances = dict.fromkeys(SERVING_FEATURES.inputs, 0.0)
    for source, value in zip(training_set.encoder.slot_sources, slot_importances):
        importances[source] += float(value)
    n_train = training_set.encoder.n_rows
    return create_small_dataframe(
        readings.sparkSession,
        [
            {"feature": name, "n_train": n_train, "importance": value}
            for name, value in importances.items()
        ],
        build_schema(feature="string", n_train="bigint", importance="double"),
    )
