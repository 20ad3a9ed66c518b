"""Tests for features and classifiers, using exact checks where possible and holdout accuracy otherwise."""

import datetime
import hashlib
import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lanewise.ml import classifiers, experiments, svm
from lanewise.ml.classifiers import Forest, LinearSvm, Logistic, TrainingSet
from lanewise.ml.clustering import cluster_sites, build_site_profiles
from lanewise.ml.features import (
    COMPARISON_FEATURES,
    SERVING_FEATURES,
    Encoder,
    FeatureSpec,
    prepare_labelled_readings,
)
from lanewise.ml.forecast import forecast_conditions
from lanewise.ml.model import ConditionModel
from lanewise.plans.training import prepare_training_data
from lanewise.queries import features, models, places
from lanewise.queries.csv_export import INGEST_CSV_TO_DAILY_TABLE_SQL
from lanewise.queries.sql_views import EXCEEDS_TEXT_LIMITS
from lanewise.schema import CONDITIONS, LABEL, PREDICTED, SERVING_COLUMNS, WEATHER
from lanewise.sources.dataset import read_table
from tests import samples
from tests.compare import (
    assert_beats_majority_baseline,
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from tests.samples import at, make_learnable_readings, make_reading


def split_hash(row):
    return hashlib.md5(f"42:{row['obs_id']}".encode()).hexdigest()


@pytest.fixture(scope="module")
def with_label(spark, sample_data):
    return collect_dicts(
        read_table(spark, sample_data, "observations").dropna(subset=LABEL)
    )


@pytest.fixture(scope="module")
def with_time(with_label):
    return [row for row in with_label if row["ts"]]


@pytest.fixture(scope="module")
def small_rows(spark):
    return prepare_labelled_readings(
        samples.make_observations_df(spark, make_learnable_readings(600) * 2)
    )


def test_training_reports_all_labels_and_consistent_metrics(
    spark, sample_data, with_time
):
    report = collect_dicts(models.train_condition_model(spark, sample_data))
    train_counts = Counter(
        row[LABEL] for row in with_time if split_hash(row) < "b3333333"
    )
    test_counts = Counter(row[LABEL] for row in with_time) - train_counts
    assert {r[LABEL]: (r["n_train"], r["n_test"]) for r in report} == {
        label: (train_counts[label], test_counts[label])
        for label in train_counts | test_counts
    }
    assert sum(r["n_predicted"] for r in report) == test_counts.total()
    accuracy = sum(r["n_correct"] for r in report) / test_counts.total()
    f1 = sum(
        2 * r["n_correct"] * r["n_test"] / (r["n_test"] + r["n_predicted"] or 1)
        for r in report
    )
    for row in report:
        assert (row["accuracy"], row["weighted_f1"]) == pytest.approx(
            (accuracy, f1 / test_counts.total())
        )
    assert accuracy >= max(test_counts.values()) / test_counts.total() + 0.15


@pytest.mark.parametrize(
    "query",
    [
        models.forest_holdout_predictions,
        models.logistic_holdout_predictions,
        models.svm_holdout_predictions,
    ],
)
def test_predictions_cover_holdout_set_and_beat_baseline(
    spark, sample_data, with_label, query
):
    predictions = collect_dicts(query(spark, sample_data))
    holdout_rows = [
        (row["obs_id"], row[LABEL])
        for row in with_label
        if split_hash(row) >= "b3333333"
    ]
    assert_same_rows([(row["obs_id"], row[LABEL]) for row in predictions], holdout_rows)
    assert all(0 < row.get("probability", 1) <= 1 for row in predictions)
    assert_beats_majority_baseline(predictions)


def test_calibration_bins_match_holdout_predictions(spark, tiny_data):
    bins = defaultdict(list)
    for row in collect_dicts(models.forest_holdout_predictions(spark, tiny_data)):
        bin_start = min(int(row["probability"] * 10), 9) / 10
        bins[bin_start].append((row["probability"], row[LABEL] == row[PREDICTED]))
    expected = [
        (bin_start, len(rows), *np.mean(rows, axis=0))
        for bin_start, rows in bins.items()
    ]
    assert_same_rows(models.forest_calibration(spark, tiny_data), expected)


def exact_softmax_probabilities(x, y):
    """Return softmax probabilities fitted by Newton's method on summed log loss plus 0.5 * ||weights||^2."""
    x = np.column_stack([x, np.ones(len(x))])
    n_classes = y.max() + 1
    penalty = np.tile([1.0] * (x.shape[1] - 1) + [1e-9], n_classes)
    weights = np.zeros((n_classes, x.shape[1]))
    for _ in range(50):
        p = np.exp(x @ weights.T)
        p /= p.sum(axis=1, keepdims=True)
        gradient = (
            (p - np.eye(n_classes)[y]).T @ x
        ).ravel() + penalty * weights.ravel()
        jacobian = np.einsum("na,ab->nab", p, np.eye(n_classes)) - np.einsum(
            "na,nb->nab", p, p
        )
        hessian = np.einsum("nab,ni,nj->aibj", jacobian, x, x).reshape(
            len(gradient), -1
        )
        weights -= np.linalg.solve(hessian + np.diag(penalty), gradient).reshape(
            weights.shape
        )
    return p


def test_logistic_regression_converges_to_optimum(small_rows):
    training = TrainingSet(small_rows, COMPARISON_FEATURES)
    scored_df = training.fit(Logistic()).score(small_rows, with_probability=True)
    columns = vector_to_array("features"), training.encoder.label_index(), "probability"
    x, y, probability = map(
        np.array,
        zip(*collect_tuples(training.encoder.transform(scored_df).select(*columns))),
    )
    assert (
        np.abs(probability - exact_softmax_probabilities(x, y).max(axis=1)).max() < 0.01
    )


@pytest.mark.parametrize("classifier", [Forest(), Logistic(), LinearSvm()])
def test_save_and_load_preserves_predictions(spark, small_rows, tmp_path, classifier):
    model = TrainingSet(small_rows).fit(classifier)
    model.save(str(tmp_path))
    edge_cases = [
        make_reading(
            weather_condition="Hail", vehicle_count=None, traffic_condition=None
        )
    ]
    df = small_rows.union(
        samples.make_observations_df(spark, edge_cases).selectExpr("*", "3", "1")
    )
    loaded = ConditionModel.load(str(tmp_path))
    assert_same_rows(loaded.score(df), model.score(df))
    assert loaded.labels == model.labels and isinstance(loaded.pipeline, PipelineModel)
    assert_beats_majority_baseline(collect_dicts(loaded.score(df)))


def test_forest_is_independent_of_partitioning_and_non_feature_columns(small_rows):
    repartitioned_df = small_rows.withColumn("latitude", F.rand()).repartition(
        3, "latitude"
    )
    baseline_df, variant_df = (
        TrainingSet(df).fit().score(small_rows, True)
        for df in (small_rows, repartitioned_df)
    )
    assert_same_rows(baseline_df, variant_df)


def make_hail_readings(spark, default_weather_expr, high_count_label):
    """Build more rows than a forest samples for split thresholds, with a distinct label for the rare hail rows."""
    return spark.range(60_000).selectExpr(
        "id AS obs_id",
        "int(id % 100) AS vehicle_count",
        f"if(id < 24, concat('Hail ', id % 8), {default_weather_expr}) AS {WEATHER}",
        f"if(id < 24, 'High', if(id % 100 < 50, 'Low', '{high_count_label}')) AS {LABEL}",
    )


@pytest.mark.parametrize(
    "usual_weather, busy_label, as_numbers",
    [
        ("array('Clear', 'Rain', NULL)[id % 3]", "Medium", True),
        ("array('Clear', 'Rain', NULL)[id % 3]", "Low", False),
        ("'Clear'", "Medium", False),
    ],
)
def test_numeric_and_categorical_indicators_produce_same_forest(
    spark, usual_weather, busy_label, as_numbers
):
    df = make_hail_readings(spark, usual_weather, busy_label)
    training = TrainingSet(df, FeatureSpec(numbers=("vehicle_count",), as_is=()))
    fitted = training.fit().pipeline.stages[-2]
    reference = RandomForestClassifier(
        numTrees=10, subsamplingRate=0.7, featureSubsetStrategy="0.5", seed=42
    ).fit(training._examples(df, ["obs_id"], 60_000))
    assert ("in {" not in fitted.toDebugString) == as_numbers
    assert fitted.featureImportances == reference.featureImportances
    assert fitted.featureImportances.toArray()[-8:].any()
    vectors = training.encoder.transform(df.where("obs_id < 400"))
    actual, expected = (
        f.transform(vectors).select("obs_id", vector_to_array("probability"))
        for f in (fitted, reference)
    )
    assert sorted(actual.collect()) == sorted(expected.collect())


def test_forests_differing_only_in_depth_are_fitted_once(
    small_rows, tmp_path, monkeypatch
):
    grid = [Forest(4, 2), Forest(4, 7), Forest(4, 5), Forest(3, 2), Forest(4, 2)]
    training = TrainingSet(small_rows)
    individual_models = [training.fit(forest) for forest in grid]
    fit_calls, original_fit = [], Forest.fit
    monkeypatch.setattr(
        Forest,
        "fit",
        lambda forest, *args: fit_calls.append(forest) or original_fit(forest, *args),
    )
    batch_models = training.fit_all(grid)
    assert Counter(fit_calls) == {Forest(4, 7): 1, Forest(3, 2): 1}
    for forest, *pair in zip(grid, batch_models, individual_models):
        actual, expected = (model.pipeline.stages[-2] for model in pair)
        assert (
            actual.toDebugString.splitlines()[1:]
            == expected.toDebugString.splitlines()[1:]
        )
        assert (
            actual.featureImportances == expected.featureImportances
            and actual.getMaxDepth() == forest.max_depth
        )
    batch_models[2].save(str(tmp_path))
    assert_same_rows(
        ConditionModel.load(str(tmp_path)).score(small_rows, True),
        individual_models[2].score(small_rows, True),
    )


def test_max_training_rows_does_not_affect_encoder(small_rows):
    capped = TrainingSet(small_rows, max_training_rows=300)
    full = TrainingSet(small_rows)
    assert capped._drawable_examples().count() == pytest.approx(300, rel=0.2)
    assert full._drawable_examples().count() == capped.encoder.n_rows == 1200
    assert (capped.encoder.means, capped.encoder.indicators) == (
        full.encoder.means,
        full.encoder.indicators,
    )
    assert_beats_majority_baseline(collect_dicts(capped.fit().score(small_rows)))


def test_svm_hyperplanes_approximately_minimize_hinge_loss(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=300)
    category = rng.integers(3, size=300)
    labels = np.digitize(x + category / 2 + rng.normal(size=300) / 2, [0, 2.2])
    rows = [
        make_reading(
            sentiment_score=value + 7,
            weather_condition=str(weather),
            traffic_condition=str(label),
        )
        for value, weather, label in zip(x, category, labels)
    ]
    spec = FeatureSpec(numbers=("sentiment_score",), as_is=(), alphabetical=True)
    training = TrainingSet(samples.make_observations_df(spark, rows * 2), spec)
    hyperplanes = svm.fit_hyperplanes(
        training._distinct_examples, training.encoder, c=1.0, max_iterations=200
    )
    design_matrix = np.column_stack([x + 7, np.eye(3)[category], np.ones(300)])
    label_indices = [training.encoder.labels.index(str(label)) for label in labels]

    def objective(weights):
        scores = design_matrix @ weights.T
        hinge_loss = (
            np.maximum(0, 1 + scores - scores[range(300), label_indices][:, None]).sum()
            - 300
        )
        return 2 * hinge_loss + (weights[:, :-1] ** 2).sum() / 2

    perturbed = hyperplanes + rng.normal(size=(3000, 3, 5)) * rng.choice(
        [0.1, 0.01, 0.001], (3000, 1, 1)
    )
    assert objective(hyperplanes) < 1.01 * min(map(objective, perturbed))


def test_svm_keeps_misspelt_labels_as_classes_and_beats_baseline(spark):
    rows = make_learnable_readings(1000)
    for i, row in enumerate(rows[:42]):
        row[LABEL] += str(i)
    readings_df = samples.make_observations_df(spark, rows)
    model = TrainingSet(readings_df, COMPARISON_FEATURES).fit(LinearSvm())
    assert len(model.labels) == 45
    assert_beats_majority_baseline(collect_dicts(model.score(readings_df)), margin=0.3)


def test_surrogate_keys_are_generated_only_for_null_ids(spark):
    readings_df = samples.make_observations_df(
        spark, [make_reading(), *[make_reading(obs_id=None)] * 3]
    )
    keys = [
        key
        for (key,) in collect_tuples(
            prepare_training_data(readings_df).select("obs_id")
        )
    ]
    assert len(set(keys) - {None}) == len(keys) == 4 and 1 in keys


def test_training_handles_single_label_and_null_weather(spark):
    df = prepare_labelled_readings(
        samples.make_observations_df(spark, [make_reading(weather_condition=None)] * 3)
    )
    for model in TrainingSet(df).fit_all([Forest(), Logistic(), LinearSvm()]):
        assert (
            collect_tuples(model.score(df).select(PREDICTED, "prediction"))
            == [("High", 0.0)] * 3
        )


def test_high_cardinality_weather_is_fully_one_hot_encoded(spark):
    rows = [
        make_reading(weather_condition=f"w{n}", traffic_condition=CONDITIONS[n % 2])
        for n in range(150)
    ] * 3
    readings_df = prepare_labelled_readings(samples.make_observations_df(spark, rows))
    training = TrainingSet(readings_df)
    assert training.encoder.slot_sources.count("weather_condition") == 150
    assert all(
        row[PREDICTED] == row[LABEL]
        for row in collect_dicts(training.fit(LinearSvm()).score(readings_df))
    )
    with pytest.raises(ValueError, match="more than 100 values"):
        Encoder(readings_df, replace(SERVING_FEATURES, max_values=100))


def test_feature_sets_share_split_and_report_encoded_sizes(
    spark, sample_data, with_time
):
    scores = collect_dicts(models.compare_feature_sets(spark, sample_data))
    train = [row for row in with_time if split_hash(row) < "b3333333"]
    n_weather, n_lights = (
        len({row[name] for row in train} - {None})
        for name in (WEATHER, "traffic_light_state")
    )
    sizes = (4 + n_weather, 13 + n_weather + n_lights, n_weather + n_lights + 24)
    assert [tuple(score.values())[:4] for score in scores] == [
        (set_no, size, len(train), len(with_time) - len(train))
        for set_no, size in enumerate(sizes, 1)
    ]
    assert [s for s in scores if s["is_best"]] == [
        max(scores, key=lambda s: s["weighted_f1"])
    ]
    assert min(score["accuracy"] for score in scores[:2]) > scores[2]["accuracy"] + 0.15


@pytest.mark.parametrize(
    "experiment", [experiments.compare_feature_sets, experiments.tune_forest]
)
def test_forests_train_sequentially_when_over_memory_limit(
    small_rows, monkeypatch, experiment
):
    events, original_fit = [], Forest.fit

    def fit_spy(*args):
        events.append("start")
        fitted = original_fit(*args)
        events.append("end")
        return fitted

    monkeypatch.setattr(Forest, "fit", fit_spy)
    monkeypatch.setattr(classifiers, "_MAX_HELD_ROWS_PER_CORE", 10)
    experiment(small_rows)
    assert len(events) >= 4 and events == ["start", "end"] * (len(events) // 2)


def test_compare_classifiers_shares_exact_split_and_selects_one_best_model(
    spark, sample_data
):
    scores = collect_dicts(models.compare_classifiers(spark, sample_data))
    n_rows = len(run_sql(INGEST_CSV_TO_DAILY_TABLE_SQL, sample_data)[LABEL].drop_null())
    n_test = math.ceil(3 * n_rows / 10)
    assert [(s["model_no"], s["model"], s["n_train"], s["n_test"]) for s in scores] == [
        (model_no, name, n_rows - n_test, n_test)
        for model_no, name in enumerate(experiments.CANDIDATES, 1)
    ]
    assert [s for s in scores if s["is_best"]] == [
        max(scores, key=lambda s: s["weighted_f1"])
    ]
    assert all(s["accuracy"] >= s["baseline"] + 0.15 for s in scores)


def test_best_model_index_returns_first_on_tie():
    assert (
        experiments.best_model_index([{"weighted_f1": f1} for f1 in (None, 0.5, 0.5)])
        == 1
    )


def test_tuning_evaluates_only_best_model_on_test_set(spark, sample_data, with_time):
    scores = collect_dicts(models.tune_forest(spark, sample_data))
    sizes = Counter(
        (split_hash(row) >= "8") + (split_hash(row) >= "b3333333") for row in with_time
    )
    assert [tuple(s.values())[:5] for s in scores] == [
        (n_trees, depth, sizes[0], sizes[1], sizes[2])
        for n_trees in (10, 30)
        for depth in (5, 8)
    ]
    best = max(scores, key=lambda s: s["validation_f1"])
    assert [s for s in scores if s["is_best"] or s["test_accuracy"]] == [best]
    assert best["test_accuracy"] > 0.75


def test_backtest_trains_only_on_earlier_months(spark, sample_data, with_time):
    months = tuple(
        datetime.date(*month, 1) for month in [(1960, 1), (2024, 2), (2030, 12)]
    )
    empty_train, populated, empty_test = collect_dicts(
        models.monthly_retrain_backtest(spark, sample_data, months)
    )
    for row in (empty_train, populated, empty_test):
        month_starts = [r["ts"].date().replace(day=1) for r in with_time]
        assert row["n_train"] == sum(
            start < row["month_start"] for start in month_starts
        )
        assert row["n_test"] == month_starts.count(row["month_start"])
    assert list(empty_train.values())[3:] == list(empty_test.values())[3:] == [None] * 3
    assert populated["accuracy"] >= populated["baseline"] + 0.15


def test_vehicle_count_and_occupancy_dominate_feature_importance(
    spark, sample_data, with_time
):
    rows = collect_tuples(models.forest_feature_importance(spark, sample_data))
    importances = {feature: importance for feature, _, importance in rows}
    assert tuple(importances) == SERVING_FEATURES.inputs and {
        n for _, n, _ in rows
    } == {len(with_time)}
    assert min(importances.values()) >= 0 and sum(
        importances.values()
    ) == pytest.approx(1)
    assert importances["vehicle_count"] + importances["road_occupancy_percent"] > 0.5


def test_batch_scoring_covers_all_export_rows_with_timestamp(spark, sample_data):
    scored_df = models.batch_score_saved_model(spark, sample_data)
    timestamped_df = read_table(spark, sample_data, "observation_reloads").dropna(
        subset="ts"
    )
    assert_same_rows(
        scored_df.select("obs_id", LABEL), timestamped_df.select("obs_id", LABEL)
    )
    assert all(
        CONDITIONS[int(row["prediction"])] == row[PREDICTED]
        for row in collect_dicts(scored_df)
    )
    assert_beats_majority_baseline(collect_dicts(scored_df))


def test_rescoring_preserves_rows_and_skips_only_those_missing_time_features(
    spark, awkward_data
):
    rescored_df = models.rescore_served_rows(spark, awkward_data)
    served_df = read_table(spark, awkward_data, "served_predictions")
    assert_same_rows(
        rescored_df.select(*SERVING_COLUMNS[:-1], "old_prediction"), served_df
    )
    for row in collect_dicts(rescored_df):
        missing_time_features = row["hour"] is None or row["is_weekend"] is None
        assert (
            (row["prediction"] is None)
            == (row[PREDICTED] is None)
            == missing_time_features
        )


def test_end_to_end_pipeline_reconciles_row_counts(spark, sample_data):
    (summary,) = collect_tuples(models.csv_to_dashboard(spark, sample_data))
    expected_sql = f"""
        WITH loaded AS (SELECT *, ts IS NULL OR {EXCEEDS_TEXT_LIMITS} AS bad FROM ({INGEST_CSV_TO_DAILY_TABLE_SQL}))
        SELECT count(*) AS loaded, count(*) AS published, count(*) FILTER (bad), count(*) FILTER (NOT bad),
            round_even(avg(vehicle_count) FILTER (NOT bad) * 10, 0) / 10,
            count(DISTINCT (latitude, longitude)) FILTER (NOT bad AND latitude + longitude IS NOT NULL)
        FROM loaded"""
    assert [summary[:6]] == collect_tuples(run_sql(expected_sql, sample_data))
    assert summary[6] == 2.0 and summary[7] > 0.75


def test_forecasts_beat_majority_baseline(spark, sample_data):
    forecast_df = models.forecast_condition_ahead(spark, sample_data)
    assert_beats_majority_baseline(
        collect_dicts(forecast_df.withColumnRenamed("target_condition", LABEL)),
        margin=0.05,
    )


def test_forecasts_do_not_leak_future_data(spark):
    rows, cutoff = make_learnable_readings(500), 400
    altered_rows = rows[:cutoff] + [
        make_reading(ts=row["ts"], traffic_condition="Low") for row in rows[cutoff:]
    ]
    original_df, altered_df = (
        forecast_conditions(
            samples.make_observations_df(spark, variant), datetime.date(2024, 2, 3)
        )
        .where(F.col("obs_id") <= cutoff)
        .drop("target_condition")
        for variant in (rows, altered_rows)
    )
    assert_same_rows(original_df, altered_df)
    assert_same_rows(
        original_df.drop(PREDICTED), [(n, n + 3) for n in range(217, cutoff + 1)]
    )


def test_exact_split_reports_train_and_test_sizes(spark, awkward_data):
    subset_counts = Counter(
        row[1:] for row in collect_tuples(features.split_exact(spark, awkward_data))
    )
    assert subset_counts == {("train", 630, 270): 630, ("test", 630, 270): 270}


def test_site_clusters_are_compact_and_ordered_by_vehicle_count(spark, sample_data):
    sites = np.array(
        [
            row[3:]
            for row in collect_tuples(places.cluster_locations(spark, sample_data))
        ]
    )
    points = (sites[:, :3] - sites[:, :3].mean(0)) / sites[:, :3].std(0)
    cluster_ids = sites[:, 3]
    groups = [points[cluster_ids == cluster_id] for cluster_id in range(4)]
    centroids = np.array([group.mean(0) for group in groups])
    nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    quartiles = np.array_split(points[points[:, 0].argsort()], 4)
    cluster_sse, baseline_sse = (
        sum(((g - g.mean(0)) ** 2).sum() for g in parts)
        for parts in (groups, quartiles)
    )
    assert (nearest == cluster_ids).mean() >= 0.98 and cluster_sse <= baseline_sse
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


@pytest.mark.parametrize("loads", [[], [5], [9, 5, 5], [1, 2, 3, 900, 900]])
def test_small_input_yields_one_cluster_per_distinct_site_profile(spark, loads):
    rows = [
        make_reading(
            ts=at(n),
            latitude=float(site),
            vehicle_count=vehicle_count,
            traffic_speed_kmh=0.1,
        )
        for site, vehicle_count in enumerate(loads)
        for n in range(10 + 7 * site)
    ]
    clusters_df = cluster_sites(
        build_site_profiles(samples.make_observations_df(spark, rows))
    )
    expected = [
        (float(vehicle_count), sorted(set(loads)).index(vehicle_count))
        for vehicle_count in loads
    ]
    assert_same_rows(clusters_df.select("avg_vehicle_count", "cluster_no"), expected)
