"""Queries that train, compare and apply traffic-condition models."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from lanewise.ml import experiments
from lanewise.ml.classifiers import Forest, LinearSvm, Logistic
from lanewise.ml.forecast import forecast_conditions
from lanewise.operators.csv_rows import parse_readings
from lanewise.operators.metrics import calibration
from lanewise.plans import end_to_end, training
from lanewise.queries.inputs import (
    restore_csv_files,
    train_and_save_forest,
    train_default_forest,
)
from lanewise.schema import LABEL, PREDICTED
from lanewise.sources.csv_files import scan_csv_lines
from lanewise.sources.dataset import read_table
from lanewise.workspace import new_scratch_path

_FIRST_QUARTER = tuple(datetime.date(2024, month, 1) for month in (1, 2, 3))


def train_condition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on 70% of the readings, save it, and return per-label test metrics."""
    return training.train_model(
        read_table(spark, data_dir, "observations"), new_scratch_path(spark, "model")
    )


def csv_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline, from CSV ingestion through stream scoring to the dashboard KPIs."""
    return end_to_end.csv_to_dashboard(
        spark, restore_csv_files(spark, data_dir), new_scratch_path(spark, "system")
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest, logistic regression and linear SVM on the same split of the CSV data."""
    return experiments.compare_models(
        parse_readings(scan_csv_lines(spark, restore_csv_files(spark, data_dir)))
    )


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on default, all-measure and categorical-only features; identify the best set."""
    return experiments.compare_feature_sets(read_table(spark, data_dir, "observations"))


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with a random forest trained without time features."""
    readings_df = read_table(spark, data_dir, "observations")
    return experiments.holdout_predictions(
        readings_df, Forest(row_sampling=1.0), with_probability=True
    )


def forest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the random forest's probability calibration on the holdout set."""
    return calibration(forest_holdout_predictions(spark, data_dir))


def logistic_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with a multinomial logistic regression."""
    readings_df = read_table(spark, data_dir, "observations")
    return experiments.holdout_predictions(
        readings_df, Logistic(), with_probability=True
    )


def svm_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with a linear support vector machine."""
    return experiments.holdout_predictions(
        read_table(spark, data_dir, "observations"), LinearSvm()
    )


def batch_score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the random forest, then batch score ``observation_reloads``."""
    scored_df = training.score_export(
        read_table(spark, data_dir, "observation_reloads"),
        train_and_save_forest(spark, data_dir),
        new_scratch_path(spark, "scored"),
        new_scratch_path(spark, "quarantine"),
    )
    return scored_df.select("obs_id", LABEL, PREDICTED, "prediction")


def rescore_served_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the serving table with a new random forest's predictions, keeping the existing ones."""
    served_df = read_table(spark, data_dir, "served_predictions")
    return training.rescore_served(
        served_df,
        train_default_forest(spark, data_dir),
        new_scratch_path(spark, "served"),
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each of the random forest's five features."""
    return experiments.feature_importance(read_table(spark, data_dir, "observations"))


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree count and depth on the validation set, then test the best model once and save it."""
    return training.tune_model(
        read_table(spark, data_dir, "observations"), new_scratch_path(spark, "model")
    )


def monthly_retrain_backtest(
    spark: SparkSession,
    data_dir: str,
    months: tuple[datetime.date, ...] = _FIRST_QUARTER,
) -> DataFrame:
    """Backtest the random forest, retraining it at the start of each month."""
    return experiments.monthly_backtest(
        read_table(spark, data_dir, "observations"), months
    )


def forecast_condition_ahead(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date = datetime.date(2024, 2, 20),
) -> DataFrame:
    """Forecast each location's condition 30 minutes ahead using only data available at forecast time."""
    return forecast_conditions(read_table(spark, data_dir, "observations"), first_day)
