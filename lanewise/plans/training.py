"""Train and save the traffic-condition model, and use it for batch scoring."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.readings import has
from lanewise.functions.times import time_features
from lanewise.ml import experiments
from lanewise.ml.classifiers import Classifier, Forest
from lanewise.ml.features import (
    SERVING_FEATURES,
    Encoder,
    FeatureSpec,
    prepare_labelled_readings,
)
from lanewise.ml.model import ConditionModel
from lanewise.operators.splits import KEY, is_in_hash_sample, with_row_key
from lanewise.plans.maintenance import set_aside
from lanewise.schema import LABEL
from lanewise.sources.parquet_table import write_table
from lanewise.workspace import materialize

log = logging.getLogger(__name__)


def prepare_training_data(
    readings: DataFrame, input_columns: Sequence[str] = SERVING_FEATURES.inputs
) -> DataFrame:
    """Select the key, timestamp, input columns and label of the readings usable for training.

    Readings from CSV files or messages have no key, so they get a surrogate key in a narrow projection
    that is materialized for reuse across training passes. Existing keys are preserved, which keeps
    their train/test assignment stable.
    """
    input_df = (
        readings if KEY in readings.columns else readings.withColumn(KEY, F.lit(None))
    )
    labelled_df = prepare_labelled_readings(input_df).withColumn(
        KEY, F.col(KEY).try_cast("bigint")
    )
    columns = ["ts", *dict.fromkeys(input_columns), LABEL]
    surrogate_keyed_df = materialize(
        with_row_key(labelled_df.where(~has(KEY)).select(*columns))
    )
    return (
        labelled_df.where(has(KEY))
        .select(KEY, *columns)
        .unionByName(surrogate_keyed_df)
    )


def train_model(
    readings: DataFrame, model_path: str, classifier: Classifier = Forest()
) -> DataFrame:
    """Fit on 70% of the readings, save the model, and return its evaluation report on the other 30%."""
    model, report_df = experiments.train_and_report(
        prepare_training_data(readings), classifier
    )
    model.save(model_path)
    log.info("Saved the model to %s", model_path)
    return report_df


def tune_model(readings: DataFrame, model_path: str) -> DataFrame:
    """Tune the random forest's tree count and depth, save the best model, and return all candidates' scores."""
    best_model, scores_df = experiments.tune_forest(prepare_training_data(readings))
    best_model.save(model_path)
    return scores_df


def score_export(
    readings: DataFrame, model_path: str, output_path: str, quarantine_path: str
) -> DataFrame:
    """Score readings with a saved model and write the results. Rows without a timestamp are quarantined."""
    model = ConditionModel.load(model_path)
    valid_df = set_aside(readings, has("ts"), quarantine_path)
    return write_table(model.score(valid_df.withColumns(time_features())), output_path)


def rescore_served(
    serving_df: DataFrame, model: ConditionModel, output_path: str
) -> DataFrame:
    """Write a rescored copy of the serving table, keeping previous predictions as ``old_prediction``."""
    rescored_df = model.score(
        serving_df.withColumnRenamed("prediction", "old_prediction")
    )
    return write_table(rescored_df, output_path)


def export_vectors(df: DataFrame, spec: FeatureSpec, output_path: str) -> DataFrame:
    """Write each row's feature vector and label index, using an encoder fitted on the 70% training split.

    Returns the written rows with their vector slots expanded. ``weather_slots`` is null where the weather
    is not ``known``, because its encoding would be indistinguishable from the dropped one-hot category.
    """
    encoder = Encoder(df.where(is_in_hash_sample()), spec)
    vectors_df = encoder.transform(df).select(
        KEY, "features", "known", encoder.label_index().alias("label_index")
    )
    expanded_df = encoder.spell_out(write_table(vectors_df, output_path))
    return expanded_df.withColumn(
        "weather_slots", F.when(F.col("known"), F.col("weather_slots"))
    )
