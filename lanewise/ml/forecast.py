"""Forecasting a location's traffic condition from its current reading."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.readings import has
from lanewise.functions.times import start_of_day, time_features
from lanewise.ml.classifiers import Classifier, Forest, TrainingSet
from lanewise.ml.features import NUMERIC_FEATURES, FeatureSpec
from lanewise.operators.reloads import get_latest_versions
from lanewise.operators.timelines import with_future_reading
from lanewise.schema import CONDITIONS, LABEL, PREDICTED, TIME_FEATURES, WEATHER
from lanewise.workspace import materialize

_CURRENT_CONDITION_FLAGS = {
    f"now_{condition.lower()}": condition for condition in CONDITIONS
}
_FEATURES = FeatureSpec(
    (*NUMERIC_FEATURES, "traffic_speed_kmh"),
    as_is=(*TIME_FEATURES, *_CURRENT_CONDITION_FLAGS),
)


def forecast_conditions(
    readings: DataFrame,
    start_date: datetime.date,
    classifier: Classifier = Forest(max_depth=8),
) -> DataFrame:
    """Forecast each location's traffic condition 30 to 60 minutes ahead, from ``start_date`` onward.

    To prevent data leakage, the model trains only on pairs of readings completed before that date
    and takes its features only from the earlier reading of each pair.
    """
    latest_df = get_latest_versions(
        readings.where(has(LABEL)), [*_FEATURES.numbers, WEATHER, LABEL]
    )
    flags = {
        name: (F.col(LABEL) == label).cast("int")
        for name, label in _CURRENT_CONDITION_FLAGS.items()
    }
    cutoff = start_of_day(start_date)
    pairs = materialize(
        with_future_reading(latest_df, ["obs_id", LABEL])
        .withColumns({**time_features(), **flags})
        .select(
            "obs_id",
            *_FEATURES.inputs,
            f"target.{LABEL}",
            F.col("target.obs_id").alias("target_obs_id"),
            (F.col("target.ts") < cutoff).alias("is_past"),
            (F.col("ts") >= cutoff).alias("is_due"),
        )
    )
    model = TrainingSet(pairs.where("is_past"), _FEATURES).fit(classifier)
    return model.score(pairs.where("is_due")).select(
        "obs_id", "target_obs_id", F.col(LABEL).alias("target_condition"), PREDICTED
    )
