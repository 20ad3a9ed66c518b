"""Feature engineering on the processed table: train/test splits, imputation, indexing and vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.readings import has, is_heavy_traffic
from lanewise.ml import features
from lanewise.operators import profiling, splits
from lanewise.plans.training import export_vectors
from lanewise.queries.sql_views import (
    IS_LABELLED,
    IS_WEEKEND,
    OBSERVED_CTE,
    IS_TRAINING_ROW,
)
from lanewise.schema import LABEL, LOCATION_COLUMNS, NUMERIC_FIELDS, WEATHER
from lanewise.sources.dataset import read_table
from lanewise.workspace import new_scratch_path

NUMBER_SLOTS = (
    "vehicle_count_slot AS vehicle_slot",
    "road_occupancy_percent_slot AS occupancy_slot",
)
TIME_SLOTS = ("int(hour_slot) AS hour_slot", "int(is_weekend_slot) AS weekend_slot")
_VARIABLES = [
    field.name for field in NUMERIC_FIELDS if field.name not in LOCATION_COLUMNS
]


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model's feature and label columns from the readings."""
    return features.select_training_columns(read_table(spark, data_dir, "observations"))


TRAINING_FRAME_SQL = f"""
WITH {OBSERVED_CTE}
SELECT obs_id, vehicle_count, road_occupancy_percent, weather_condition, hour(ts)::INT AS hour,
    {IS_WEEKEND} AS is_weekend, traffic_condition
FROM observed"""


def split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings about 70/30 by key hash, deterministically across runs and clusters."""
    subset = F.when(splits.is_in_hash_sample(), "train").otherwise("test")
    return read_table(spark, data_dir, "observations").select(
        "obs_id", subset.alias("subset")
    )


SPLIT_BY_KEY_SQL = (
    f"SELECT obs_id, if({IS_TRAINING_ROW}, 'train', 'test') AS subset FROM observations"
)


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings at random so that exactly 30%, rounded up, are test rows."""
    readings_df = read_table(spark, data_dir, "observations")
    split = splits.split_exact(readings_df)
    return readings_df.select(
        "obs_id",
        F.when(split.is_test, "test").otherwise("train").alias("subset"),
        F.lit(split.n_train).cast("bigint").alias("n_train"),
        F.lit(split.n_test).cast("bigint").alias("n_test"),
    )


def impute_training_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing vehicle counts and occupancy with the training set means."""
    readings_df = read_table(spark, data_dir, "observations")
    means = features.training_means(readings_df.where(splits.is_in_hash_sample()))
    vehicle_count, occupancy = (
        F.coalesce(name, F.lit(mean)) for name, mean in means.items()
    )
    return readings_df.select(
        "obs_id",
        vehicle_count.alias("vehicle_count_filled"),
        vehicle_count.cast("int").alias("vehicle_count_whole"),
        occupancy.alias("occupancy_filled"),
        (~has(*means)).alias("was_filled"),
    )


IMPUTE_TRAINING_MEANS_SQL = f"""
WITH {OBSERVED_CTE}, train AS (FROM observed WHERE {IS_TRAINING_ROW})
SELECT obs_id,
    coalesce(vehicle_count, (SELECT avg(vehicle_count) FROM train)) AS vehicle_count_filled,
    trunc(coalesce(vehicle_count, (SELECT avg(vehicle_count) FROM train)))::INT
        AS vehicle_count_whole,
    coalesce(road_occupancy_percent, (SELECT avg(road_occupancy_percent) FROM train))
        AS occupancy_filled,
    vehicle_count IS NULL OR road_occupancy_percent IS NULL AS was_filled
FROM observed"""


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the labels and weather categories by training set frequency, as the models do."""
    labelled_df = features.prepare_labelled_readings(
        read_table(spark, data_dir, "observations")
    )
    return features.category_indexes(
        labelled_df, splits.is_in_hash_sample(), [LABEL, WEATHER]
    )


CATEGORY_INDEXES_SQL = f"""
WITH counts AS (
    SELECT column_name, category, count(*) FILTER ({IS_TRAINING_ROW}) AS n_train,
        count(*) FILTER (NOT {IS_TRAINING_ROW}) AS n_test
    FROM (SELECT obs_id, unnest(['traffic_condition', 'weather_condition']) AS column_name,
            unnest([traffic_condition, weather_condition]) AS category
          FROM observations WHERE {IS_LABELLED})
    WHERE category IS NOT NULL GROUP BY ALL)
SELECT column_name, category, CASE WHEN n_train > 0 THEN
        row_number() OVER (PARTITION BY column_name ORDER BY n_train DESC, category) - 1
    END::INT AS category_index, n_train, n_test
FROM counts"""


def feature_vectors_drop_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write feature vectors with time features and one-hot weather, dropping the rarest category."""
    labelled_df = features.prepare_labelled_readings(
        read_table(spark, data_dir, "observations")
    )
    vectors_df = export_vectors(
        labelled_df, features.COMPACT_FEATURES, new_scratch_path(spark, "vectors")
    )
    return vectors_df.selectExpr(
        "obs_id", *NUMBER_SLOTS, "weather_slots", *TIME_SLOTS, "n_slots", "label_index"
    )


FEATURE_VECTORS_DROP_LAST_SQL = f"""
WITH {OBSERVED_CTE}, used AS (FROM observed WHERE {IS_LABELLED}), train AS (FROM used WHERE {IS_TRAINING_ROW}),
weathers AS (
    SELECT weather_condition, row_number() OVER (ORDER BY count(*) DESC, weather_condition) AS place,
        count(*) OVER () AS k
    FROM train WHERE weather_condition IS NOT NULL GROUP BY weather_condition),
conditions AS (
    SELECT traffic_condition,
        row_number() OVER (ORDER BY count(*) DESC, traffic_condition) - 1 AS label_index
    FROM train GROUP BY traffic_condition)
SELECT obs_id,
    coalesce(vehicle_count, (SELECT trunc(avg(vehicle_count)) FROM train)) AS vehicle_slot,
    coalesce(road_occupancy_percent, (SELECT avg(road_occupancy_percent) FROM train))
        AS occupancy_slot,
    left(repeat('0', place - 1) || '1' || repeat('0', k), k - 1) AS weather_slots,
    hour(ts)::INT AS hour_slot, {IS_WEEKEND} AS weekend_slot,
    (SELECT count(*) + 3 FROM weathers)::INT AS n_slots, label_index::INT AS label_index
FROM used LEFT JOIN weathers USING (weather_condition) LEFT JOIN conditions USING (traffic_condition)"""


def feature_vectors_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write feature vectors with one-hot weather, dropping the first category, and no time features."""
    labelled_df = read_table(spark, data_dir, "observations").where(has(LABEL))
    vectors_df = export_vectors(
        labelled_df, features.COMPARISON_FEATURES, new_scratch_path(spark, "vectors")
    )
    return vectors_df.selectExpr("obs_id", *NUMBER_SLOTS, "weather_slots", "n_slots")


FEATURE_VECTORS_DROP_FIRST_SQL = f"""
WITH {OBSERVED_CTE}, used AS (FROM observed WHERE traffic_condition IS NOT NULL),
train AS (FROM used WHERE {IS_TRAINING_ROW}),
weathers AS (
    SELECT weather_condition AS weather,
        row_number() OVER (ORDER BY weather_condition NULLS LAST) AS place, count(*) OVER () AS k
    FROM train GROUP BY weather_condition)
SELECT obs_id, coalesce(vehicle_count, (SELECT avg(vehicle_count) FROM train)) AS vehicle_slot,
    coalesce(road_occupancy_percent, (SELECT avg(road_occupancy_percent) FROM train))
        AS occupancy_slot,
    right(repeat('0', k) || '1' || repeat('0', k - place), k - 1) AS weather_slots,
    (SELECT count(*) + 1 FROM weathers)::INT AS n_slots
FROM used LEFT JOIN weathers ON weather IS NOT DISTINCT FROM weather_condition"""


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the measures and the heavy-traffic flag for feature selection."""
    variables = {name: F.col(name) for name in _VARIABLES} | {
        "is_high": is_heavy_traffic()
    }
    return profiling.correlations(
        read_table(spark, data_dir, "observations"), variables
    )


MEASURE_CORRELATIONS_SQL = f"""
WITH {OBSERVED_CTE}, variables AS (SELECT unnest({[*_VARIABLES, "is_high"]}) AS name),
cells AS (
    SELECT obs_id, unnest({[*_VARIABLES, "is_high"]}) AS name,
        unnest([{", ".join(_VARIABLES)}, (traffic_condition = 'High')::INT]) AS x
    FROM observed),
pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, count(a.x + b.x) AS n, corr(a.x, b.x) AS r
    FROM cells a JOIN cells b USING (obs_id) WHERE a.name < b.name GROUP BY ALL)
SELECT a.name AS variable_a, b.name AS variable_b, coalesce(n, 0) AS n_pairs,
    if(isnan(r), NULL, r) AS correlation
FROM variables a JOIN variables b ON a.name < b.name
LEFT JOIN pairs ON name_a = a.name AND name_b = b.name"""
