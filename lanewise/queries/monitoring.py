"""Model monitoring queries: serving accuracy, per-slice metrics and feature drift."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import drift, metrics
from lanewise.queries.sql_views import OBSERVED_CTE, SERVED_CTE
from lanewise.sources.dataset import read_table

_JUDGED = f"""{SERVED_CTE},
judged AS (
    SELECT *, CASE prediction WHEN 0 THEN 'High' WHEN 1 THEN 'Medium' WHEN 2 THEN 'Low' END
            AS predicted_condition,
        traffic_condition IS NOT DISTINCT FROM predicted_condition AS correct
    FROM served WHERE traffic_condition IS NOT NULL AND prediction IS NOT NULL)"""


def _read_decoded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.decode_predictions(read_table(spark, data_dir, "served_predictions"))


def served_accuracy_and_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and weighted F1 of the served predictions."""
    return metrics.compute_serving_metrics(
        read_table(spark, data_dir, "served_predictions")
    )


SERVED_ACCURACY_AND_F1_SQL = f"""
WITH {_JUDGED}
SELECT count(*) AS n_rows, (SELECT count(*) FROM served) - count(*) AS n_skipped,
    count(*) FILTER (correct) AS n_correct, avg(correct::INT) AS accuracy,
    avg(correct::INT * 2 * n_actual / (n_actual + n_predicted)) AS weighted_f1
FROM (SELECT correct, count(*) OVER (PARTITION BY traffic_condition) AS n_actual,
        count(*) OVER (PARTITION BY prediction) AS n_predicted FROM judged)"""


def served_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the served predictions, with recall and precision."""
    return metrics.confusion_matrix(_read_decoded_predictions(spark, data_dir))


SERVED_CONFUSION_MATRIX_SQL = f"""
WITH {_JUDGED}
SELECT traffic_condition, prediction, predicted_condition, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY traffic_condition) AS share_of_actual,
    count(*) / sum(count(*)) OVER (PARTITION BY prediction) AS share_of_predicted
FROM judged GROUP BY traffic_condition, prediction, predicted_condition"""


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's daily accuracy and weighted F1."""
    return metrics.compute_daily_metrics(_read_decoded_predictions(spark, data_dir))


DAILY_MODEL_QUALITY_SQL = f"""
WITH {_JUDGED},
daily AS (
    SELECT obs_date, count(*) AS n_rows, count(*) FILTER (correct) AS n_correct,
        avg(correct::INT) AS accuracy,
        avg(correct::INT * 2 * n_actual / (n_actual + n_predicted)) AS weighted_f1
    FROM (SELECT obs_date, correct,
            count(*) OVER (PARTITION BY obs_date, traffic_condition) AS n_actual,
            count(*) OVER (PARTITION BY obs_date, prediction) AS n_predicted
          FROM judged WHERE obs_date IS NOT NULL)
    GROUP BY obs_date)
SELECT *, sum(n_correct) OVER last_week / sum(n_rows) OVER last_week AS accuracy_last_7d
FROM daily WINDOW last_week AS (ORDER BY obs_date RANGE INTERVAL 6 DAYS PRECEDING)"""


def model_quality_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's metrics sliced by weather, hour, weekend and missing features."""
    return metrics.compute_slice_metrics(_read_decoded_predictions(spark, data_dir))


MODEL_QUALITY_BY_SLICE_SQL = f"""
WITH {_JUDGED}
SELECT slice_by, slice_value, count(*) AS n_rows, avg(correct::INT) AS accuracy,
    avg(correct::INT) FILTER (traffic_condition = 'High') AS high_recall
FROM (SELECT *, unnest(['weather_condition', 'hour', 'is_weekend', 'missing_input']) AS slice_by,
        unnest([weather_condition, hour::TEXT, is_weekend::TEXT,
            if(vehicle_count IS NULL OR road_occupancy_percent IS NULL, 'yes', 'no')]) AS slice_value
      FROM judged)
GROUP BY ALL"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly feature drift between the serving and training data."""
    served_df = read_table(spark, data_dir, "served_predictions")
    return drift.weekly_drift(served_df, read_table(spark, data_dir, "observations"))


_BINS = """unnest(['vehicle_count', 'road_occupancy_percent', 'weather_condition']) AS feature,
    unnest([floor(vehicle_count / 25)::BIGINT::TEXT, floor(road_occupancy_percent / 10)::BIGINT::TEXT,
        weather_condition]) AS bin"""
FEATURE_DRIFT_SQL = f"""
WITH {OBSERVED_CTE}, {SERVED_CTE},
weeks AS (
    SELECT *, date_trunc('week', obs_date)::DATE AS week_start,
        count(*) OVER (PARTITION BY week_start) AS n_rows
    FROM served WHERE obs_date IS NOT NULL),
usual AS (
    SELECT feature, bin, count(*) / (SELECT count(*) FROM observed) AS part
    FROM (SELECT {_BINS} FROM observed) GROUP BY feature, bin),
gaps AS (
    SELECT week_start, n_rows, feature, bin, sum(part) AS gap
    FROM (SELECT week_start, n_rows, {_BINS}, 1 / n_rows AS part FROM weeks
          UNION ALL SELECT week_start, n_rows, feature, bin, -part
          FROM usual, (SELECT DISTINCT week_start, n_rows FROM weeks))
    GROUP BY ALL)
SELECT week_start, feature, n_rows, sum(abs(gap)) / 2 AS distance FROM gaps GROUP BY ALL"""
