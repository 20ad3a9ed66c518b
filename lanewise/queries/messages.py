"""Queries that publish readings and audit the recorded messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.ml.features import prepare_labelled_readings
from lanewise.operators import messages
from lanewise.plans.publishing import publish_readings
from lanewise.queries.sql_views import IS_LABELLED, MESSAGES_CTE
from lanewise.schema import DATE_PARTS, READING_COLUMNS
from lanewise.sources.dataset import read_table
from lanewise.sources.topics import FolderTopic
from lanewise.workspace import new_scratch_path


def _read_topic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_valid_readings(read_table(spark, data_dir, "topic_messages"))


def publish_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every reading as a JSON message, then read back and decode the messages."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    publish_readings(read_table(spark, data_dir, "observations"), topic)
    payload = F.col("value").cast("string")
    return messages.decode_messages(topic.read(spark)).select(
        payload.alias("value"),
        F.size(F.json_object_keys(payload)).alias("n_members"),
        *READING_COLUMNS,
        *DATE_PARTS,
    )


def unseen_weather_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weather categories in live messages that are unseen in training and cannot be encoded."""
    train_df = prepare_labelled_readings(read_table(spark, data_dir, "observations"))
    return messages.find_unseen_weather(_read_topic_readings(spark, data_dir), train_df)


UNSEEN_WEATHER_VALUES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT weather_condition, count(*) AS n_messages,
    count(*) / (SELECT count(*) FROM valid_messages) AS message_share,
    min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM valid_messages ANTI JOIN (FROM observations WHERE {IS_LABELLED}) USING (weather_condition)
GROUP BY weather_condition"""


def message_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose date columns, which the dashboard uses, do not match their timestamp."""
    return messages.find_date_mismatches(_read_topic_readings(spark, data_dir))


MESSAGE_DATE_MISMATCHES_SQL = f"""
WITH {MESSAGES_CTE},
dated AS (
    SELECT *, CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS stated
    FROM valid_messages)
SELECT msg_offset, ts, year, month, day,
    CASE WHEN year IS NULL OR month IS NULL OR day IS NULL THEN 'missing'
        WHEN stated IS NULL THEN 'impossible' ELSE 'other_day' END AS mismatch,
    (stated - ts::DATE)::INT AS days_off
FROM dated WHERE stated IS DISTINCT FROM ts::DATE"""
