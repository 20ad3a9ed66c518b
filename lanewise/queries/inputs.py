"""Build job inputs from a data directory's tables: CSV files, streams and a saved model."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.ml.classifiers import TrainingSet
from lanewise.ml.features import prepare_labelled_readings
from lanewise.ml.model import ConditionModel
from lanewise.operators.splits import split_by_key
from lanewise.sources.csv_files import write_csv_files
from lanewise.sources.dataset import read_table, table_path
from lanewise.sources.topics import FolderTopic
from lanewise.streaming.replay import Replay, equal_width_bucket, create_stream_run
from lanewise.streaming.runner import StreamRun
from lanewise.workspace import new_scratch_path


def restore_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the raw CSV files from ``csv_lines`` and return their directory."""
    path = new_scratch_path(spark, "csv")
    write_csv_files(read_table(spark, data_dir, "csv_lines"), path)
    return path


def train_default_forest(spark: SparkSession, data_dir: str) -> ConditionModel:
    """Fit the default random forest on the 70% training split of ``observations``."""
    train_df, _ = split_by_key(
        prepare_labelled_readings(read_table(spark, data_dir, "observations"))
    )
    return TrainingSet(train_df).fit()


def train_and_save_forest(spark: SparkSession, data_dir: str) -> str:
    """Train and save the default random forest, and return the model path."""
    path = new_scratch_path(spark, "model")
    train_default_forest(spark, data_dir).save(path)
    return path


def open_recorded_stream(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, StreamRun]:
    """Return a stream that reads ``topic_messages`` in place, and a run that consumes all of it."""
    # Use a glob pattern so the path can be either a single file or a directory.
    return FolderTopic(table_path(data_dir, "{topic_messages}")).subscribe(
        spark
    ), create_stream_run(spark)


def topic_replay(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> tuple[DataFrame, Replay]:
    """Return a stream of ``topic_messages`` and the replay that feeds it in offset order."""
    messages_df = read_table(spark, data_dir, "topic_messages")
    replay = Replay.of_rows(
        messages_df,
        equal_width_bucket(messages_df, "msg_offset", deliveries),
        deliveries,
    )
    return FolderTopic(replay.inbox).subscribe(spark), replay
