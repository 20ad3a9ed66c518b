"""End-to-end pipeline: ingest, train, publish, score the stream and report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.ml.model import ConditionModel
from lanewise.operators.metrics import decode_predictions, compute_metrics
from lanewise.operators.panels import overview_kpis
from lanewise.plans.ingest import ingest_csv
from lanewise.plans.publishing import publish_readings
from lanewise.plans.training import train_model
from lanewise.schema import SERVING_SCHEMA
from lanewise.sources.parquet_table import DailyTable, ParquetTable
from lanewise.sources.serving import ServingTable
from lanewise.sources.topics import FolderTopic, Topic
from lanewise.streaming.runner import StreamRun
from lanewise.streaming.scoring import REJECTED_SCHEMA, score_to_serving_table


def csv_to_dashboard(
    spark: SparkSession,
    csv_path: str,
    work_path: str,
    topic: Topic | None = None,
    serving_table: ServingTable | None = None,
) -> DataFrame:
    """Run every stage in order, stopping at the first failure, and return one row of summary metrics.

    The daily table, model, quarantine tables and checkpoint are stored under ``work_path``, as are
    the topic and serving table unless they are provided. Each run republishes all rows.
    """
    topic = topic or FolderTopic(f"{work_path}/topic")
    serving_table = serving_table or ParquetTable(f"{work_path}/served", SERVING_SCHEMA)
    daily_table = DailyTable(f"{work_path}/readings")
    rejected_table = ParquetTable(f"{work_path}/rejected_messages", REJECTED_SCHEMA)
    model_path = f"{work_path}/model"

    load_counts = ingest_csv(
        spark, csv_path, daily_table.path, f"{work_path}/malformed_lines"
    )
    readings = daily_table.read(spark)
    train_model(readings, model_path)
    n_published = publish_readings(readings, topic)
    model = ConditionModel.load(model_path)
    stream_run = StreamRun(f"{work_path}/checkpoint")
    score_to_serving_table(
        topic.subscribe(spark), model, serving_table, rejected_table.path, stream_run
    )

    serving_df = serving_table.read(spark)
    accuracy_df = compute_metrics(decode_predictions(serving_df, model.labels)).select(
        "accuracy"
    )
    return overview_kpis(serving_df).select(
        F.lit(load_counts.loaded).cast("bigint").alias("n_loaded"),
        F.lit(n_published).cast("bigint").alias("n_published"),
        rejected_table.read(spark).agg(F.count("*")).scalar().alias("n_rejected"),
        "n_records",
        "avg_vehicle_count",
        "n_locations",
        "max_prediction",
        accuracy_df.scalar().alias("accuracy"),
    )
