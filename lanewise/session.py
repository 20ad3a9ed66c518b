"""SparkSession setup for CLI jobs."""

from pyspark.sql import SparkSession


def create_session(app_name: str) -> SparkSession:
    """Get or create a SparkSession, leaving master, memory and parallelism to ``spark-submit``.

    Timestamps are written as microseconds so that Parquet keeps the column statistics needed for
    row group skipping. DataFrame debugging is disabled because capturing the call site of every
    expression slows down query plan construction.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
