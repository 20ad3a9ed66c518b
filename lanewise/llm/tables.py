"""The corpus tables in a data directory: ``documents``, ``labels`` and ``embeddings``."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.sources.dataset import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))
