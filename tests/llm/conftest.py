"""Fixtures for the corpus tests."""

import re

import pytest
from pyspark.sql import DataFrameWriter

# Makes AQE flag a join as skewed when a partition is five times the median size, even on small test data.
SKEW_DETECTION_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
}


@pytest.fixture
def assert_no_python(monkeypatch, capsys):
    """Assert that a result and its intermediate writes use no Python UDFs, Cartesian or nested loop joins."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    def check_plans(result):
        for df in (*written_dfs, result):
            df.explain()
        assert written_dfs and not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return check_plans


@pytest.fixture
def assert_no_hot_join(monkeypatch, capsys, settings):
    """Assert that a result and its intermediate writes have no skewed joins."""
    original_parquet = DataFrameWriter.parquet

    def run_and_explain(df):
        df.collect()
        df.explain()

    def parquet_spy(writer, *args, **kwargs):
        run_and_explain(writer._df)
        original_parquet(writer, *args, **kwargs)

    def check_plans(result):
        run_and_explain(result)
        assert not re.findall(r".*skew=true.*", capsys.readouterr().out)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with settings(SKEW_DETECTION_CONF):
        yield check_plans
