"""Tests for checkpointing, checkpoint cleanup and Arrow batch sizes."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa

from lanewise.llm.batches import map_batches
from lanewise.llm.runtime import checkpoint_to_storage, tidy


def is_stored(rows):
    return all(Path(urlparse(file).path).exists() for file in rows.inputFiles())


def test_job_cleanup_removes_only_its_own_checkpoints(spark):
    checkpoints = []
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )

    @tidy
    def double_ids(df):
        checkpoints.append(checkpoint_to_storage(df.selectExpr("2 * id AS id")))
        return checkpoints[-1]

    input_df = checkpoint_to_storage(spark.range(3))
    result_df = tidy(lambda df: double_ids(double_ids(df)))(input_df)
    assert sorted(row.id for row in result_df.collect()) == [0, 4, 8]
    assert is_stored(input_df) and not any(map(is_stored, checkpoints))
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    sizes_df = map_batches(
        texts_df,
        lambda batch: [pa.record_batch({"size": [batch.nbytes]})],
        "size bigint",
    )
    assert max(size for (size,) in sizes_df.collect()) < 5 << 20
