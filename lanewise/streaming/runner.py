"""Run a streaming query in micro-batches."""

import threading
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lanewise.execution import settings_in_force
from lanewise.sources.filesystem import Folder

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Values set explicitly on the session take precedence over these defaults.
_STREAM_DEFAULTS = {
    # These jobs accept arbitrarily late data, so keep their state on disk rather than on the heap,
    # and upload only the changelog for each batch.
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Parquet only keeps timestamp statistics for this encoding. Later batches use them for file skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets AQE coalesce a small cached batch into a few tasks and files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# On a local disk, Spark's default checkpoint file manager spawns a shell command for each file it renames.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
_STREAM_START_LOCK = threading.Lock()


class Batch(NamedTuple):
    """A micro-batch identifier that is stable across retries but changes with a new checkpoint."""

    stream_id: str
    number: int

    @property
    def load_id(self) -> str:
        """The ID that tables use to record that this batch has been loaded."""
        return f"{self.stream_id}-{self.number}"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    Without an ``interval`` such as ``"10 seconds"``, the query processes the available data and stops.
    ``state_partitions`` only takes effect when the checkpoint is created, and defaults to the session's
    number of shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def consume(
        self, stream: DataFrame, write_fn: Callable[[DataFrame, Batch], None]
    ) -> None:
        """Call ``write_fn`` on each micro-batch of new rows, or of updated rows for an aggregation.

        Blocks until the query stops. An uncommitted batch is reprocessed after a restart, so
        ``write_fn`` must be idempotent.
        """
        spark = stream.sparkSession

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_fn(
                batch_df,
                Batch(
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )

        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger_options)
        )
        # A streaming query copies the session configuration when it starts.
        with _STREAM_START_LOCK, settings_in_force(spark, self._settings(spark)):
            query = writer.option("checkpointLocation", self.checkpoint).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        on_local_disk = Folder(spark, self.checkpoint).is_local()
        defaults = _STREAM_DEFAULTS | (_LOCAL_DISK_DEFAULTS if on_local_disk else {})
        settings = {
            k: v for k, v in defaults.items() if spark.conf.get(k, None) is None
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings
