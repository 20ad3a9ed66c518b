"""Replay recorded input through a streaming job, stopping between deliveries.

A replay backfills a live table from historical data and tests a job's failure recovery on real data.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.execution import get_task_slots
from lanewise.sources.csv_files import write_csv_files
from lanewise.sources.filesystem import Folder
from lanewise.streaming.runner import Batch, StreamRun
from lanewise.workspace import new_scratch_path

_SIMULATED_CRASH_MESSAGE = "rehearsed crash between writing a batch and recording it"
# Each row group is read by one task, so small row groups keep all cores busy when a delivery has few files.
_ROW_GROUP_BYTES = 2 * 1024**2


def equal_width_bucket(df: DataFrame, column: str, num_buckets: int) -> Column:
    """Return a zero-based equal-width bucket index for ``column``, so rows can be replayed in its order."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    splits = (
        []
        if low is None
        else [low + (high - low) * i // num_buckets for i in range(1, num_buckets)]
    )
    return sum(((F.col(column) > split).cast("int") for split in splits), F.lit(0))


def create_stream_run(spark: SparkSession) -> StreamRun:
    """Create a run with a new checkpoint and one state partition per core."""
    return StreamRun(
        new_scratch_path(spark, "checkpoint"), state_partitions=get_task_slots(spark)
    )


class Replay:
    """Staged input that is moved into the ``inbox`` directory one delivery at a time."""

    def __init__(self, spark: SparkSession, deliveries: int):
        self.run = create_stream_run(spark)
        self.inbox = new_scratch_path(spark, "inbox")
        self._waiting = Folder(spark, new_scratch_path(spark, "recording"))
        self._inbox = Folder(spark, self.inbox)
        self._deliveries = deliveries
        self._inbox.create()

    @classmethod
    def of_rows(
        cls, df: DataFrame, delivery_index: Column, deliveries: int
    ) -> "Replay":
        """Stage ``df`` for replay as Parquet files, partitioned by the zero-based ``delivery_index``."""
        replay = cls(df.sparkSession, deliveries)
        indexed_df = df.withColumn("delivery", delivery_index)
        writer = indexed_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.partitionBy("delivery").parquet(replay._waiting.path)
        if not replay._waiting.has("delivery=0"):
            # Produce one batch even for empty input, so that the job still writes its table.
            df.limit(0).write.parquet(f"{replay._waiting.path}/delivery=0")
        return replay

    @classmethod
    def of_csv_lines(cls, lines: DataFrame, deliveries: int) -> "Replay":
        """Stage numbered lines for replay as CSV files, delivered in ``file_id`` order."""
        replay = cls(lines.sparkSession, deliveries)
        indexed_df = lines.withColumn(
            "delivery", equal_width_bucket(lines, "file_id", deliveries)
        )
        write_csv_files(indexed_df, replay._waiting.path, folders=("delivery",))
        return replay

    def arrivals(self) -> Iterator[int]:
        """Move the next delivery into the inbox on each iteration and yield its index."""
        for index in range(self._deliveries):
            delivery_dir = self._waiting / f"delivery={index}"
            if delivery_dir.exists():
                delivery_dir.move_to(self._inbox / f"delivery-{index}")
            yield index


@dataclass(frozen=True)
class CrashingRun(StreamRun):
    """A run that simulates a crash after its first batch is written but before the checkpoint commit."""

    def consume(
        self, stream: DataFrame, write_fn: Callable[[DataFrame, Batch], None]
    ) -> None:
        def write_and_crash(batch_df: DataFrame, batch: Batch) -> None:
            write_fn(batch_df, batch)
            raise RuntimeError(_SIMULATED_CRASH_MESSAGE)

        try:
            super().consume(stream, write_and_crash)
        except StreamingQueryException as error:
            if _SIMULATED_CRASH_MESSAGE not in str(error):
                raise
