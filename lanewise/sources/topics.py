"""Topics of keyless messages, backed by Kafka or by a directory that emulates it."""

import uuid
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.schema import MESSAGE_SCHEMA
from lanewise.sources.parquet_table import ParquetTable

_KAFKA_SCHEME = "kafka://"
# Process a backlog in micro-batches of about this size, so a failure does not reprocess all of it.
_MESSAGES_PER_BATCH = str(10**9)
_BYTES_PER_BATCH = str(100 << 30)


class Topic(Protocol):
    """Interface for publishing and subscribing to messages."""

    def publish(self, payloads: DataFrame) -> None:
        """Publish each row's ``value`` from the executors, blocking until all are delivered."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream ``msg_partition``, ``msg_offset``, ``sent_at`` and ``value`` from the earliest offset."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The Spark session requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger``, ``minPartitions`` or
    ``kafka.security.protocol``. Offsets are per topic partition.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def write_options(self) -> dict[str, str]:
        """Return the connector options for publishing."""
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }
        return defaults | self.options

    def read_options(self) -> dict[str, str]:
        """Return the connector options for subscribing."""
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": _MESSAGES_PER_BATCH,
        }
        return defaults | self.options

    def publish(self, payloads: DataFrame) -> None:
        payloads.select("value").write.format("kafka").options(
            **self.write_options()
        ).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        records = spark.readStream.format("kafka").options(**self.read_options()).load()
        return from_kafka_records(records)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka columns to the library's names. Partition and offset together identify a message."""
    return records.selectExpr(
        "partition AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS sent_at",
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for replays and deployments without a broker.

    It has a single partition and supports one publisher at a time. ``options`` are passed to Spark's file
    source, for example ``maxFilesPerTrigger``.
    """

    path: str
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return ParquetTable(self.path, MESSAGE_SCHEMA).read(spark)

    def publish(self, payloads: DataFrame) -> None:
        first_offset = self._next_offset(payloads.sparkSession)
        metadata_columns = {
            "msg_offset": F.monotonically_increasing_id() + first_offset,
            "sent_at": F.current_timestamp(),
        }
        load_id = f"{first_offset:019}-{uuid.uuid4().hex}"
        ParquetTable(self.path, MESSAGE_SCHEMA).append(
            payloads.withColumns(metadata_columns), load_id
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        batch_limit = (
            {}
            if "maxFilesPerTrigger" in self.options
            else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
        )
        reader = spark.readStream.options(
            recursiveFileLookup="true", **batch_limit | self.options
        )
        return (
            reader.schema(MESSAGE_SCHEMA)
            .parquet(self.path)
            .selectExpr("0 AS msg_partition", "*")
        )

    def _next_offset(self, spark: SparkSession) -> int:
        """Return an offset above all existing ones. Loads are named by first offset, so only the latest is read."""
        message_log = ParquetTable(self.path, MESSAGE_SCHEMA)
        message_log.create(spark)
        loads = message_log.loads(spark)
        last_offset = (
            (loads[max(loads)] if loads else message_log)
            .scan(spark)
            .agg(F.max("msg_offset"))
            .first()[0]
        )
        first_offsets = [int(load_id.partition("-")[0]) for load_id in loads]
        return max([-1 if last_offset is None else last_offset, *first_offsets]) + 1


def open_topic(address: str, options: dict[str, str] | None = None) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, or a ``FolderTopic`` for any other path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address, options or {})
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/name, got {address!r}")
    return KafkaTopic(servers, name, options or {})
