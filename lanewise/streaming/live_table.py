"""A Parquet table that supports streaming upserts by key."""

import json
from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.execution import create_small_dataframe
from lanewise.functions.times import DAY, time_bucket
from lanewise.schema import build_schema
from lanewise.sources.filesystem import Folder
from lanewise.sources.parquet_table import force_evaluation, write_once
from lanewise.streaming.runner import Batch

TOMBSTONE_COLUMN = "_removed"
# Epoch day (days since 1970) used for rows without a timestamp. It sorts after all other days.
UNDATED_EPOCH_DAY = 2**31 - 1

_EPOCH_DAY_COLUMN = "epoch_day"
_MANIFEST_NAME = "_contents"


class LiveTable:
    """A merge-on-read table that stores each batch's changes and returns the latest row per key.

    Rows are partitioned by the UTC day of the key column ``dated_by``; ``until`` names an optional end time column.
    Each batch writes a small manifest listing the directories in each partition, so a batch commits
    atomically and reads only the partitions it affects. A partition with more than ``compact_every``
    directories is compacted into one. Superseded directories written by this instance are deleted
    after ``grace_batches`` batches, giving readers time to finish. A table without keys has a single row.
    """

    def __init__(
        self,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        dated_by: str | None = None,
        until: str | None = None,
        compact_every: int = 50,
        grace_batches: int = 100,
    ):
        self.path = path
        self.schema = schema.toNullable()
        self.keys = list(keys)
        self.dated_by, self.until = dated_by, until
        self.compact_every = compact_every
        self.grace_batches = max(grace_batches, 1)
        self._stored_schema = build_schema(
            self.schema, **{TOMBSTONE_COLUMN: "boolean", "_batch": "bigint"}
        )
        self._written: set[str] = set()
        self._superseded: deque[list[str]] = deque()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LiveTable":
        """Open an existing table for reading, using the schema and keys in its latest manifest."""
        manifest = _read_manifest(Folder(spark, path), before=None)
        if not manifest:
            raise ValueError(f"no batch has been completed in {path}")
        return cls(path, StructType.fromJson(manifest["schema"]), manifest["keys"])

    def read(
        self,
        spark: SparkSession,
        before: Batch | None = None,
        day_ranges: Sequence[tuple[int, int]] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just ``before`` a given batch.

        If inclusive ``day_ranges`` are given, read only partitions with a row that overlaps one of them.
        """
        partitions = [
            partition
            for epoch_day, partition in _read_manifest(Folder(spark, self.path), before)
            .get("days", {})
            .items()
            if day_ranges is None
            or any(
                int(epoch_day) <= end_day and partition["until"] >= start_day
                for start_day, end_day in day_ranges
            )
        ]
        if not partitions:
            return create_small_dataframe(spark, [], self.schema)
        return self._current(spark, partitions).select(*self.schema.names)

    def upsert(self, changes: DataFrame, batch: Batch) -> None:
        """Upsert a batch with at most one row per key. A row with ``_removed`` set to true deletes its key."""
        spark = changes.sparkSession
        table_dir = Folder(spark, self.path)
        batch_name = f"{batch.number:012}"
        manifest = _read_manifest(table_dir, before=None)
        # A stream with a different checkpoint would restart batch numbering at 0.
        if manifest.get("stream", batch.stream_id) != batch.stream_id:
            raise ValueError(f"{self.path} belongs to a stream with another checkpoint")
        if manifest.get("batch", -1) >= batch.number:
            force_evaluation(changes)
            return

        is_deleted = (
            F.col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in changes.columns
            else F.lit(False)
        )
        rows = changes.withColumns(
            {TOMBSTONE_COLUMN: is_deleted, "_batch": F.lit(batch.number)}
        )
        partitions = manifest.get("days", {})
        new_paths = self._write(
            rows.select(*self._stored_schema.names).to(self._stored_schema),
            f"changes-{batch_name}",
        )
        for epoch_day, end_day in self._last_days(spark, new_paths).items():
            partition = partitions.setdefault(
                epoch_day, {"folders": [], "until": end_day}
            )
            partition.update(
                folders=[*partition["folders"], new_paths[epoch_day]],
                until=max(partition["until"], end_day),
            )
        days_to_compact = [
            epoch_day
            for epoch_day in new_paths
            if len(partitions[epoch_day]["folders"]) > self.compact_every
        ]
        superseded = self._compact(
            spark, partitions, days_to_compact, f"whole-{batch_name}"
        )

        metadata = {
            "stream": batch.stream_id,
            "schema": self.schema.jsonValue(),
            "keys": self.keys,
        }
        (table_dir / _MANIFEST_NAME).write(
            batch_name,
            json.dumps(metadata | {"batch": batch.number, "days": partitions}).encode(),
        )
        self._written.add(f"{_MANIFEST_NAME}/{batch_name}")
        self._expire(
            table_dir,
            [*superseded, f"{_MANIFEST_NAME}/{manifest.get('batch', -1):012}"],
        )

    def revise(
        self, existing_rows: DataFrame, updated_rows: DataFrame, batch: Batch
    ) -> None:
        """Replace ``existing_rows`` with ``updated_rows``, writing only the inserts, updates and deletes."""
        row_struct = F.struct(*self.schema.names)
        old_rows = existing_rows.select(*self.keys, row_struct.alias("old"))
        new_rows = updated_rows.select(*self.keys, row_struct.alias("new"))
        by_key = old_rows.unionByName(new_rows, allowMissingColumns=True).groupBy(
            *self.keys
        )
        changes = by_key.agg(
            F.max("old").alias("old"), F.max("new").alias("new")
        ).where("NOT old <=> new")
        self.upsert(
            changes.selectExpr(
                "inline(array(coalesce(new, old)))",
                f"new IS NULL AS {TOMBSTONE_COLUMN}",
            ),
            batch,
        )

    def _write(self, rows: DataFrame, dir_name: str) -> dict[str, str]:
        """Write rows partitioned by epoch day and return the relative path for each day."""
        output_dir = Folder(rows.sparkSession, self.path) / dir_name
        dated_rows = rows.withColumn(_EPOCH_DAY_COLUMN, _to_epoch_day(self.dated_by))
        was_written = write_once(
            (
                dated_rows.hint("rebalance", _EPOCH_DAY_COLUMN)
                if self.dated_by
                else dated_rows
            ),
            output_dir,
            (_EPOCH_DAY_COLUMN,),
        )
        paths_by_day = {
            path.partition("=")[2]: f"{dir_name}/{path}"
            for path in output_dir.paths(f"{_EPOCH_DAY_COLUMN}=*")
        }
        self._written.update(paths_by_day.values() if was_written else ())
        return paths_by_day

    def _last_days(
        self, spark: SparkSession, paths_by_day: dict[str, str]
    ) -> dict[str, int]:
        """Return the latest end day among the rows in each partition's new directory."""
        if not (self.until and paths_by_day):
            return {epoch_day: int(epoch_day) for epoch_day in paths_by_day}
        by_day = self._scan(spark, list(paths_by_day.values())).groupBy(
            _to_epoch_day(self.dated_by).cast("string")
        )
        return dict(by_day.agg(F.max(_to_epoch_day(self.until))).collect())

    def _compact(
        self,
        spark: SparkSession,
        partitions: dict,
        days_to_compact: list[str],
        dir_name: str,
    ) -> list[str]:
        """Compact each given day into one directory, update ``partitions`` in place and return the superseded paths."""
        old_partitions = {
            epoch_day: partitions.pop(epoch_day) for epoch_day in days_to_compact
        }
        if old_partitions:
            for epoch_day, path in self._write(
                self._current(spark, list(old_partitions.values())), dir_name
            ).items():
                partitions[epoch_day] = old_partitions[epoch_day] | {"folders": [path]}
        return [
            path
            for partition in old_partitions.values()
            for path in partition["folders"]
        ]

    def _expire(self, table_dir: Folder, superseded: list[str]) -> None:
        self._superseded.append(superseded)
        if len(self._superseded) > self.grace_batches:
            for path in self._written.intersection(self._superseded.popleft()):
                self._written.remove(path)
                (table_dir / path).remove()
                parent = table_dir / path.partition("/")[0]
                if not path.startswith(_MANIFEST_NAME) and not parent.paths(
                    f"{_EPOCH_DAY_COLUMN}=*"
                ):
                    parent.remove()

    def _scan(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return spark.read.schema(self._stored_schema).parquet(
            *(f"{self.path}/{path}" for path in paths)
        )

    def _current(self, spark: SparkSession, partitions: list[dict]) -> DataFrame:
        rows = self._scan(
            spark, [path for partition in partitions for path in partition["folders"]]
        )
        if not self.keys:
            rows = rows.orderBy(F.desc("_batch")).limit(1)
        elif any(len(partition["folders"]) > 1 for partition in partitions):
            version_rank = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
            )
            rows = rows.withColumn("_age", version_rank).where("_age = 1").drop("_age")
        return rows.where(~F.col(TOMBSTONE_COLUMN))


def collect_day_ranges(
    rows: DataFrame, start: Column | str, end: Column | str
) -> list[tuple[int, int]]:
    """Collect distinct (start, end) epoch day pairs. For short intervals, the number of days bounds the result size."""
    return [
        tuple(day_range)
        for day_range in rows.select(_to_epoch_day(start), _to_epoch_day(end))
        .distinct()
        .collect()
    ]


def _to_epoch_day(timestamp: Column | str | None) -> Column:
    return (
        F.lit(UNDATED_EPOCH_DAY)
        if timestamp is None
        else F.coalesce(time_bucket(timestamp, DAY), F.lit(UNDATED_EPOCH_DAY))
    )


def _read_manifest(table_dir: Folder, before: Batch | None) -> dict:
    """Read the latest committed manifest, optionally ``before`` a batch. Return an empty dict if there is none."""
    manifest_dir = table_dir / _MANIFEST_NAME
    names = [
        name
        for name in manifest_dir.paths("[0-9]*")
        if before is None or int(name) < before.number
    ]
    return json.loads(manifest_dir.read(names[-1])) if names else {}
