"""Tables stored as plain Parquet directories, readable by any other engine."""

import datetime
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.execution import create_small_dataframe
from lanewise.functions.numbers import replace_nan_with_null
from lanewise.functions.times import date_parts, date_parts_between, date_from_parts
from lanewise.schema import (
    DATE_PARTS,
    DATE_PARTS_SCHEMA,
    FIELDS,
    READING_SCHEMA,
    build_schema,
)
from lanewise.sources import day_folders
from lanewise.sources.day_folders import Change
from lanewise.sources.filesystem import Folder

_SUCCESS_MARKER = "_SUCCESS"
_LOAD_COLUMN = "load"
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate already stored rows with a no-op write, because streaming state only advances on evaluation."""
    rows.write.format("noop").mode("append").save()


def write_once(
    rows: DataFrame, folder: Folder, partition_columns: tuple[str, ...] = ()
) -> bool:
    """Write ``rows`` to ``folder`` unless an earlier attempt succeeded. Return whether this call wrote them."""
    if folder.has(_SUCCESS_MARKER):
        force_evaluation(rows)
        return False
    rows.write.options(**_STATIC_OVERWRITE_OPTIONS).partitionBy(
        *partition_columns
    ).parquet(folder.path, mode="overwrite")
    return True


class ParquetTable:
    """A directory of Parquet files with a fixed schema. Each appended load is a subdirectory."""

    def __init__(self, path: str, schema: StructType):
        self.path = path
        self.schema = schema.toNullable()

    def create(self, spark: SparkSession) -> None:
        """Create an empty table if it does not exist."""
        Folder(spark, self.path).create()

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read all rows as stored. Filters on double columns are pushed down, but NaN is not replaced with null."""
        return spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, replacing NaN with null."""
        return replace_nan_with_null(self.scan(spark))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the table as a stream that picks up new appends."""
        return replace_nan_with_null(
            spark.readStream.schema(self.schema).parquet(
                self.path, recursiveFileLookup=True
            )
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        self._arrange(rows).write.options(**_STATIC_OVERWRITE_OPTIONS).parquet(
            self.path, mode="overwrite"
        )

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Append ``rows`` exactly once per ``load_id``, so retries are idempotent.

        The rows are staged in a hidden directory and published with a single rename.
        """
        staging_dir, load_dir = self._load_folders(rows.sparkSession, load_id)
        if load_dir.exists():
            force_evaluation(rows)
        else:
            write_once(self._arrange(rows), staging_dir)
            staging_dir.move_to(load_dir)

    def loads(self, spark: SparkSession) -> dict[str, "ParquetTable"]:
        """Return each appended load as a separate table, keyed by encoded load ID."""
        load_dirs = Folder(spark, self.path).paths(f"{_LOAD_COLUMN}=*")
        return {
            name.partition("=")[2]: ParquetTable(f"{self.path}/{name}", self.schema)
            for name in load_dirs
        }

    def _load_folders(self, spark: SparkSession, load_id: str) -> tuple[Folder, Folder]:
        """Return the staging and final directories for a load."""
        table_dir = Folder(spark, self.path)
        encoded_id = day_folders.encode_load_id(load_id)
        return (
            table_dir / f"_pending/load-{encoded_id}",
            table_dir / f"{_LOAD_COLUMN}={encoded_id}",
        )

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names).to(self.schema)


class DailyTable(ParquetTable):
    """A table of readings partitioned by the UTC ``year``, ``month`` and ``day`` of ``ts``.

    The partition columns are derived on write and recovered from directory names on read. Readings
    without a timestamp go to a partition where all three are null. Every write is a
    ``day_folders.Change``, so it is crash-safe.
    """

    def __init__(self, path: str, stored_schema: StructType = READING_SCHEMA):
        super().__init__(path, build_schema(stored_schema, DATE_PARTS_SCHEMA))
        self.stored_schema = stored_schema.toNullable()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "DailyTable":
        """Open an existing, non-empty table, completing pending changes and inferring its merged schema."""
        day_folders.finish_pending_changes(Folder(spark, path))
        return cls(
            path,
            _drop_internal_columns(spark.read.parquet(path, mergeSchema=True))
            .drop(*DATE_PARTS)
            .schema,
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read all rows as stored, excluding partially applied loads."""
        return self._snapshot(spark, [self.path])[0]

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return replace_nan_with_null(
            spark.readStream.schema(self.schema).parquet(self.path)
        )

    def read_days(
        self, spark: SparkSession, start_date: datetime.date, end_date: datetime.date
    ) -> DataFrame:
        """Read rows from ``start_date`` to ``end_date`` inclusive. Other partitions are pruned."""
        return self.read(spark).where(date_parts_between(start_date, end_date))

    def layout(self, spark: SparkSession) -> DataFrame:
        """Return the row count, file count and size in bytes of each day partition.

        File counts come from the listing. Only Parquet footers are read, and only if ``n_rows`` or ``n_bytes`` is used.
        """
        rows, pending_loads = self._snapshot(spark, [self.path])
        file_counts = count_files_per_day(
            spark,
            (
                path
                for path in rows.inputFiles()
                if day_folders.load_of(path) not in pending_loads
            ),
        )
        file_columns = ("_metadata.file_path", "_metadata.file_size")
        file_stats = (
            rows.groupBy(*DATE_PARTS, *file_columns)
            .agg(F.count("*").alias("n_rows"))
            .withColumn("obs_date", date_from_parts())
        )
        # Spark eliminates an unused left join on plain equality, so the null partition joins on "" instead of null.
        join_key = F.concat_ws("", "obs_date").alias("key")
        partition_sizes = file_stats.groupBy(join_key).agg(
            F.sum("n_rows").alias("n_rows"), F.sum("file_size").alias("n_bytes")
        )
        return (
            file_counts.select("*", join_key)
            .join(partition_sizes, "key", "left")
            .select("obs_date", "n_rows", "n_files", "n_bytes")
        )

    def days(self, spark: SparkSession) -> list[datetime.date | None]:
        """Complete pending changes and return the partition dates, with None for the null partition."""
        table_dir = Folder(spark, self.path)
        day_folders.finish_pending_changes(table_dir)
        return day_folders.list_day_partitions(table_dir)

    def replace(self, rows: DataFrame) -> None:
        table_dir = Folder(rows.sparkSession, self.path)
        change = self._staged_swap(table_dir, self._arrange(rows))
        change.commit(table_dir.paths("year=*"))
        change.finish()

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the day partitions present in ``rows``, leaving other partitions untouched."""
        change = self._staged_swap(
            Folder(rows.sparkSession, self.path), self._arrange(rows)
        )
        change.commit(
            [
                day_folders.day_partition_path(day)
                for day in day_folders.list_day_partitions(change.staged)
            ]
        )
        change.finish()

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Append ``rows`` with one rename per day partition. Retries with the same ``load_id`` are idempotent."""
        change = Change.load(Folder(rows.sparkSession, self.path), load_id)
        if change.is_committed():
            force_evaluation(rows)
        else:
            write_once(self._arrange(rows), change.staged, DATE_PARTS)
            change.commit()
        change.finish()

    def rewrite_days(
        self,
        spark: SparkSession,
        days: Sequence[datetime.date | None],
        transform: Callable[[DataFrame], DataFrame],
        max_steps: int | None = None,
    ) -> None:
        """Rewrite the given day partitions by applying ``transform``, without reading other partitions.

        Loads appended to those partitions after the read are preserved, even across a crash. If the output
        has a ``_file`` column, each partition gets at most one file per value. If ``max_steps`` is given, stop
        after that many renames and leave the rest for the next job on the table to complete.
        """
        existing_rows, paths, loads_read = self._days_to_change(spark, days)
        change = Change.swap(Folder(spark, self.path))
        write_once(self._arrange(transform(existing_rows)), change.staged, DATE_PARTS)
        change.commit(paths, loads_read)
        change.finish(max_steps)

    def move_days(
        self,
        spark: SparkSession,
        days: Sequence[datetime.date | None],
        transform: Callable[[DataFrame], DataFrame],
        target: ParquetTable,
        max_steps: int | None = None,
    ) -> None:
        """Remove the given day partitions and append their transformed rows to ``target`` in a single commit."""
        existing_rows, paths, loads_read = self._days_to_change(spark, days)
        change = Change.swap(Folder(spark, self.path))
        staging_dir, load_dir = target._load_folders(spark, change.name)
        write_once(target._arrange(transform(existing_rows)), staging_dir)
        change.commit(paths, loads_read, also=[(staging_dir, load_dir)])
        change.finish(max_steps)

    def _days_to_change(
        self, spark: SparkSession, days: Sequence[datetime.date | None]
    ) -> tuple[DataFrame, list[str], set[str]]:
        """Return the rows, partition paths and source load names for the given days."""
        existing_days = set(self.days(spark))
        paths = [
            day_folders.day_partition_path(day) for day in days if day in existing_days
        ]
        existing_rows, pending_loads = self._snapshot(
            spark, [f"{self.path}/{path}" for path in paths]
        )
        return (
            replace_nan_with_null(existing_rows),
            paths,
            set(map(day_folders.load_of, existing_rows.inputFiles()))
            - {None, *pending_loads},
        )

    def _snapshot(
        self, spark: SparkSession, paths: list[str]
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows under ``paths``, excluding pending loads, and the names of those loads."""
        table_dir = Folder(spark, self.path)
        pending_before_read = set(day_folders.list_pending_loads(table_dir))
        rows = (
            spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
        )
        pending_loads = sorted(
            pending_before_read.union(day_folders.list_pending_loads(table_dir))
        )
        for name in pending_loads:
            rows = rows.where(~F.col("_metadata.file_path").contains(f"/{name}/"))
        return rows, pending_loads

    def _staged_swap(self, table_dir: Folder, prepared_rows: DataFrame) -> Change:
        day_folders.finish_pending_changes(table_dir)
        change = Change.swap(table_dir)
        write_once(prepared_rows, change.staged, DATE_PARTS)
        return change

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition by day so each day gets a few large files instead of one per input task.

        Without a ``_file`` column, Spark may split a skewed day across many tasks.
        """
        dated_rows = rows.withColumns(date_parts("ts"))
        if "_file" in rows.columns:
            return (
                dated_rows.repartition(*DATE_PARTS, "_file")
                .select(*self.schema.names)
                .to(self.schema)
            )
        return (
            dated_rows.select(*self.schema.names)
            .to(self.schema)
            .hint("rebalance", *DATE_PARTS)
        )


def count_files_per_day(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Return ``n_files`` per ``obs_date`` for the given daily table files, without opening them."""
    counts = Counter(map(day_folders.day_of, paths))
    records = [{"obs_date": day, "n_files": n_files} for day, n_files in counts.items()]
    return create_small_dataframe(
        spark, records, build_schema(obs_date="date", n_files="bigint")
    )


def _drop_internal_columns(rows: DataFrame) -> DataFrame:
    """Drop the underscore-prefixed columns used internally by writers."""
    return rows.drop(*(name for name in rows.columns if name.startswith("_")))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or table with an inferred schema, including partition columns.

    Columns that still use their CSV export names are renamed to the library's names.
    """
    rows = _drop_internal_columns(spark.read.parquet(path))
    column_mapping = {field.source_name: field.name for field in FIELDS}
    return replace_nan_with_null(
        rows.toDF(*(column_mapping.get(column, column) for column in rows.columns))
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    table = ParquetTable(path, rows.schema)
    table.replace(rows)
    return table.read(rows.sparkSession)
