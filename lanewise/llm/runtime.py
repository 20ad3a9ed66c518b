"""Runtime support for the operators: shipping code to executors and durable checkpointing."""

import functools
import io
import zipfile
from collections.abc import Callable
from contextvars import ContextVar
from pathlib import Path
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

import lanewise
from lanewise.sources.filesystem import Folder
from lanewise.workspace import new_scratch_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARCHIVE = "lanewise-modules.zip"
_Arguments = ParamSpec("_Arguments")
_checkpoint_folders: ContextVar[list[Folder]] = ContextVar("own_steps")


@functools.cache
def ship_package(spark: SparkSession) -> None:
    """Make this library importable on Python workers, even if it is installed only on the driver."""
    context = spark.sparkContext
    if any(path.endswith(_ARCHIVE) for path in context.listFiles):
        return
    package_dir = Path(lanewise.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "code"))
    folder.write(_ARCHIVE, buffer.getvalue())
    context.addPyFile((folder / _ARCHIVE).path)


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it survives executor loss.

    The upstream shuffle files are no longer needed, so Spark is asked to clean them up immediately.
    A job's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "step"))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder.path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    _checkpoint_folders.get([]).append(folder)
    return spark.read.schema(df.schema).parquet(folder.path)


def tidy(job: Callable[_Arguments, DataFrame]) -> Callable[_Arguments, DataFrame]:
    """Decorate a job to checkpoint its result and then delete its intermediate checkpoints."""

    @functools.wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        checkpoints: list[Folder] = []
        reset_token = _checkpoint_folders.set(checkpoints)
        try:
            result = job(*args, **kwargs)
        finally:
            _checkpoint_folders.reset(reset_token)
        result = checkpoint_to_storage(result)
        for checkpoint in checkpoints:
            checkpoint.remove()
        return result

    return wrapper
