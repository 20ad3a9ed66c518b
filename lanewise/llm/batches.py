"""Helpers for processing size-bounded Arrow batches with NumPy."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lanewise.llm.runtime import ship_package

# Intermediate arrays use tens of bytes of memory per byte of text.
_SLICE_BYTES = 2 << 20
# Spark keeps several off-heap copies of a batch, so the 64 MB default costs hundreds of MB per core.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * _SLICE_BYTES


def map_batches(
    df: DataFrame,
    process_batch: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Flat-map ``process_batch`` over the Arrow batches of ``df``.

    Sets a small Arrow batch size on the session unless one is already configured.
    """
    column_names = df.columns
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from process_batch(batch.rename_columns(column_names))
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    # Use positional names because Spark treats a dot in a column name as nested field access.
    return df.toDF(*(f"column_{i}" for i in range(len(column_names)))).mapInArrow(
        process_partition, schema
    )


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks with a few megabytes of a text or binary column each."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    for start, end in pairwise(
        run_bounds(sizes_to_offsets(sizes)[:-1] // _SLICE_BYTES)
    ):
        yield batch.slice(start, end - start)


def derive_columns(
    df: DataFrame,
    column: str,
    derived_ddl: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    keep_column: bool = False,
) -> DataFrame:
    """Compute the columns in ``derived_ddl`` from a text or binary ``column``, passing the others through."""
    derived_schema = StructType.fromDDL(derived_ddl)
    df = df.drop(*derived_schema.names)
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if keep_column or name != column
    ]
    schema = StructType([*(df.schema[i] for i in passthrough_indices), *derived_schema])
    column_names = schema.names

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in slices(batch, column):
            yield pa.record_batch(
                [*map(chunk.column, passthrough_indices), *compute(chunk[column])],
                column_names,
            )

    return map_batches(df, process_batch, schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the final end offset."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
