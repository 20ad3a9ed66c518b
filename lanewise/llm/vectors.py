"""Helpers for embeddings stored as Spark arrays or NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_embedding(column: str = "embedding") -> Column:
    """Return whether a vector is non-null, non-zero and has only finite components."""
    is_finite = F.forall(column, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(column, lambda value: value != 0), F.lit(False)
    )


def embeddings_to_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Convert valid embeddings to float64 rows, zero-padded to ``dim`` or to the longest vector."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0) if dim is None else dim))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix


def l2_normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length, avoiding overflow and underflow for extreme components."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
