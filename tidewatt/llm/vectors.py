"""Validation and matrix utilities for embedding vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(embedding: str = "embedding") -> Column:
    """Check that a vector is non-null, non-zero and has only finite components. Never returns null."""
    all_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(all_finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def to_matrix(
    embeddings: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack valid vectors as float64 rows, zero-padded or truncated to ``width`` (default: max length)."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(initial=0), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :width]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflowing on large values. Zero rows stay zero."""
    tiny = np.finfo(float).tiny
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=tiny)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), tiny)


def chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
