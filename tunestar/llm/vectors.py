"""Vectors in Arrow columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def vector_matrix(vectors: pa.ListArray, depth: int) -> np.ndarray:
    """Whole-number vectors as rows of ``depth`` numbers; shorter ones end in zeros."""
    matrix = np.zeros((len(vectors), depth), np.int64)
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix[np.arange(depth) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
