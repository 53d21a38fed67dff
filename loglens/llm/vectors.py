"""Vector columns as whole numbers in numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(frame: DataFrame, column: str, limit: float) -> DataFrame:
    """Rows whose vector is there and has only finite entries, each nearer to zero than ``limit``."""
    sound = F.forall(F.col(f"`{column}`"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(limit)))
    return frame.where(sound)


def longest(frame: DataFrame, column: str) -> int:
    """Number of entries of the longest vector, 0 without any."""
    return frame.agg(F.max(F.size(F.col(f"`{column}`")))).first()[0] or 0


def scaled(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each entry; shorter vectors are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(width) < sizes[:, None]] = np.floor(entries * scale)
    return out
