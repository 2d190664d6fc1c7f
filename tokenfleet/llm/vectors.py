"""Embeddings as packed blocks: which vectors can be compared, and reading them back as arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def comparable(embedding: Column) -> Column:
    """True for vectors that are not NULL or zero and hold no NULL or non-finite component."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(embedding.isNotNull() & finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def stack(vectors) -> np.ndarray:
    """A sequence of equally long vectors as one double-precision matrix."""
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors])


def unpack(data: bytes, dimensions: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.float64).reshape(-1, dimensions)
