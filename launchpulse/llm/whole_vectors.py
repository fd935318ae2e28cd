"""Embeddings as whole numbers, shared by the operators that need exact sums over vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, scale: int, dimensions: int | None = None) -> DataFrame:
    """``vec_id`` and ``v``, floor(scale * x) of each component x, of every row whose vector is usable.

    Vectors that are NULL, empty or hold a NULL or non-finite component are left out, and those that don't have
    ``dimensions`` components where it is given.  Scaled components are expected to stay below 2^40 in size.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    size = F.size("embedding")
    usable = vectors.where((size > 0 if dimensions is None else size == dimensions) & F.forall("embedding", number))
    return usable.select("vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long")).alias("v"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix with a row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
