"""Reads columns of number lists into matrices inside Arrow tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a list of numbers is not null or empty and holds finite numbers only."""
    number = vector.cast("array<double>")
    return F.coalesce((F.size(vector) > 0) & F.forall(
        number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A column of number lists of one length, without nulls, as rows of doubles."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1) if len(vectors) else np.empty((0, 0))
