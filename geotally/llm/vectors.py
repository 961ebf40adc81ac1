"""Shared pieces of the vector operators: which vectors count, and list columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_vector(vector: Column) -> Column:
    """Whether a vector is not null and holds only finite components."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))

    return F.coalesce(F.forall(vector, finite), F.lit(False))


def padded_rows(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix of doubles, shorter lists filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows = np.zeros((len(column), width))
    rows[np.repeat(np.arange(len(column)), lengths), place] = values
    return rows
