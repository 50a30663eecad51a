"""Vectors in array columns, as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def components(vectors: pa.ListArray, length: int) -> np.ndarray:
    """One row of doubles for every vector; all have ``length`` components, none null."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def scaled_floors(values: np.ndarray, scale: int, largest: int) -> np.ndarray:
    """floor(scale * x) of every component, held within ``largest`` on both sides."""
    return np.clip(np.floor(values * scale), -largest, largest).astype(np.int32)


def finite_vectors(vectors: DataFrame, length: int | None) -> tuple[DataFrame, int]:
    """The rows whose vector is finite and has ``length`` components, and that length.

    Without a length, it is that of the finite vector with the smallest vec_id, or 0 in an empty table.
    """
    kept = vectors.where(is_finite(F.col("embedding")))
    if length is None:
        first = kept.where(F.size("embedding") > 0).select("vec_id", F.size("embedding").alias("length")).orderBy(
            F.asc_nulls_last("vec_id"), "length").first()
        length = first["length"] if first else 0
    return kept.where(F.size("embedding") == length), length
