"""Vectors as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 20


def complete_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector has components, all of them finite."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return df.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)


def integer_matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """floor(``scale`` * x) for every component, one vector a row.

    They are whole numbers held as doubles, in which products and sums of
    vectors with up to 1,000 components stay exact.
    """
    sizes = pc.unique(pc.list_value_length(vectors)).to_pylist()
    if len(sizes) > 1:
        raise ValueError(f"vectors differ in length: {sorted(sizes)}")
    found = np.floor(scale * pc.list_flatten(vectors).to_numpy().astype(np.float64))
    if len(found) and np.abs(found).max() > LARGEST:
        raise ValueError(f"a component times {scale} exceeds {LARGEST}")
    return found.reshape(len(vectors), -1)
