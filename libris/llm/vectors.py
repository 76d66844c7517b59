"""Embedding vectors with whole-number components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Components up to this size can be squared and summed as doubles without any rounding.
_EXACT = 1 << 20


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """Replace ``embedding`` by ``components``, each the floor of ``scale`` times a component.

    Rows whose vector is null or holds a null, NaN or infinite component are left out. Vectors
    shorter than the longest are filled up with zeros by :func:`component_matrix`.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    components = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(F.col("embedding").isNotNull() & finite).withColumn("components", components).drop("embedding")


def component_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow list column as rows of ``width`` numbers.

    They are doubles where every sum of products stays exact, which is fast, and 64-bit integers
    otherwise.
    """
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, lengths = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy()
    if len(lengths) and (lengths == width).all():
        matrix = values.reshape(-1, width)
    else:
        matrix = np.zeros((len(lengths), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = values
    return matrix.astype(np.float64) if not matrix.size or np.abs(matrix).max() <= _EXACT else matrix.astype(np.int64)
