"""Embedding vectors as whole numbers, and batches of them as matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors that are worked on at a time.
SLICE_ROWS = 4096
# Sums of products of components up to this size are exact in a double for vectors of up
# to 512 components.
LARGEST = 1 << 21


def whole_numbers(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id and vector: each component times ``scale``, rounded down. Vectors that are
    null or hold a null, infinite or NaN component are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = embeddings.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    return usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of vectors as rows of doubles; shorter vectors end in zeros. Components
    too large for exact products are an error."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(flat) and np.abs(flat).max() > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST}, too large for exact products")
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out
