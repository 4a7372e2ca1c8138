"""Vector columns as numpy matrices inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension(rows: DataFrame, vector: str) -> int:
    """The length of the column's vectors; 0 when no row holds one."""
    first = rows.select(F.size(vector).alias("n")).where("n > 0").first()
    return first["n"] if first else 0


def matrix(vectors: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the usable vectors, and their entries in double precision, one row each.
    Null and empty vectors and those with a null or non-finite entry are left out. Vectors of
    different lengths are an error."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    filled = lengths > 0
    if (lengths[filled] != dimension).any():
        raise ValueError(f"vectors of {dimension} and of {lengths[filled & (lengths != dimension)][0]} entries in one column")
    entries = vectors.filter(pa.array(filled)).flatten().to_numpy(zero_copy_only=False)
    entries = entries.astype(np.float64).reshape(-1, dimension)
    finite = np.isfinite(entries).all(axis=1)
    return np.flatnonzero(filled)[finite], entries[finite]


def packed(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    width = rows.shape[1] * rows.itemsize
    offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int64) * width)
    large = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(rows))])
    return large.cast(pa.binary())


def unpacked(values: pa.Array, dtype, dimension: int) -> np.ndarray:
    """The matrix whose rows `packed` wrote."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(-1, dimension)
