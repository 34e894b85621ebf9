"""Embedding columns as numpy matrices, and which rows can be compared at all."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def comparable(vector: Column) -> Column:
    """True for vectors that have a direction: not null or zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1 in double precision, padded with zeros to the widest; and their widths."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    widths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(widths), int(widths.max(initial=1))))
    rows[np.arange(rows.shape[1]) < widths[:, None]] = flat
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True)), widths
