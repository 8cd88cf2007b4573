"""Sums of large arrays that many tasks make."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 15
PARTS = "block int, part binary"
TASKS_A_CORE = 4


def parts_of(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """An array as rows of PARTS, in blocks that can be summed apart."""
    flat = values.astype(np.float32, copy=False).ravel()
    for k in range(0, -(-len(flat) // BLOCK), 16):
        cut = [flat[i * BLOCK:(i + 1) * BLOCK].tobytes() for i in range(k, min(k + 16, -(-len(flat) // BLOCK)))]
        yield pa.record_batch([pa.array(range(k, k + len(cut)), pa.int32()), pa.array(cut, pa.binary())], ["block", "part"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            values = np.frombuffer(part.as_buffer(), np.float32)
            sums[block] = sums[block] + values if block in sums else values.astype(np.float64)
    for block, values in sums.items():
        yield pa.record_batch([pa.array([block], pa.int32()), pa.array([values.astype(np.float32).tobytes()], pa.binary())], ["block", "part"])


def in_few_tasks(df: DataFrame) -> DataFrame:
    """``df`` in a few partitions for each core, for work whose tasks each end
    in a large array."""
    return df.coalesce(TASKS_A_CORE * df.sparkSession.sparkContext.defaultParallelism)


def array_sum(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of all arrays of this shape whose ``parts_of`` are given. They
    are added up in tasks; one array of the shape reaches the driver."""
    out = np.zeros(int(np.prod(shape)), np.float32)
    for block, part in parts.repartition("block").mapInArrow(_add, PARTS).collect():
        out[block * BLOCK:block * BLOCK + len(part) // 4] = np.frombuffer(part, np.float32)
    return out.reshape(shape)
