"""Large arrays that all tasks of a job read, and sums of those they return."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

# Arrays travel in pieces of this many entries, so that many tasks share the adding.
_PIECE = 1 << 14
_BATCH_PIECES = 32


@contextmanager
def shared(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Give ``value`` to all tasks of the jobs that run inside the ``with`` block.

    Every executor keeps a copy on disk. A large value that a function merely
    refers to stays there for an unknown time; these copies go with the block.
    """
    sent = spark.sparkContext.broadcast(value)
    try:
        yield sent
    finally:
        sent.destroy()


def sum_over_tasks(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
                   size: int) -> np.ndarray:
    """Run ``count`` over every partition of ``df`` and add up the int64 arrays it returns.

    ``size`` is the arrays' length and bounds what reaches the Spark driver.
    The adding itself runs on the executors, one running sum per piece.
    """
    def emit(batches):
        total = count(batches)
        at = [i for i in range(0, size, _PIECE) if total[i:i + _PIECE].any()]
        # A few pieces at a time, so that a task holds hardly more than the array itself.
        for some in (at[i:i + _BATCH_PIECES] for i in range(0, len(at), _BATCH_PIECES)):
            yield pa.RecordBatch.from_arrays([
                pa.array([i // _PIECE for i in some], pa.int32()),
                pa.array([total[i:i + _PIECE].astype(np.int64).tobytes() for i in some], pa.binary())],
                ["piece", "counts"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                values = np.frombuffer(counts, np.int64)
                sums[piece] = sums[piece] + values if piece in sums else values
        if sums:
            yield pa.RecordBatch.from_arrays([
                pa.array(list(sums), pa.int32()),
                pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["piece", "counts"])

    schema = "piece int, counts binary"
    out = np.zeros(size, dtype=np.int64)
    for row in df.mapInArrow(emit, schema).repartition("piece").mapInArrow(add, schema).collect():
        start = row["piece"] * _PIECE
        out[start:start + _PIECE] = np.frombuffer(row["counts"], np.int64)
    return out
