"""Helpers for operators that read texts in Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from parcelflow.functions.pagepass import ship_package
from parcelflow.session import checkpoint_dir, configure

# Text bytes that one numpy step works on; bounds the memory of a task, not its input.
CHUNK_BYTES = 1 << 20


def free_memory() -> None:
    """Return what this worker process no longer uses to the machine; it would hold it for tasks to come.

    Workers outlive their tasks, and a job of many stages has several of them on each machine.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Run ``step`` over ``df`` in slices of about :data:`CHUNK_BYTES`, partition by partition."""
    # The session's small Arrow batches bound what the JVM holds of the texts outside its heap.
    ship_package(configure(df.sparkSession))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield step(part)
        free_memory()

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes; a larger row stands alone."""
    if not batch.num_rows:
        return
    rows = max(1, int(limit * batch.num_rows / max(batch.nbytes, 1)))
    if rows >= batch.num_rows or batch.num_rows == 1:
        yield batch
        return
    for at in range(0, batch.num_rows, rows):
        part = batch.slice(at, rows)
        size = part.get_total_buffer_size() if rows == 1 else part.nbytes
        if size > 4 * limit and part.num_rows > 1:
            half = part.num_rows // 2
            yield from slices(part.slice(0, half), limit)
            yield from slices(part.slice(half), limit)
        else:
            yield part


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and the offsets of its rows; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start+1, ... for each run, end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read on from there.

    Work behind a table that several branches read then runs once, and a lost executor
    costs a file read instead of that work.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
