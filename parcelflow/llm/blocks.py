"""Compare the members of blocks with each other inside tasks, a tile of rows at a time.

Rows that share a key form a block. Small blocks lie side by side in one tile; a large block is cut into parts, which
meet two by two in tasks of their own, so no task holds more than two parts and no pair becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.columnar import stored
from parcelflow.operators.common import bounded_broadcast

PART = 4096
TILE = 128
TASK = ["key", "low", "high"]


def deal(rows: DataFrame, member: str, part_size: int = PART) -> DataFrame:
    """Adds ``low``, ``high`` and ``part`` and puts each of the tasks (``key``, ``low``, ``high``) in one place, in order.

    ``member`` tells the rows of a block apart. A row of a large block stands in as many tasks as there are parts.
    """
    sizes = rows.groupBy("key").agg(F.count("*").alias("size"))
    large = stored(sizes.where(F.col("size") > part_size).select("key", F.ceil(F.col("size") / part_size).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    cut = rows.join(bounded_broadcast(large), "key", "left").withColumn("part", F.pmod(F.xxhash64(member), parts))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    cut = cut.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other")
    return cut.repartition(*TASK).sortWithinPartitions(*TASK)


def as_array(column: pa.Array) -> np.ndarray:
    """A column in numpy: strings as such, binary values of one length as rows of 64-bit words."""
    if pa.types.is_string(column.type):
        return np.array(column.to_pylist(), dtype=np.str_)
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def tiles(batches: Iterator[pa.RecordBatch], tile: int = TILE) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """(columns, same) of each tile of rows from :func:`deal`; ``same`` marks the pairs that are to be compared here."""
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        columns = {name: as_array(c) for name, c in zip(batch.schema.names, batch.columns)}
        held = {k: np.concatenate([held[k], c]) for k, c in columns.items()} if held else columns
        last = np.logical_and.reduce([held[k] == held[k][-1:] for k in TASK])
        if not last.all():
            # The last task's rows may go on in the next batch.
            cut = int(np.flatnonzero(~last)[-1]) + 1
            yield from whole_tiles({k: c[:cut] for k, c in held.items()}, tile)
            held = {k: c[cut:] for k, c in held.items()}
    if held:
        yield from whole_tiles(held, tile)


def whole_tiles(rows: dict[str, np.ndarray], tile: int) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    new = np.logical_or.reduce([rows[k][1:] != rows[k][:-1] for k in TASK])
    starts = np.flatnonzero(np.concatenate([[True], new])) if len(rows["key"]) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(rows["key"])))
    block = np.repeat(np.arange(len(sizes)), sizes)
    several = np.repeat(sizes > 1, sizes)
    rows, block = {k: c[several] for k, c in rows.items()}, block[several]
    at = 0
    while at < len(block):
        stop = min(at + tile, len(block))
        if stop < len(block):  # ends with a whole block, or takes all of a large one
            edge = int(np.searchsorted(block, block[stop]))
            stop = edge if edge > at else int(np.searchsorted(block, block[at], side="right"))
        cuts = [(a, min(a + tile, stop)) for a in range(at, stop, tile)]
        for x, (a, b) in enumerate(cuts):
            for c, d in cuts[x:]:
                own = np.arange(a, b) if a == c else np.concatenate([np.arange(a, b), np.arange(c, d)])
                part = {k: column[own] for k, column in rows.items()}
                same = block[own][:, None] == block[own][None, :]
                # Where two parts meet, each has been compared within itself elsewhere.
                same &= (part["low"] == part["high"])[:, None] | (part["part"][:, None] != part["part"][None, :])
                if a != c:
                    side = own < b
                    same &= side[:, None] != side[None, :]
                yield part, same
        at = stop
