"""Link embeddings of high cosine by an epsilon grid order join.

Vectors are scaled to length one and turned onto their principal dimensions. Sorted by grid cells on the
leading dimensions, whose sides are the largest distance of a link, they form one sequence, cut into
blocks. Two intervals of the sequence whose boxes lie further apart than that hold no link;
others are halved until they are small, and then compared outright.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.pagepass import ship_package
from parcelflow.llm.columnar import stored
from parcelflow.llm.links import local_labels
from parcelflow.operators.groups import components

LEADING = 6
BLOCK = 8192
LEAF = 512


def directions(vectors: DataFrame, size: int) -> np.ndarray:
    """Principal directions of the unit vectors; only a square matrix of their sums leaves the tasks."""

    def sums(batches):
        total = np.zeros((size, size))
        for batch in batches:
            x = unit(batch.column(0))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["place", "value"])

    rows = vectors.select("embedding").mapInArrow(sums, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(size * size)
    total[rows["place"].to_numpy(np.int64)] = rows["value"]
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def unit(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return scaled(x)


def scaled(x: np.ndarray) -> np.ndarray:
    x = x / np.maximum(np.abs(x).max(1, keepdims=True), 1e-300)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def join_intervals(x: np.ndarray, y: np.ndarray, same: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all pairs of a row of ``x`` and one of ``y`` with that cosine; i < j if they are the same."""
    reach, found = 2 - 2 * least + 1e-9, []
    todo = [(0, len(x), 0, len(y))]
    while todo:
        a, b, c, d = todo.pop()
        if a >= b or c >= d or same and a >= d:
            continue
        p, q = x[a:b], y[c:d]
        gap = np.maximum(0, np.maximum(p.min(0) - q.max(0), q.min(0) - p.max(0)))
        if gap @ gap > reach:
            continue
        if max(b - a, d - c) > LEAF:
            m, n = (a + b) // 2, (c + d) // 2
            todo += [(a, m, c, n), (a, m, n, d), (m, b, c, n), (m, b, n, d)]
            continue
        i, j = np.nonzero(p @ q.T >= least)
        i, j = i + a, j + c
        found.append((i[i < j], j[i < j]) if same else (i, j))
    return tuple(np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))


def near_duplicates(df: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(``vec_id``, ``n_links``, ``component_id``, ``kept``) of every row.

    Vectors link when their cosine, in double precision, is at least ``least``. ``component_id`` is the smallest id
    that links lead to; ``kept`` marks the row that has it. Vectors that are null, zero, empty, of
    another length than most or hold a null or non-finite component link with nothing. Equal vectors are
    compared once. Ids should be unique; other columns are left out. Runs at once.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"))
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    sizes = rows.where("size(embedding) > 0").groupBy(F.size("embedding").alias("n")).count()
    size = sizes.orderBy(F.desc("count"), "n").first()
    size = size["n"] if size else 1
    usable = (F.size("embedding") == size) & F.forall("embedding", finite) & F.exists("embedding", lambda v: v != 0)
    good = rows.where(usable)
    groups = stored(good.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    total = groups.count()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    turn = df.sparkSession.sparkContext.broadcast(directions(groups, size))
    side = math.sqrt(2 - 2 * least)
    lead = min(LEADING, size)

    def cells(batches):
        for batch in batches:
            x = unit(batch.column(0)) @ turn.value[:, :lead]
            cell = np.floor(x / side).astype(np.int32)
            offsets = np.arange(len(x) + 1, dtype=np.int32) * lead
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, cell.ravel())], names=["embedding", "id", "copies", "cell"])

    kind = groups.schema["embedding"].dataType.simpleString()
    ordered = groups.mapInArrow(cells, f"embedding {kind}, id bigint, copies bigint, cell array<int>")
    ordered = ordered.repartitionByRange(-(-total // BLOCK), "cell", "id").sortWithinPartitions("cell", "id")
    box = "low array<double>, high array<double>"

    def blocks(batches):
        """One row for about BLOCK vectors: their data and the box around them."""
        batches = list(batches)  # a range of the sequence, a few MB
        if sum(b.num_rows for b in batches) == 0:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        vectors = table["embedding"].combine_chunks()
        x = unit(vectors) @ turn.value
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "block": int(table["id"][0].as_py()),
                    "ids": table["id"].to_numpy().tobytes(),
                    "copies": table["copies"].to_numpy().tobytes(),
                    "data": vectors.flatten().to_numpy().astype(np.float64 if "double" in kind else np.float32).tobytes(),
                    "low": x.min(0).tolist(),
                    "high": x.max(0).tolist(),
                }
            ]
        )

    parts = stored(ordered.mapInArrow(blocks, f"block bigint, ids binary, copies binary, data binary, {box}"))
    # Blocks meet in the cells of the first dimension that they touch or border on.
    cell = lambda c, more: (F.floor(F.col(c)[0] / side) + more).cast("int")
    boxes = parts.select("block", "low", "high")
    touched = boxes.withColumn("at", F.explode(F.sequence(cell("low", 0), cell("high", 0))))
    bordered = boxes.withColumn("at", F.explode(F.sequence(cell("low", -1), cell("high", 1))))
    left = touched.select("at", F.col("block").alias("a"), F.col("low").alias("a_low"), F.col("high").alias("a_high"))
    right = bordered.select("at", F.col("block").alias("b"), F.col("low").alias("b_low"), F.col("high").alias("b_high"))
    gaps = lambda p, q: F.zip_with(p, q, lambda u, v: F.greatest(u - v, F.lit(0.0)))
    square = lambda v: F.aggregate(v, F.lit(0.0), lambda s, g: s + g * g)
    near = square(gaps("a_low", "b_high")) + square(gaps("b_low", "a_high")) <= side * side + 1e-9
    pairs = left.join(right, "at").where((F.col("a") <= F.col("b")) & near).select("a", "b").distinct()
    data = lambda name: parts.select(F.col("block").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("ids", "copies", "data")])
    tasks = pairs.join(data("a"), "a").join(data("b"), "b").repartition(F.xxhash64("a", "b"))

    def compare(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: c[i].as_py() for n, c in zip(batch.schema.names, batch.columns)}
                same = row["a"] == row["b"]
                x, y = (scaled(np.frombuffer(row[f"{s}_data"], np.float64 if "double" in kind else np.float32).reshape(-1, size).astype(np.float64)) @ turn.value for s in "ab")
                p, q = join_intervals(x, y, same, least)
                ids, copies = (np.concatenate([np.frombuffer(row[f"{s}_{c}"], np.int64) for s in ("a" if same else "ab")]) for c in ("ids", "copies"))
                q = q if same else q + len(x)
                links = np.bincount(p, copies[q], len(ids)) + np.bincount(q, copies[p], len(ids))
                order = np.argsort(ids, kind="stable")
                rank = np.empty_like(order)
                rank[order] = np.arange(len(order))
                root = ids[order][local_labels(rank[p], rank[q], len(ids))[rank]]
                some = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(root[some])], names=["a", "links", "b"])

    found = stored(tasks.mapInArrow(compare, "a bigint, links bigint, b bigint"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    joined = components(found.select("a", "b"))
    named = groups.join(counts, "id", "left").join(joined, "id", "left")
    named = named.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    linked = good.join(named, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
