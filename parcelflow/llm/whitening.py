"""Whiten embeddings: turn them onto their principal components and give each the same variance.

Vectors are rounded to a grid and centred near their mean before they are multiplied, so tasks add up whole numbers, which
give the same covariance in any order of the rows. The driver takes its eigenvectors in single precision and refines
them by matrix products in extended precision (Ogita and Aishima). Eigenvalues too close for that are
handled together, by a small eigenproblem of their own within the space that they span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from parcelflow.functions.pagepass import ship_package
from parcelflow.llm.columnar import stored

# Grid steps per unit.
SCALE = 256
# Longest vector; the covariance of its components has to fit the driver.
MAX_SIZE = 4096
# Rows that one matrix product adds up; whole numbers stay exact in double precision up to 2**53.
ROWS = 512
STEPS = 12
# Eigenvalues closer than this share of the largest are always solved within their space.
NOISE = 1e-12


@dataclass
class Whitening:
    """``total / n`` is the mean, ``vectors`` has a component in each column, ``values`` their variances."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Each row of ``x`` along the components, in units of their standard deviations."""
        return (x - self.total / self.n) @ self.vectors / np.sqrt(self.values)


def refined(a: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit eigenvectors to double precision."""
    size = len(a)
    a = a.astype(np.longdouble)
    scale = np.abs(a).max() or np.longdouble(1)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one, before = np.eye(size, dtype=np.longdouble), np.inf
    for _ in range(steps):
        off, s = one - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2
        value = np.diag(s) / (1 - np.diag(off))
        # The error of the present vectors; eigenvalues nearer than that can't be told apart by them.
        blur = max(NOISE, 2 * (np.linalg.norm((s - np.diag(value)).astype(float)) + np.linalg.norm(off.astype(float))))
        apart = value[None, :] - value[:, None]
        close = np.abs(apart) <= blur
        change = np.where(close, off / 2, (s + value[None, :] * off) / np.where(close, 1, apart))
        x = x + x @ change
        for group in clusters(value, blur):
            x[:, group] = solved_within(a, x[:, group])
        now = float(np.abs(change).max())
        if now < 1e-18 or now >= before / 2 and now < 1e-15:
            break
        before = now
    x = orthonormal(x)
    value = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-value, kind="stable")
    return (value * scale)[order].astype(float), x[:, order].astype(float)


def clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Places of values that lie within ``gap`` of their neighbour, for each run of two or more."""
    order = np.argsort(values, kind="stable")
    cuts = np.flatnonzero(np.diff(values[order]) > gap) + 1
    return [g for g in np.split(order, cuts) if len(g) > 1]


def orthonormal(x: np.ndarray) -> np.ndarray:
    """Makes nearly orthonormal columns so to the last digit."""
    for _ in range(2):
        x = x @ (1.5 * np.eye(x.shape[1], dtype=x.dtype) - 0.5 * (x.T @ x))
    return x


def solved_within(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The columns of ``x`` turned within the space they span, so that ``a`` mixes them no longer."""
    x = orthonormal(x)
    within = x.T @ a @ x
    middle = np.trace(within) / len(within)
    # Without their common part, the small differences have all digits to themselves.
    rest = within - middle * np.eye(len(within), dtype=x.dtype)
    spread = np.abs(rest).max()
    if spread == 0:
        return x
    return x @ np.linalg.eigh((rest / spread).astype(float))[1].astype(np.longdouble)


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def grid_vectors(df: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """(``vec_id``, ``x`` array<bigint>) of the usable rows, on the grid, and the vectors' length."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    rows = df.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.where((F.size("v") > 0) & F.forall("v", finite))
    usual = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 1
    if size > MAX_SIZE:
        raise ValueError(f"vectors have {size} components; at most {MAX_SIZE} can be whitened")
    return rows.where(F.size("v") == size).select("vec_id", F.transform("v", lambda c: F.floor(c * SCALE)).alias("x")), size


def sums_of(vectors: DataFrame, size: int) -> np.ndarray:
    """The number of vectors ``x``, then the exact sum of each component."""

    def run(batches):
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            total[0] += batch.num_rows
            total[1:] += matrix(batch.column(0), size).sum(0)
        yield pa.RecordBatch.from_pydict({"place": np.arange(size + 1), "value": total})

    parts = vectors.select("x").mapInArrow(run, "place bigint, value bigint")
    return parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toPandas()["value"].to_numpy()


def products_of(vectors: DataFrame, size: int, turned, width: int) -> np.ndarray:
    """The sum of y y' over y = ``turned(x)``, which has ``width`` components."""

    def run(batches):
        total = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch.column(0), size)
            for at in range(0, len(x), ROWS):
                y = turned(x[at : at + ROWS]).astype(np.float64)
                total += y.T @ y
        # A task sends each line of its matrix as one row.
        yield lines(np.arange(width), total)

    def add(key, table):
        line = table["value"].combine_chunks().flatten().to_numpy().reshape(-1, width).sum(0)
        return pa.Table.from_batches([lines(np.array([key[0].as_py()]), line[None])])

    def lines(place: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        offsets = np.arange(len(place) + 1, dtype=np.int32) * width
        return pa.RecordBatch.from_arrays([pa.array(place), pa.ListArray.from_arrays(offsets, values.ravel())], names=["place", "value"])

    schema = "place bigint, value array<double>"
    found = vectors.select("x").mapInArrow(run, schema).groupBy("place").applyInArrow(add, schema)
    return np.stack(found.toPandas().sort_values("place")["value"].to_numpy())


def fit(vectors: DataFrame, size: int, components: int) -> Whitening | None:
    """Whitening by the first ``components`` of the vectors ``x``; None where these have no variance."""
    ship_package(vectors.sparkSession)
    n, *total = (int(v) for v in sums_of(vectors, size)) if not vectors.isEmpty() else (0,)
    if not n:
        return None
    centre = np.array([t // n for t in total], np.int64)
    square = products_of(vectors, size, lambda x: x - centre, size).astype(np.longdouble)
    rest = np.array([np.longdouble(t - int(c) * n) / n for t, c in zip(total, centre)])
    covariance = square / n - np.outer(rest, rest)
    values, directions = refined(covariance)
    variance = float(np.trace(covariance))
    # Below this, a component's variance is rounding.
    used = np.flatnonzero(values[:components] > variance * size * np.finfo(float).eps)
    if not len(used):
        return None
    return Whitening(n, np.array(total, np.int64), values[used], directions[:, used], variance)


def identity_error(vectors: DataFrame, found: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors ``x`` and the identity."""
    width = len(found.values)
    covariance = products_of(vectors, len(found.total), found.apply, width) / found.n
    return float(np.abs(covariance - np.eye(width)).max())


def apply(rows: DataFrame, found: Whitening) -> DataFrame:
    """Adds ``whitened``, one number for each component, to rows with a vector ``x``."""
    size, width = len(found.total), len(found.values)
    ship_package(rows.sparkSession)
    rows = rows.select(*[c for c in rows.columns if c != "x"], "x")

    def run(batches):
        for batch in batches:
            y = found.apply(matrix(batch.column(batch.num_columns - 1), size))
            offsets = np.arange(len(y) + 1, dtype=np.int32) * width
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, y.ravel())], names=[*batch.schema.names, "whitened"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("whitened", ArrayType(DoubleType()))]))


def whiten(df: DataFrame, components: int, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Whitening | None, float]:
    """(``vec_id``, ``x``, ``whitened``) of every usable row, the whitening, and its error.

    Vectors that are null, empty, of another length than most, or hold a null or non-finite component are left out. ``x`` is the
    vector on a grid of 1/:data:`SCALE`, rounded down. Equal ``x`` count once in the fit, so that copies don't bend it.
    Components without variance are left out; where none has any, no rows are returned. Rows that repeat an id are kept
    each; other columns are left out. Runs at once up to the last step.
    """
    rows, size = grid_vectors(df, id_col, vector_col)
    distinct = stored(rows.select("x").distinct())
    found = fit(distinct, size, components)
    if found is None:
        return rows.where("false").withColumn("whitened", F.array().cast("array<double>")), None, 0.0
    return apply(rows, found), found, identity_error(distinct, found)
