"""Document fingerprints: the smallest k hashes of a text's shingles.

Two fingerprints merge into that of both texts together, and tell how alike the texts are, how much
of one lies in the other and how many distinct shingles there are, all without the texts. A text
with fewer than k distinct shingles has an exact fingerprint.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.columnar import map_batches
from parcelflow.llm.shingles import shingle_sets

SIZE = 128
SHINGLE_WORDS = 5


def write(hashes: np.ndarray) -> str:
    """A fingerprint as text: 16 hexadecimal digits for each hash, rising."""
    return hashes.astype(">u8").tobytes().hex()


def read(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint or ""), ">u8").astype(np.uint64)


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The fingerprint of two parts together."""
    both = np.sort(np.concatenate([a, b]))
    return both[np.concatenate([[True], both[1:] != both[:-1]])[: len(both)]][:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Shared shingles over all shingles of both texts; 1 where neither has any."""
    union = merge(a, b, size)
    return common(a, b, union) / len(union) if len(union) else 1.0


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """The share of a's shingles that b has too; 1 where a has none."""
    if not len(a):
        return 1.0
    union = merge(a, b, size)
    return common(a, b, union) / max(1, np.isin(union, a, assume_unique=True).sum())


def common(a: np.ndarray, b: np.ndarray, union: np.ndarray) -> int:
    both = np.sort(np.concatenate([a, b]))
    both = both[1:][both[1:] == both[:-1]]
    return int(np.searchsorted(both, union[-1], side="right")) if len(union) else 0


def distinct_count(a: np.ndarray, size: int = SIZE) -> float:
    """How many distinct shingles the text has; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) / ((float(a[-1]) + 1) / 2.0**64)


def add_fingerprints(df: DataFrame, columns: dict[str, str], size: int = SIZE, width: int = SHINGLE_WORDS) -> DataFrame:
    """Add a fingerprint for each text column: ``columns`` maps text columns to new names.

    Null and blank texts have the empty fingerprint. Equal texts have equal fingerprints. The
    text columns are dropped; a new name must not stand in ``df`` already.
    """
    keep = [c for c in df.columns if c not in columns]
    source = df.select(*keep, *columns)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        arrays = [batch.column(i) for i in range(len(keep))]
        for i in range(len(keep), len(keep) + len(columns)):
            hashes, counts = shingle_sets(batch.column(i), width)
            ends = np.cumsum(counts)
            digits = hashes.astype(">u8").tobytes().hex()
            spans = zip((ends - counts) * 16, (ends - counts + np.minimum(counts, size)) * 16)
            arrays.append(pa.array([digits[a:b] for a, b in spans], pa.string()))
        return pa.RecordBatch.from_arrays(arrays, names=[*keep, *columns.values()])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name in keep]
    return map_batches(source, step, ", ".join([*fields, *(f"`{c}` string" for c in columns.values())]))


def likeness(a: str, b: str, size: int = SIZE) -> Column:
    """Estimated resemblance of the texts behind two fingerprint columns, 0 to 1."""

    @F.pandas_udf("double")
    def estimate(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([resemblance(read(x), read(y), size) for x, y in zip(left, right)], dtype="float64")

    return estimate(F.col(a), F.col(b))
