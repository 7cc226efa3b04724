"""Exact duplicates against a plain grouping, with odd rows, hot groups and keys that collide."""

from __future__ import annotations

import hashlib
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parcelflow.llm import exact_dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Made up: nulls, blanks, letters outside A-Z, a long text, ties and repeated rows.
ROWS = [
    (1, None), (2, ""), (3, " "), (4, "Straße ÀB"), (5, "STRAßE Àb"), (6, "straße àb"), (7, "x" * 300_000), (8, "X" * 300_000),
    (9, "İ"), (10, "i̇"), (11, "once"), (11, "once"), (11, "ONCE"), (12, "other"), (12, "another"), (None, "no id"), (None, "No id"),
    *((100 + i, "Hot text"[: 8 - i % 2]) for i in range(60)),
    *((200 + i, f"text {i}") for i in range(60)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 7) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, size int").repartition(3)


def expected() -> list[tuple]:
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[(t or "").translate(LOWER)].append(i)
    out = []
    for text, ids in groups.items():
        last = max((i for i in ids if i is not None), default=None)
        first = ids.index(last)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, last, len(ids), k == first, digest) for k, i in enumerate(ids)]
    return sorted(out, key=str)


@pytest.mark.parametrize("key_bits", [64, 3])
def test_equal_texts_keep_their_last_row(docs, key_bits):
    found = exact_dedup.equal_texts(docs, capacity=2, key_bits=key_bits)
    assert sorted(map(tuple, found.collect()), key=str) == expected()


def test_no_rows_give_none(docs):
    assert exact_dedup.equal_texts(docs.where("doc_id < 0")).count() == 0


def test_full_buckets_split_and_others_stay(spark):
    # Half of the keys begin with the same 8 bits.
    close = spark.range(1, 41).select((F.col("id") * (1 << 50)).alias("key"))
    apart = spark.range(40).select(F.xxhash64("id").alias("key"))
    keys = close.union(apart)
    slots, depth = exact_dedup.directory(keys, 8)
    slots = slots.collect()
    assert depth > 8 and len({r.slot for r in slots}) == len(slots)
    index = exact_dedup.write_index(keys, 8)
    assert sorted(r.key for r in index.collect()) == sorted(r.key for r in keys.collect())
    sizes = [r["count"] for r in index.groupBy("bucket").count().collect()]
    assert max(sizes) <= 8 and len(sizes) > 8
    files = index.select("bucket", F.input_file_name().alias("file")).distinct()
    assert files.count() == len(sizes)


def test_work_stays_inside_the_jvm(docs):
    plan = exact_dedup.equal_texts(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
