"""Remove long byte strings that occur more than once in a corpus, by suffix arrays.

Texts are dealt into shards by content, not by document: every window of the length sought goes where
the least hash among its short substrings points, so equal windows meet in a shard. Neighbouring
windows with the same least hash travel as one segment; equal segments travel once, with their
number, and segments whose hash occurs nowhere else stay behind. Each shard sorts its segments' suffixes
and reads repeats off the common prefixes of neighbours. Segments of a hash too frequent for one shard
are spread over several, whose sorted windows are then merged by binary search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.columnar import free_memory, map_batches, ragged, stored, text_bytes
from parcelflow.llm.shingles import LETTER, STEP, mixed
from parcelflow.llm.suffix_arrays import common_prefixes, suffix_array

LENGTH = 400
# Bytes of the substrings whose hashes deal windows to shards.
GRAM = 32
# Bytes of segments in a shard on average.
SHARD_BYTES = 1_500_000
SEPARATOR = 255


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes (a power of two) from each place on."""
    h, power, span = LETTER[data], STEP, 1
    while span < length:
        h = h[: len(h) - span] * power + h[span:]
        power = np.uint64(int(power) ** 2 & (2**64 - 1))
        span *= 2
    return mixed(h)


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values the place of the least, the first of equals."""
    n = len(values)
    low = np.uint64(2**32 - 1)
    key = np.full(-(-n // width) * width, 2**64 - 1, np.uint64)
    key[:n] = (values & ~low) | np.arange(n, dtype=np.uint64)
    blocks = key.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return (np.minimum(back[: n - width + 1], ahead[width - 1 : n]) & low).astype(np.int64)


def segments(column: pa.Array, length: int) -> dict[str, np.ndarray]:
    """Runs of windows with the same least hash: text's row, first window, number, hash, digest.

    ``inner`` marks runs that may hold a repeat of their own: their least substring is met more than once.
    """
    data, at = text_bytes(column)
    names = ["row", "start", "n", "hash", "a", "b", "inner"]
    if len(data) < length:
        return {k: np.zeros(0, np.int64) for k in names}
    hashes = substring_hashes(data, GRAM)
    place = least_places(hashes, length - GRAM + 1)
    chosen = hashes[place]
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(place)]
    whole = np.arange(len(place)) + length <= at[row + 1]
    new = np.ones(len(place), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    stop = np.flatnonzero(np.append(new[1:] | ~whole[1:], True) & whole) + 1
    moved = np.concatenate([[0], np.cumsum(place[1:] != place[:-1])])
    view = memoryview(data)
    digests = [xxhash.xxh3_128_digest(view[a : b + length - 1]) for a, b in zip(first.tolist(), stop.tolist())]
    digest = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    found = [row[first], first - at[row[first]], stop - first, chosen[first].view(np.int64), digest[:, 0], digest[:, 1], moved[stop - 1] > moved[first]]
    return dict(zip(names, found))


def repeats_in_shard(table: pa.Table, length: int) -> pa.Table:
    """Adds to each segment the runs of its windows that occur more than once in the shard.

    Where ``split`` is set, ``windows`` has one digest for each distinct window, and ``places`` the
    segments' windows it stands for.
    """
    table = table.combine_chunks()
    n, copies, split = (table[c].to_numpy() for c in ("n", "copies", "split"))
    sizes = n + length - 1
    text, at = text_bytes_of(table["bytes"])
    starts = np.cumsum(sizes + 1) - sizes - 1
    data = np.full(int((sizes + 1).sum()), SEPARATOR, np.uint8)
    data[ragged(starts, sizes)] = text + 1  # UTF-8 has no byte above 244
    order = suffix_array(data)
    group = np.empty(len(data), np.int64)
    group[order] = np.cumsum(common_prefixes(data, order, length) < length)
    windows = ragged(starts, n)
    owner = np.repeat(np.arange(len(n)), n)
    group = group[windows]
    total = np.bincount(group, copies[owner])
    twice = total[group] > 1
    begins, stops, per_row = runs(twice, owner, windows - starts[owner], len(n))
    shared = np.repeat(split, n)
    columns = {"from": pa_list(begins, per_row), "to": pa_list(stops, per_row)}
    digests, counts = np.zeros(0, np.int64), np.zeros(len(n), np.int64)
    if shared.any():
        view = memoryview(data)
        digests = np.array([xxhash.xxh3_64_intdigest(view[p : p + length]) for p in windows[shared].tolist()], np.uint64).view(np.int64)
        counts = np.where(split, n, 0)
    columns["windows"] = pa_list(digests, counts)
    return table.select(["hash", "a", "b"]).append_column("from", columns["from"]).append_column("to", columns["to"]).append_column("windows", columns["windows"])


def text_bytes_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data = column.to_pylist()
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])


def runs(flags: np.ndarray, owner: np.ndarray, place: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last+1 place of each run of set flags of one owner, and the owners' numbers of runs."""
    if not flags.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(n, np.int64)
    edge = np.concatenate([[True], owner[1:] != owner[:-1]])
    begin = np.flatnonzero(flags & (edge | ~np.concatenate([[False], flags[:-1]])))
    end = np.flatnonzero(flags & (np.append(edge[1:], True) | ~np.append(flags[1:], False)))
    return place[begin], place[end] + 1, np.bincount(owner[begin], minlength=n)


def pa_list(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(values, pa.int64()))


def merge_shards(table: pa.Table) -> pa.Table:
    """Digests that more than one shard has: each shard's sorted digests are searched in those before."""
    table = table.combine_chunks()
    part, window = table["part"].to_numpy(), table["window"].to_numpy()
    known, again = np.zeros(0, np.int64), []
    for p in np.unique(part):
        own = np.unique(window[part == p])
        at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
        met = known[at] == own if len(known) else np.zeros(len(own), bool)
        again.append(own[met])
        known = np.insert(known, np.searchsorted(known, own[~met]), own[~met])
    return pa.table({"window": np.unique(np.concatenate(again))})


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """(``doc_id``, ``spans``): runs of windows that occur more than once in all texts."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = segments(batch.column(1), length)
        arrays = [batch.column(0).take(pa.array(found["row"])), *(pa.array(found[k]) for k in ("start", "n", "hash", "a", "b"))]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(found["inner"].astype(bool))], names=["doc_id", "start", "n", "hash", "a", "b", "inner"])

    fields = "start bigint, n bigint, hash bigint, a bigint, b bigint"
    every = stored(map_batches(docs, cut, f"doc_id bigint, {fields}, inner boolean"))
    met = every.groupBy("hash").agg(F.count("*").alias("times"), F.max("inner").alias("inner")).where("times > 1 OR inner")
    shared = stored(every.drop("inner").join(met.select("hash"), "hash"))
    one = F.min(F.struct("doc_id", "start", "n")).alias("at")
    distinct = stored(shared.groupBy("hash", "a", "b").agg(F.count("*").alias("copies"), one).select("hash", "a", "b", "copies", "at.*"))
    sizes = distinct.groupBy("hash").agg(F.sum(F.col("n") + length).alias("bytes"))
    large = sizes.where(F.col("bytes") > SHARD_BYTES).select("hash", F.ceil(F.col("bytes") / SHARD_BYTES).alias("parts"))
    total = distinct.agg(F.coalesce(F.sum(F.col("n") + length), F.lit(0))).first()[0]
    shards = max(1, -(-total // SHARD_BYTES))
    placed = distinct.join(large, "hash", "left").select(
        "*",
        F.col("parts").isNotNull().alias("split"),
        F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("hash"), F.lit(shards))).otherwise(F.xxhash64("hash")).alias("shard"),
        F.coalesce(F.pmod("a", "parts"), F.lit(0)).alias("part"),
    ).drop("parts")
    wanted = placed.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "hash", "a", "b", "copies", "split", "shard", "part")).alias("cuts"))
    names = ["n", "hash", "a", "b", "copies", "split", "shard", "part"]

    def texts(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, at = text_bytes(batch.column(0))
        cuts = batch.column(1)
        rows = np.repeat(np.arange(len(cuts)), cuts.value_lengths().to_numpy())
        flat = cuts.flatten()
        fields = {f.name: flat.field(i) for i, f in enumerate(flat.type)}
        begin = at[rows] + fields["start"].to_numpy()
        view = data.tobytes()
        parts = [view[p : p + m + length - 1] for p, m in zip(begin.tolist(), fields["n"].to_pylist())]
        return pa.RecordBatch.from_arrays([*(fields[k] for k in names), pa.array(parts, pa.binary())], names=[*names, "bytes"])

    schema = "n bigint, hash bigint, a bigint, b bigint, copies bigint, split boolean, shard bigint, part bigint"
    pieces = map_batches(docs.join(wanted, "doc_id").select("text", "cuts"), texts, schema + ", bytes binary")

    def sort_shard(key, table):
        found = repeats_in_shard(table, length)
        free_memory()
        return found.append_column("part", pa.array(np.full(len(found), key[1].as_py())))

    found = stored(
        pieces.groupBy("shard", "part").applyInArrow(
            sort_shard, "hash bigint, a bigint, b bigint, `from` array<bigint>, `to` array<bigint>, windows array<bigint>, part bigint"
        )
    )
    spans = found.select("hash", "a", "b", F.arrays_zip("from", "to").alias("spans"))
    spread = found.where("size(windows) > 0").select("hash", "a", "b", "part", F.posexplode("windows").alias("place", "window"))
    if not large.isEmpty():

        def merge(key, table):
            return merge_shards(table)

        own = spread.select(F.struct("hash", "part").alias("of"), "window").distinct()
        own = own.select(F.xxhash64("of").alias("part"), "window", F.pmod(F.xxhash64("window"), F.lit(shards)).alias("range"))
        again = own.groupBy("range").applyInArrow(merge, "window bigint")
        place = F.struct(F.col("place").cast("long").alias("from"), (F.col("place") + 1).cast("long").alias("to"))
        more = spread.join(again, "window").groupBy("hash", "a", "b").agg(F.collect_list(place).alias("spans"))
        spans = spans.union(more)
    spans = spans.where("size(spans) > 0")
    ranges = F.transform("spans", lambda s: F.struct((F.col("start") + s["from"]).alias("from"), (F.col("start") + s["to"]).alias("to")))
    hits = shared.join(spans, ["hash", "a", "b"]).select("doc_id", ranges.alias("spans"))
    return hits.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeats(df: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``kept`` binary, ``removed`` array<struct<start, stop>>) of every row.

    Removes each byte of a text's UTF-8 form that lies in a string of ``length`` bytes which also starts
    anywhere else, in the same text or another; every occurrence goes. ``removed`` has the maximal
    runs, in bytes. Null texts count as empty. Ids must be unique integers. Runs at once up to the
    last step.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    docs = df.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = repeated_runs(docs, length)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, at = text_bytes(batch.column(1))
        spans = batch.column(2).fill_null([])
        rows = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
        flat = spans.flatten()
        change = np.zeros(len(data) + 1, np.int64)
        if len(rows):
            np.add.at(change, at[rows] + flat.field(0).to_numpy(), 1)
            np.add.at(change, at[rows] + flat.field(1).to_numpy() + length - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
        begin, stop, counts = runs(gone, owner, np.arange(len(data)) - at[owner], len(at) - 1)
        kept = data[~gone]
        ends = np.concatenate([[0], np.cumsum(~gone)])[at]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(kept)])
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        removed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(begin, pa.int64()), pa.array(stop, pa.int64())], ["start", "stop"]))
        return pa.RecordBatch.from_arrays([batch.column(0), texts.cast(pa.binary()), removed], names=["doc_id", "kept", "removed"])

    return map_batches(
        docs.join(found, "doc_id", "left").select("doc_id", "text", "spans"),
        cut,
        "doc_id bigint, kept binary, removed array<struct<start: bigint, stop: bigint>>",
    )


def texts_without_repeats(df: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``text``): texts after :func:`remove_repeats`, without characters that lost some of their bytes."""

    @F.pandas_udf("string")
    def readable(kept: pd.Series) -> pd.Series:
        return kept.map(lambda b: bytes(b).decode("utf-8", "ignore"))

    return remove_repeats(df, length, id_col, text_col).select("doc_id", readable("kept").alias("text"))
