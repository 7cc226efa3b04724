"""Group the spelling variants of words: which words are a single edit away from a much commoner one.

Two words differ by one inserted, deleted or replaced character exactly when their common prefix and common suffix
together reach the longer one's length less one. Words are cut into three pieces, and an edit leaves two of them
as they are; words that agree in these stand next to each other in one order of all. Runs of that order are written out as
matrices of padded code points, and every row of a run is compared with every other at once. Where very many words
agree, they are cut into parts that meet two by two, in tasks of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.pagepass import ship_package
from parcelflow.llm.blocks import PART, deal, tiles
from parcelflow.llm.columnar import map_batches, stored
from parcelflow.llm.shingles import LOWER, mixed

PIECES = 3
LETTERS = r"A-Za-zÀ-ÿ"


def word_counts(df: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(``word``, ``n``): runs of Latin letters in all texts, with A-Z in lower case, and how often each occurs."""
    words = regex.compile(f"[{LETTERS}]{{{least_length},}}")
    lower = LOWER.tobytes()

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: Counter[str] = Counter()
        for text in batch.column(0).drop_null().to_pylist():
            found.update(words.findall(text.encode().translate(lower).decode()))
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    counts = map_batches(df.select(F.col(text_col).cast("string")), step, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def code_points(words: np.ndarray, width: int) -> np.ndarray:
    """The words' characters in rows of ``width``, filled up with zeros."""
    return words.astype(f"U{width}").view(np.uint32).reshape(len(words), width)


def piece_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key, piece) of each place where a word may meet another.

    A word meets others of its length or one less, and of its length or one more; hence two sets of cuts. Words get equal
    keys if they agree before and after the piece, counted from the front and from the back.
    """
    lengths = np.char.str_len(words)
    width = int(lengths.max()) + 1
    letters = mixed(code_points(words, width).astype(np.uint64) + np.uint64(1))
    place = np.arange(width)
    front = letters * mixed((place + 1).astype(np.uint64))
    back = letters * mixed((lengths[:, None] - place + 1_000_000).astype(np.uint64))
    before = np.zeros((len(words), width + 1), np.uint64)
    before[:, 1:] = np.cumsum(front, 1, dtype=np.uint64)
    after = np.zeros((len(words), width + 1), np.uint64)
    after[:, :-1] = np.cumsum((back * (place < lengths[:, None]).astype(np.uint64))[:, ::-1], 1, dtype=np.uint64)[:, ::-1]
    rows, keys, pieces = [], [], []
    own = np.arange(len(words))
    for longer in (0, 1):
        total = lengths + longer
        for piece in range(PIECES):
            first, last = total * piece // PIECES, total * (piece + 1) // PIECES
            some = first < last
            tail = lengths - (total - last)
            key = mixed(before[own, first] + mixed(after[own, tail] + mixed((total * PIECES + piece).astype(np.uint64))))
            rows.append(own[some])
            keys.append(key[some].view(np.int64))
            pieces.append((total * PIECES + piece)[some])
    return tuple(np.concatenate(x) for x in (rows, keys, pieces))


def single_edits(words: np.ndarray, piece: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Which words of a tile are one edit apart; ``same`` marks those that may meet.

    Each pair is found once: in the piece that holds the first difference, cut for the longer word.
    """
    lengths = np.char.str_len(words).astype(np.int16)
    width = int(lengths.max())
    letters = code_points(words, width)
    from_end = code_points(np.array([w[::-1] for w in words]), width)
    common = []
    for side in (letters, from_end):
        going, n = same.copy(), np.zeros(same.shape, np.int16)
        for k in range(width):
            column = side[:, k]
            going &= (column[:, None] == column[None, :]) & (column != 0)[:, None]
            if not going.any():
                break
            n += going
        common.append(n)
    prefix, suffix = common
    longer = np.maximum(lengths[:, None], lengths[None, :])
    total, part = piece // PIECES, piece % PIECES
    first, last = (total * part // PIECES).astype(np.int16), (total * (part + 1) // PIECES).astype(np.int16)
    here = (longer == total[:, None]) & (first[:, None] <= prefix) & (prefix < last[:, None])
    near = same & here & (prefix + suffix >= longer - 1)
    np.fill_diagonal(near, False)
    return near


def best_neighbours(near: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows with neighbours, how many each has, and its commonest one, the first in order among equals."""
    rank = np.empty(len(words), np.int64)
    rank[np.lexsort((words, -counts))] = np.arange(len(words))
    some = np.flatnonzero(near.any(1))
    best = np.where(near[some], rank[None, :], len(words)).argmin(1)
    return some, near[some].sum(1), best


def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(``word``, ``n_near``, ``form_n``, ``form``) for each word of a tile that has neighbours there."""
    for rows, same in tiles(batches):
        near = single_edits(rows["word"], rows["piece"], same)
        if near.any():
            i, times, best = best_neighbours(near, rows["word"], rows["n"])
            columns = [pa.array(rows["word"][i], pa.string()), pa.array(times), pa.array(rows["n"][best]), pa.array(rows["word"][best], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame, part_size: int = PART) -> DataFrame:
    """(``word``, ``n_near``, ``form``, ``form_n``) of each word with others one edit away: how many, and the commonest."""

    def keyed(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, keys, pieces = piece_keys(np.array(batch.column(0).to_pylist()))
        own = batch.take(pa.array(rows))
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(pieces, pa.int64()), *own.columns], names=["key", "piece", "word", "n"])

    places = stored(map_batches(words.select("word", "n"), keyed, "key bigint, piece bigint, word string, n bigint"))
    found = deal(places, "word", part_size).mapInArrow(compare_blocks, "word string, n_near bigint, form_n bigint, form string")
    # The commonest form; of equals the first by code points, as Spark compares strings by their bytes.
    top = found.groupBy("word", "form_n").agg(F.sum("n_near").alias("n_near"), F.min("form").alias("form"))
    best = F.max_by(F.struct("form", "form_n"), "form_n").alias("best")
    return top.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.*")


def variants(words: DataFrame, ratio: int = 10, part_size: int = PART) -> DataFrame:
    """(``word``, ``n``, ``n_near``, ``form``, ``form_n``, ``root``) of every word.

    ``words`` has distinct words and their counts ``n``. ``n_near`` counts the words that differ from one by exactly one
    inserted, deleted or replaced character. ``form`` is the commonest of these (the first by code points among equals)
    if it is at least ``ratio`` times as common, else null. ``root`` is where forms lead to in the end, the word
    itself without a form. Null and empty words are left out, other columns too. Runs at once up to the last step.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    ship_package(words.sparkSession)
    words = stored(words.where("word != ''").select("word", F.col("n").cast("long").alias("n")))
    formed = F.col("form_n") >= F.col("n") * ratio
    found = words.join(near_words(words, part_size), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("form")).alias("form"),
        F.when(formed, F.col("form_n")).alias("form_n"),
    )
    found = stored(found)
    # Each step doubles the way that is behind; counts grow along it, so it is short.
    paths = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        paths = stored(paths)
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = paths.join(onward, "root")
        if further.isEmpty():
            break
        paths = paths.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(paths, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
