"""Pack documents into fixed-length token sequences beside their lexical neighbours.

Documents are dealt into shards of a bounded number of tokens by terms that they have in common: each document is
marked with two of its terms, drawn so that rarer ones win more often and alike documents mostly draw the same. Each shard
holds a BM25 inverted index of its documents; the document at hand is the query, and its best unused neighbours
fill its window. The document that crosses a window's end opens the next one, so no window but
a shard's last is short; that rest is cut into powers of two.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.bpe import shared_vocabulary, vocabulary
from parcelflow.llm.columnar import free_memory, map_batches, ragged, stored
from parcelflow.operators.common import bounded_broadcast

WINDOW = 2048
END_ID = 1
# Tokens that one shard's index holds on average; bounds a task, not the corpus.
SHARD_TOKENS = 2_000_000
# Documents with a term in common are dealt further where they fill more than this fraction (1 in so many) of a shard.
SPREAD = 8
# Terms that at least one in so many of a shard's documents have are held as full rows of weights.
COMMON = 8
K1, B = 1.2, 0.75


def drawn_terms(ids: np.ndarray, ends: np.ndarray, size: int) -> list[np.ndarray]:
    """Two terms of each document: of its ids, those with the least of fixed random numbers.

    A vocabulary has its frequent pieces first, so later ids get smaller numbers. Two documents draw the same term as often as
    they share terms, weighted so.
    """
    drawn = []
    for salt in (1, 2):
        number = np.random.default_rng(salt).exponential(1 / np.log2(2 + np.arange(size)) ** 4)
        order = np.argsort(number)
        rank = np.empty(size, np.int32)
        rank[order] = np.arange(size, dtype=np.int32)
        drawn.append(order[np.minimum.reduceat(rank[ids], np.concatenate([[0], ends[:-1]]))] if len(ends) else np.zeros(0, np.int64))
    return drawn


def token_rows(df: DataFrame, tokenizer: str, id_col: str, text_col: str) -> DataFrame:
    """(``doc_id``, ``term``, ``second``, ``n`` ids, ``ids`` as little-endian bytes) of every text, closed by :data:`END_ID`."""
    spec = shared_vocabulary(df, tokenizer)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocab = vocabulary(spec.value)
        ids, counts = vocab.encode(batch.column(1).fill_null("").to_pylist())
        ends = np.cumsum(counts)
        ids = np.insert(ids, ends, END_ID).astype(id_type(vocab.size))
        data, width = ids.tobytes(), ids.itemsize
        ends = ends + np.arange(1, len(ends) + 1)
        offsets = np.concatenate([[0], ends]).astype(np.int64) * width
        terms = [pa.array(t, pa.int32()) for t in drawn_terms(ids, ends, vocab.size)]
        packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *terms, pa.array(counts + 1, pa.int64()), packed.cast(pa.binary())],
            names=["doc_id", "term", "second", "n", "ids"],
        )

    source = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(source, step, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, term int, second int, n bigint, ids binary")


def id_type(size: int) -> str:
    return "<u2" if size <= 1 << 16 else "<u4"


def term_frequencies(tokens: DataFrame, size: int) -> np.ndarray:
    """In how many documents each vocabulary id stands; as long as the vocabulary, however many documents."""
    dtype = id_type(size)

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total[np.unique(np.frombuffer(ids.as_py(), dtype))] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "docs"])

    found = tokens.select("ids").mapInArrow(count, "term bigint, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs"))
    rows = found.toPandas()
    total = np.zeros(size, np.int64)
    total[rows["term"].to_numpy(np.int64)] = rows["docs"].to_numpy(np.int64)
    return total


class Index:
    """BM25 inverted index over one shard's documents."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, idf: np.ndarray, mean_length: float) -> None:
        n, size = len(lengths), len(idf)
        entry, times = np.unique(np.repeat(np.arange(n), lengths) * size + ids, return_counts=True)
        doc, term = entry // size, entry % size
        weight = idf[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[doc] / mean_length))
        # A query is all of a document's terms.
        self.queries = np.split(term, np.searchsorted(doc, np.arange(1, n)))
        common = np.flatnonzero(np.bincount(term, minlength=size) * COMMON >= n)
        self.row = np.full(size, -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), n), np.float32)
        held = self.row[term] >= 0
        self.rows[self.row[term[held]], doc[held]] = weight[held]
        doc, term, weight = doc[~held], term[~held], weight[~held]
        order = np.argsort(term, kind="stable")
        self.doc, self.weight = doc[order], weight[order].astype(np.float64)
        self.at = np.searchsorted(term[order], np.arange(size + 1))
        self.free = np.ones(n, bool)

    def neighbours(self, doc: int) -> np.ndarray:
        """Unused documents that share terms with ``doc``, best first."""
        terms = self.queries[doc]
        rows = self.row[terms]
        terms = terms[rows < 0]
        hits = ragged(self.at[terms], self.at[terms + 1] - self.at[terms])
        scores = np.bincount(self.doc[hits], self.weight[hits], len(self.free))
        scores = (scores + self.rows[rows[rows >= 0]].sum(0)) * self.free
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def reading_order(index: Index, lengths: np.ndarray, window: int) -> list[int]:
    """All documents of a shard, each seed followed by the unused neighbours that fill its window."""
    order: list[int] = []
    filled, next_free, seed = 0, 0, -1
    while len(order) < len(lengths):
        if seed < 0:
            while not index.free[next_free]:
                next_free += 1
            seed = next_free
            index.free[seed] = False
            order.append(seed)
            filled = (filled + int(lengths[seed])) % window
        current, seed = seed, -1
        for doc in index.neighbours(current):
            index.free[doc] = False
            order.append(int(doc))
            filled += int(lengths[doc])
            if filled >= window:
                filled %= window
                seed = int(doc)
                break
    return order


def cuts(total: int, window: int) -> np.ndarray:
    """Where sequences begin: every ``window`` ids, then at falling powers of two, and the end."""
    at = [*range(0, total - window + 1, window)] if total >= window else []
    done = len(at) * window
    while done < total:
        at.append(done)
        done += 1 << ((total - done).bit_length() - 1)
    return np.array([*at, total], np.int64)


def in_shards(tokens: DataFrame, shards: int) -> DataFrame:
    """Adds ``shard``. Documents that drew the same terms share one, unless they are too many for it.

    Then they are dealt by their second term, and those with both in common by their content.
    """
    large = stored(tokens.select("term", "second", "n").groupBy("term", "second").agg(F.sum("n").alias("own")))
    parts = lambda total: F.ceil(F.col(total) * SPREAD / SHARD_TOKENS)
    by_term = large.groupBy("term").agg(F.sum("own").alias("all"))
    by_term = by_term.select("term", parts("all").alias("of_term")).where("of_term > 1")
    both = large.select("term", "second", parts("own").alias("of_both")).where("of_both > 1")
    found = tokens.join(bounded_broadcast(by_term), "term", "left").join(bounded_broadcast(both), ["term", "second"], "left")
    second = F.when(F.col("of_term").isNotNull(), F.pmod(F.xxhash64("second"), "of_term"))
    content = F.when(F.col("of_both").isNotNull(), F.pmod(F.xxhash64("doc_id", "ids"), "of_both"))
    place = F.xxhash64("term", F.coalesce(second, F.lit(-1)), F.coalesce(content, F.lit(-1)))
    return found.withColumn("shard", F.pmod(place, F.lit(shards))).select("doc_id", "n", "ids", "shard")


def pack(
    df: DataFrame, tokenizer: str, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``window`` ids.

    One row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence.
    Every id lies in exactly one piece. A null or empty text is its end id alone; repeated rows
    are packed each; no rows give no pieces; other columns are left out. Runs at once up to
    the token counts, which the index needs.
    """
    size = vocabulary(shared_vocabulary(df, tokenizer).value).size
    tokens = stored(token_rows(df, tokenizer, id_col, text_col))
    docs, total = tokens.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = term_frequencies(tokens, size)
    idf = tokens.sparkSession.sparkContext.broadcast(np.log(1 + (docs - frequency + 0.5) / (frequency + 0.5)))
    mean_length, shards, dtype = total / max(docs, 1), -(-total // SHARD_TOKENS) or 1, id_type(size)

    def fill(key, table):
        table = table.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        lengths = table["n"].to_numpy()
        ids = np.frombuffer(b"".join(table["ids"].to_pylist()), dtype)
        order = np.array(reading_order(Index(ids, lengths, idf.value, mean_length), lengths, window))
        own = np.cumsum(lengths) - lengths
        stream = ids[ragged(own[order], lengths[order])].astype("<u4")
        ends = np.cumsum(lengths[order])
        begins = ends - lengths[order]
        bounds = cuts(len(stream), window)
        at = np.union1d(begins, bounds[:-1])
        size = np.diff(np.append(at, len(stream)))
        doc = np.searchsorted(ends, at, side="right")
        sequence = np.searchsorted(bounds, at, side="right") - 1
        free_memory()
        data = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(at), [None, pa.py_buffer(np.append(at, len(stream)) * 4), pa.py_buffer(stream)]
        )
        return pa.table(
            {
                "doc_id": table["doc_id"].take(pa.array(order[doc])),
                "start": at - begins[doc],
                "length": size,
                "ids": data.cast(pa.binary()),
                "doc_tokens": lengths[order[doc]],
                "sequence_id": key[0].as_py() * (1 << 32) + sequence,
                "offset": at - bounds[sequence],
            }
        )

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return (
        in_shards(tokens, shards)
        .groupBy("shard")
        .applyInArrow(
            fill,
            f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
        )
    )
