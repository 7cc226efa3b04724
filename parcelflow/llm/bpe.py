"""Byte-pair encoding of whole texts by certain cuts, and decoding.

A pair of bytes that stands inside no vocabulary token can never be merged across, so it
marks a certain cut: the fragments on both sides are encoded on their own and their ids
concatenated. Spaces and the split pattern cut texts into words in the same way. Fragments of
many words are merged together, round by round, in numpy; a worker remembers the words it
has met.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.columnar import map_batches, ragged

WORD_END = "</w>"
# Words a worker remembers before it forgets the half that it met least.
REMEMBERED_WORDS = 100_000
NEVER = np.int32(2**31 - 1)
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")

# str.split() also parts at these four, which the vocabulary keeps.
SEPARATOR = regex.compile(r"[\x1c-\x1f]")
BLANK = regex.compile(f"[{SPACE}]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    letters = {b: chr(b) for b in plain}
    spare = (chr(256 + i) for i in range(256))
    return [letters.get(b) or next(spare) for b in range(256)]


class Remembered(dict):
    """Word -> number; an unknown word gets the next number and waits in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n


class WordBpe:
    """A lower-casing byte-level BPE vocabulary whose tokens mark word ends."""

    def __init__(self, spec: str) -> None:
        spec = json.loads(spec)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END:
            raise ValueError("the vocabulary must be a BPE model whose tokens mark word ends with " + WORD_END)
        vocab: dict[str, int] = model["vocab"]
        letters = byte_letters()
        self.first = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + WORD_END] for c in letters], np.int32)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self.token_array = pa.array(self.tokens, pa.large_string())
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.size = len(self.tokens)

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int32)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.made = pairs[order], order.astype(np.int32), made
        # Ranks of the pairs that words begin as: two bytes, of which the second may end the word.
        self.byte_ranks = self.rank(self.first[:, None], np.concatenate([self.first, self.last])[None])

        code = {c: b for b, c in enumerate(letters)}
        self.inside = np.zeros((256, 256), bool)
        for token in vocab:
            if token in self.special:
                continue
            raw = [code[c] for c in token.removesuffix(WORD_END)]
            for a, b in zip(raw, raw[1:]):
                self.inside[a, b] = True
        self.known = Remembered()
        self.uses = np.zeros(0, np.int64)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.pool = np.zeros(0, np.int32)
        for token, i in self.special.items():
            self._store(np.array([i], np.int32), np.array([1], np.int32))
            self.known[token] = len(self.known)

    def forget(self) -> None:
        """Keep the special tokens and the words met most often, up to half of what may be remembered."""
        self.uses[: len(self.special)] = np.iinfo(np.int64).max
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: max(REMEMBERED_WORDS // 2, len(self.special))])
        words, self.known = list(self.known), Remembered()
        self.known.update((words[i], n) for n, i in enumerate(kept.tolist()))
        starts, lengths = self.starts[kept], self.lengths[kept]
        self.pool = self.pool[ragged(starts, lengths)]
        self.starts, self.lengths, self.uses = np.cumsum(lengths) - lengths, lengths, self.uses[kept] // 2

    def _store(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        starts = len(self.pool) + np.cumsum(lengths) - lengths
        self.pool = np.concatenate([self.pool, ids])
        self.starts, self.lengths = np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths])

    def words(self, text: str) -> list[str]:
        """The normalised text between white space, in order; special tokens stand as they are."""
        if self.splitter and "<|" in text:
            parts = self.splitter.split(text)
            if len(parts) > 1:
                return [w for i, p in enumerate(parts) for w in ([p] if i % 2 else self.words_of(p))]
        return self.words_of(text)

    @staticmethod
    def words_of(text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return text.split() if not SEPARATOR.search(text) else [w for w in BLANK.split(text) if w]

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        numbers, counts = [], []
        for text in texts:
            words = self.words(text)
            numbers.append(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))
            counts.append(len(words))
        if self.known.new:
            self._store(*self.parts(self.known.new))
            self.known.new = []
        words = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        uses = np.bincount(words, minlength=len(self.known))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        lengths = self.lengths[words]
        ids = self.pool[ragged(self.starts[words], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])])

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a.astype(np.int64) * self.size + b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NEVER)

    def parts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words`` end to end, and how many each has; the split pattern parts them first."""
        found = [[w] if w.isalpha() else WORD.findall(w) for w in words]
        ids, counts = self.merge([p for f in found for p in f])
        ends = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum([len(f) for f in found])])]).astype(np.int32)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words``, none of them empty, end to end, and how many each has."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        ends = np.cumsum([len(r) for r in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbol = self.first[data]
        symbol[ends - 1] = self.last[data[ends - 1]]
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.inside[data[:-1], data[1:]]
        cut[ends[:-1]] = True
        place = np.arange(len(data))
        rank = np.full(len(data), NEVER, np.int32)
        second = data.astype(np.int32)
        second[ends - 1] += 256
        rank[:-1] = np.where(cut[1:], NEVER, self.byte_ranks[data[:-1], second[1:]])
        done = []
        while len(symbol):
            starts = np.flatnonzero(cut)
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(symbol)))
            best = np.repeat(best, sizes)
            ended = best == NEVER
            if ended.any():
                done.append((place[ended], symbol[ended]))
                go = ~ended
                place, symbol, rank, cut, best = place[go], symbol[go], rank[go], cut[go], best[go]
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == best)
            if len(hit) > 1:  # of overlapping pairs, as in "aaa", every second one is free
                run = np.concatenate([[True], np.diff(hit) != 1])
                first = np.flatnonzero(run)
                hit = hit[(np.arange(len(hit)) - np.repeat(first, np.diff(np.append(first, len(hit))))) % 2 == 0]
            symbol[hit] = self.made[rank[hit]]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            moved = np.cumsum(keep) - 1
            place, symbol, rank, cut = place[keep], symbol[keep], rank[keep], cut[keep]
            at = moved[hit]
            before = at[at > 0] - 1
            again = np.concatenate([at, before])
            rank[again] = NEVER
            inner = again[again + 1 < len(symbol)]
            inner = inner[~cut[inner + 1]]
            rank[inner] = self.rank(symbol[inner], symbol[inner + 1])
        place, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place, kind="stable")
        counts = np.diff(np.concatenate([[0], np.searchsorted(place[order], ends)]))
        return ids[order].astype(np.int32), counts.astype(np.int32)


@functools.lru_cache(maxsize=2)
def vocabulary(spec: str) -> WordBpe:
    """The vocabulary of a specification, built once for each worker process."""
    return WordBpe(spec)


def shared_vocabulary(df: DataFrame, path: str):
    """Read a vocabulary file (a few MB) where the job starts and send it to every executor."""
    with open(path, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: (``doc_id``, ``ids`` array<int>), one row for each input row.

    ``tokenizer`` is the path of a word-end BPE vocabulary in JSON. Strings of special tokens
    inside a text become those tokens, as the vocabulary's own library has it. A null or
    blank text has no ids. Other columns are left out; repeated rows stay repeated.
    """
    spec = shared_vocabulary(df, tokenizer)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = vocabulary(spec.value).encode(batch.column(1).fill_null("").to_pylist())
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, ids)], names=["doc_id", "ids"])

    source = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(source, step, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(df: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text that ids stand for, tokens parted by one space: (``doc_id``, ``ids``, ``decoded``).

    Special tokens are kept. Null or no ids give an empty text.
    """
    spec = shared_vocabulary(df, tokenizer)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column(1)
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        tokens = vocabulary(spec.value).token_array.take(lists.flatten())
        text = pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), pa.scalar(" ", pa.large_string()))
        return pa.RecordBatch.from_arrays([batch.column(0), lists, text.cast(pa.string())], names=["doc_id", "ids", "decoded"])

    source = df.select(F.col(id_col).alias("doc_id"), F.col(ids_col).cast("array<int>").alias("ids"))
    return map_batches(source, step, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
