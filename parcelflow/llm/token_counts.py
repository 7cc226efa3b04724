"""Word-piece counts of whole texts in linear time.

The vocabulary's trie has, for each node, a failure link and the number of pieces that are settled
when matching falls back along it. Each character moves the automaton on once, and greedy
longest-match counts come out without any piece being built.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.columnar import map_batches

WORD_START = "▁"
# Words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


class PieceCounter(dict):
    """Greedy longest-match piece counts of words; remembers the words it has met."""

    def __init__(self, pieces: tuple[str, ...], byte_pieces: bool = False) -> None:
        super().__init__()
        self.byte_pieces = byte_pieces
        self.next: list[dict[str, int]] = [{}]
        ends = {}
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            ends[node] = 1
        if byte_pieces:
            # A character that is no piece itself is settled as its bytes.
            for c in sorted(set("".join(pieces))):
                if c not in self.next[0]:
                    self.next[0][c] = len(self.next)
                    self.next.append({})
                ends.setdefault(self.next[0][c], len(c.encode()))
        # A link of -1: what has been read can't be completed.
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [(0, c, n) for c, n in self.next[0].items()]
        while level:
            below = []
            for parent, c, node in level:
                if node in ends:
                    self.link[node], self.popped[node] = 0, ends[node]
                else:
                    at, popped = self.link[parent], self.popped[parent]
                    while at >= 0 and c not in self.next[at]:
                        popped += self.popped[at]
                        at = self.link[at]
                    if at >= 0:
                        self.link[node], self.popped[node] = self.next[at][c], popped
                below += [(node, d, n) for d, n in self.next[node].items()]
            level = below

    def __missing__(self, word: str) -> int:
        self[word] = n = self.count(WORD_START + word)
        return n

    def count(self, word: str) -> int:
        """Pieces of ``word``; without byte pieces 1, for the unknown piece, where no pieces make it up."""
        moves, link, popped = self.next, self.link, self.popped
        at = total = 0
        for c in word:
            while (to := moves[at].get(c)) is None:
                if at == 0 and self.byte_pieces:
                    total += len(c.encode())
                    to = 0
                    break
                total += popped[at]
                at = link[at]
                if at < 0:
                    return 1
            at = to
        while at > 0:
            total += popped[at]
            at = link[at]
        return total if at == 0 else 1


@functools.lru_cache(maxsize=2)
def counter(pieces: tuple[str, ...], byte_pieces: bool) -> PieceCounter:
    return PieceCounter(pieces, byte_pieces)


def read_pieces(model: str) -> tuple[str, ...]:
    """The pieces of a SentencePiece model that stand for text."""
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_file=model)
    return tuple(m.id_to_piece(i) for i in range(m.get_piece_size()) if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i)))


def has_byte_pieces(model: str) -> bool:
    """Whether a SentencePiece model spells characters outside its other pieces by their UTF-8 bytes."""
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_file=model)
    return any(m.is_byte(i) for i in range(m.get_piece_size()))


def count_tokens(
    df: DataFrame, pieces: tuple[str, ...], id_col: str = "doc_id", text_col: str = "text", byte_pieces: bool = False
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words`` (parts between white space) and ``n_tokens`` (word pieces).

    Each word is marked by a leading ``▁`` and matched greedily, longest piece first. With ``byte_pieces``
    a character that no piece covers counts as its UTF-8 bytes; without, a word that no pieces make up
    counts as one unknown piece. Null and blank texts have none of either.
    Repeated rows stay repeated; other columns are left out.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple(pieces))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = counter(shared.value, byte_pieces)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        words, tokens = [], []
        for text in batch.column(1).fill_null("").to_pylist():
            parts = text.split()
            words.append(len(parts))
            tokens.append(sum(map(known.__getitem__, parts)))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], names=["doc_id", "n_words", "n_tokens"]
        )

    source = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return map_batches(source, step, f"doc_id {kind}, n_words bigint, n_tokens bigint")
