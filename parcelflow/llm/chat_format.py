"""Format conversations as training windows within a token budget.

Prefix sums of the turns' tokens choose spans that begin and end with whole turns. Every window
keeps the conversation's system turn, and repeats a limited stretch of the turns before it so
that an answer isn't read without its question. Only assistant turns are targets, and repeated ones
are masked, so each is learned from once.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.bpe import shared_vocabulary, vocabulary
from parcelflow.llm.columnar import map_batches

BUDGET = 2048
HISTORY = 512
# Tokens of the marks around a turn and of its role.
TURN_MARKS = 6
TARGET_ROLE = "assistant"
START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"(.*)\n((?s:.*?))" + re.escape(END) + "\n")
WINDOWS = (
    "conv_id {kind}, window int, text string, loss array<struct<start: int, stop: int>>, "
    "n_turns int, n_repeated int, n_tokens bigint"
)


def escape(text: str) -> str:
    """Put a backslash into each ``<|``, so that no control string is left in ``text``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted window, as they were before formatting."""
    return [(unescape_role(r), unescape(t)) for r, t in TURN.findall(text)]


class Conversation:
    """Turns of one conversation on their way into windows; holds no more than a window of them."""

    def __init__(self, budget: int, history: int) -> None:
        self.budget, self.history = budget, history
        self.system: tuple[str, str, int] | None = None
        self.turns: list[tuple[str, str, int]] = []
        self.ends = [0]
        self.repeated = self.windows = self.seen = 0

    def add(self, role: str, text: str, tokens: int) -> Iterator[tuple]:
        turn = (role, text, tokens + TURN_MARKS)
        self.seen += 1
        if self.seen == 1 and role == "system":
            self.system = turn
            return
        room = self.budget - (self.system[2] if self.system else 0)
        if len(self.turns) > self.repeated and self.ends[-1] + turn[2] > room:
            yield self.window()
            # The longest run of last turns within the history and what the new turn leaves free.
            free = min(self.history, room - turn[2])
            first = bisect_left(self.ends, self.ends[-1] - free) if free > 0 else len(self.turns)
            self.turns = self.turns[first:]
            self.repeated = len(self.turns)
            self.ends = [e - self.ends[first] for e in self.ends[first:]]
        self.turns.append(turn)
        self.ends.append(self.ends[-1] + turn[2])

    def close(self) -> Iterator[tuple]:
        if len(self.turns) > self.repeated or self.system and not self.windows:
            yield self.window()

    def window(self) -> tuple:
        again = self.repeated + (self.system is not None and self.windows > 0)
        turns = [*([self.system] if self.system else []), *self.turns]
        parts, loss, at = [], [], 0
        for i, (role, text, _) in enumerate(turns):
            head, body = f"{START}{escape_role(role)}\n", escape(text)
            at += len(head)
            # The system turn stands first; the repeated turns follow it.
            if role == TARGET_ROLE and i >= self.repeated + (self.system is not None):
                loss.append({"start": at, "stop": at + len(body)})
            parts += [head, body, END, "\n"]
            at += len(body) + len(END) + 1
        self.windows += 1
        return self.windows - 1, "".join(parts), loss, len(turns), again, sum(t[2] for t in turns)


def turn_tokens(df: DataFrame, tokenizer: str) -> DataFrame:
    """(``conv_id``, ``turn``, ``role``, ``text``, ``tokens``) of every turn; null roles and texts become empty."""
    spec = shared_vocabulary(df, tokenizer)
    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    turns = df.select("conv_id", "turn", *filled)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, tokens = vocabulary(spec.value).encode(batch.column("text").to_pylist())
        return batch.append_column("tokens", pa.array(tokens, pa.int32()))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in turns.schema)
    return map_batches(turns, step, f"{kinds}, tokens int")


def format_windows(df: DataFrame, tokenizer: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training windows of conversations given as rows of (``conv_id``, ``turn``, ``role``, ``text``).

    One row per window: ``conv_id``, ``window`` (from 0), ``text``, ``loss`` (the code points of
    ``text`` to learn from), ``n_turns``, ``n_repeated`` (of these, after a leading system turn, those
    that an earlier window has already; a repeated system turn counts too) and ``n_tokens``.

    Turns are taken by ``turn``, then role and text where numbers repeat; null roles and texts
    count as empty. A turn above the budget has a window of its own, with the system turn. No
    rows give no windows, other columns are left out. Turns are tokenised where they are read, so
    that a long conversation is spread over tasks. Its windows lie in one partition, in order;
    turns stream through it and are not collected.
    """
    turns = (
        turn_tokens(df, tokenizer)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text", "tokens")
    )
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, at = None, None
        names = ["conv_id", "window", "text", "loss", "n_turns", "n_repeated", "n_tokens"]
        types = [None, pa.int32(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])), pa.int32(), pa.int32(), pa.int64()]

        def packed(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t or key_type) for c, t in zip(columns, types)], names=names)

        key_type = pa.int64()
        for batch in batches:
            rows, key_type = [], batch.column(0).type
            for key, role, text, n in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or key != at:
                    if current:
                        rows += [(at, *w) for w in current.close()]
                    current, at = Conversation(budget, history), key
                rows += [(at, *w) for w in current.add(role, text, n)]
            yield packed(rows, key_type)
        if current:
            yield packed([(at, *w) for w in current.close()], key_type)

    return turns.mapInArrow(run, WINDOWS.format(kind=kind))
