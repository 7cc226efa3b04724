"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over a window's bytes; each filter's largest response goes to a
softmax over the languages. The network is trained in numpy on windows of labelled texts, and a text's
language is the one that all its windows together make likeliest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.pagepass import ship_package
from parcelflow.llm.columnar import free_memory, slices, text_bytes
from parcelflow.session import configure

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
LETTER_SIZE = 6
UNKNOWN = "und"
# The training sample's bounds: texts of each language, and windows of each text.
TEXTS_PER_LANGUAGE = 1500
WINDOWS_PER_TEXT = 4
EPOCHS = 12
HAS_LETTER = regex.compile(r"\p{L}")
RESULT = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass
class ByteNetwork:
    """Letters (256 x size), filters (taps x size, all filters), and a softmax layer."""

    languages: list[str]
    letters: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def taps(self, windows: np.ndarray) -> np.ndarray:
        """Each position's letter and those after it, side by side."""
        x = self.letters[windows]
        n, length, size = x.shape
        reach = max(WIDTHS)
        view = np.lib.stride_tricks.sliding_window_view(x.reshape(n, length * size), reach * size, axis=1)[:, ::size]
        return np.ascontiguousarray(view).reshape(-1, reach * size)

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        taps = self.taps(windows)
        response = (taps @ self.filters).reshape(len(windows), -1, self.filters.shape[1])
        return taps, response, response.max(1)

    def log_likelihoods(self, windows: np.ndarray) -> np.ndarray:
        """Log probability of each language for each window."""
        z = np.maximum(self.pooled(windows)[2] + self.bias, 0) @ self.out + self.out_bias
        z -= z.max(1, keepdims=True)
        return z - np.log(np.exp(z).sum(1, keepdims=True))


def filter_mask() -> np.ndarray:
    """Which taps each filter sees: the first ``width`` letters."""
    taps = np.repeat(np.arange(max(WIDTHS)), LETTER_SIZE)[:, None]
    return (taps < np.repeat(WIDTHS, FILTERS)[None]).astype(np.float32)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = EPOCHS, seed: int = 7) -> ByteNetwork:
    """Fit the network to windows of bytes by Adam on the cross entropy."""
    rng = np.random.default_rng(seed)
    mask = filter_mask()
    normal = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
    net = ByteNetwork(
        languages,
        normal(256, LETTER_SIZE),
        normal(*mask.shape) * mask * 0.3,
        np.zeros(mask.shape[1], np.float32),
        normal(mask.shape[1], len(languages)) * 0.2,
        np.zeros(len(languages), np.float32),
    )
    parts = [net.letters, net.filters, net.bias, net.out, net.out_bias]
    mean, spread, t = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for epoch in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            x, y = windows[order[at : at + 64]], labels[order[at : at + 64]]
            n = len(x)
            taps, response, top = net.pooled(x)
            active = top + net.bias
            hidden = np.maximum(active, 0)
            z = hidden @ net.out + net.out_bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(n), y] -= 1
            p /= n
            back = (p @ net.out.T) * (active > 0)
            where = response.argmax(1)  # the position that won each filter's pooling
            won = taps.reshape(n, -1, taps.shape[1])[np.arange(n)[:, None], where]
            d_filters = np.einsum("nf,nft->tf", back, won) * mask
            d_won = back[:, :, None] * net.filters.T[None]
            d_letters = np.zeros_like(net.letters)
            seen = x[np.arange(n)[:, None, None], where[:, :, None] + np.arange(max(WIDTHS))]
            np.add.at(d_letters, seen.ravel(), d_won.reshape(-1, LETTER_SIZE))
            t += 1
            rate = 0.01 * (1 - epoch / epochs) + 0.001
            for part, grad, m, v in zip(parts, (d_letters, d_filters, back.sum(0), hidden.T @ p, p.sum(0)), mean, spread):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                part -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return net


def cut_windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every text's bytes in rows of :data:`WINDOW`, the last filled up with zeros, and each text's rows."""
    data, at = text_bytes(column)
    lengths = np.diff(at)
    rows = -(-lengths // WINDOW)
    out = np.zeros(int(rows.sum()) * WINDOW, np.uint8)
    first = (np.cumsum(rows) - rows) * WINDOW
    out[np.arange(len(data)) + np.repeat(first - at[:-1], lengths)] = data
    return out.reshape(-1, WINDOW), rows


def sample_windows(df: DataFrame, text_col: str, label_col: str, key_col: str) -> DataFrame | None:
    """(``label``, ``window``) from about :data:`TEXTS_PER_LANGUAGE` texts of each label, picked by a hash."""
    labelled = df.where(F.col(label_col).isNotNull() & (F.length(text_col) > 0))
    sizes = dict(labelled.groupBy(label_col).count().collect())
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for k, n in sorted(sizes.items()) for x in (k, min(1.0, TEXTS_PER_LANGUAGE / n))])
    drawn = lambda salt: F.pmod(F.xxhash64(F.col(key_col), F.lit(salt)), F.lit(1 << 30)) / float(1 << 30)
    n = F.length(text_col)
    places = [F.floor(drawn(f"place {i}") * F.greatest(n - WINDOW, F.lit(0))).cast("int") + 1 for i in range(WINDOWS_PER_TEXT)]
    cut = F.explode(F.array_distinct(F.array(*[F.substring(F.col(text_col), p, F.lit(WINDOW)) for p in places])))
    return labelled.where(drawn("text") < share[F.col(label_col)]).select(F.col(label_col).alias("label"), cut.alias("window"))


def learn(df: DataFrame, text_col: str = "text", label_col: str = "lang", key_col: str = "doc_id") -> ByteNetwork | None:
    """Train on a bounded sample of the labelled rows; the labels' number must be small.

    None where no row has both a label and a text.
    """
    sample = sample_windows(df, text_col, label_col, key_col)
    if sample is None:
        return None
    rows = sample.toPandas().sort_values(["label", "window"])
    languages = sorted(set(rows["label"]))
    windows, counts = cut_windows(pa.array(rows["window"], pa.string()))
    first = np.cumsum(counts) - counts  # a window of wide letters fills more than one row; the first is full
    labels = rows["label"].map({k: i for i, k in enumerate(languages)}).to_numpy()
    return train(windows[first], labels, languages)


def score_texts(net: ByteNetwork, texts: pa.Array) -> pa.Array:
    """The language of each text and the mean probability of it over the text's windows."""
    windows, rows = cut_windows(texts)
    log_p = np.concatenate(
        [np.zeros((0, len(net.languages)), np.float32)]
        + [net.log_likelihoods(windows[i : i + 256]) for i in range(0, len(windows), 256)]
    )
    ends = np.concatenate([[0], np.cumsum(rows)])
    total = np.concatenate([np.zeros((1, log_p.shape[1])), np.cumsum(log_p, 0, np.float64)])
    best = np.argmax(total[ends[1:]] - total[ends[:-1]], 1)
    sure = np.concatenate([np.zeros((1, log_p.shape[1])), np.cumsum(np.exp(log_p), 0, np.float64)])
    score = (sure[ends[1:], best] - sure[ends[:-1], best]) / np.maximum(rows, 1)
    known = np.array([t is not None and HAS_LETTER.search(t) is not None for t in texts.to_pylist()], bool)
    names = [net.languages[i] if k else UNKNOWN for i, k in zip(best, known)]
    scores = np.clip(np.where(known, score, 0.0), 0, 1)
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], fields=list(RESULT))


def predict(df: DataFrame, net: ByteNetwork | None, keep: list[Column | str], text_col: str = "text") -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score`` for each row.

    ``score`` is the mean probability of the predicted language over the text's windows. Where the text is
    null or has no letter, ``lang_pred`` is ``und`` and the score 0; so it is everywhere without a network.
    Whole texts are read, however long.
    """
    if net is None:
        return df.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = df.sparkSession.sparkContext.broadcast(net)
    ship_package(configure(df.sparkSession))

    def told(texts: pa.Array) -> pa.Array:
        parts = [score_texts(shared.value, part.column(0)) for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]))]
        free_memory()
        return pa.concat_arrays(parts) if parts else pa.array([], RESULT)

    # Only texts go to Python, and only what is told about them comes back.
    found = F.arrow_udf(told, "struct<lang_pred: string, score: double>")
    result = df.select(*keep, found(F.col(text_col).cast("string")).alias("_told"))
    return result.select(*result.columns[:-1], "_told.lang_pred", "_told.score")
