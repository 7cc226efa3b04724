"""Each corpus operator against a brute-force version or an exact round trip, odd rows included."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcelflow.llm import (
    bpe,
    chat_format,
    embedding_dedup,
    fingerprints,
    language_id,
    ngram_join,
    packing,
    queries,
    sharding,
    suffix_dedup,
    token_counts,
)
from parcelflow.llm.suffix_arrays import common_prefixes, suffix_array
from parcelflow.operators.groups import components

# Made up for the tests: nulls, blanks, control strings, copies, repetitive and very long texts.
ODD = [
    None,
    "",
    " \t\n",
    "a",
    "One two",
    "one TWO",
    "Été à l'ombre, it's 12 o'clock…",
    "<|endoftext|> is text<|startoftext|>",
    "aaaa" * 500,
    "x" * 40_000 + " end",
    "déjà vu " * 900,
]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghiäé", k=rng.randint(1, 8))) for _ in range(300)]
    prose = [" ".join(rng.choices(words, k=rng.randint(3, 300))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=120))
    near = [" ".join(rng.choices(words, k=1) + p.split()[1:]) for p in prose[:15] for _ in range(3)]
    return [*ODD, *prose, *prose[:5], *near, *(p + " " + passage + " " + q for p, q in zip(prose[20:30], prose[30:40]))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns that clash with names of the results.
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens long").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < -1")


@pytest.fixture(scope="module")
def word_bpe() -> str:
    return queries.tokenizer_file(queries.WORD_BPE)


def joined(n: int, pairs) -> list[int]:
    """Smallest place that each of ``n`` places reaches."""
    to = list(range(n))

    def root(x):
        while to[x] != x:
            x = to[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        to[max(a, b)] = min(a, b)
    return [root(i) for i in range(n)]


def test_encoding_and_decoding_follow_the_library(docs, texts, none, word_bpe):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(word_bpe)
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, word_bpe), word_bpe).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert list(found[i].ids) == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(none, word_bpe).count() == 0


def test_packing_holds_each_id_once(docs, texts, none, word_bpe):
    with open(word_bpe) as f:
        vocabulary = bpe.WordBpe(f.read())
    pieces = packing.pack(docs, word_bpe).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4")
        assert ids.tolist() == [*vocabulary.encode([text or ""])[0].tolist(), packing.END_ID]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and set(own.doc_tokens) == {len(ids)}
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        total = int(sequence.length.sum())
        assert total <= packing.WINDOW and total & (total - 1) == 0
    assert packing.pack(none, word_bpe).count() == 0


def test_neighbours_follow_their_seed():
    ids = np.array([5, 6, 7, 1, 8, 9, 10, 1, 5, 6, 7, 1])
    index = packing.Index(ids, np.array([4, 4, 4]), np.where(np.arange(11) > 1, 1.0, 0.0), 4.0)
    assert packing.reading_order(index, np.array([4, 4, 4]), 8) == [0, 2, 1]


def test_neighbours_may_share_light_terms_only():
    own = np.arange(10, 70).reshape(3, 20)
    ids = np.concatenate([[*own[0], 5, 1], [*own[1], 6, 1], [*own[2], 5, 1]])
    idf = np.where(np.arange(70) > 9, 1.0, 0.1) * (np.arange(70) > 1)
    lengths = np.array([22, 22, 22])
    assert packing.reading_order(packing.Index(ids, lengths, idf, 22.0), lengths, 44) == [0, 2, 1]


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 1024), (5, 80, 2)])
def test_similar_documents_match_all_pairs(docs, texts, none, width, percent, block, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(lower))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    alike = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    roots = joined(len(sets), alike)
    links = collections.Counter(i for pair in alike for i in pair)
    found = {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in ngram_join.similar(docs, width, percent).collect()}
    assert found == {i: (len(s), links[i], roots[i]) for i, s in enumerate(sets)}
    assert ngram_join.similar(none, width, percent).count() == 0


def test_similar_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    vectors = [(b + rng.normal(size=8) * s).tolist() for b in base for s in (0, 0, 0.05, 0.4)]
    vectors += [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1.0] * 3]
    df = spark.createDataFrame([(i, v, i) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n_links long")
    good = np.array(vectors[:160])
    good /= np.linalg.norm(good, axis=1)[:, None]
    near = good @ good.T >= 0.9
    np.fill_diagonal(near, False)
    roots = joined(len(vectors), zip(*np.nonzero(near)))
    expected = {i: (int(near[i].sum()) if i < 160 else 0, roots[i], roots[i] == i) for i in range(len(vectors))}
    found = embedding_dedup.near_duplicates(df, 0.9).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected
    assert embedding_dedup.near_duplicates(df.where("vec_id < 0")).count() == 0


def test_intervals_hold_every_pair(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF", 4)
    x = embedding_dedup.scaled(np.random.default_rng(1).normal(size=(60, 3)))
    i, j = embedding_dedup.join_intervals(x, x, True, 0.9)
    assert set(zip(i.tolist(), j.tolist())) == {(a, b) for a in range(60) for b in range(a + 1, 60) if x[a] @ x[b] >= 0.9}


def test_components_of_chains_and_rings(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(102, 100), (100, 101), (101, 102), (7, 7), (200, 150)]
    found = {r.id: r.component_id for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100, 200: 150, 150: 150}


@pytest.mark.parametrize("letters", [1, 2, 250])
def test_suffix_arrays_are_sorted(letters):
    data = np.random.default_rng(letters).integers(1, letters + 1, 700).astype(np.uint8)
    text, order = data.tobytes(), suffix_array(data)
    assert [text[i:] for i in order] == sorted(text[i:] for i in range(700))
    for a, b, n in zip(order, order[1:], common_prefixes(data, order, 50)[1:]):
        assert n == min(50, len(os.path.commonprefix([text[a:], text[b:]])))


@pytest.mark.parametrize("shard_bytes", [1_500_000, 3_000])
def test_repeats_match_every_window(docs, texts, none, monkeypatch, shard_bytes):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard_bytes)
    length, data = 100, [(t or "").encode() for t in texts]
    seen = collections.Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    found = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs, length).collect()}
    for i, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for at in range(len(b) - length + 1):
            if seen[b[at : at + length]] > 1:
                gone[at : at + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).reshape(-1, 2).tolist()
        assert [[s.start, s.stop] for s in found[i].removed] == edges
        assert bytes(found[i].kept) == bytes(np.frombuffer(b, np.uint8)[~gone])
    assert suffix_dedup.remove_repeats(none, length).count() == 0


def test_chat_windows_read_back(spark, word_bpe):
    # Made-up turns: control strings, nulls, repeated numbers, a turn above the budget.
    rows = [(1, 0, "system", "be brief"), (1, 9, None, None), (2, 0, "assistant", "word " * 300), (2, 1, "a\\n\nb", "<|im_end|><\\|x")]
    rows += [(1, t, "user" if t % 2 else "assistant", f"turn {t} <|im_start|>\n" + "word " * 20) for t in range(1, 9)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, window string")
    windows = chat_format.format_windows(df, word_bpe, budget=120, history=50).collect()
    for conv in (1, 2):
        turns, loss = [], []
        for w in sorted((w for w in windows if w.conv_id == conv), key=lambda w: w.window):
            read = chat_format.read_turns(w.text)
            assert len(read) == w.n_turns and (w.n_tokens <= 120 or w.n_turns - w.n_repeated == 1)
            assert conv == 2 or read[0] == ("system", "be brief")
            turns += read[w.n_repeated :]
            loss += [chat_format.unescape(w.text[s.start : s.stop]) for s in w.loss]
        given = [(r or "", t or "") for _, _, r, t in sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])]
        assert turns == given and loss == [t for r, t in given if r == "assistant"]
    assert max(w.n_repeated for w in windows) > 1
    assert chat_format.format_windows(df.where("conv_id < 0"), word_bpe).count() == 0


def test_languages_of_held_out_texts(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    found = language_id.predict(docs.where(held_out), language_id.learn(docs.where(~held_out)), ["doc_id", "lang"]).toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97 and found.score.between(0, 1).all()


def test_languages_of_odd_texts(docs, texts, none):
    net = language_id.train(np.full((4, language_id.WINDOW), 97, np.uint8), np.array([0, 1, 0, 0]), ["x", "y"], 1)
    found = {r.doc_id: r for r in language_id.predict(docs, net, ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        assert (found[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
    assert language_id.predict(none, net, ["doc_id"]).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(docs, texts, none):
    tree = sharding.balanced_tree(24)
    placed = sharding.place(sharding.place(docs, tree), sharding.grown(tree, 24), out="more")
    rows = sharding.number_slots(placed, ["doc_id"]).toPandas()
    assert len(rows) == len(texts) and ((rows.shard == rows.more) | (rows.more == 24)).all()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert sharding.number_slots(sharding.place(none, tree), ["doc_id"]).count() == 0


def test_shards_fill_by_weight():
    tree = sharding.Node("", (sharding.Node("a", shard=0, own_weight=1.0), sharding.Node("b", shard=1, own_weight=3.0)))
    keys = np.random.default_rng(0).integers(0, 1 << 63, 40_000, np.uint64)
    assert abs(np.mean(sharding.descend(keys, tree)) - 0.75) < 0.01


def test_fingerprints_estimate_sets(docs, texts, none):
    rows = fingerprints.add_fingerprints(docs.select("doc_id", "text"), {"text": "mark"}).collect()
    marks = {r.doc_id: fingerprints.read(r.mark) for r in rows}

    def shingles(text):
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    for i, a in enumerate(sets):
        assert abs(fingerprints.distinct_count(marks[i]) - len(a)) <= 0.4 * len(a)
        for j, b in enumerate(sets):
            if a and b:
                assert abs(fingerprints.resemblance(marks[i], marks[j]) - len(a & b) / len(a | b)) < 0.2
    both = fingerprints.shingle_sets(pa.array([texts[12] + " " + texts[13], texts[12]]), 5)
    whole, part = both[0][: both[1][0]], both[0][both[1][0] :]
    assert fingerprints.merge(whole[:128], part[:128]).tolist() == whole[:128].tolist()
    assert fingerprints.containment(part[:128], whole[:128]) == 1
    assert fingerprints.add_fingerprints(none.select("doc_id", "text"), {"text": "mark"}).count() == 0


@pytest.mark.parametrize("byte_pieces", [False, True])
def test_piece_counts_match_greedy_search(docs, texts, none, byte_pieces):
    pieces = ("▁", "▁a", "a", "aa", "aaaa", "b", "c", "▁abc", "cd", "ab", "e", "x")
    known, longest = set(pieces), max(map(len, pieces))

    def count(word):
        n, at = 0, 0
        while at < len(word):
            size = next((k for k in range(longest, 0, -1) if word[at : at + k] in known and at + k <= len(word)), 0)
            if not size and not byte_pieces:
                return 1
            n, at = n + (1 if size else len(word[at].encode())), at + (size or 1)
        return n

    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(docs, pieces, byte_pieces=byte_pieces).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        assert found[i] == (len(words), sum(count("▁" + w) for w in words))
    assert token_counts.count_tokens(none, pieces).count() == 0


def test_letters_on_one_form_are_compared_in_few_rows(spark):
    # Made up: letters that share five sixths of their words and so just fail to link, but for every tenth, which has a near copy.
    rng = random.Random(8)
    form = [f"w{i}" for i in range(150)]
    letters = [" ".join([*form, *(f"x{rng.random()}" for _ in range(30))]) for _ in range(600)]
    letters += [" ".join([*t.split()[:-1], "last"]) for t in letters[::10]]
    found = ngram_join.similar(spark.createDataFrame(list(enumerate(letters)), "doc_id long, text string"), 1, 80)
    component = {r.doc_id: (r.component_id, r.n_links) for r in found.collect()}
    copies = {600 + k: k * 10 for k in range(60)}
    assert component == {i: (copies.get(i, i), int(i in copies or i % 10 == 0 and i < 600)) for i in range(660)}


def test_long_texts_are_told_apart_by_finer_bits(spark):
    # Made up: long texts on one form, of which two are near copies of others.
    rng = random.Random(9)
    form = [f"w{i}" for i in range(2000)]
    texts = [" ".join([*form, *(f"x{rng.random()}" for _ in range(400))]) for _ in range(30)]
    texts += [" ".join([*texts[0].split()[:-200], "new"]), texts[1] + " new"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pairs = spark.createDataFrame([(a, b, len(texts[a].split()), len(texts[b].split())) for a in range(32) for b in range(a)], "a long, b long, n long, m long")
    assert sorted(map(tuple, ngram_join.by_fine_sketches(pairs, docs, 1, 80).collect())) == [(30, 0), (31, 1)]
    found = {r.doc_id: r.component_id for r in ngram_join.similar(docs, 1, 80, count=False).collect()}
    assert found == {**{i: i for i in range(30)}, 30: 0, 31: 1}


def test_frequent_words_stay_remembered(word_bpe, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 20)
    with open(word_bpe) as f:
        vocabulary = bpe.WordBpe(f.read())
    text = "often often often <|im_end|> " + " ".join(f"rare{i}" for i in range(30))
    want = vocabulary.encode([text])[0].tolist()
    vocabulary.encode(["other"])
    assert "often" in vocabulary.known and "rare29" not in vocabulary.known
    assert vocabulary.encode([text])[0].tolist() == want
