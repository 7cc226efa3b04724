"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from parcelflow.llm import spelling


def edits(word: str, letters: str) -> set[str]:
    """Every other string that one inserted, deleted or replaced character makes of ``word``."""
    gone = {word[:i] + word[i + 1 :] for i in range(len(word))}
    new = {word[:i] + c + word[i + k :] for i in range(len(word) + 1) for c in letters for k in (0, 1)}
    return (gone | new) - {word}


def expected(counts: dict[str, int], ratio: int) -> list[tuple]:
    letters = "".join(sorted(set("".join(counts))))
    near = {w: [x for x in edits(w, letters) if x in counts] for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if counts[b] >= ratio * counts[w]}
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root))
    return sorted(rows)


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    rng = random.Random(4)
    # Short words over few letters have many neighbours; repeated letters leave the place of an edit open.
    words = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(700)} | {"a" * k for k in range(1, 30)}
    stem = "hotprefix" * 2
    words |= {stem + a + b for a in "abcdefghijklmnop" for b in "abcdefghijklmnopqrst"} | {"naïveté", "naïvete", "naivete", "😀bcdefg", "bcdefg"}
    return {w: rng.choice([2, 3, 20, 20, 30, 250, 2500, 30_000]) for w in sorted(words)}


@pytest.mark.parametrize("part_size", [4096, 50])
def test_variants_match_all_pairs(spark, counts, part_size):
    rows = [(w, n, "clash") for w, n in [*counts.items(), (None, 5), ("", 5)]]
    words = spark.createDataFrame(rows, "word string, n int, form string").repartition(5)
    found = spelling.variants(words, 10, part_size)
    assert sorted(map(tuple, found.collect())) == expected(counts, 10)


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Façade-FAÇADE façade", None, "", "Éclairs, éclairs; Éclairs", "x" * 50_000 + " abcdefg1abcdefg_abcdef", "façadeſ"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {tuple(r) for r in spelling.word_counts(docs, least_length=6).collect()}
    assert found == {("façade", 3), ("Éclairs", 2), ("abcdefg", 2)}
    assert spelling.variants(spelling.word_counts(docs.where("n > 1"))).count() == 0
