"""The corpus pipeline's stages on small tables, odd ones included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, score double"


def texts(language: int, n: int) -> list[str]:
    """Invented prose; each language has letters of its own."""
    rng = random.Random(language)
    letters = ("abcdefgh", "nopqrstu")[language]
    words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(400)]
    return [" ".join(rng.choices(words, k=120)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xy"[i % 2]) for i, t in enumerate(t for pair in zip(texts(0, 12), texts(1, 12)) for t in pair)]
    passage = " ".join(texts(0, 13)[12].split()[:80])
    rows = [(i, f"{t} {passage}" if i in (4, 8) else t, lang) for i, t, lang in rows]
    # Made up: a copy, a repeated row, no letters, nulls, a text that another one's id has too.
    odd = [(100, rows[0][1], None), rows[2], (101, "12 34", "x"), (102, None, "y"), (103, "", None), (6, "aa", "x")]
    # The last two columns clash with names that the language stage makes.
    return spark.createDataFrame([(*r, None, len(r[1] or ""), "clash", None) for r in [*rows, *odd]], COLUMNS)


def test_stages_keep_clean_documents_once(spark, docs):
    told = corpus_pipeline.known_language(spark, docs, "")
    assert told.columns == docs.columns
    assert sorted(r.doc_id for r in told.collect()) == sorted([*range(24), 2, 6, 100])
    one = corpus_pipeline.one_of_each(spark, told, "")
    assert one.columns == docs.columns
    # Both texts under id 6 stay.
    kept = [(r.doc_id, r.text) for r in one.collect()]
    assert sorted(i for i, _ in kept) == sorted([*range(24), 6]) and (6, "aa") in kept
    rows = corpus_pipeline.without_repeats(spark, one, "").collect()
    assert len(rows) == 25 and (6, "aa") in [(r.doc_id, r.text) for r in rows]
    left = {r.doc_id: r for r in rows if r.text != "aa"}
    given = {r.doc_id: r.text for r in docs.where("doc_id < 24 AND text != 'aa'").collect()}
    for i in range(24):
        # Texts 4 and 8 end in the same passage, which goes with the few letters before it that they share.
        own = " ".join(given[i].split()[:120])
        assert own.startswith(left[i].text) and len(own) - len(left[i].text) < (4 if i in (4, 8) else 1)
        assert left[i].n_chars == len(left[i].text)


def test_documents_without_an_id_of_their_own_stay(spark):
    given = [(i, t, "x", None, len(t), None, None) for i, t in zip([None, None, 7, 7, 7], texts(0, 5))]
    # A copy of the first text goes.
    docs = spark.createDataFrame([*given, (None, given[0][1], "y", None, 0, None, None)], COLUMNS)
    one = corpus_pipeline.one_of_each(spark, docs, "")
    for stage in (one, corpus_pipeline.without_repeats(spark, one, "")):
        assert sorted((r.doc_id or 0, r.text) for r in stage.collect()) == sorted((g[0] or 0, g[1]) for g in given)


@pytest.mark.parametrize("rows", ["doc_id < 0", "lang IS NULL"])
def test_whole_pipeline_on_tables_without_labels(spark, docs, tmp_path, rows):
    docs.where(rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == ({100} if "lang" in rows else set())
