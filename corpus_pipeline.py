"""Turn raw documents into packed training sequences, stage by stage.

Each stage works on all that the one before it kept. What it returns is written as Parquet to the shared
checkpoint folder and read again, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import language_id, ngram_join, packing, queries, suffix_dedup
from parcelflow.llm.columnar import stored
from parcelflow.operators.common import bounded_broadcast
from parcelflow.session import state_path

# About fifty words.
REPEATED_BYTES = 250
# Ids that rows get here begin at this one.
OWN_IDS = 1 << 62


def own_ids(docs: DataFrame) -> DataFrame:
    """(``own``, ``doc``) of every row: an id that only rows equal in all columns share, and the row.

    It is the row's ``doc_id``, or made from its content where ``doc_id`` is null or another row's too.
    """
    # Hashes skip nulls, so where these stand is hashed as well.
    mark = F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns])
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("given"), mark.alias("mark"))
    first = rows.groupBy("given").agg(F.min("mark").alias("first"), F.max("mark").alias("last")).where("first < last")
    made = F.col("mark").bitwiseAND(F.lit(OWN_IDS - 1)) + F.lit(OWN_IDS)
    taken = F.col("given").isNull() | (F.coalesce("first", "mark") != F.col("mark"))
    rows = rows.join(bounded_broadcast(stored(first.select("given", "first"))), "given", "left")
    return rows.select(F.when(taken, made).otherwise(F.col("given").cast("long")).alias("own"), "doc")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; null texts and texts without a letter go.

    Where no document is labelled there is nothing to tell languages by, and all stay.
    """
    net = language_id.learn(docs)
    if net is None:
        return docs
    # In one column, names among the documents' own can't clash with the prediction's.
    found = language_id.predict(docs.select(F.struct(*docs.columns).alias("doc")), net, ["doc"], "doc.text")
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    Only texts decide: rows without an id, or with one that others have too, are documents of their own.
    """
    rows = own_ids(docs)
    found = ngram_join.similar(rows, width=5, percent=80, id_col="own", text_col="doc.text", count=False)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias("own")).distinct()
    return rows.join(kept, "own", "left_semi").groupBy("own").agg(F.any_value("doc").alias("doc")).select("doc.*")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once; those with nothing left go."""
    rows = own_ids(docs)
    left = suffix_dedup.texts_without_repeats(rows, REPEATED_BYTES, "own", "doc.text").select(F.col("doc_id").alias("own"), F.col("text").alias("left"))
    changed = rows.join(left, "own").where(F.col("left").rlike(r"\S"))
    new = {"text": F.col("left"), "n_chars": F.length("left").cast("long")}
    return changed.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in full training sequences."""
    return packing.pack(docs, queries.tokenizer_file(queries.WORD_BPE))


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each run writes to a folder of its own."""
    docs = queries.documents(spark, sf_dir)
    folder = state_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
