"""Jobs over a folder of corpus tables, each applying one operator to its whole table."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import bpe, chat_format, embedding_dedup, exact_dedup, fingerprints, language_id, ngram_join, packing, sharding, suffix_dedup, token_counts, whitening

WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def hex_digest(text) -> F.Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a network that a quarter of them had no part in."""
    docs = documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    net = language_id.learn(docs.where(~held_out))
    found = language_id.predict(docs, net, ["doc_id", held_out.alias("held_out")])
    return found.select("doc_id", "held_out", "lang_pred", "score")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    path = tokenizer_file(WORD_BPE)
    found = bpe.decode(bpe.encode(documents(spark, sf_dir), path), path)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hex_digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        hex_digest("decoded").alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack(documents(spark, sf_dir), tokenizer_file(WORD_BPE))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    tree = sharding.balanced_tree(shards)
    docs = documents(spark, sf_dir).select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.lit("key").alias("law")
    )
    placed = sharding.place(sharding.place(docs, tree), sharding.grown(tree, shards), out="grown_shard")
    return sharding.number_slots(placed, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    model = tokenizer_file(PIECES)
    pieces, by_byte = token_counts.read_pieces(model), token_counts.has_byte_pieces(model)
    return token_counts.count_tokens(documents(spark, sf_dir), pieces, byte_pieces=by_byte)


def conversation_digests(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """What the formatted windows of each conversation hold, read back from them.

    Per conversation: turns and their digest, the text under the loss mask and its digest, and the
    length of all windows. Repeated turns count once.
    """
    windows = chat_format.format_windows(conversations, tokenizer)
    kind = windows.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        at, state = None, None

        def rows(found, key_type):
            columns = list(zip(*found)) or [[]] * 6
            types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        def ended():
            turns, all_turns, chars, loss, length = state
            return at, turns, all_turns.hexdigest(), chars, loss.hexdigest(), length

        key_type = pa.int64()
        for batch in batches:
            found, key_type = [], batch.column(0).type
            for w in batch.to_pylist():
                if state is None or w["conv_id"] != at:
                    if state:
                        found.append(ended())
                    at, state = w["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = chat_format.read_turns(w["text"])
                for role, text in turns[w["n_repeated"] :]:
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                for span in w["loss"]:
                    text = chat_format.unescape(w["text"][span["start"] : span["stop"]])
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(w["text"])
            yield rows(found, key_type)
        if state:
            yield rows([ended()], key_type)

    # The windows of a conversation share a partition.
    return windows.sortWithinPartitions("conv_id", "window").mapInArrow(
        run, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )


def fingerprint_comparison(texts: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited text, and how alike they and the next text are.

    ``texts`` has ``doc_id``, ``text``, ``edited`` and ``next_text``.
    """
    columns = {"text": "fingerprint", "edited": "edited_fingerprint", "next_text": "next_fingerprint"}
    found = fingerprints.add_fingerprints(
        texts.select(
            "doc_id",
            F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
            hex_digest("edited").alias("edited_sha256"),
            *columns,
        ),
        columns,
    )
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding among all others."""
    return embedding_dedup.near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), 0.9)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every document among those that share nine tenths of their three-word shingles."""
    return ngram_join.similar(documents(spark, sf_dir), width=3, percent=90)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too."""
    found = suffix_dedup.remove_repeats(documents(spark, sf_dir), 400)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        (F.octet_length("kept") + gone).cast("long").alias("n_bytes"),
        gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str, components: int = 4) -> DataFrame:
    """Every usable embedding along the first components, each scaled to the same variance.

    ``deviation`` is the squared distance from the mean times the square of ``n``, exact; null where it exceeds 64 bits.
    """
    rows, found, error = whitening.whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), components)
    n, total = (found.n, found.total.tolist()) if found else (0, [])
    shares = F.array(*[F.lit(float(v / found.variance)) for v in found.values]) if found else F.array().cast("array<double>")
    off = F.zip_with("x", F.array(*[F.lit(t).cast("long") for t in total]).cast("array<long>"), lambda x, t: F.try_subtract(F.try_multiply(x, F.lit(n).cast("long")), t))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda s, d: F.try_add(s, F.try_multiply(d, d)))
    each = rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def equal_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document that stays for each text, and how many have that text, but for the case of A-Z."""
    return exact_dedup.equal_texts(documents(spark, sf_dir))
