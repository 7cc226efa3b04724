"""Find documents whose texts are equal but for the case of A-Z, through an extendible-hash index.

Each text has a 64-bit key. The index holds the keys that several documents share, in buckets that the leading
bits of a key lead to. Where a bucket is overfull the directory doubles and only that bucket splits. The buckets
lie in shared files, written by the tasks that own their key ranges. Only texts under an indexed key are read
again: they are compared byte by byte, and different texts with one key form a chain of links. Everything runs
inside the JVM.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.columnar import stored
from parcelflow.operators.common import bounded_broadcast
from parcelflow.session import configure, state_path

# Keys that a bucket holds at most.
BUCKET_KEYS = 4096
KEY_BITS = 64


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, letters, letters.lower()))


def slot(depth: int) -> Column:
    """The directory's slot for ``key`` when the directory tells ``depth`` leading bits apart."""
    return F.shiftrightunsigned("key", KEY_BITS - depth)


def directory(keys: DataFrame, capacity: int = BUCKET_KEYS) -> tuple[DataFrame, int]:
    """(``slot``, ``bucket``) for every slot in use, and the directory's depth. ``keys`` are distinct.

    Begins with as many slots as evenly spread keys need, and doubles while a bucket is overfull.
    """
    depth = max(1, math.ceil(math.log2(max(keys.count(), 1) / capacity)))
    settled, rest = [], keys.select("key")
    while True:
        fill = stored(rest.groupBy(slot(depth).alias("slot")).agg(F.count("*").alias("n")))
        full = fill.where(F.col("n") > capacity)
        if depth == KEY_BITS or full.isEmpty():
            settled.append((depth, fill))
            break
        settled.append((depth, fill.where(F.col("n") <= capacity)))
        rest = rest.join(bounded_broadcast(full.select("slot")), slot(depth) == F.col("slot"), "left_semi")
        depth += 1
    slots = None
    for own, buckets in settled:
        # A bucket that fewer bits lead to has several neighbouring slots.
        first = F.shiftleft("slot", depth - own)
        each = F.explode(F.sequence(first, first + ((1 << (depth - own)) - 1))).alias("slot")
        part = buckets.select(first.alias("bucket"), each).select("slot", "bucket")
        slots = part if slots is None else slots.union(part)
    return slots, depth


def write_index(keys: DataFrame, capacity: int = BUCKET_KEYS) -> DataFrame:
    """Adds each key's ``bucket`` and writes the buckets to shared files, each whole and in key order in one of them."""
    slots, depth = directory(keys, capacity)
    placed = keys.join(bounded_broadcast(stored(slots)), slot(depth) == F.col("slot")).drop("slot")
    path = state_path(keys.sparkSession, f"text-index-{uuid.uuid4().hex}")
    placed.repartition("bucket").sortWithinPartitions("bucket", "key").write.parquet(path)
    return keys.sparkSession.read.schema(placed.schema).parquet(path)


def equal_texts(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = BUCKET_KEYS, key_bits: int = KEY_BITS
) -> DataFrame:
    """(``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``) of every row.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. Of equal texts the row
    with the largest id stays. Where rows repeat that id too, one of them stays; a null id ranks below all others.
    ``text_sha256`` is the digest of the lower-cased text. Other columns are left out. ``key_bits`` shortens the
    keys, which makes chains longer and changes no result. Runs at once up to the last step.
    """
    configure(df.sparkSession)
    text = lower_ascii(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    docs = df.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    docs = docs.withColumn("key", F.shiftleft(F.xxhash64("text"), KEY_BITS - key_bits))
    digest = F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256")
    rows = stored(docs.select("doc_id", "key", digest, F.monotonically_increasing_id().alias("row")))
    met = stored(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    index = write_index(met, capacity)

    # Copies fold into one row before a text leaves its task.
    chained = docs.join(bounded_broadcast(index), "key").groupBy("bucket", "key", "text")
    links = chained.agg(F.count("*").alias("size"), F.max("doc_id").alias("last")).select("key", digest, "size", "last")
    links = stored(links.where("size > 1"))
    found = rows.join(bounded_broadcast(links), ["key", "text_sha256"], "left")
    # Rows that repeat the id that stays as well as its text.
    top = found.where("size > 1 AND doc_id <=> last").groupBy("key", "text_sha256")
    again = top.agg(F.count("*").alias("times"), F.min("row").alias("first")).where("times > 1").drop("times")
    found = found.join(bounded_broadcast(stored(again)), ["key", "text_sha256"], "left")
    stays = F.col("size").isNull() | (F.col("doc_id").eqNullSafe(F.col("last")) & (F.coalesce("first", "row") == F.col("row")))
    return found.select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("last")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        stays.alias("kept"),
        "text_sha256",
    )
