"""Join documents whose word n-gram sets are alike, by blocked sparse matrix products.

Documents are the rows and n-grams the columns of an incidence matrix, whose product with itself counts
the n-grams two documents share. Only blocks that can hold a link are multiplied. Of a document's n-grams,
put in one order for all with frequent ones last, the first few must hold one that a linked document
has among its own first few; the blocks are documents that have such an n-gram in common. Within a
block overlap counts are accumulated, and pairs below the bound that their sizes imply are dropped.
That search skips pairs which other links join already. Links are counted afterwards, as all of them lie
within a component: its sets are cut into blocks, and each block is multiplied with each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.pagepass import ship_package
from parcelflow.llm.blocks import deal, tiles
from parcelflow.llm.columnar import map_batches, slices, stored
from parcelflow.llm.shingles import mixed, shingle_sets
from parcelflow.operators.common import bounded_broadcast
from parcelflow.operators.groups import components

OTHER = np.uint64(0xA0761D6478BD642F)
# Stands for the block before a document's first.
FIRST = -(1 << 63)
# Buckets of n-gram hashes in which frequent n-grams are told from rare ones.
BUCKETS = 1 << 18
# Sets and n-grams of a block in which links are counted; larger components have several blocks.
BLOCK_SETS = 1024
BLOCK_GRAMS = 1 << 18
# Cells of an incidence matrix that is written out in full.
CELLS = 1 << 22
SET = ["n_shingles", "set_a", "set_b"]
# Bits that tell most unlike sets apart before their n-grams are sent.
SKETCH_BITS = 1024


def crowded_buckets(docs: DataFrame, width: int) -> np.ndarray:
    """For each of :data:`BUCKETS` of n-gram hashes how far its n-grams' count lies above the usual, in powers of two.

    Counts every n-gram of every text. However large the corpus, one count per bucket reaches the driver at most.
    """

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(bucket(shingle_sets(part.column(0), width)[0]), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    ship_package(docs.sparkSession)
    counts = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS)
    total[counts["bucket"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    usual = np.median(total)
    return np.log2(1 + np.maximum(total - usual, 0) / (4 * np.sqrt(usual) + 4)).astype(np.uint8)


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (mixed(hashes) % np.uint64(BUCKETS)).astype(np.int64)


def first_grams(hashes: np.ndarray, counts: np.ndarray, percent: int, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first n-grams of each set, rare ones before frequent ones, and the place of each one's set.

    Two alike sets share at least ``percent`` per cent of the larger. With one more than the rest of each, in
    an order that is the same for all sets, they have one in common.
    """
    row = np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(row * 256 + crowded[bucket(hashes)], kind="stable")
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = place < np.repeat(counts + 1 + -counts * percent // 100, counts)
    return hashes[order[first]], row[first]


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values)


def document_sets(docs: DataFrame, width: int, with_text: bool = False) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``set_a``, ``set_b``) of each text, and the text if asked for.

    Equal sets have equal numbers a and b.
    """

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, counts = shingle_sets(batch.column(1), width)
        ends = np.concatenate([[0], np.cumsum(counts)])
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (mixed(hashes), mixed(hashes + OTHER))]
        names = [(s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums]
        columns = [batch.column(0), pa.array(counts, pa.int64()), *map(pa.array, names), *batch.columns[1 : 1 + with_text]]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", *SET, "text"][: len(columns)])

    return map_batches(docs, step, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint" + ", text string" * with_text)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """(``doc_id``, ``bits``): whether an odd number of a text's n-grams fall on each bit.

    Two sets' bits differ in no more places than the sets differ in n-grams.
    """

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, counts = shingle_sets(batch.column(1), width)
        place = np.repeat(np.arange(len(counts)), counts) * SKETCH_BITS + (mixed(hashes + OTHER) % np.uint64(SKETCH_BITS)).astype(np.int64)
        odd = np.bincount(place, minlength=len(counts) * SKETCH_BITS).astype(np.uint8) & 1
        data = np.packbits(odd)
        offsets = np.arange(len(counts) + 1, dtype=np.int32) * (SKETCH_BITS // 8)
        bits = pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return pa.RecordBatch.from_arrays([batch.column(0), bits], names=["doc_id", "bits"])

    return map_batches(docs, step, "doc_id bigint, bits binary")


def pairs_in_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of rows of one block and different components whose sizes and bits leave room for a link.

    Rows are (``key``, ``doc_id``, ``component``, ``before``, ``n_shingles``, ``bits``). ``before`` is the block that a document
    was in before this one, in one order for all; a pair with the same was compared there.
    """

    def compare(batches):
        for part, same in tiles(batches):
            doc, n, before = part["doc_id"], part["n_shingles"], part["before"]
            differ = lambda x: x[:, None] != x[None, :]
            same &= differ(part["component"]) & (differ(before) | (before == FIRST)[:, None])
            same &= (doc[:, None] > doc[None, :]) & (np.minimum(n[:, None], n) * 100 >= np.maximum(n[:, None], n) * percent)
            i, j = np.nonzero(same)
            for at in range(0, len(i), 1 << 14):
                a, b = i[at : at + (1 << 14)], j[at : at + (1 << 14)]
                apart = np.bitwise_count(part["bits"][a] ^ part["bits"][b]).sum(1, dtype=np.int64)
                near = apart * (100 + percent) <= (n[a] + n[b]) * (100 - percent)
                if near.any():
                    a, b = a[near], b[near]
                    yield pa.RecordBatch.from_arrays([pa.array(doc[a]), pa.array(doc[b]), pa.array(n[a]), pa.array(n[b])], names=["a", "b", "n", "m"])

    return deal(rows, "doc_id").mapInArrow(compare, "a bigint, b bigint, n bigint, m bigint").distinct()


def fine_sketch(hashes: np.ndarray) -> bytes:
    """As :func:`sketches`, with at least two bits for each n-gram."""
    size = 1 << int(2 * len(hashes) - 1).bit_length()
    return np.packbits(np.bincount((mixed(hashes + OTHER) & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.uint8) & 1, bitorder="little").tobytes()


def by_fine_sketches(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``, ``n``, ``m``) of large sets that finer bits still allow."""

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, counts = shingle_sets(batch.column(1), width)
        bits = [fine_sketch(h) for h in np.split(hashes, np.cumsum(counts)[:-1])]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary())], names=["id", "bits"])

    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    bits = stored(map_batches(docs.join(bounded_broadcast(needed), "doc_id", "left_semi"), sketch, "id bigint, bits binary"))

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        apart = []
        for x, y in zip(*(c.to_pylist() for c in batch.columns[4:6])):
            x, y = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
            # Twice as many bits fold into as many by adding their halves.
            y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), 0)
            apart.append(int(np.bitwise_count(x ^ y).sum()))
        total = batch.column(2).to_numpy() + batch.column(3).to_numpy()
        near = np.array(apart, np.int64) * (100 + percent) <= total * (100 - percent)
        return batch.select(["a", "b"]).filter(pa.array(near))

    sides = pairs.join(bits.select(F.col("id").alias("a"), F.col("bits").alias("x")), "a")
    sides = sides.join(bits.select(F.col("id").alias("b"), F.col("bits").alias("y")), "b").select("a", "b", "n", "m", "x", "y")
    return map_batches(sides, compare, "a bigint, b bigint")


def block_keys(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(``doc_id``, ``key``) for each block that a text belongs to."""
    crowded = crowded_buckets(docs, width)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, of = first_grams(*shingle_sets(batch.column(1), width), percent, crowded)
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of)), pa.array(keys.view(np.int64))], names=["doc_id", "key"])

    return map_batches(docs, step, "doc_id bigint, key bigint")


def overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The diagonal of a block's product: n-grams that the left and right set of each row share."""
    column, row = [], []
    for side in (left, right):
        column.append(side.flatten().to_numpy())
        row.append(np.repeat(np.arange(len(side)), side.value_lengths().to_numpy()))
    column, row = np.concatenate(column), np.concatenate(row)
    order = np.lexsort((column, row))
    column, row = column[order], row[order]
    twice = (column[1:] == column[:-1]) & (row[1:] == row[:-1])
    return np.bincount(row[1:][twice], minlength=len(left))


def multiply(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the candidate pairs (``a``, ``b``) whose sets are alike."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def incidence(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, counts = shingle_sets(batch.column(1), width)
        return pa.RecordBatch.from_arrays([batch.column(0), lists(hashes.view(np.int64), counts)], names=["id", "grams"])

    rows = stored(map_batches(docs.join(bounded_broadcast(needed), "doc_id", "left_semi"), incidence, "id bigint, grams array<bigint>"))

    def block(batch: pa.RecordBatch) -> pa.RecordBatch:
        left, right = batch.column(2), batch.column(3)
        shared = overlaps(left, right)
        sizes = left.value_lengths().to_numpy() + right.value_lengths().to_numpy()
        alike = pa.array((100 + percent) * shared >= percent * sizes)
        return batch.select(["a", "b"]).filter(alike)

    sides = pairs.join(rows.select(F.col("id").alias("a"), F.col("grams").alias("left")), "a")
    sides = sides.join(rows.select(F.col("id").alias("b"), F.col("grams").alias("right")), "b")
    small, large = F.least(F.size("left"), F.size("right")), F.greatest(F.size("left"), F.size("right"))
    sides = sides.where(small * 100 >= large * percent).select("a", "b", "left", "right")
    return map_batches(sides, block, "a bigint, b bigint")


def may_link(blocks: Column, percent: int) -> Column:
    """Whether two rows' sizes, one under ``x_n_shingles``, and the blocks they share leave room for a link.

    Of the n-grams that two sets share, those outside their blocks are fewer than the rest of the larger set.
    """
    n, m = F.col("n_shingles"), F.col("x_n_shingles")
    large = F.greatest(n, m)
    most = blocks - 1 + F.ceil(large * percent / 100)
    return (F.least(n, m) * 100 >= large * percent) & (most * (100 + percent) >= (n + m) * percent)


def shared_grams(left: list[np.ndarray], right: list[np.ndarray] | None = None) -> np.ndarray:
    """How many n-grams each set on the left shares with each on the right, or with each other one on the left."""
    sides = [left] if right is None else [left, right]
    flat = [np.concatenate(side) for side in sides]
    rows = [np.repeat(np.arange(len(side)), [len(x) for x in side]) for side in sides]
    if right is None:
        grams, times = np.unique(flat[0], return_counts=True)
        grams = grams[times > 1]
    else:
        grams = np.intersect1d(*flat)
    total = np.zeros((len(left), len(sides[-1])), np.int64)
    places = []
    for row, values in zip(rows, flat):
        known = np.isin(values, grams)
        places.append((row[known], np.searchsorted(grams, values[known])))
    step = max(1, CELLS // max(map(len, sides)))
    for at in range(0, len(grams), step):
        parts = []
        for side, (row, place) in zip(sides, places):
            here = (place >= at) & (place < at + step)
            parts.append(np.zeros((len(side), min(step, len(grams) - at)), np.float32))
            parts[-1][row[here], place[here] - at] = 1
        total += (parts[0] @ parts[-1].T).astype(np.int64)
    return total


def count_links(block: pa.StructArray, other: pa.StructArray | None, width: int, percent: int) -> pa.RecordBatch:
    """(``set_a``, ``set_b``, ``links``) of the sets of a block: links within its components, or with another block."""
    sides = []
    for side in (block,) if other is None else (block, other):
        part, a, b, copies = (side.field(n).to_numpy() for n in ("component_id", "set_a", "set_b", "copies"))
        # A row that is there twice, id and text, is one set.
        once = np.unique(np.stack([part, a, b]), axis=1, return_index=True)[1]
        hashes, counts = shingle_sets(side.field("text").take(pa.array(once)), width)
        sets = np.split(hashes, np.cumsum(counts)[:-1])
        sides.append((part[once], a[once], b[once], copies[once], sets, counts, np.zeros(len(once), np.int64)))
    part, _, _, copies, sets, counts, links = sides[0]
    alike = lambda shared, n, m: (100 + percent) * shared >= percent * (n[:, None] + m)
    if other is None:
        ends = np.flatnonzero(np.diff(part, append=part[-1] - 1)) + 1
        for i, j in zip([0, *ends], ends):
            near = alike(shared_grams(sets[i:j]), counts[i:j], counts[i:j])
            np.fill_diagonal(near, False)
            links[i:j] = near @ copies[i:j]
    else:
        near = alike(shared_grams(sets, sides[1][4]), counts, sides[1][5])
        links += near @ sides[1][3]
        sides[1][6][:] = copies @ near
    columns = [pa.array(np.concatenate([side[k] for side in sides])) for k in (1, 2, 6)]
    return pa.RecordBatch.from_arrays(columns, names=["set_a", "set_b", "links"])


def link_counts(distinct: DataFrame, joined: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(``set_a``, ``set_b``, ``links``) of each distinct set that others link with, and how many rows these have.

    Small components share blocks. One above a block's size is cut into several, which meet pair by pair in tasks.
    """
    sets = stored(distinct.join(joined.withColumnRenamed("id", "same"), "same"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_GRAMS))
    shared = sets.agg(blocks.alias("n")).first().n or 1
    large = stored(sets.groupBy("component_id").agg(blocks.alias("cuts")).where("cuts > 1"))
    cut = F.when(F.col("cuts").isNotNull(), F.pmod(F.xxhash64("set_a"), "cuts")).otherwise(F.pmod(F.xxhash64("component_id"), F.lit(shared)))
    placed = sets.join(bounded_broadcast(large), "component_id", "left").withColumn("cut", cut)
    placed = placed.withColumn("of", F.when(F.col("cuts").isNotNull(), F.col("component_id"))).drop("cuts")
    placed = bounded_broadcast(stored(placed.withColumnRenamed("same", "doc_id")))
    texts = document_sets(docs.join(placed.select("doc_id").distinct(), "doc_id", "left_semi"), width, with_text=True)
    members = texts.join(placed, ["doc_id", *SET])
    row = F.struct("component_id", "set_a", "set_b", "copies", "text")
    gathered = lambda rows: rows.groupBy("of", "cut").agg(F.collect_list(row).alias("block"))

    def compare(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                block, other = (c.slice(i, 1) for c in batch.columns)
                yield count_links(block.flatten(), None if other.null_count else other.flatten(), width, percent)

    tasks = gathered(members.where("of IS NULL")).select("block", F.lit(None).cast(gathered(members).schema["block"].dataType).alias("other"))
    if not large.isEmpty():
        cuts = stored(gathered(members.where("of IS NOT NULL")))
        others = cuts.select("of", F.col("cut").alias("x_cut"), F.col("block").alias("x_block"))
        pairs = cuts.join(others, "of").where("cut <= x_cut").repartition(F.xxhash64("of", "cut", "x_cut"))
        tasks = tasks.union(pairs.select("block", F.when(F.col("cut") < F.col("x_cut"), F.col("x_block"))))
    found = tasks.mapInArrow(compare, "set_a bigint, set_b bigint, links bigint")
    return found.groupBy("set_a", "set_b").agg(F.sum("links").alias("links"))


def similar(
    df: DataFrame, width: int, percent: int, id_col: str = "doc_id", text_col: str = "text", count: bool = True
) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``n_links``, ``component_id``) of every row.

    Two texts link when the n-grams they share are at least ``percent`` per cent of those of both;
    ``n_links`` is the number of other rows that a row's text links with, left out without ``count``, and
    ``component_id`` the smallest id that links lead to. A text with fewer than ``width`` words has
    one n-gram of them all; null texts and texts without words have none and link with nothing. Ids are
    integers; rows that repeat an id stay apart in the result and share its component. Runs at once.
    """
    docs = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sets = stored(document_sets(docs, width))
    # Equal sets are one row of the matrix, named by its smallest id.
    equal = sets.where("n_shingles > 0").groupBy(*SET).agg(F.min("doc_id").alias("same"), F.count("*").alias("copies"))
    member = stored(sets.join(equal, SET, "left").select("doc_id", *SET, "copies", F.coalesce("same", "doc_id").alias("same")))
    copies = bounded_broadcast(member.where("doc_id != same OR n_shingles = 0").select("doc_id"))
    # Dealt by key once, for the blocks' sizes as well as their members.
    keys = block_keys(docs.join(copies, "doc_id", "left_anti"), width, percent).repartition("key")
    blocks = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    entries = stored(keys.join(blocks, "key").select("key", "doc_id", "b").distinct())
    # Each document first meets one other: of its blocks' first documents, the one that most blocks have.
    met = entries.where("doc_id > b").groupBy(F.col("doc_id").alias("a"), "b").agg(F.count("*").alias("blocks"))
    pairs = met.groupBy("a").agg(F.max(F.struct("blocks", (-F.col("b")).alias("b"))).alias("best"))
    pairs = pairs.select("a", (-F.col("best.b")).alias("b"), "best.blocks")
    sizes = sets.select("doc_id", "n_shingles").distinct()
    size = lambda id_col, name: sizes.select(F.col("doc_id").alias(id_col), F.col("n_shingles").alias(name))
    pairs = pairs.join(size("a", "n_shingles"), "a").join(size("b", "x_n_shingles"), "b")
    # Other blocks that the two share may have another first document, so their number counts double here.
    links = stored(multiply(stored(pairs.where(may_link(2 * F.col("blocks"), percent)).select("a", "b")), docs, width, percent))
    joined = components(links)

    # What is left are pairs within a block that no links join yet.
    later = entries.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    later = later.select("key", "doc_id", F.coalesce("component_id", "doc_id").alias("component"))
    open_blocks = later.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("rows"))
    later = later.join(open_blocks.where("low < high").select("key", "rows"), "key")
    # Large blocks come first in the order, as they have most pairs in common with others.
    before = F.lag("key", 1, FIRST).over(Window.partitionBy("doc_id").orderBy(F.desc("rows"), "key"))
    later = stored(later.select("key", "doc_id", "component", before.alias("before")))
    needed = bounded_broadcast(later.select("doc_id").distinct())
    bits = sketches(docs.join(needed, "doc_id", "left_semi"), width).distinct()
    near = stored(pairs_in_blocks(later.join(sizes, "doc_id").join(bits, "doc_id"), percent))
    large = F.col("n") + F.col("m") > SKETCH_BITS
    finer = stored(by_fine_sketches(near.where(large), docs, width, percent))
    rest = stored(near.where(~large).select("a", "b").union(finer))
    if not rest.isEmpty():
        joined = components(links.union(multiply(rest, docs, width, percent)))
    result = member.join(joined.withColumnRenamed("id", "same"), "same", "left")
    component = F.coalesce("component_id", "same").alias("component_id")
    if not count:
        return result.select("doc_id", "n_shingles", component)
    links = link_counts(equal, joined, docs, width, percent)
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return result.join(links, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", n_links.alias("n_links"), component)
