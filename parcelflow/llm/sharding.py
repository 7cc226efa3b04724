"""Place documents in shards by descending a weighted hash tree.

A tree has regions, racks and shards. At each level a document draws one number for each child,
from a hash of its key and the child's name, scaled by the child's weight; the least draw wins.
A child's draw depends on nothing but the key, its name and its weight, so that a changed weight
moves documents only into or out of that child's subtree.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.pagepass import ship_package
from parcelflow.llm.shingles import mixed

# Documents that number their slots together; a shard has as many blocks as it needs.
SLOT_BLOCKS = 4096


@dataclass(frozen=True)
class Node:
    """A subtree: its name, and either children or, for a shard, its number and weight."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int = -1
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def balanced_tree(shards: int, per_rack: int = 4, racks: int = 2) -> Node:
    """Equal shards, ``per_rack`` to a rack and ``racks`` racks to a region."""
    per_region, regions = per_rack * racks, []
    for r, first in enumerate(range(0, shards, per_region)):
        numbers = range(first, min(first + per_region, shards))
        rows = [numbers[i : i + per_rack] for i in range(0, len(numbers), per_rack)]
        regions.append(
            Node(f"{r}", tuple(Node(f"{r}/{k}", tuple(Node(f"{r}/{k}/{s}", shard=s) for s in row)) for k, row in enumerate(rows)))
        )
    return Node("", tuple(regions))


def grown(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a region of its own: documents move only into that shard."""
    name = f"{len(tree.children)}"
    leaf = Node(f"{name}/0/{shard}", shard=shard, own_weight=weight)
    return Node(tree.name, (*tree.children, Node(name, (Node(f"{name}/0", (leaf,)),))))


def descend(keys: np.ndarray, tree: Node) -> np.ndarray:
    """The shard that each 64-bit key reaches below ``tree``."""
    out = np.full(len(keys), tree.shard, np.int32)
    if not tree.children or not len(keys):
        return out
    draws = np.full((len(tree.children), len(keys)), np.inf)
    for i, child in enumerate(tree.children):
        if child.weight > 0:
            name = np.uint64(int.from_bytes(hashlib.blake2b(child.name.encode(), digest_size=8).digest()))
            part = ((mixed(keys ^ name) >> np.uint64(11)) + 0.5) / 2.0**53
            draws[i] = -np.log(part) / child.weight
    won = draws.argmin(0)
    for i, child in enumerate(tree.children):
        mine = won == i
        out[mine] = descend(keys[mine], child)
    return out


def place(df: DataFrame, tree: Node, id_col: str = "doc_id", out: str = "shard") -> DataFrame:
    """Add the shard of each row, decided by ``id_col`` and the tree alone.

    Repeated keys share a shard; a null key is a key like any other. An existing column called
    ``out`` is replaced.
    """
    ship_package(df.sparkSession)

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series(descend(keys.to_numpy(np.int64).view(np.uint64), tree))

    return df.withColumn(out, shard_of(F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit("")))))


def number_slots(df: DataFrame, order: list[str], shard_col: str = "shard", out: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without a gap.

    Rows are ranked by ``order`` within blocks of a shard, and each block begins after the rows of
    the blocks before it, so that no shard passes through one task. ``order`` should tell rows
    apart; equal rows take their numbers in any order.
    """
    block = F.pmod(F.xxhash64(F.col(order[0])), F.lit(SLOT_BLOCKS))
    df = df.withColumn("_block", block)
    before = Window.partitionBy(shard_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(shard_col, "_block").agg(F.count("*").alias("_rows"))
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    within = Window.partitionBy(shard_col, "_block").orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(within) - 1)
        .join(offsets, [shard_col, "_block"])
        .withColumn(out, (F.col("_before") + F.col("_rank")).cast("long"))
        .drop("_block", "_rank", "_before")
    )
