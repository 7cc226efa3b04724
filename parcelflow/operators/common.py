"""Join and ranking helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.session import checkpoint_dir

# Most bytes that a side may have to be broadcast to every executor.
BROADCAST_MAX_BYTES = 64 << 20


def data_bytes(df: DataFrame) -> int:
    """Bytes of all values of ``df``: text by its length, every other column as 16 bytes."""
    text = [f.name for f in df.schema if f.dataType.typeName() in ("string", "binary")]
    width = F.lit(16 * (len(df.columns) - len(text)) + 16)
    for name in text:
        width = width + F.coalesce(F.octet_length(name), F.lit(0))
    return df.agg(F.coalesce(F.sum(width.cast("long")), F.lit(0))).first()[0]


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_bytes``, else leave it to a shuffle join.

    The sum is an extra pass over ``df``; use it only for sides derived from small inputs
    (run requests, frontiers, repeat sets) whose size is not known up front.
    """
    return F.broadcast(df) if data_bytes(df) <= max_bytes else df


def dense_positions(df: DataFrame, group: list[str], block: str, order: list[str], out: str) -> DataFrame:
    """Number rows from 0 within ``group`` in (``block``, ``order``) order, without one task per group.

    A plain ``row_number`` over ``group`` sends a whole group to one task, and one city can
    hold a large share of all rows. Here rows are ranked within (group, block) — blocks
    such as search pages are small — and each block is offset by the row count of the
    blocks before it, computed on the small per-block count table.
    """
    counts = df.groupBy(*group, block).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, block, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*group, block).orderBy(*order)
    ranked = df.withColumn("_r", F.row_number().over(inner) - 1)
    return (
        ranked.join(offsets, [*group, block], "inner")
        .withColumn(out, (F.col("_off") + F.col("_r")).cast("int"))
        .drop("_off", "_r")
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and read on from there.

    Used on narrow per-page tables that several branches of a job read: the page pass
    behind them then runs once, and a lost executor re-reads checkpoint files instead of
    re-parsing HTML.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Largest input (bytes on storage) that may be reshuffled to spread the page pass, and how much of it a task gets.
SPREAD_MAX_BYTES = 16 << 30
SPREAD_TASK_BYTES = 4 << 20


def spread_small_scan(df: DataFrame, key: str, max_bytes: int = SPREAD_MAX_BYTES, task_bytes: int = SPREAD_TASK_BYTES) -> DataFrame:
    """Hash-spread a scan whose partitions are too few, or too large for the page pass.

    A small capture file is one or two row groups, so its scan is one or two tasks and the
    page pass would run on one or two cores. In larger files a row group holds so many pages
    that its task runs for long after the others. Parsing a page costs many times what sending
    it does, so inputs under ``max_bytes`` are spread by ``task_bytes``; beyond that, scans have
    tasks enough. Call this on the scan itself (before any exchange); filters and column pruning
    still reach the parquet reader below the repartition.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    want = max(df.sparkSession.sparkContext.defaultParallelism, -(-size // task_bytes))
    if size > max_bytes or df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want, key)


def carry_forward(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Adds ``out``: the last non-null ``value`` up to and including each row, in the order of all rows by ``order``.

    Rows are cut into ranges of about equal number. Each range looks back within itself, and what the
    ranges before it end with comes from a table of one row per range, so no task sees all rows.
    """
    ranges = cut_lineage(df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()))
    ends = ranges.groupBy("_range").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_end"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("_range", F.last("_end", ignorenulls=True).over(before).alias("_start"))
    inside = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    found = ranges.withColumn(out, F.last(value, ignorenulls=True).over(inside)).join(F.broadcast(starts), "_range")
    return found.withColumn(out, F.coalesce(out, "_start")).drop("_range", "_start")
