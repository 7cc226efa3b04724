"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.common import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(``id``, ``component_id``) of every id that a link (``a``, ``b``) names; the smallest id names its component.

    Stars are hung from ever smaller ids, alternately among an id's larger and smaller neighbours,
    until each component is one star. Every round combines before it shuffles and is stored.
    """
    apart = lambda df: df.where("a > b").distinct()
    links = cut_lineage(apart(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    seen = None
    while True:
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = apart(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = cut_lineage(apart(smaller))
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            break
        seen = now
    root = F.col("b").alias("component_id")
    return links.select(F.inline(F.array(F.struct(F.col("a").alias("id"), root), F.struct(F.col("b").alias("id"), root)))).distinct()
