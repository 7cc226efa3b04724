"""Bring together listings that advertise the same flat or house under several URLs."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.config import LINK_MARKERS
from parcelflow.operators.common import cut_lineage
from parcelflow.operators.groups import components

# Share of the larger value by which the areas and the prices of one property may differ.
AREA_SHARE, PRICE_SHARE = 0.02, 0.1
_BLANKS = r"(?U)[\s\x1c-\x1f]+"


def _cell(value: str, share: float) -> F.Column:
    """A cell half as wide as values may differ, so that those within one always match and others lie at most two apart."""
    width = -math.log(1 - share) / 2 * (1 + 1e-9)
    return F.when(F.col(value) > 0, F.floor(F.log(value) / width)).otherwise(F.lit(-(1 << 40)))


def same_values(listings: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join listings of one city and location whose areas and prices are close.

    Joins what matches without a row for each pair: equal values meet in one point, points of a grid cell in their
    first, and two cells are linked once however many of their points match.
    """
    place = F.lower(F.regexp_replace("location", _BLANKS, ""))
    known = listings.where("location IS NOT NULL AND area_sqft IS NOT NULL AND price_inr IS NOT NULL").select(
        "id", "city_id", place.alias("place"), _cell("area_sqft", AREA_SHARE).alias("x"), _cell("price_inr", PRICE_SHARE).alias("y"), "area_sqft", "price_inr"
    )
    cell = ["city_id", "place", "x", "y"]
    firsts = known.groupBy(*cell).agg(F.min("id").alias("cell"))
    points = known.select(*cell, "area_sqft", "price_inr").distinct().join(firsts, cell)
    steps = [s for s in itertools.product(range(-2, 3), repeat=2) if s > (0, 0)]
    moved = F.explode(F.array(*[F.struct(F.lit(x).alias("dx"), F.lit(y).alias("dy")) for x, y in steps])).alias("d")
    others = points.select("*", moved).select(
        "city_id", "place", (F.col("x") + F.col("d.dx")).alias("x"), (F.col("y") + F.col("d.dy")).alias("y"),
        F.col("cell").alias("x_cell"), F.col("area_sqft").alias("x_area"), F.col("price_inr").alias("x_price"),
    )
    close = lambda p, q, share: F.abs(F.col(p) - F.col(q)) <= share * F.greatest(p, q)
    near = points.join(others, cell).where(close("area_sqft", "x_area", AREA_SHARE) & close("price_inr", "x_price", PRICE_SHARE))
    return known.join(firsts, cell).select(F.col("id").alias("a"), F.col("cell").alias("b")).union(near.select("cell", "x_cell").distinct())


def distinct_properties(listings: DataFrame, markers=LINK_MARKERS) -> DataFrame:
    """One row per property: its URLs and the extremes of its price.

    ``listings`` has ``city_id``, ``url``, ``end_url`` (where the page was reached after redirects), ``location``, ``area_sqft``
    and ``price_inr``. Listings of one city are one property if they end at the same listing page or one at the
    other's, or if their locations are the same and areas and prices close; so are those that others join.
    """
    node = lambda url: F.concat_ws(" ", F.col("city_id").cast("string"), url)
    rows = listings.withColumn("id", node(F.col("url")))
    marked = F.lit(False)
    for marker in markers:
        marked = marked | F.col("end_url").contains(marker)
    ends = rows.where(marked).select(F.col("id").alias("a"), node(F.col("end_url")).alias("b"))
    joined = components(cut_lineage(ends).union(cut_lineage(same_values(rows))))
    found = rows.join(joined, "id", "left").groupBy("city_id", F.coalesce("component_id", "id").alias("property")).agg(
        F.array_sort(F.collect_set("url")).alias("urls"),
        F.min("price_inr").alias("lowest_price"),
        F.max("price_inr").alias("highest_price"),
    )
    return found.select("city_id", F.col("urls")[0].alias("url"), "urls", F.size("urls").cast("long").alias("n_urls"), "lowest_price", "highest_price")
