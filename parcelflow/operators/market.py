"""Listings as numbers, market figures per city, and the two detail crawls merged into one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.config import FIELDS, MISSING
from parcelflow.operators.common import cut_lineage

_BLANK = r"[\s\x1c-\x1f]*"
_NUMBER = r"([0-9][0-9,]*(?:\.[0-9]+)?)"
PRICE_RE = rf"(?iU)\A{_BLANK}₹?{_BLANK}{_NUMBER}{_BLANK}(crore|cr|lakh|lac)?{_BLANK}\z"
RUPEES = {"crore": 1e7, "cr": 1e7, "lakh": 1e5, "lac": 1e5, "": 1.0}
# Square feet in each unit, its name without dots and blanks.
SQUARE_FEET = {
    "sqft": 1.0, "ftk": 1.0, "sqyd": 9.0, "sqyard": 9.0, "sqyards": 9.0, "sqm": 10.7639104, "mtk": 10.7639104,
}
_UNIT = "|".join(r"[.\s\x1c-\x1f]*".join(unit) for unit in SQUARE_FEET)
AREA_RE = rf"(?iU){_NUMBER}{_BLANK}({_UNIT})(?!\p{{L}})"

# Where the bands of the market cube begin, in rupees and in square feet.
PRICE_BANDS = (0, 2_500_000, 5_000_000, 10_000_000, 20_000_000, 50_000_000)
AREA_BANDS = (0, 500, 1000, 1500, 2500, 5000)


def _scaled(text: str, pattern: str, factors: dict[str, float]) -> F.Column:
    """The pattern's number times its unit's factor; NULL without a match."""
    number = F.regexp_replace(F.regexp_extract(text, pattern, 1), ",", "").try_cast("double")
    unit = F.lower(F.regexp_replace(F.regexp_extract(text, pattern, 2), r"(?U)[.\s\x1c-\x1f]", ""))
    factor = F.lit(None).cast("double")
    for name, times in factors.items():
        factor = F.when(unit == name, times).otherwise(factor)
    return number * factor


def priced_listings(listings: DataFrame) -> DataFrame:
    """Each listing's price in rupees, area in square feet and price per square foot, NULL where unclear.

    A price counts only if the whole text is one amount; an area is the first number with a unit.
    """
    rows = listings.select(
        "city_id", "url", "city",
        _scaled("price", PRICE_RE, RUPEES).alias("price_inr"),
        _scaled("size", AREA_RE, SQUARE_FEET).alias("area_sqft"),
    )
    return rows.withColumn("price_per_sqft", F.when(F.col("area_sqft") != 0, F.col("price_inr") / F.col("area_sqft")))


def medians(values: DataFrame, keys: list[str]) -> DataFrame:
    """Exact median of the non-negative ``value`` per ``keys``, with no group in one task.

    Rows are counted per value, then per narrow range of values. Only the ranges that hold the
    middle ranks are looked at value by value.
    """
    step = F.when(F.col("value") > 0, F.floor(F.log2("value") * 256)).otherwise(F.lit(-(1 << 30)))
    counts = values.where("value IS NOT NULL").groupBy(*keys, "value").agg(F.count("*").alias("n"))
    counts = counts.withColumn("step", step.cast("long"))
    group = Window.partitionBy(*keys)
    earlier = (Window.unboundedPreceding, -1)
    steps = counts.groupBy(*keys, "step").agg(F.sum("n").alias("in_step")).select(
        *keys, "step", "in_step",
        F.coalesce(F.sum("in_step").over(group.orderBy("step").rowsBetween(*earlier)), F.lit(0)).alias("before"),
        F.sum("in_step").over(group).alias("total"),
    )
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    middle = steps.where((F.col("before") <= high) & (F.col("before") + F.col("in_step") > low))
    within = Window.partitionBy(*keys, "step").orderBy("value").rowsBetween(*earlier)
    start = F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0))
    ranked = counts.join(middle, [*keys, "step"]).withColumn("start", start)

    def at(rank):
        return F.max(F.when((F.col("start") <= rank) & (F.col("start") + F.col("n") > rank), F.col("value")))

    return ranked.groupBy(*keys).agg(((at(low) + at(high)) / 2).alias("median"))


def city_price_summary(priced: DataFrame) -> DataFrame:
    """Per city: listings, those with a price and with a rate, and the median price and rate."""
    figures = ["price_inr", "price_per_sqft"]
    counts = priced.groupBy("city_id").agg(
        F.max("city").alias("city"),
        F.count("*").alias("listings"),
        F.count("price_inr").alias("priced"),
        F.count("price_per_sqft").alias("rated"),
    )
    values = priced.select(
        "city_id", F.explode(F.array(*[F.struct(F.lit(f).alias("figure"), F.col(f).alias("value")) for f in figures])).alias("v")
    ).select("city_id", "v.*")
    wide = medians(values, ["city_id", "figure"]).groupBy("city_id").agg(
        *[F.max(F.when(F.col("figure") == f, F.col("median"))).alias(f"median_{f}") for f in figures]
    )
    return counts.join(wide, "city_id", "left")


def _band(value: str, starts: tuple[int, ...]) -> F.Column:
    """The start of the band that holds ``value``; NULL without a value or below the first band."""
    band = F.lit(None).cast("long")
    for start in starts:
        band = F.when(F.col(value) >= start, F.lit(start).cast("long")).otherwise(band)
    return band


def market_cube(priced: DataFrame, areas: tuple[int, ...] = AREA_BANDS, prices: tuple[int, ...] = PRICE_BANDS) -> DataFrame:
    """Listings and mean prices for each city, area band and price band, with all subtotals.

    Bands are named by where they begin. ``all_cities``, ``all_areas`` and ``all_prices`` tell a subtotal's
    empty key from an unknown area or price. Listings are first summed by cell, and only cells are summed again.
    """
    keys = {"city_id": "all_cities", "area_from": "all_areas", "price_from": "all_prices"}
    rows = priced.select("city_id", _band("area_sqft", areas).alias("area_from"), _band("price_inr", prices).alias("price_from"), "price_inr", "price_per_sqft")
    sums = {"listings": F.count("*"), "priced": F.count("price_inr"), "price": F.sum("price_inr"), "rated": F.count("price_per_sqft"), "rate": F.sum("price_per_sqft")}
    cells = rows.groupBy(*keys).agg(*[total.alias(name) for name, total in sums.items()])
    flags = [(F.grouping(key) == 1).alias(flag) for key, flag in keys.items()]
    cube = cells.cube(*keys).agg(*flags, *[F.sum(name).alias(name) for name in sums])
    return cube.select(
        *keys, *keys.values(), "listings", "priced",
        F.try_divide("price", "priced").alias("mean_price_inr"),
        F.try_divide("rate", "rated").alias("mean_price_per_sqft"),
    )


def consolidated_listings(structured: DataFrame, deep: DataFrame) -> DataFrame:
    """One row per listing that either crawl found: structured values first, gaps filled from the deep crawl."""
    key, named = ["city_id", "url"], ["city", "city_slug"]

    def side(listings, name):
        values = [F.when(F.col(f) != MISSING, F.col(f)).alias(f) for f in FIELDS]
        return listings.select(*key, F.struct(*named, *values).alias(name))

    both = side(structured, "s").join(side(deep, "d"), key, "full_outer")
    filled = [F.when(F.col(f"s.{f}").isNull() & F.col(f"d.{f}").isNotNull(), F.lit(f)) for f in FIELDS]
    return both.select(
        *key,
        *[F.coalesce(f"s.{c}", f"d.{c}").alias(c) for c in [*named, *FIELDS]],
        F.when(F.col("d").isNull(), "structured").when(F.col("s").isNull(), "deep").otherwise("both").alias("found_by"),
        F.array_compact(F.array(*filled)).alias("from_deep"),
    )


def comparable_listings(priced: DataFrame, k: int = 5) -> DataFrame:
    """What each listing with an area should cost, judged by the ``k`` others of its city closest in area.

    Listings of one area have the same neighbours but for themselves, so these are sought once per distinct area. Areas are
    numbered in order within short steps, and an area's neighbours are ``k`` numbers away at most.
    """
    city, area = "city_id", "area_sqft"
    rows = priced.where(F.col(area) > 0)
    # Of one area, only the first URLs can be among anyone's closest.
    by_url = Window.partitionBy(city, area).orderBy("url")
    first = rows.where("price_per_sqft IS NOT NULL").withColumn("place", F.row_number().over(by_url)).where(F.col("place") <= k + 1)
    homes = first.groupBy(city, area).agg(F.collect_list(F.struct("url", F.col("price_per_sqft").alias("rate"))).alias("homes"))
    areas = rows.select(city, area).distinct().join(homes, [city, area], "left").withColumn("step", F.floor(F.log2(area) * 64))
    has = F.col("homes").isNotNull().cast("int")
    sizes = areas.groupBy(city, "step").agg(F.sum(has).alias("n"))
    before = F.sum("n").over(Window.partitionBy(city).orderBy("step").rowsBetween(Window.unboundedPreceding, -1))
    upto = F.sum(has).over(Window.partitionBy(city, "step").orderBy(area).rowsBetween(Window.unboundedPreceding, 0))
    numbered = areas.withColumn("upto", upto).join(sizes.select(city, "step", F.coalesce(before, F.lit(0)).alias("before")), [city, "step"])
    numbered = cut_lineage(numbered.select(city, area, "homes", (F.col("before") + F.col("upto")).alias("at")))
    wanted = numbered.select(city, area, F.explode(F.sequence(F.col("at") - k, F.col("at") + k)).alias("at"))
    others = numbered.where("homes IS NOT NULL").select(city, "at", F.col(area).alias("other"), F.explode("homes").alias("home"))
    gap = F.abs(F.col("other") - F.col(area)).alias("gap")
    near = wanted.join(others, [city, "at"]).groupBy(city, area).agg(F.array_sort(F.collect_list(F.struct(gap, "home.url", "home.rate"))).alias("near"))
    found = rows.join(near.withColumn("near", F.slice("near", 1, k + 1)), [city, area], "left")
    own = F.slice(F.filter(F.coalesce("near", F.array().cast(near.schema["near"].dataType)), lambda h: h["url"] != F.col("url")), 1, k)
    found = found.withColumn("near", own).withColumn("rates", F.array_sort("near.rate"))
    n = F.size("rates")
    middle = (F.get("rates", F.floor((n - 1) / 2).cast("int")) + F.get("rates", F.floor(n / 2).cast("int"))) / 2
    found = found.withColumn("estimate_inr", F.when(n > 0, middle * F.col(area)))
    ratio = F.when(F.col("estimate_inr") != 0, F.col("price_inr") / F.col("estimate_inr"))
    return found.select(city, "url", area, "price_inr", F.col("near.url").alias("comparables"), "estimate_inr", ratio.alias("ratio"))


def city_price_trend(history: DataFrame) -> DataFrame:
    """Asking prices of each city at every month's end, from the versions of :func:`~parcelflow.operators.archive.listing_history`.

    A listing keeps its values until a later version. ``price_ratio`` compares only listings priced at both months' ends.
    """
    key = ["city_id", "url"]
    month = F.trunc("valid_from", "month").alias("month")
    last = history.agg(F.max(month)).first()[0]
    states = history.groupBy(*key, month).agg(F.max_by("price", "version").alias("price"))
    states = states.select(*key, "month", _scaled("price", PRICE_RE, RUPEES).alias("value"))
    in_time = Window.partitionBy(*key).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_time), -1), F.lit(last).cast("date"))
    monthly = states.withColumn("until", until).select(*key, F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"), "value")
    monthly = cut_lineage(monthly.withColumn("before", F.lag("value").over(in_time)))
    figures = monthly.groupBy("city_id", "month").agg(
        F.count("*").alias("listings"),
        F.count("value").alias("priced"),
        F.avg(F.when(F.col("before") > 0, F.col("value") / F.col("before"))).alias("price_ratio"),
    )
    middle = medians(monthly, ["city_id", "month"]).withColumnRenamed("median", "median_price_inr")
    return figures.join(middle, ["city_id", "month"], "left").select("city_id", "month", "listings", "priced", "median_price_inr", "price_ratio")
