"""The card crawl job: result cards of card-view search pages, no detail pages.

Each price element on a search page leads to its card (the nearest enclosing ``div`` that
holds a link). Cards longer than 50 characters are kept once per page; their lines are
classified, first match wins, and folded into one record per card that has a price.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.config import CrawlConfig
from parcelflow.functions.pagepass import page_pass
from parcelflow.functions.text import ustrip
from parcelflow.operators.captures import latest_by_url
from parcelflow.operators.common import bounded_broadcast, cut_lineage, dense_positions
from parcelflow.operators.frontier import city_dimension, search_frontier
from parcelflow.sources.tables import with_capture_defaults

MIN_CARD_CHARS = 50

# Line classes, tested in this order; a line takes the first class it matches.
PRICE_MARKS = ("₹", "Cr", "Lac")
LOCATION_MARKS = ("BHK", "Apartment", "House", "Villa")
SIZE_UNITS = ("sq.ft", "sqft", "sq.m", "sq.yd")  # any case
SIZE_LABELS = ("Built-up", "Carpet Area")  # the value is on the next line
CONTACT_MARKS = ("Dealer", "Agent", "Owner", "Builder")


def _any(c: Column, marks, lower: bool = False) -> Column:
    c = F.lower(c) if lower else c
    cond = F.lit(False)
    for m in marks:
        cond = cond | c.contains(m)
    return cond


def line_class(line: Column) -> Column:
    return (
        F.when(_any(line, PRICE_MARKS), "price")
        .when(_any(line, LOCATION_MARKS), "location")
        .when(_any(line, SIZE_UNITS, lower=True), "size")
        .when(_any(line, SIZE_LABELS), "size_label")
        .when(_any(line, CONTACT_MARKS), "contact")
    )


def card_lines(text: Column) -> Column:
    """Card text split on newlines only, stripped, blanks dropped."""
    return F.filter(F.transform(F.split(text, "\n"), lambda s: ustrip(s)), lambda s: s != "")


def card_fields_of(lines: Column) -> Column:
    """Fold classified lines of one card into (price, location, size, contact)."""
    classes = F.transform(lines, lambda s: line_class(s))
    idx = F.sequence(F.lit(0), F.size(lines) - 1)

    def first_of(kind: str) -> Column:
        hits = F.filter(idx, lambda i: F.get(classes, i) == kind)
        return F.get(lines, F.get(hits, 0))

    sizes = F.filter(
        F.transform(
            idx,
            lambda i: F.when(F.get(classes, i) == "size", F.get(lines, i)).when(
                F.get(classes, i) == "size_label", F.get(lines, i + 1)
            ),
        ),
        lambda v: v.isNotNull(),
    )
    return F.when(
        F.size(lines) > 0,
        F.struct(
            first_of("price").alias("price"),
            first_of("location").alias("location"),
            F.get(F.reverse(sizes), 0).alias("size"),
            first_of("contact").alias("contact"),
        ),
    )


def parse_cards(captures: DataFrame) -> DataFrame:
    caps = with_capture_defaults(captures).filter(F.col("url").isNotNull())
    caps = caps.withColumn("empty_html", F.coalesce(F.col("html") == "", F.lit(True)))
    return page_pass(caps, ["cards"], keep=["page_id", "url", "fetched_at", "empty_html"])


def price_cards(captures: DataFrame) -> DataFrame:
    """(page_id, card_pos, card_text): the card around each price element, in page order."""
    parsed = parse_cards(captures)
    return parsed.select("page_id", F.posexplode("cards").alias("card_pos", "card_text")).select(
        "page_id", F.col("card_pos").cast("int"), "card_text"
    )


def distinct_cards(cards: DataFrame) -> DataFrame:
    """Cards longer than 50 characters, first occurrence per (page, text)."""
    return (
        cards.filter(F.length("card_text") > MIN_CARD_CHARS)
        .groupBy("page_id", "card_text")
        .agg(F.min("card_pos").alias("card_pos"))
        .select("page_id", "card_pos", "card_text")
    )


def card_line_classes(cards: DataFrame) -> DataFrame:
    lines = cards.select("page_id", "card_pos", F.posexplode(card_lines(F.col("card_text"))).alias("line_no", "line"))
    return lines.select(
        "page_id", "card_pos", F.col("line_no").cast("int"), "line", line_class(F.col("line")).alias("class")
    )


class CardRun:
    def __init__(self, cities: DataFrame, captures: DataFrame, conf: CrawlConfig):
        self.cities = cities
        self.captures = captures
        self.conf = conf

    @cached_property
    def dimension(self) -> DataFrame:
        return city_dimension(self.cities)

    @cached_property
    def frontier(self) -> DataFrame:
        return search_frontier(self.cities, self.conf, ["cards"]).drop("profile")

    @cached_property
    def pages(self) -> DataFrame:
        """Card-view search pages: each frontier URL with its latest capture's cards."""
        front = bounded_broadcast(self.frontier)
        # Only card-view search pages are parsed: the frontier is small (cities x pages),
        # so a broadcast semi-join drops every other capture before the page pass.
        wanted = self.captures.join(front.select("url"), "url", "left_semi")
        parsed = parse_cards(wanted)
        latest = latest_by_url(
            parsed, ["page_id", "fetched_at", "empty_html", "price_elements", "cards", "loose_prices"]
        )
        return cut_lineage(front.join(latest, "url", "inner"))

    @cached_property
    def cards(self) -> DataFrame:
        exploded = self.pages.select(
            "city_id", "page_no", "page_id", F.posexplode("cards").alias("card_pos", "card_text")
        )
        kept = distinct_cards(exploded.select("page_id", "card_pos", "card_text"))
        keys = self.pages.select("city_id", "page_no", "page_id")
        return keys.join(kept, "page_id", "inner")

    @cached_property
    def card_fields(self) -> DataFrame:
        folded = self.cards.select(
            "city_id", "page_no", "page_id", "card_pos", card_fields_of(card_lines(F.col("card_text"))).alias("f")
        )
        return folded.select("city_id", "page_no", "page_id", "card_pos", "f.*").filter(
            F.col("price").isNotNull()
        )

    @cached_property
    def listings(self) -> DataFrame:
        positioned = dense_positions(self.card_fields, ["city_id"], "page_no", ["card_pos"], "pos")
        dim = bounded_broadcast(self.dimension.select("city_id", F.col("card_name").alias("city")))
        return positioned.join(dim, "city_id", "inner").select(
            "city_id", "city", "page_no", "pos", "page_id", "card_pos", "price", "location", "size", "contact"
        )

    @cached_property
    def counts(self) -> DataFrame:
        """Rows of (``city_id``, ``page_no``, ``stage``, ``n``); a count may be 0.

        Per captured page ``price_elements`` and ``distinct_cards``, per city with such a page
        ``records``, whose ``page_no`` is NULL.
        """
        long_cards = F.filter("cards", lambda c: F.length(c) > MIN_CARD_CHARS)
        pages = self.pages.select(
            "city_id",
            "page_no",
            F.coalesce("price_elements", F.lit(0)).cast("long").alias("price_elements"),
            F.coalesce(F.size(F.array_distinct(long_cards)), F.lit(0)).cast("long").alias("distinct_cards"),
        )
        per_page = pages.unpivot(["city_id", "page_no"], ["price_elements", "distinct_cards"], "stage", "n")
        found = self.card_fields.groupBy("city_id").agg(F.count("*").alias("found"))
        records = pages.select("city_id").distinct().join(found, "city_id", "left")
        return per_page.unionByName(
            records.select(
                "city_id",
                F.lit(None).cast(pages.schema["page_no"].dataType).alias("page_no"),
                F.lit("records").alias("stage"),
                F.coalesce("found", F.lit(0)).cast("long").alias("n"),
            )
        )

    @cached_property
    def rejects(self) -> DataFrame:
        """Rows of (``city_id``, ``page_no``, ``url``, ``stage``, ``reason``, ``card_text``).

        Every requested page number has either listing rows or one ``search`` row here.
        """
        no_text = F.lit(None).cast("string")
        cities = self.cities.filter(F.coalesce(F.col("max_pages") < 1, F.lit(True))).select(
            "city_id",
            F.lit(None).cast("int").alias("page_no"),
            no_text.alias("url"),
            F.lit("city").alias("stage"),
            F.lit("bad_max_pages").alias("reason"),
            no_text.alias("card_text"),
        )
        used = self.card_fields.select("city_id", "page_no").distinct()
        seen = self.pages.select("city_id", "page_no", "empty_html")
        searches = (
            self.frontier.join(used, ["city_id", "page_no"], "left_anti")
            .join(seen, ["city_id", "page_no"], "left")
            .select(
                "city_id",
                F.col("page_no").cast("int").alias("page_no"),
                "url",
                F.lit("search").alias("stage"),
                F.when(F.col("empty_html").isNull(), "no_capture")
                .when(F.col("empty_html"), "empty_html")
                .otherwise("no_cards")
                .alias("reason"),
                no_text.alias("card_text"),
            )
        )
        short = F.filter("cards", lambda c: F.length(c) <= MIN_CARD_CHARS)
        named = lambda texts, reason: F.transform(
            F.array_distinct(F.coalesce(texts, F.array().cast("array<string>"))),
            lambda t: F.struct(F.lit(reason).alias("reason"), t.alias("card_text")),
        )
        cards = self.pages.select(
            "city_id",
            F.col("page_no").cast("int").alias("page_no"),
            "url",
            F.lit("card").alias("stage"),
            F.explode(F.concat(named(short, "too_short"), named(F.col("loose_prices"), "no_container"))).alias("c"),
        )
        return cities.unionByName(searches).unionByName(cards.select("city_id", "page_no", "url", "stage", "c.*"))
