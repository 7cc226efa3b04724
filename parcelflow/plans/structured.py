"""The structured crawl job: JSON-LD first, page text as the fallback.

cities ─ city_dimension ─ search_frontier ─┐
captures ─ page pass ─ per-capture fields ─ latest per URL ─┬─ search pages ─ links ─ distinct links ─┐
                                                            └──────────────── detail fields ────────── join ─ listings

Each capture is parsed once, in the task that scanned it, into narrow columns: its links
and its listing fields. Only those cross the network; raw HTML never does.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.config import CrawlConfig
from parcelflow.functions import fields
from parcelflow.functions.pagepass import page_pass
from parcelflow.functions.text import lines_of
from parcelflow.operators.captures import latest_by_url, usable
from parcelflow.operators.common import bounded_broadcast, cut_lineage, dense_positions
from parcelflow.operators.frontier import city_dimension, search_frontier
from parcelflow.operators.pages import bad_entry_count, link_name, links_all
from parcelflow.sources.tables import with_capture_defaults

LISTING_COLUMNS = [
    "city_id", "city", "city_slug", "page_no", "pos", "url", "price", "location", "size", "contact",
]


# Columns the structured rules need from a capture before the page pass, and keep after it.
STRUCTURED_KEEP = ["status", "usable", "empty_html", "title_flags", "body_flags"]


def structured_inputs() -> dict:
    """Pre-pass columns over defaulted captures: fetch outcome and verdict phrase flags.

    The captured title and body text are reduced to phrase flags here, so they never
    travel through the Python step.
    """
    return {
        "usable": usable(),
        "empty_html": F.coalesce(F.col("html") == "", F.lit(True)),
        "title_flags": fields.phrase_flags("title"),
        "body_flags": fields.phrase_flags("body_text"),
    }


def structured_fields_of(parsed: DataFrame, keep: list[str] | None = None, prefix: str = "") -> DataFrame:
    """Structured links and listing fields from page-pass output, for usable pages only.

    ``parsed`` holds ``page_id``, ``url``, ``fetched_at``, :data:`STRUCTURED_KEEP` and the
    pass outputs ``objects``, ``node_text`` and ``title_html``. ``keep`` names further
    columns to carry through; ``prefix`` is put before every structured output column.
    """
    keep = list(keep or [])
    ok = F.col("usable")
    verdict = fields.verdict_from_flags(
        F.coalesce("title_flags", fields.phrase_flags("title_html")),
        F.coalesce("body_flags", fields.phrase_flags("node_text")),
        "detail",
    )
    objects = F.when(ok, F.col("objects"))
    # Lines and property objects are computed once here and read by several rules below.
    staged = parsed.select(
        "page_id",
        "url",
        "fetched_at",
        *keep,
        *[F.col(c).alias(prefix + c) for c in ("status", "usable", "empty_html")],
        F.when(ok, verdict).alias(prefix + "verdict"),
        links_all(objects).alias(prefix + "links"),
        bad_entry_count(objects).alias(prefix + "bad_entries"),
        fields.property_objects(objects).alias("_props"),
        lines_of(F.when(ok, F.col("node_text"))).alias("_lines"),
    )
    return staged.select(
        "page_id",
        "url",
        "fetched_at",
        *keep,
        *[prefix + c for c in ("status", "usable", "empty_html", "verdict", "links", "bad_entries")],
        F.coalesce(fields.offer_price("_props"), fields.text_price("_lines")).alias(prefix + "price"),
        fields.address_location("_props").alias(prefix + "jsonld_location"),
        F.coalesce(fields.structured_size("_props"), fields.keyword_size("_lines")).alias(prefix + "size"),
        fields.keyword_contact("_lines").alias(prefix + "contact"),
    )


def structured_page_fields(captures: DataFrame) -> DataFrame:
    """Per capture: fetch outcome, structured links and listing fields (narrow columns).

    Unusable captures (status other than 200 or empty HTML) are not parsed, and the HTML
    title is extracted only for usable pages without a captured title.
    """
    caps = with_capture_defaults(captures).filter(F.col("url").isNotNull())
    pre = caps.select(
        "page_id",
        "url",
        "fetched_at",
        "status",
        *[c.alias(n) for n, c in structured_inputs().items()],
        F.when(usable(), F.col("html")).alias("html"),
    ).withColumn("needs_title", F.col("usable") & F.col("title_flags").isNull())
    parsed = page_pass(
        pre,
        ["jsonld", "node_text", "title_html"],
        keep=["page_id", "url", "fetched_at", *STRUCTURED_KEEP],
        only_where={"title_html": "needs_title"},
    )
    return structured_fields_of(parsed)


class StructuredRun:
    """Lazily built stages of one structured crawl over ``cities`` and ``captures``."""

    def __init__(self, cities: DataFrame, captures: DataFrame, conf: CrawlConfig, latest: DataFrame | None = None):
        self.cities = cities
        self.captures = captures
        self.conf = conf
        if latest is not None:
            self.latest = latest

    @cached_property
    def dimension(self) -> DataFrame:
        return city_dimension(self.cities)

    @cached_property
    def frontier(self) -> DataFrame:
        return search_frontier(self.cities, self.conf, ["structured"]).drop("profile")

    @cached_property
    def latest(self) -> DataFrame:
        """One row per captured URL: the latest capture's outcome, links and fields.

        A job that runs several profiles over the same captures may pass this table in,
        parsed once for all of them.
        """
        per_capture = structured_page_fields(self.captures)
        cols = [c for c in per_capture.columns if c != "url"]
        return cut_lineage(latest_by_url(per_capture, cols))

    @cached_property
    def search_pages(self) -> DataFrame:
        """Each frontier URL with its latest capture (left join: uncaptured pages stay)."""
        found = self.latest.join(bounded_broadcast(self.frontier.select("url").distinct()), "url", "left_semi")
        return self.frontier.join(found, "url", "left")

    @cached_property
    def used_pages(self) -> DataFrame:
        return self.search_pages.filter(F.coalesce(F.col("usable"), F.lit(False)))

    @cached_property
    def links(self) -> DataFrame:
        """All links of used search pages, before deduplication."""
        return self.used_pages.select(
            "city_id", "page_no", F.posexplode("links").alias("link_pos", "l")
        ).select(
            "city_id",
            "page_no",
            F.col("link_pos").cast("int").alias("link_pos"),
            F.col("l.name").alias("name"),
            F.col("l.url").alias("url"),
        )

    @cached_property
    def distinct_links(self) -> DataFrame:
        """First occurrence of each URL per city by (page_no, link_pos), with its name."""
        first = F.min_by(
            F.struct("page_no", "link_pos", "name"), F.struct("page_no", "link_pos")
        )
        return (
            self.links.groupBy("city_id", "url")
            .agg(first.alias("f"))
            .select("city_id", "url", "f.page_no", "f.link_pos", "f.name")
        )

    @cached_property
    def link_details(self) -> DataFrame:
        """Distinct links joined to their latest capture; unusable detail pages give no row."""
        detail = self.latest.filter("usable").select(
            "url", "page_id", "fetched_at", "price", "jsonld_location", "size", "contact"
        )
        positioned = dense_positions(
            self.distinct_links, ["city_id"], "page_no", ["link_pos"], "pos"
        )
        return positioned.join(detail, "url", "inner")

    @cached_property
    def listings(self) -> DataFrame:
        """One listing per distinct link with a usable detail page (NULL marks a gap)."""
        dim = bounded_broadcast(
            self.dimension.select("city_id", F.col("name").alias("city"), F.col("slug").alias("city_slug"))
        )
        return self.link_details.join(dim, "city_id", "inner").select(
            "city_id",
            "city",
            "city_slug",
            "page_no",
            "pos",
            "url",
            "price",
            F.coalesce("jsonld_location", link_name("name")).alias("location"),
            "size",
            "contact",
            "page_id",
            "fetched_at",
        )
