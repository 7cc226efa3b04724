"""The deep crawl job: two search templates, page verdicts and labelled text fields.

Search pages are judged from their text (status codes are not read): a blocked or absent
first template abandons the page number, a rejected or missing one falls back to the
second template. Links come from the first JSON-LD ItemList that yields one, else from
marked anchors. Each listing's fields come from labelled lines of its detail page text.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.config import FIELDS, LINK_MARKERS, MISSING, CrawlConfig
from parcelflow.functions import fields
from parcelflow.functions.pagepass import page_pass
from parcelflow.functions.text import bound, lines_of
from parcelflow.operators.captures import latest_by_url
from parcelflow.operators.common import (
    BROADCAST_MAX_BYTES,
    bounded_broadcast,
    cut_lineage,
    data_bytes,
    dense_positions,
)
from parcelflow.operators.frontier import city_dimension, search_frontier
from parcelflow.operators.pages import fallback_links, link_name
from parcelflow.sources.tables import with_capture_defaults

VERDICTS = ("ok", "blocked", "rejected", "missing", "failed")


def _text_fields(text: str) -> F.Column:
    return bound(
        lines_of(text),
        lambda lines: F.struct(
            fields.text_price(lines).alias("price"),
            fields.labelled_size(lines, text).alias("size"),
            fields.labelled_contact(lines).alias("contact"),
        ),
    )


# Columns the deep rules need from a capture before the page pass, and keep after it.
DEEP_KEEP = ["title_flags", "body_flags", "body_fields"]


def deep_inputs() -> dict:
    """Pre-pass columns over defaulted captures.

    The deep profile reads the captured body text, and the page's text nodes only when no
    body text was captured. So its text rules run on the body text here, before the Python
    step, and only their narrow results travel through it; ``needs_node_text`` and
    ``needs_title`` mark the pages whose text nodes or HTML title must be extracted.
    """
    has_body = F.col("body_text").isNotNull()
    return {
        "needs_node_text": ~has_body,
        "needs_title": F.col("title").isNull(),
        "title_flags": fields.phrase_flags("title"),
        "body_flags": fields.phrase_flags("body_text"),
        "body_fields": F.when(has_body, _text_fields("body_text")),
    }


def deep_fields_of(
    parsed: DataFrame, keep: list[str] | None = None, prefix: str = "", markers=LINK_MARKERS
) -> DataFrame:
    """Verdicts, fallback links and labelled fields from page-pass output.

    ``parsed`` holds ``page_id``, ``url``, ``fetched_at``, :data:`DEEP_KEEP` and the pass
    outputs ``title_html``, ``node_text``, ``objects`` and ``anchors``.
    """
    keep = list(keep or [])
    title_flags = F.coalesce("title_flags", fields.phrase_flags("title_html"))
    text_flags = F.coalesce("body_flags", fields.phrase_flags("node_text"))
    staged = parsed.select(
        "page_id",
        "url",
        "fetched_at",
        *keep,
        fields.verdict_from_flags(title_flags, text_flags, "search").alias(prefix + "search_verdict"),
        fields.verdict_from_flags(title_flags, text_flags, "detail").alias(prefix + "detail_verdict"),
        fallback_links(markers=markers).alias(prefix + "found"),
        "body_fields",
        # Text nodes count only where no body text was captured.
        F.when(F.col("body_fields").isNull(), F.col("node_text")).alias("_node_text"),
    )
    text = F.coalesce("body_fields", _text_fields("_node_text"))
    outs = [prefix + c for c in ("search_verdict", "detail_verdict", "found")]
    return staged.select("page_id", "url", "fetched_at", *keep, *outs, text.alias("_t")).select(
        "page_id",
        "url",
        "fetched_at",
        *keep,
        *outs,
        *[F.col(f"_t.{c}").alias(prefix + c) for c in ("price", "size", "contact")],
    )


def deep_page_fields(captures: DataFrame, markers=LINK_MARKERS) -> DataFrame:
    """Per capture: search and detail verdicts, fallback links and labelled fields."""
    caps = with_capture_defaults(captures).filter(F.col("url").isNotNull())
    pre = caps.select(
        "page_id", "url", "fetched_at", "final_url", "html", *[c.alias(n) for n, c in deep_inputs().items()]
    )
    parsed = page_pass(
        pre,
        ["title_html", "node_text", "jsonld", "anchors"],
        keep=["page_id", "url", "fetched_at", *DEEP_KEEP],
        base_col="final_url",
        only_where={"node_text": "needs_node_text", "title_html": "needs_title"},
    )
    return deep_fields_of(parsed, markers=markers)


class DeepRun:
    """Lazily built stages of one deep crawl over ``cities`` and ``captures``."""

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
        return search_frontier(self.cities, self.conf, ["deep"]).drop("profile")

    @cached_property
    def latest(self) -> DataFrame:
        per_capture = deep_page_fields(self.captures, self.conf.link_markers)
        cols = [c for c in per_capture.columns if c != "url"]
        return cut_lineage(latest_by_url(per_capture, cols))

    @cached_property
    def resolved_pages(self) -> DataFrame:
        """Per (city_id, page_no): the template used and the verdict, with its links."""
        found = self.latest.select("url", "page_id", "search_verdict", "found").join(
            bounded_broadcast(self.frontier.select("url").distinct()), "url", "left_semi"
        )
        tried = self.frontier.join(found, "url", "left")
        attempt = F.struct(
            F.col("url"),
            F.col("page_id"),
            F.coalesce(F.col("search_verdict"), F.lit("failed")).alias("verdict"),
            F.col("found.links").alias("links"),
        )
        by_page = tried.groupBy("city_id", "page_no").agg(
            F.first(F.when(F.col("template_rank") == 1, attempt), ignorenulls=True).alias("r1"),
            F.first(F.when(F.col("template_rank") == 2, attempt), ignorenulls=True).alias("r2"),
        )
        go_on = F.col("r1.verdict").isin("rejected", "missing") & F.col("r2").isNotNull()
        chosen = F.when(go_on, F.col("r2")).otherwise(F.col("r1"))
        rank = F.when(go_on, F.lit(2)).otherwise(F.lit(1)).cast("int")
        return by_page.select(
            "city_id",
            F.col("page_no").cast("int").alias("page_no"),
            F.when(chosen["verdict"] == "ok", chosen["page_id"]).alias("page_id"),
            rank.alias("template_rank"),
            chosen["url"].alias("url"),
            chosen["verdict"].alias("verdict"),
            F.when(chosen["verdict"] == "ok", chosen["links"]).alias("links"),
        )

    @cached_property
    def links(self) -> DataFrame:
        return self.resolved_pages.filter(F.col("verdict") == "ok").select(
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
        first = F.min_by(F.struct("page_no", "link_pos", "name"), F.struct("page_no", "link_pos"))
        kept = (
            self.links.groupBy("city_id", "url")
            .agg(first.alias("f"))
            .select("city_id", "url", "f.page_no", "f.link_pos", "f.name")
        )
        return dense_positions(kept, ["city_id"], "page_no", ["link_pos"], "pos")

    @cached_property
    def link_verdicts(self) -> DataFrame:
        """Each distinct link with its detail capture's verdict, or 'absent'."""
        detail = self.latest.select(
            "url", "page_id", "fetched_at", "detail_verdict", "price", "size", "contact"
        )
        return self.distinct_links.join(detail, "url", "left").withColumn(
            "verdict", F.coalesce("detail_verdict", F.lit("absent"))
        )

    @cached_property
    def listings(self) -> DataFrame:
        dim = bounded_broadcast(
            self.dimension.select("city_id", F.col("name").alias("city"), F.col("slug").alias("city_slug"))
        )
        return (
            self.link_verdicts.filter(F.col("verdict") == "ok")
            .join(dim, "city_id", "inner")
            .select(
                "city_id",
                "city",
                "city_slug",
                "page_no",
                "pos",
                "url",
                "price",
                link_name("name").alias("location"),
                "size",
                "contact",
                "page_id",
                "fetched_at",
            )
        )


def search_coverage(run: DeepRun) -> DataFrame:
    pages = run.resolved_pages
    counts = pages.groupBy("city_id").agg(
        *[F.count_if(F.col("verdict") == v).alias(v) for v in VERDICTS],
        F.count_if((F.col("verdict") == "ok") & (F.col("template_rank") == 2)).alias("fallback"),
    )
    valid = run.dimension.filter("valid_deep").select(
        "city_id", F.col("max_pages").cast("bigint").alias("requested")
    )
    out = valid.join(counts, "city_id", "left")
    return out.select(
        "city_id",
        "requested",
        *[F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias(v) for v in VERDICTS],
        F.coalesce(F.col("fallback"), F.lit(0)).cast("bigint").alias("fallback"),
    )


def running_total(run: DeepRun) -> DataFrame:
    ok_pages = run.resolved_pages.filter(F.col("verdict") == "ok").select("city_id", "page_no")
    added = run.listings.groupBy("city_id", "page_no").agg(F.count(F.lit(1)).alias("added"))
    per_page = ok_pages.join(added, ["city_id", "page_no"], "left").select(
        "city_id", "page_no", F.coalesce("added", F.lit(0)).cast("bigint").alias("added")
    )
    w = Window.partitionBy("city_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, 0)
    return per_page.withColumn("so_far", F.sum("added").over(w).cast("bigint"))


def detail_verdicts_by_city(run: DeepRun) -> DataFrame:
    counts = run.link_verdicts.groupBy("city_id", "verdict").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("city_id")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def missing_counts(listings: DataFrame) -> DataFrame:
    """Per city and field: how many listing rows lack a value (NULL or 'N/A')."""
    aggs = [F.count(F.lit(1)).alias("total")]
    for f in FIELDS:
        aggs.append(F.count_if(F.col(f).isNull() | (F.col(f) == MISSING)).alias(f"m_{f}"))
    per_city = listings.groupBy("city_id").agg(*aggs)
    stacked = per_city.select(
        "city_id",
        "total",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"m_{f}").alias("missing")) for f in FIELDS])
        ).alias("m"),
    )
    return stacked.select(
        "city_id", F.col("m.field").alias("field"), F.col("m.missing").cast("bigint").alias("missing"),
        F.col("total").cast("bigint").alias("total"),
    )


def unseen(links: DataFrame, seen: DataFrame) -> DataFrame:
    """Links whose (city_id, url) no earlier run attempted (exact URL match)."""
    tried = seen.filter(F.col("url").isNotNull()).select("city_id", "url").distinct()
    return links.join(tried, ["city_id", "url"], "left_anti")


def unseen_run(found: DeepRun, captures: DataFrame, seen: DataFrame) -> DeepRun:
    """A run over the links of ``found`` that no earlier run attempted, which parses their pages alone.

    ``found`` needs no captures but search pages. Where the new links are too many to broadcast,
    every page is parsed, which costs less than sending the pages' HTML to a join.
    """
    fresh = cut_lineage(unseen(found.distinct_links, seen))
    urls = fresh.select("url").distinct()
    if data_bytes(urls) <= BROADCAST_MAX_BYTES:
        captures = captures.join(F.broadcast(urls), "url", "left_semi")
    run = DeepRun(found.cities, captures, found.conf)
    run.distinct_links, run.resolved_pages = fresh, found.resolved_pages
    return run


def seen_update(run: DeepRun, seen: DataFrame) -> DataFrame:
    """Earlier seen URLs plus every distinct link this run attempted, one row per pair."""
    earlier = seen.filter(F.col("url").isNotNull()).select("city_id", "url")
    attempted = run.distinct_links.select("city_id", "url")
    return earlier.unionByName(attempted).distinct()


def deep_rejects(run: DeepRun) -> DataFrame:
    """Everything the deep crawl passed over: cities, abandoned page numbers, skipped listings.

    stage 'city' (url NULL): empty_slug or bad_max_pages. stage 'search': the page number's
    reported template URL with its verdict (blocked, failed, rejected or missing). stage
    'detail': a distinct link whose detail page was blocked, missing or absent.
    """
    city_rows = run.dimension.select(
        "city_id",
        F.lit(None).cast("string").alias("url"),
        F.lit("city").alias("stage"),
        F.when(F.col("slug") == "", "empty_slug")
        .when(F.coalesce(F.col("max_pages") < 1, F.lit(True)), "bad_max_pages")
        .alias("reason"),
    ).filter(F.col("reason").isNotNull())
    search_rows = run.resolved_pages.filter(F.col("verdict") != "ok").select(
        "city_id", "url", F.lit("search").alias("stage"), F.col("verdict").alias("reason")
    )
    detail_rows = run.link_verdicts.filter(F.col("verdict") != "ok").select(
        "city_id", "url", F.lit("detail").alias("stage"), F.col("verdict").alias("reason")
    )
    return city_rows.unionByName(search_rows).unionByName(detail_rows)
