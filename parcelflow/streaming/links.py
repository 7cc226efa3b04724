"""Link discovery and the structured crawl over captures that arrive as a stream.

Search pages and detail pages arrive in any order. New link keys are deduplicated in
streaming state, so each (city, URL) is emitted once however often it is listed. Listings
need both a link and a usable detail page: a join of the two streams holds whichever half
came first in state until the other arrives, then emits the row once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.config import CrawlConfig
from parcelflow.functions.pagepass import page_pass
from parcelflow.functions.text import nullif_empty
from parcelflow.operators.captures import usable_condition
from parcelflow.operators.common import BROADCAST_MAX_BYTES, data_bytes
from parcelflow.operators.frontier import search_frontier
from parcelflow.operators.pages import links_all
from parcelflow.plans.structured import structured_page_fields
from parcelflow.sources.tables import with_capture_defaults

LINK_KEY_SCHEMA = "city_id bigint, url string"
STREAM_LISTING_SCHEMA = (
    "city_id bigint, url string, page_no int, price string, location string, size string, contact string"
)


def listed_links(captures_stream: DataFrame, cities: DataFrame, conf: CrawlConfig) -> DataFrame:
    """Every link of the usable structured search pages, once per city that requested the page."""
    front = search_frontier(cities, conf, ["structured"]).select("url", "city_id", "page_no")
    search = with_capture_defaults(captures_stream).filter(F.col("url").isNotNull() & usable_condition())
    if data_bytes(front) <= BROADCAST_MAX_BYTES:
        front = F.broadcast(front)
        search = search.join(front.select("url"), "url", "left_semi")
    # With more search URLs than that, every page is parsed here: its links are sent to a join, never its HTML.
    parsed = page_pass(search.select("page_id", "url", "fetched_at", "html"), ["jsonld"], keep=["page_id", "url", "fetched_at"])
    links = parsed.select(
        F.col("url").alias("page_url"), "page_id", "fetched_at", F.posexplode(links_all("objects")).alias("link_pos", "l")
    )
    return links.join(front, links["page_url"] == front["url"], "inner").select(
        "city_id", F.col("l.url").alias("url"), "page_no", F.col("l.name").alias("name"), "page_id", "link_pos", "fetched_at"
    )


def new_link_keys(
    captures_stream: DataFrame, cities: DataFrame, conf: CrawlConfig, forget_after: str | None = None
) -> DataFrame:
    """Each (city_id, url) listed on a usable structured search page, emitted once.

    By default every key ever emitted stays in state, so a URL is never emitted twice.
    ``forget_after`` (say ``"30 days"``) bounds the state instead: a key is remembered for
    that long after the capture that listed it, and may be emitted again later.
    """
    mapped = listed_links(captures_stream, cities, conf).select("city_id", "url", "fetched_at")
    if forget_after is None:
        return mapped.dropDuplicates(["city_id", "url"]).select("city_id", "url")
    timed = mapped.withWatermark("fetched_at", forget_after)
    return timed.dropDuplicatesWithinWatermark(["city_id", "url"]).select("city_id", "url")


def first_arrivals(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first row for each of ``keys``, emitted once; of rows that arrive together, the first by ``order``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, most = None, 100_000
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            if held.num_rows >= most:
                held = firsts(held)
                most = max(most, 2 * held.num_rows)
        if held is not None:
            yield from firsts(held).to_batches(max_chunksize=10_000)

    def firsts(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in order])
        numbered = table.select(keys).append_column("_row", pa.array(range(table.num_rows), pa.int64()))
        return table.take(numbered.group_by(keys).aggregate([("_row", "min")])["_row_min"])

    return rows.repartition(*keys).mapInArrow(run, rows.schema).dropDuplicates(keys)


def streamed_listings(captures_stream: DataFrame, cities: DataFrame, conf: CrawlConfig) -> DataFrame:
    """Structured listings emitted as soon as a link and its usable detail page have both arrived."""
    links = listed_links(captures_stream, cities, conf).drop("fetched_at")
    links = first_arrivals(links, ["city_id", "url"], ["page_id", "link_pos"]).select("city_id", "url", "page_no", "name")
    pages = structured_page_fields(captures_stream).filter("usable")
    pages = pages.select(F.col("url").alias("page_url"), "page_id", "price", "jsonld_location", "size", "contact")
    pages = first_arrivals(pages, ["page_url"], ["page_id"])
    return links.join(pages, links["url"] == pages["page_url"], "inner").select(
        "city_id",
        "url",
        "page_no",
        "price",
        F.coalesce(nullif_empty("jsonld_location"), nullif_empty("name")).alias("location"),
        "size",
        "contact",
    )
