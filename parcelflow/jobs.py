"""Named jobs over a folder of crawl tables: each takes (spark, base) and returns a DataFrame.

``base`` is a folder holding ``cities``, ``captures``, ``seen``, ``requests``,
``responses`` and ``listing_archive`` as parquet. The portal host comes from the Spark
setting ``parcelflow.host`` (default: the portal these captures came from).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.config import CrawlConfig
from parcelflow.functions import fields
from parcelflow.operators import archive as archive_ops
from parcelflow.operators import captures as capture_ops
from parcelflow.operators import market, pages, quality, traffic
from parcelflow.operators.common import BROADCAST_MAX_BYTES, bounded_broadcast, cut_lineage, data_bytes, spread_small_scan
from parcelflow.operators.frontier import city_dimension as _city_dimension
from parcelflow.operators.frontier import search_frontier as _search_frontier
from parcelflow.operators.properties import distinct_properties as _distinct_properties
from parcelflow.plans import cards as card_plan
from parcelflow.plans import deep as deep_plan
from parcelflow.plans import runs
from parcelflow.plans.shared import latest_for_profiles
from parcelflow.plans.structured import LISTING_COLUMNS, StructuredRun
from parcelflow.session import configure, state_path
from parcelflow.sinks.files import read_listings_csv, write_listings_csv
from parcelflow.sources.tables import read_table, stream_table, with_capture_defaults
from parcelflow.streaming import captures as stream_captures
from parcelflow.streaming import links as stream_links
from parcelflow.streaming import traffic as stream_traffic
from parcelflow.streaming.captures import read_output
from parcelflow.streaming.runs import append_to_files, finish, job_folder, use_rocksdb_state

PORTAL_HOST = "https://www.gharkhoj.example"


def crawl_config(spark: SparkSession) -> CrawlConfig:
    """The crawl parameters: the portal host from ``parcelflow.host``, default markers and templates."""
    return CrawlConfig(host=spark.conf.get("parcelflow.host", PORTAL_HOST))


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, name)


def page_captures(spark: SparkSession, base: str) -> DataFrame:
    """Captures for jobs that run the page pass, spread over every core when the file is small."""
    return spread_small_scan(_t(spark, base, "captures"), "page_id")


def search_captures(spark: SparkSession, base: str, cities: DataFrame, conf: CrawlConfig, profile: str) -> DataFrame:
    """Captures of a profile's search pages alone, for jobs that read no detail page."""
    wanted, captures = _search_frontier(cities, conf, [profile]).select("url"), page_captures(spark, base)
    if data_bytes(wanted) > BROADCAST_MAX_BYTES:
        # Far fewer pages are captured than can be asked for; their URLs are found without sending HTML to a join.
        wanted = cut_lineage(_t(spark, base, "captures").select("url").join(wanted, "url", "left_semi").distinct())
    return captures.join(bounded_broadcast(wanted), "url", "left_semi")


def structured_run(spark: SparkSession, base: str, search_only: bool = False) -> StructuredRun:
    """The structured crawl's stages over the folder's cities and captures."""
    cities, conf = _t(spark, base, "cities"), crawl_config(spark)
    captures = search_captures(spark, base, cities, conf, "structured") if search_only else page_captures(spark, base)
    return StructuredRun(cities, captures, conf)


def deep_run(spark: SparkSession, base: str, search_only: bool = False) -> deep_plan.DeepRun:
    """The deep crawl's stages over the folder's cities and captures."""
    cities, conf = _t(spark, base, "cities"), crawl_config(spark)
    captures = search_captures(spark, base, cities, conf, "deep") if search_only else page_captures(spark, base)
    return deep_plan.DeepRun(cities, captures, conf)


def card_run(spark: SparkSession, base: str) -> card_plan.CardRun:
    """The card crawl's stages over the folder's cities and captures."""
    return card_plan.CardRun(_t(spark, base, "cities"), page_captures(spark, base), crawl_config(spark))


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder beside the checkpoints, for a job whose caller names none."""
    return state_path(configure(spark), f"{name}-{uuid.uuid4().hex}")


# Cities and frontier -------------------------------------------------------------------


def city_dimension(spark, base):
    """Each requested city's URL slug, display name, card-view name and validity per profile."""
    return _city_dimension(_t(spark, base, "cities")).select(
        "city_id", "slug", "name", "card_name", "valid_deep", "valid_structured"
    )


def search_frontier(spark, base):
    """Every search URL to try: page numbers times each profile's URL templates, in try order."""
    return _search_frontier(_t(spark, base, "cities"), crawl_config(spark))


# Captures --------------------------------------------------------------------------------


def capture_scan(spark, base):
    """Captures with defaults filled, minus rows that lack page_id, url or html or share a page_id."""
    good, _quarantine = capture_ops.capture_scan(_t(spark, base, "captures"))
    return good


def capture_quarantine(spark, base):
    """The captures capture_scan keeps out, with the reason."""
    _good, quarantine = capture_ops.capture_scan(_t(spark, base, "captures"))
    return quarantine


def latest_captures(spark, base):
    """One capture per URL: the latest fetch (ties to the highest page_id), with the capture count."""
    return capture_ops.latest_captures(_t(spark, base, "captures"))


def fetched_ok(spark, base):
    """Captures fetched successfully: status 200 and a non-empty body, whatever the page says."""
    return capture_ops.fetched_ok(_t(spark, base, "captures"))


def refetch_changes(spark, base):
    """URLs captured more than once: first and latest status and time, and whether the HTML changed."""
    return capture_ops.refetch_changes(_t(spark, base, "captures"))


def fetch_volume_by_hour(spark, base):
    """Captures per fetch hour, page kind and status class, late rows counted in their own hour."""
    return capture_ops.fetch_volume_by_hour(_t(spark, base, "captures"))


# Page views --------------------------------------------------------------------------------


def node_text(spark, base):
    """All text nodes of each page, one per line; scripts, styles and comments left out."""
    return pages.node_text(page_captures(spark, base))


def visible_text(spark, base):
    """Each page's title and rendered body text: as captured, else worked out from the markup."""
    return pages.visible_text(page_captures(spark, base))


def text_lines(spark, base):
    """Numbered, stripped, non-blank lines of each page's text, per profile."""
    return pages.text_lines(page_captures(spark, base))


def page_status(spark, base):
    """Detail pages labelled ok, blocked or missing from their title and text."""
    return pages.page_status(page_captures(spark, base), crawl_config(spark).link_markers)


def jsonld_objects(spark, base):
    """JSON-LD objects of every capture in document order, as compact JSON with their @type."""
    return pages.jsonld_objects(page_captures(spark, base))


def property_objects(spark, base):
    """The JSON-LD objects whose @type names a property."""
    return pages.property_objects(page_captures(spark, base))


def itemlist_links_all(spark, base):
    """Structured-profile links: entries of every ItemList on a page, one level deep."""
    return pages.itemlist_links_all(page_captures(spark, base))


def itemlist_links_first(spark, base):
    """Deep-profile links: ListItems of the first ItemList on a page that yields a link."""
    return pages.itemlist_links_first(page_captures(spark, base))


def anchor_links(spark, base):
    """Links from anchors marked as listing links, resolved against the page's final URL."""
    return pages.anchor_links(page_captures(spark, base), crawl_config(spark).link_markers)


def links_with_fallback(spark, base):
    """Deep-profile links per page: JSON-LD links, else marked anchors, distinct within the page."""
    return pages.links_with_fallback(page_captures(spark, base), crawl_config(spark).link_markers)


def jsonld_parse_failures(spark, base):
    """Per capture with JSON-LD: scripts found, how many were not valid JSON, objects kept."""
    return pages.jsonld_report(page_captures(spark, base))


def jsonld_quarantine(spark, base):
    """Captures whose every JSON-LD script is invalid: nothing structured can be read from them."""
    report = pages.jsonld_report(page_captures(spark, base))
    return report.filter(F.col("invalid") == F.col("scripts"))


# Field rules, one page at a time -----------------------------------------------------------


def _lines(spark, base, profiles):
    return pages.page_lines(page_captures(spark, base), profiles)


def text_price(spark, base):
    """Per profile and page: the first text line holding the currency sign."""
    df = _lines(spark, base, ("structured", "deep"))
    return df.select("profile", "page_id", fields.text_price("lines").alias("price")).filter(
        F.col("price").isNotNull()
    )


def keyword_size(spark, base):
    """Structured-profile text size: the first line naming an area unit."""
    df = _lines(spark, base, ("structured",))
    return df.select("page_id", fields.keyword_size("lines").alias("size")).filter(F.col("size").isNotNull())


def keyword_contact(spark, base):
    """Structured-profile text contact: the first line holding a role word, with the line before it."""
    df = _lines(spark, base, ("structured",))
    return df.select("page_id", fields.keyword_contact("lines").alias("contact")).filter(
        F.col("contact").isNotNull()
    )


def labelled_size(spark, base):
    """Deep-profile size: a labelled area line, else a number and unit anywhere in the text."""
    df = _lines(spark, base, ("deep",))
    return df.select("page_id", fields.labelled_size("lines", "text").alias("size")).filter(
        F.col("size").isNotNull()
    )


def labelled_contact(spark, base):
    """Deep-profile contact: the Owner Details block, else a role line with the line before it."""
    df = _lines(spark, base, ("deep",))
    return df.select("page_id", fields.labelled_contact("lines").alias("contact")).filter(
        F.col("contact").isNotNull()
    )


def _objects(spark, base):
    parsed = pages.parse(page_captures(spark, base), ["jsonld"], ["page_id"])
    return parsed.select("page_id", fields.property_objects("objects").alias("props"))


def offer_price(spark, base):
    """Structured price from the offers of property objects; the last valid object wins."""
    return _objects(spark, base).select("page_id", fields.offer_price("props").alias("price")).filter(
        F.col("price").isNotNull()
    )


def address_location(spark, base):
    """Structured location: street and locality of the address; the last valid object wins."""
    return _objects(spark, base).select(
        "page_id", fields.address_location("props").alias("location")
    ).filter(F.col("location").isNotNull())


def structured_size(spark, base):
    """Structured size: the last floor size, else the first size in a description."""
    return _objects(spark, base).select("page_id", fields.structured_size("props").alias("size")).filter(
        F.col("size").isNotNull()
    )


# Structured crawl ----------------------------------------------------------------------------


def distinct_links(spark, base):
    """First occurrence of each listing URL per city across its used search pages, with its name."""
    return structured_run(spark, base, search_only=True).distinct_links.select("city_id", "url", "page_no", "link_pos", "name")


def link_details(spark, base):
    """Each distinct link with its usable latest detail capture; failed pages give no row."""
    return structured_run(spark, base).link_details.select(
        "city_id", "url", "page_no", "link_pos", "name", "page_id"
    )


def merged_fields(spark, base):
    """Per linked detail page, JSON-LD fields with text and link-name fallbacks."""
    run = structured_run(spark, base)
    return run.listings.select("city_id", "url", "page_id", "price", "location", "size", "contact")


def structured_listings(spark, base, out=None):
    """The structured crawl: one listing per distinct discovered URL with a usable detail page.

    Writes the listings as one CSV folder per city, the fill rates and the rejects to ``out``.
    """
    out = out or output_folder(spark, "structured")
    return runs.write_structured_run(structured_run(spark, base), out).select(*LISTING_COLUMNS)


def listing_preview(spark, base):
    """The first five structured listings in discovery order."""
    rows = structured_run(spark, base).listings
    return quality.listing_preview(rows).select(
        "city_id", "page_no", "pos", "url", "price", "location", "size", "contact"
    )


def fill_rates(spark, base):
    """Per city and field of the structured listings: total, missing, filled and fill percentage."""
    return quality.fill_rates(structured_run(spark, base).listings)


def run_counts(spark, base):
    """Structured-run audit counts: links per used search page, distinct links and records per city."""
    return quality.run_counts(structured_run(spark, base))


def crawl_rejects(spark, base):
    """Everything the structured crawl skipped (cities, search and detail pages, bad entries), with reason."""
    return quality.crawl_rejects(structured_run(spark, base))


def deep_rejects(spark, base):
    """Everything the deep crawl passed over (cities, page numbers, listings), with reason."""
    return deep_plan.deep_rejects(deep_run(spark, base))


def recrawl_queue(spark, base):
    """Linked URLs whose latest detail capture is missing, failed, empty, blocked or gone."""
    return quality.recrawl_queue(structured_run(spark, base))


def link_name_variants(spark, base):
    """Listing URLs advertised under more than one name within a city's search pages."""
    return quality.link_name_variants(structured_run(spark, base, search_only=True).links)


def cross_city_urls(spark, base):
    """Listing URLs discovered under more than one city."""
    return quality.cross_city_urls(structured_run(spark, base, search_only=True).distinct_links)


def delisted_urls(spark, base):
    """Archived (city, URL) pairs the current crawl no longer links to."""
    run = structured_run(spark, base, search_only=True)
    return quality.delisted_urls(_t(spark, base, "listing_archive"), run.distinct_links)


# Deep crawl --------------------------------------------------------------------------------


def resolved_search_pages(spark, base):
    """Per deep city and page number: the search capture used, or why none is."""
    return deep_run(spark, base, search_only=True).resolved_pages.select(
        "city_id", "page_no", "page_id", "template_rank", "verdict"
    )


def deep_listings(spark, base, out=None):
    """The deep crawl: one listing per distinct link whose detail page reads as usable.

    Writes the listings as one CSV folder per city, the missing counts and the rejects to ``out``.
    """
    out = out or output_folder(spark, "deep")
    return runs.write_deep_run(deep_run(spark, base), out).select(*LISTING_COLUMNS)


def unseen_links(spark, base):
    """Distinct links whose URL no earlier run attempted for that city."""
    run = structured_run(spark, base, search_only=True)
    return deep_plan.unseen(run.distinct_links, _t(spark, base, "seen")).select(
        "city_id", "url", "page_no", "link_pos", "name"
    )


def deep_incremental_listings(spark, base, seen_root=None, out=None):
    """The deep crawl's listings minus links earlier runs already attempted.

    Writes what a deep crawl writes to ``out`` and the next version of the seen set to ``seen_root``, which begins
    with the folder's ``seen`` table. Running again on the same two folders gives only what is new since.
    """
    out = out or output_folder(spark, "deep-incremental")
    found, seen = deep_run(spark, base, search_only=True), _t(spark, base, "seen")
    rows = runs.resume_deep_run(found, page_captures(spark, base), seen_root or f"{out}/seen", out, first_seen=seen)
    return rows.select("city_id", "page_no", "pos", "url", "price", "location", "size", "contact")


def seen_update(spark, base, seen_root=None):
    """The seen table after a deep run: earlier URLs plus every link this run attempted.

    Writes it as the next version at ``seen_root``, which begins with the folder's ``seen`` table.
    """
    seen_root = seen_root or output_folder(spark, "seen")
    _, seen = runs.current_seen(spark, seen_root, _t(spark, base, "seen"))
    return runs.write_seen(deep_run(spark, base, search_only=True), seen, seen_root)


def detail_verdicts_by_city(spark, base):
    """Per city, how the detail pages of its distinct deep links fared, with shares."""
    return deep_plan.detail_verdicts_by_city(deep_run(spark, base))


def search_coverage(spark, base):
    """Per deep city, requested search pages used, blocked, missing, rejected or never captured."""
    return deep_plan.search_coverage(deep_run(spark, base, search_only=True))


def running_total(spark, base):
    """Deep-run progress: listings extracted up to each used search page of a city."""
    return deep_plan.running_total(deep_run(spark, base))


def missing_counts(spark, base):
    """Per city and field of the deep listings: how many rows lack a value."""
    return deep_plan.missing_counts(deep_run(spark, base).listings)


def _both_listings(spark, base):
    """The structured and the deep crawl's listings, from one page pass."""
    cities, caps, conf = _t(spark, base, "cities"), page_captures(spark, base), crawl_config(spark)
    s_latest, d_latest = latest_for_profiles(caps, conf.link_markers)
    structured = StructuredRun(cities, caps, conf, latest=s_latest)
    deep = deep_plan.DeepRun(cities, caps, conf, latest=d_latest)
    return structured.listings, deep.listings


def profile_disagreement(spark, base):
    """Per listing found by the structured and deep crawls, the fields where they differ."""
    return quality.profile_disagreement(*_both_listings(spark, base))


def consolidated_listings(spark, base):
    """One best row per listing from both detail crawls, with the fields that the deep crawl filled."""
    return market.consolidated_listings(*_both_listings(spark, base))


def priced_listings(spark, base):
    """Structured listings with price in rupees, area in square feet and price per square foot."""
    return market.priced_listings(structured_run(spark, base).listings)


def city_price_summary(spark, base):
    """Per city: listings with a usable price and area, median price and median price per square foot."""
    return market.city_price_summary(priced_listings(spark, base))


def market_cube(spark, base):
    """Listings and mean prices by city, area band and price band, with subtotals over each."""
    return market.market_cube(priced_listings(spark, base))


def comparable_listings(spark, base):
    """What each listing should cost, judged by the five listings of its city closest in area."""
    return market.comparable_listings(priced_listings(spark, base))


def distinct_properties(spark, base):
    """One row per property: listings that advertise the same flat or house under several URLs, brought together."""
    listings, conf = structured_run(spark, base).listings, crawl_config(spark)
    ends = with_capture_defaults(_t(spark, base, "captures")).select("page_id", F.col("final_url").alias("end_url"))
    figures = market.priced_listings(listings).select("city_id", "url", "price_inr", "area_sqft")
    rows = listings.select("city_id", "url", "location", "page_id").join(figures, ["city_id", "url"]).join(ends, "page_id")
    return _distinct_properties(cut_lineage(rows), conf.link_markers)


# Card crawl --------------------------------------------------------------------------------


def price_cards(spark, base):
    """Result cards of search pages: the visible text around each price element."""
    return card_plan.price_cards(page_captures(spark, base))


def distinct_cards(spark, base):
    """Cards longer than 50 characters, once per text within a page."""
    return card_plan.distinct_cards(card_plan.price_cards(page_captures(spark, base)))


def card_line_classes(spark, base):
    """Each card line with at most one field class, first match wins."""
    cards = card_plan.distinct_cards(card_plan.price_cards(page_captures(spark, base)))
    return card_plan.card_line_classes(cards)


def card_fields(spark, base):
    """Cards folded into price, location, size and contact; cards without a price dropped."""
    return card_run(spark, base).card_fields


def card_listings(spark, base, out=None):
    """The card crawl: folded cards of card-view search pages as listing rows.

    Writes the listings as one CSV folder per city, the audit counts and the rejects to ``out``.
    """
    return runs.write_card_run(card_run(spark, base), out or output_folder(spark, "cards")).drop("city_slug")


def card_run_counts(spark, base):
    """Audit counts of the card crawl: price elements and distinct cards per page, records per city."""
    return card_run(spark, base).counts


def card_rejects(spark, base):
    """Cities, search pages and cards that the card crawl passed over, with the reason."""
    return card_run(spark, base).rejects


# Archive -----------------------------------------------------------------------------------


def archive_latest(spark, base):
    """Latest archived row per URL, with how many export runs held it."""
    return archive_ops.archive_latest(_t(spark, base, "listing_archive"))


def archive_fill_trend(spark, base):
    """Per export day and field: share of archived rows with the field filled."""
    return archive_ops.archive_fill_trend(_t(spark, base, "listing_archive"))


def listing_archive_upsert(spark, base, archive_root=None):
    """The archive with the current structured listings merged in, newest values winning.

    Writes it as the next version at ``archive_root``, which begins with the folder's ``listing_archive`` table.
    """
    current, archive = structured_run(spark, base).listings, _t(spark, base, "listing_archive")
    return runs.merge_into_archive(current, archive_root or output_folder(spark, "archive"), first_archive=archive)


def listing_changes(spark, base):
    """Per current listing found in the archive, the fields that changed since its latest row."""
    current = structured_run(spark, base).listings
    return archive_ops.listing_changes(_t(spark, base, "listing_archive"), current)


def listing_history(spark, base):
    """Every listing's versions over the archived exports and the current crawl, with their periods."""
    current = structured_run(spark, base).listings
    return archive_ops.listing_history(_t(spark, base, "listing_archive"), current)


def city_price_trend(spark, base):
    """Each city's listings and asking prices at every month's end, over archived exports and the current crawl."""
    return market.city_price_trend(listing_history(spark, base))


# Traffic -----------------------------------------------------------------------------------


def xhr_requests(spark, base):
    """Logged requests that are data calls (resource type xhr or fetch)."""
    return traffic.xhr_requests(_t(spark, base, "requests"))


def json_responses(spark, base):
    """JSON responses with a body over 200 characters, with a 120-character sample."""
    return traffic.json_responses(_t(spark, base, "responses"))


def request_summary(spark, base):
    """The data-call total, then the first 30 calls with URLs cut to 100 characters."""
    return traffic.request_summary(_t(spark, base, "requests"))


def response_summary(spark, base):
    """The JSON-response total, then the first 25 with URLs cut to 90 characters."""
    return traffic.response_summary(_t(spark, base, "responses"))


def api_endpoint_stats(spark, base):
    """Per data endpoint (URL before '?'): calls, methods and seq range."""
    return traffic.api_endpoint_stats(_t(spark, base, "requests"))


def request_response_pairs(spark, base):
    """Each distinct request with its response's content type and body length, if any."""
    return traffic.request_response_pairs(_t(spark, base, "requests"), _t(spark, base, "responses"))


def page_loads(spark, base):
    """Per page load of the traffic log: its requests, the data endpoints called and the JSON received."""
    return traffic.page_loads(_t(spark, base, "requests"), _t(spark, base, "responses"))


def api_response_fields(spark, base):
    """Which fields each data endpoint returns, with their types and counts."""
    return traffic.api_response_fields(_t(spark, base, "responses"))


def response_content_types(spark, base):
    """Per stored content type: responses, NULL bodies and how many pass the JSON filter."""
    return traffic.response_content_types(_t(spark, base, "responses"))


# Streams -----------------------------------------------------------------------------------
# Each job reads its tables with ``readStream``, runs until the files present are processed
# (``availableNow``), and returns everything its sink holds. Checkpoint and output live in a
# folder of the shared checkpoint folder named for the job and its inputs, so running it
# again resumes: only files that arrived since are read, and nothing is emitted twice.


def new_links_stream(spark, base):
    """New (city, listing URL) keys from captures read as a stream, each emitted once."""
    use_rocksdb_state(spark)
    folder = job_folder(spark, "new_links_stream", base, layout=stream_links.LINK_KEY_SCHEMA)
    keys = stream_links.new_link_keys(
        stream_table(spark, base, "captures"), _t(spark, base, "cities"), crawl_config(spark)
    )
    finish(append_to_files(keys, f"{folder}/out", f"{folder}/checkpoint"))
    return read_output(spark, f"{folder}/out", stream_links.LINK_KEY_SCHEMA)


def structured_listings_stream(spark, base):
    """Structured listings from captures read as a stream, emitted once link and detail page meet."""
    use_rocksdb_state(spark)
    # The state is that of a join, which a folder begun with another kind of state can't resume.
    folder = job_folder(spark, "structured_listings_stream", base, layout=f"{stream_links.STREAM_LISTING_SCHEMA}; joined")
    rows = stream_links.streamed_listings(
        stream_table(spark, base, "captures"), _t(spark, base, "cities"), crawl_config(spark)
    )
    finish(append_to_files(rows, f"{folder}/out", f"{folder}/checkpoint"))
    return read_output(spark, f"{folder}/out", stream_links.STREAM_LISTING_SCHEMA)


def capture_quarantine_stream(spark, base):
    """Captures read as a stream, each judged good or quarantined with a reason."""
    folder = job_folder(spark, "capture_quarantine_stream", base, layout=stream_captures.OUTPUT_SCHEMA)
    return stream_captures.run_quarantine(
        spark, stream_table(spark, base, "captures"), f"{folder}/out", f"{folder}/checkpoint"
    )


def traffic_stream(spark, base):
    """Data calls and JSON responses from the event logs read as streams."""
    configure(spark)
    folder = job_folder(spark, "traffic_stream", base, layout=stream_traffic.TRAFFIC_SCHEMA)
    events = stream_traffic.traffic_events(
        stream_table(spark, base, "requests"), stream_table(spark, base, "responses")
    )
    finish(append_to_files(events, f"{folder}/out", f"{folder}/checkpoint"))
    return read_output(spark, f"{folder}/out", stream_traffic.TRAFFIC_SCHEMA)


# Export ------------------------------------------------------------------------------------


def listing_csv(spark, base):
    """The structured job's per-city CSV export, written anew to the shared folder and read back."""
    configure(spark)
    out = state_path(spark, f"listing_csv-{uuid.uuid4().hex}")
    write_listings_csv(structured_run(spark, base).listings, out)
    return read_listings_csv(spark, out)
