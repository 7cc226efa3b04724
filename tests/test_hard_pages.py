"""Pages that are awkward but legal, made up for these tests, with the values they must give."""

from __future__ import annotations

from datetime import datetime

import pytest

from parcelflow import jobs
from parcelflow.functions import markup
from parcelflow.operators.archive import listing_archive_upsert

DEEP = "[" * 3000 + "]" * 3000


def test_quoted_brackets_do_not_end_a_tag():
    assert markup.node_text('<p title="a > b">one</p><p>two</p>') == "one\ntwo"


def test_anchors_end_where_the_next_begins_and_scripts_hold_none():
    page = (
        '<a title="x > y" href="/1">one</a><script>var s = "<a href=/no>no</a>";</script>'
        '<!-- <a href="/no">no</a> --><a href="/2">two <b>bold</b><a href="/3">three</a><a name="t">top</a>'
    )
    assert [(a["url"], a["name"]) for a in markup.anchors(page, "http://h.example/")] == [
        ("http://h.example/1", "one"),
        ("http://h.example/2", "two bold"),
        ("http://h.example/3", "three"),
    ]


def test_scripts_in_comments_are_not_read():
    script = '<script type="application/ld+json">{"@type": "House"}</script>'
    assert markup.jsonld_objects(f"<!-- {script} -->{script}")[0] == 1


def test_half_a_surrogate_pair_is_replaced():
    page = '<script type="application/ld+json">{"@type": "House", "description": "a \\ud83d b \\ud83d\\ude00"}</script>'
    scripts, invalid, (row,) = markup.jsonld_objects(page)
    assert (scripts, invalid, row["description"]) == (1, 0, "a \ufffd b \U0001f600")


def test_deep_nesting_is_read_or_counted_as_invalid():
    page = f'<script type="application/ld+json">{{"itemListElement": {DEEP}}}</script>'
    scripts, invalid, rows = markup.jsonld_objects(page)
    assert scripts == 1 and invalid + len(rows) == 1
    assert markup.visible_text("<ul>" + "<li>x" * 3000) == "\n".join(["x"] * 3000)
    assert markup.visible_text("<![foo]>text<![if IE]>") == "text"


def test_a_card_is_rendered_for_each_of_its_prices():
    card = "<div><a href=/1>Flat</a><p>₹ 1</p><p>₹ 2</p></div>"
    assert markup.card_report(card + "<p>₹ 3</p>") == (3, ["Flat\n₹ 1\n₹ 2"] * 2, ["₹ 3"])


HOST = "https://www.gharkhoj.example"
CAPTURE = "page_id long, url string, final_url string, status int, html string, title string, body_text string, fetched_at timestamp"


@pytest.fixture
def crawl(spark, tmp_path):
    """A city whose only search page links to two listings; the second has no HTML."""
    base = str(tmp_path)
    spark.createDataFrame([(1, "Pune", 1), (2, "Agra", 0)], "city_id long, city string, max_pages int").write.parquet(f"{base}/cities.parquet")

    def write(mode: str, rows: list[tuple[int, str, str | None]]) -> str:
        whole = [(i, u, u, 200, html, None, None, datetime(2026, 3, 1, 0, i)) for i, u, html in rows]
        spark.createDataFrame(whole, CAPTURE).write.mode(mode).parquet(f"{base}/captures.parquet")
        return base

    links = ",".join(f'{{"@type":"ListItem","name":"L{i}","url":"{HOST}/x-spid-{i}"}}' for i in (1, 2))
    search = f'<script type="application/ld+json">{{"@type":"ItemList","itemListElement":[{links}]}}</script>'
    cards = "<div><a href=/1>Flat in a quiet street of the old town, third floor</a><p>₹ 5</p></div><p>₹ 6</p><div><a>s</a><b>₹</b></div>"
    write(
        "errorifexists",
        [
            (1, f"{HOST}/property-in-pune-ffid", search),
            (2, f"{HOST}/x-spid-1", "<p>₹ 10</p><p>3,000 sqft</p>" + "<li>" * 1500),
            (3, f"{HOST}/search/property/buy/Pune?city=1&preference=S&res_com=R", cards),
        ],
    )
    return base, write


def test_export_follows_new_captures(spark, crawl):
    base, write = crawl
    assert jobs.listing_csv(spark, base).count() == 1
    write("append", [(9, f"{HOST}/x-spid-2", '<p>₹ 20</p><script type="application/ld+json">{"description": "\\ud83d"}</script>')])
    assert sorted(r.URL for r in jobs.listing_csv(spark, base).collect()) == [f"{HOST}/x-spid-1", f"{HOST}/x-spid-2"]


def test_a_page_without_html_is_rejected_not_lost(spark, crawl):
    base, write = crawl
    write("append", [(9, f"{HOST}/x-spid-2", None)])
    reasons = {(r.url, r.reason) for r in jobs.crawl_rejects(spark, base).collect()}
    assert (f"{HOST}/x-spid-2", "empty_html") in reasons


def test_card_crawl_accounts_for_every_page_and_card(spark, crawl):
    base, _ = crawl
    counts = {(r.city_id, r.page_no, r.stage): r.n for r in jobs.card_run_counts(spark, base).collect()}
    assert counts == {(1, 1, "price_elements"): 3, (1, 1, "distinct_cards"): 1, (1, None, "records"): 1}
    rejects = {(r.city_id, r.page_no, r.stage, r.reason, r.card_text) for r in jobs.card_rejects(spark, base).collect()}
    assert rejects == {
        (2, None, "city", "bad_max_pages", None),
        (1, 1, "card", "no_container", "₹ 6"),
        (1, 1, "card", "too_short", "s₹"),
    }
    assert [(r.city, r.price) for r in jobs.card_listings(spark, base).collect()] == [("Pune", "₹ 5")]


def test_archive_merge_ignores_row_order(spark):
    day = datetime(2026, 1, 1)
    rows = [("u", c, f"City {c}", "1", "2", "3", "4", day) for c in (5, 7, 6)]
    fields = "url string, city_id long, city string, price string, location string, size string, contact string"
    archive = spark.createDataFrame([], fields + ", scraped_at timestamp")
    for order in (rows, rows[::-1]):
        current = spark.createDataFrame(order, fields + ", fetched_at timestamp").coalesce(1)
        assert [r.city_id for r in listing_archive_upsert(archive, current).collect()] == [7]
