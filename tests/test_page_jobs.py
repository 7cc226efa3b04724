"""Per-page jobs against the same rules applied page by page in plain Python."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from parcelflow import jobs
from parcelflow.functions import markup
from parcelflow.plans.cards import distinct_cards, price_cards
from tests.conftest import  table_rows

SCALES = ["odd", "sf0.001"]


@pytest.fixture(scope="module")
def pages(data_root):
    cache = {}

    def load(scale):
        if scale not in cache:
            base = os.path.join(data_root, scale)
            cache[scale] = (base, table_rows(base, "captures"))
        return cache[scale]

    return load


def deep_text(cap):
    return cap["body_text"] if cap["body_text"] is not None else markup.node_text(cap["html"])


def test_text_rules_of_whole_pages(spark, tmp_path):
    # Made-up detail pages: lines of text, then the size and contact of the deep crawl and the contact of the structured one.
    pages = [
        (["Green Park", "Super Built-up Area 1,250 sq.ft.", "Owner Details", "R. Mehta", "Owner"],
         "Super Built-up Area 1,250 sq.ft.", "R. Mehta (Owner)", "Super Built-up Area 1,250 sq.ft. (Owner Details)"),
        (["Plot area", "200 sq. yards", "Call the dealer"], "Plot area 200 sq. yards", None, "200 sq. yards (Call the dealer)"),
        (["Flat of 84 sq.m near the lake", "Sunrise Homes", "Builder"], "84 sq.m", "Sunrise Homes (Builder)", "Sunrise Homes (Builder)"),
        (["Articles", "Agent"], None, "Agent", "Agent"),
        (["Nothing here"], None, None, None),
    ]
    rows = [(i, f"u{i}", "".join(f"<p>{line}</p>" for line in lines), datetime(2026, 3, 1)) for i, (lines, *_) in enumerate(pages)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string, fetched_at timestamp").write.parquet(f"{tmp_path}/captures.parquet")
    for place, job in enumerate((jobs.labelled_size, jobs.labelled_contact, jobs.keyword_contact), start=1):
        want = {(i, p[place]) for i, p in enumerate(pages) if p[place]}
        assert {tuple(r) for r in job(spark, str(tmp_path)).collect()} == want


def test_visible_text_is_what_a_browser_shows(spark, tmp_path):
    # Made-up pages: titles, hidden elements, and one that only the next element ends.
    pages = {
        "<html><head><title>Flats in Pune</title></head><body><h1>Flats</h1><p>2 <b>BHK</b></p></body></html>": "Flats\n2 BHK",
        "<p>Seen</p><div hidden>Not <i>seen</i><br>at all</div><p style='color:red; DISPLAY : none'>Nor this</p>after": "Seen\nafter",
        "<ul><li>One<li hidden>Two<li>Three</ul>": "One\nThree",
        "<svg><title>Tip</title></svg>Text": "Text",
    }
    rows = [(i, f"u{i}", html, datetime(2026, 3, 1)) for i, html in enumerate(pages)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string, fetched_at timestamp").write.parquet(f"{tmp_path}/captures.parquet")
    found = jobs.visible_text(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [r.body_text for r in found] == list(pages.values()) and found[0].title == "Flats in Pune"


def test_cards_keep_long_cards_once_per_page(spark):
    # Made-up card markup: a 51-character card twice on page 1 and once on page 2, and a 50-character card.
    long_text = ("2 BHK flat ₹85 Lac " + "x" * 60)[:51]
    short_text = long_text[:50]
    card = '<div><a href="/flat-spid-1"></a><div>{}</div></div>'
    html = "<html><body>" + card.format(long_text) * 2 + card.format(short_text) + "</body></html>"
    caps = spark.createDataFrame(
        [(1, "u1", html, datetime(2026, 3, 1)), (2, "u2", card.format(long_text), datetime(2026, 3, 1))],
        "page_id bigint, url string, html string, fetched_at timestamp",
    )
    cards = price_cards(caps)
    assert cards.filter("page_id = 1").count() == 3
    kept = distinct_cards(cards).collect()
    assert sorted((r.page_id, r.card_pos) for r in kept) == [(1, 0), (2, 0)]
    assert all(len(r.card_text) == 51 for r in kept)
