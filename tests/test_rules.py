"""Hand-traced cases for each field rule, on small rows built here (all values invented)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from parcelflow.config import CrawlConfig
from parcelflow.functions import fields
from parcelflow.functions.text import fill_pct
from parcelflow.operators.frontier import city_dimension, search_frontier
from parcelflow.operators.pages import fallback_links, links_all, links_first, parse
from parcelflow.operators.traffic import json_responses, xhr_requests
from parcelflow.plans.cards import card_fields_of
from parcelflow.plans.deep import DeepRun

HOST = "https://homes.example"


def one(spark, value_col, lines):
    df = spark.createDataFrame([(lines,)], "lines array<string>")
    return df.select(value_col.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "city, slug, name, card",
    [
        ("New_Delhi", "new-delhi", "New Delhi", "New_delhi"),
        ("navi -- mumbai!", "navi-mumbai", "Navi Mumbai", "Navi -- mumbai!"),
        ("sector 5a", "sector-5a", "Sector 5A", "Sector 5a"),
        ("!!!", "", None, "!!!"),
        (" \tPune ", "pune", "Pune", " \tpune "),
    ],
)
def test_city_names(spark, city, slug, name, card):
    df = spark.createDataFrame([(1, city, 2)], "city_id bigint, city string, max_pages int")
    row = city_dimension(df).first()
    assert (row.slug, row.name, row.card_name) == (slug, name, card)
    assert row.valid_deep == (slug != "")


def test_frontier_templates_and_pages(spark):
    df = spark.createDataFrame(
        [(1, "Pune", 2), (2, "!!!", 1), (3, "Goa", 0), (4, "Agra", None)], "city_id bigint, city string, max_pages int"
    )
    rows = {(r.profile, r.city_id, r.page_no, r.template_rank): r.url for r in search_frontier(df, CrawlConfig(HOST)).collect()}
    assert rows[("deep", 1, 1, 1)] == f"{HOST}/property-in-pune-ffid"
    assert rows[("deep", 1, 2, 2)] == f"{HOST}/property-for-sale-in-pune-ffid-page-2"
    assert rows[("cards", 1, 2, 1)] == f"{HOST}/search/property/buy/Pune-page-2?city=1&preference=S&res_com=R"
    assert ("deep", 2, 1, 1) not in rows and ("structured", 2, 1, 1) in rows
    assert not any(k[1] in (3, 4) for k in rows)


@pytest.mark.parametrize(
    "lines, want",
    [
        (["2 BHK Flat", "₹85 Lac", "900 sqft", "84 sq.m", "Dealer"], ("₹85 Lac", "2 BHK Flat", "84 sq.m", "Dealer")),
        (["3 BHK in Crossing Republik", "₹1 Cr"], ("3 BHK in Crossing Republik", None, None, None)),
        (["₹1 Cr", "₹7,000/sqft"], ("₹1 Cr", None, None, None)),
        (["₹1 Cr", "900 sqft", "Carpet Area", "Owner"], ("₹1 Cr", None, "Owner", "Owner")),
        (["₹1 Cr", "900 sqft", "Carpet Area"], ("₹1 Cr", None, "900 sqft", None)),
    ],
)
def test_card_lines(spark, lines, want):
    got = one(spark, card_fields_of(F.col("lines")), lines)
    assert (got.price, got.location, got.size, got.contact) == want


@pytest.mark.parametrize(
    "lines, deep, structured",
    [
        (["Carpet Area", "900 sq.ft."], "Carpet Area 900 sq.ft.", "900 sq.ft."),
        (["Area", "Plot area 200 sq.yards"], "Plot area 200 sq.yards", None),
        (["Area", "Carpet Area", "900 sqft"], "Carpet Area", "900 sqft"),
        (["Carpet Area: 900.5 sq.ft."], "900.5 sq.ft", "Carpet Area: 900.5 sq.ft."),
        (["A quiet area near metro", "900 sqft"], "area near metro", "900 sqft"),
        (["₹7,000 per sqft"], None, "₹7,000 per sqft"),
        (["200 sq.yd"], None, None),
    ],
)
def test_size_rules(spark, lines, deep, structured):
    df = spark.createDataFrame([(lines, "\n".join(lines))], "lines array<string>, text string")
    row = df.select(
        fields.labelled_size("lines", "text").alias("deep"), fields.keyword_size("lines").alias("structured")
    ).first()
    assert (row.deep, row.structured) == (deep, structured)


@pytest.mark.parametrize(
    "lines, deep, structured",
    [
        (["Owner Details", "A. Rao", "dealer"], "A. Rao (dealer)", "Owner Details"),
        (["Sunrise", "Agent", "Owner Details", "A. Rao"], "A. Rao", "Sunrise (Agent)"),
        (["Overview", "Builder"], "Builder", "Builder"),
        (["Details", "Builder"], "Details (Builder)", "Builder"),
        (["AB", "Agent"], "AB (Agent)", "Agent"),
        (["Freehold", "Ownership"], None, "Freehold (Ownership)"),
    ],
)
def test_contact_rules(spark, lines, deep, structured):
    df = spark.createDataFrame([(lines,)], "lines array<string>")
    row = df.select(
        fields.labelled_contact("lines").alias("deep"), fields.keyword_contact("lines").alias("structured")
    ).first()
    assert (row.deep, row.structured) == (deep, structured)


def page(*objects, raw=None):
    scripts = "".join(f'<script type="application/ld+json">{json.dumps(o)}</script>' for o in objects)
    if raw:
        scripts += f'<script type="application/ld+json">{raw}</script>'
    return f"<html><head><title>t</title>{scripts}</head><body><p>x</p></body></html>"


def structured_of(spark, html):
    caps = spark.createDataFrame([(1, "u", html)], "page_id bigint, url string, html string")
    props = fields.property_objects("objects")
    row = parse(caps, ["jsonld"], ["page_id"]).select(
        fields.offer_price(props).alias("price"),
        fields.address_location(props).alias("location"),
        fields.structured_size(props).alias("size"),
    ).first()
    return row.price, row.location, row.size


@pytest.mark.parametrize(
    "objects, want",
    [
        ([{"@type": "House", "offers": {"price": "₹85 Lac"}}], ("₹85 Lac", None, None)),
        ([{"@type": "House", "offers": {"price": 0, "priceSpecification": "90 Lac"}}], ("₹90 Lac", None, None)),
        ([{"@type": "House", "offers": {"price": "0", "priceSpecification": "90 Lac"}}], (None, None, None)),
        ([{"@type": "House", "offers": [{"price": 1}]}], (None, None, None)),
        ([{"@type": "House", "offers": {"price": 1}}, {"@type": "House", "offers": {"price": 2}}], ("₹2", None, None)),
        ([{"@type": "House", "offers": {"price": 8500000.0}}], ("₹8500000.0", None, None)),
        ([{"@type": "House", "offers": {"price": True}}], ("₹True", None, None)),
        (
            [{"@type": "House", "address": {"streetAddress": "", "addressLocality": "Lake View"}}],
            (None, "Lake View", None),
        ),
        ([{"@type": "House", "address": "12 Lake Road"}], (None, None, None)),
        ([{"@type": "House", "floorSize": {"value": 1200}}], (None, None, "1200 sqft")),
        ([{"@type": "House", "floorSize": {"value": 1200, "unitCode": None}}], (None, None, "1200 None")),
        ([{"@type": "House", "description": "About 1250.5 sqft"}], (None, None, "5 sqft")),
        (
            [{"@type": "House", "description": "800sqft"}, {"@type": "House", "description": "900sqft"}],
            (None, None, "800 sqft"),
        ),
        ([{"@type": ["Apartment"], "offers": {"price": 5}}], (None, None, None)),
    ],
)
def test_structured_fields(spark, objects, want):
    assert structured_of(spark, page(*objects)) == want


def test_invalid_jsonld_is_skipped(spark):
    html = page({"@type": "House", "offers": {"price": 7}}, raw='{"@type": "House", "offers": {"price": 9}};')
    assert structured_of(spark, html)[0] == "₹7"
    html = page(raw='{"@type": "House", "offers": {"price": NaN}}')
    assert structured_of(spark, html)[0] is None


def links_of(spark, html, base="https://homes.example/search"):
    caps = spark.createDataFrame([(1, "u", base, html)], "page_id bigint, url string, final_url string, html string")
    row = parse(caps, ["jsonld", "anchors"], ["page_id"]).select(
        links_first().alias("first"), links_all().alias("all"), fallback_links().alias("fb")
    ).first()
    return [(l.name, l.url) for l in row.first], [(l.name, l.url) for l in row["all"]], [(l.name, l.url) for l in row.fb.links]


def item(name, url, typed=True):
    e = {"name": name, "url": url}
    if typed:
        e["@type"] = "ListItem"
    return e


def test_two_lists(spark):
    html = page(
        {"@type": "ItemList", "itemListElement": [item("a", "A"), item("b", "B")]},
        {"@type": "ItemList", "itemListElement": [item("c", "C")]},
    )
    first, all_, _ = links_of(spark, html)
    assert [u for _, u in first] == ["A", "B"] and [u for _, u in all_] == ["A", "B", "C"]


def test_empty_list_then_list(spark):
    html = page({"@type": "ItemList", "itemListElement": []}, {"@type": "ItemList", "itemListElement": [item("c", " C ")]})
    first, all_, _ = links_of(spark, html)
    assert first == [("c", "C")] and all_ == [("c", "C")]


def test_nested_entries(spark):
    html = page({"@type": "ItemList", "itemListElement": [[item("a", "A")], item("b", "B")]})
    first, all_, _ = links_of(spark, html)
    assert [u for _, u in first] == ["A", "B"] and [u for _, u in all_] == ["B"]


def test_untyped_entry_falls_back_to_anchor_in_deep(spark):
    html = page({"@type": "ItemList", "itemListElement": [item("a", "A", typed=False)]}) + '<a href="/x-spid-1">X</a>'
    first, all_, fb = links_of(spark, html)
    assert first == [] and all_ == [("a", "A")] and fb == [("X", "https://homes.example/x-spid-1")]


def test_graph_is_not_opened(spark):
    html = page({"@graph": [{"@type": "ItemList", "itemListElement": [item("a", "A")]}]}) + '<a href="x-npxid-2">X</a>'
    first, all_, fb = links_of(spark, html)
    assert all_ == [] and fb == [("X", "https://homes.example/x-npxid-2")]


def test_anchor_fallback_is_distinct_within_page(spark):
    html = '<html><body><a href="/x-spid-1"><img src="i.png"></a><a href="/x-spid-1">Flat</a></body></html>'
    _, all_, fb = links_of(spark, html)
    assert all_ == [] and fb == [("", "https://homes.example/x-spid-1")]


def test_search_page_choice(spark):
    cities = spark.createDataFrame([(1, "Pune", 5)], "city_id bigint, city string, max_pages int")

    def first(n):
        return f"{HOST}/property-in-pune-ffid" + ("" if n == 1 else f"-page-{n}")

    def second(n):
        return f"{HOST}/property-for-sale-in-pune-ffid" + ("" if n == 1 else f"-page-{n}")

    rows = [
        (1, first(1), "Ok", "fine"), (2, second(1), "Ok", "fine"),
        (3, first(2), "404 Not Found", "x"), (4, second(2), "Ok", "fine"),
        (5, first(3), "Ok", "Access Denied"), (6, second(3), "Ok", "fine"),
        (8, second(4), "Ok", "fine"),
        (9, first(5), "400 Error", "x"), (10, second(5), "Ok", "This page does not exists"),
    ]
    caps = spark.createDataFrame(
        [(i, u, u, 200, "<html></html>", t, b, None) for i, u, t, b in rows],
        "page_id bigint, url string, final_url string, status int, html string, title string, body_text string, fetched_at timestamp",
    )
    got = {r.page_no: (r.template_rank, r.verdict, r.page_id) for r in DeepRun(cities, caps, CrawlConfig(HOST)).resolved_pages.collect()}
    assert got == {1: (1, "ok", 1), 2: (2, "ok", 4), 3: (1, "blocked", None), 4: (1, "failed", None), 5: (2, "missing", None)}


@pytest.mark.parametrize("missing, total, pct", [(2, 30, 93), (0, 30, 100), (8, 30, 73), (15, 30, 50), (7, 8, 12), (17, 40, 57)])
def test_fill_percentage(spark, missing, total, pct):
    df = spark.createDataFrame([(missing, total)], "m long, t long")
    assert df.select(fill_pct("m", "t").alias("p")).first().p == pct


def test_traffic_filters(spark):
    reqs = spark.createDataFrame(
        [(1, "u1", "xhr", "GET"), (2, "u2", "fetch", "POST"), (3, "u3", "document", "GET"), (4, "u4", "XHR", "GET"), (5, "u5", None, "GET")],
        "seq bigint, url string, resource_type string, method string",
    )
    assert sorted(r.seq for r in xhr_requests(reqs).collect()) == [1, 2]
    resp = spark.createDataFrame(
        [
            (1, "a", {"content-type": "application/json"}, "x" * 201),
            (2, "b", {"content-type": "application/json"}, "x" * 200),
            (3, "c", {"content-type": "application/json"}, None),
            (4, "d", {"content-type": "text/html"}, "x" * 300),
            (5, "e", {}, "x" * 300),
            (6, "f", {"content-type": "Application/JSON"}, "x" * 300),
        ],
        "seq bigint, url string, headers map<string,string>, body string",
    )
    got = json_responses(resp).collect()
    assert [(r.seq, r.length, len(r.sample)) for r in got] == [(1, 201, 120)]
