"""Comparable listings, properties under several URLs, price trends, page loads and response fields, against row-by-row versions."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import median

import pytest

from parcelflow import jobs
from parcelflow.operators import market, traffic
from parcelflow.operators.properties import distinct_properties
from tests.conftest import table_rows


def test_comparables_are_the_closest_in_area(spark):
    draw = random.Random(2)
    rows = [
        (city, f"u{i:03}", draw.choice([None, 0.0, 100.0, 100.0, 101.0, float(round(draw.random() * 900)), 5e6 + i]), draw.choice([None, 0.0, 1e6, draw.random() * 1e6]))
        for city, n in ((1, 300), (2, 4), (3, 1))
        for i in range(n)
    ]
    rows = [(c, u, a, p, p / a if p is not None and a else None) for c, u, a, p in rows]
    priced = spark.createDataFrame(rows, "city_id long, url string, area_sqft double, price_inr double, price_per_sqft double")
    want = {}
    for city, url, area, price, _ in rows:
        if not area or area <= 0:
            continue
        others = sorted((abs(r[2] - area), r[1], r[4]) for r in rows if r[0] == city and r[1] != url and r[4] is not None)[:5]
        estimate = median(o[2] for o in others) * area if others else None
        ratio = price / estimate if estimate and price is not None else None
        want[city, url] = (area, price, [o[1] for o in others], pytest.approx(estimate), pytest.approx(ratio))
    got = {(r.city_id, r.url): tuple(r)[2:] for r in market.comparable_listings(priced).collect()}
    assert got == want


def test_listings_of_one_property_meet(spark):
    draw = random.Random(3)
    page = "https://h.example/flat-spid-"
    rows = []
    for i in range(260):
        end = draw.choice([f"{page}{i}", f"{page}{i}", f"{page}{draw.randrange(300)}", "https://h.example/", None])
        area = draw.choice([None, 0.0, 1000.0, 980.0, 979.0, float(round(draw.random() * 4000))])
        price = draw.choice([None, 1e6, 9e5, 8.99e5, draw.random() * 5e6])
        rows.append((i % 2, f"{page}{i}", end, draw.choice([None, "Green Park", " green PARK", "Lake"]), area, price))
    close = lambda p, q, share: p is not None and q is not None and abs(p - q) <= share * max(p, q)
    group = {r[:2]: r[:2] for r in rows}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in rows:
        for b in rows:
            same_end = a[2] and "-spid-" in a[2] and a[2] in (b[2], b[1])
            place = a[3] and b[3] and "".join(a[3].split()).lower() == "".join(b[3].split()).lower()
            if a[0] == b[0] and (same_end or place and close(a[4], b[4], 0.02) and close(a[5], b[5], 0.1)):
                group[top(a[:2])] = top(b[:2])
    want = defaultdict(list)
    for r in rows:
        want[top(r[:2])].append(r)
    want = sorted(
        (g[0][0], min(r[1] for r in g), sorted(r[1] for r in g), len(g), min(p, default=None), max(p, default=None))
        for g in want.values()
        for p in [[r[5] for r in g if r[5] is not None]]
    )
    listings = spark.createDataFrame(rows, "city_id long, url string, end_url string, location string, area_sqft double, price_inr double")
    assert sorted(map(tuple, distinct_properties(listings).collect())) == want
    assert distinct_properties(listings.where("city_id > 5")).count() == 0


def test_trend_holds_each_price_until_the_next(spark):
    day = lambda month, d: datetime(2025, 11, 1) + timedelta(days=30.5 * month + d)
    rows = [
        (1, "a", 1, "₹100", day(0, 3)), (1, "a", 2, "₹150", day(0, 9)), (1, "a", 3, "N/A", day(3, 1)), (1, "b", 1, "300", day(2, 1)),
        (1, "c", 1, "0", day(0, 1)), (1, "c", 2, "50", day(1, 5)), (2, "a", 1, "7", day(4, 2)),
    ]
    got = market.city_price_trend(spark.createDataFrame(rows, "city_id long, url string, version int, price string, valid_from timestamp"))
    assert sorted(map(tuple, got.collect())) == [
        (1, date(2025, 11, 1), 2, 2, 75.0, None),
        (1, date(2025, 12, 1), 2, 2, 100.0, 1.0),
        (1, date(2026, 1, 1), 3, 3, 150.0, 1.0),
        (1, date(2026, 2, 1), 3, 2, 175.0, 1.0),
        (1, date(2026, 3, 1), 3, 2, 175.0, 1.0),
        (2, date(2026, 3, 1), 1, 1, 7.0, None),
    ]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_requests_belong_to_the_page_load_before(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    log = sorted({r["seq"]: r for r in table_rows(base, "requests")}.items())
    received = {r.seq: r.length for r in jobs.json_responses(spark, base).collect()}
    want, page = {}, None
    for seq, r in log:
        if r["resource_type"] == "document":
            page = want[seq] = [r["url"], 0, 0, set(), 0]
        elif page:
            page[1] += 1
            page[4] += received.get(seq, 0)
            if r["resource_type"] in ("xhr", "fetch"):
                page[2] += 1
                page[3].add(r["url"].split("?")[0])
    got = {r.seq: [r.url, r.n_requests, r.data_calls, set(r.endpoints), r.json_chars] for r in jobs.page_loads(spark, base).collect()}
    assert got == want and len(want) > 1
    assert all(r.endpoints == sorted(r.endpoints) for r in jobs.page_loads(spark, base).collect())


def test_fields_of_json_answers(spark):
    # Made-up answers, long enough to count as data.
    pad = " " * 200
    bodies = {
        "https://h.example/api/12/items?p=1": '{"items": [{"id": 1, "id": "x"}, {"id": 2}, []], "n": null}',
        "https://h.example/api/7/items": '{"items": [], "ok": true, "a.b": {"\\u0063": 1e999}}',
        "https://99/5x/6": "[NaN]",
        "https://h.example/x": "{} {}",
        "https://h.example/y": "3",
    }
    rows = [(i, url, {"content-type": "application/json"}, body + pad) for i, (url, body) in enumerate(bodies.items())]
    got = traffic.api_response_fields(spark.createDataFrame(rows, "seq long, url string, headers map<string,string>, body string"))
    items = "https://h.example/api/{id}/items"
    assert {tuple(r) for r in got.collect()} == {
        (items, "$", "object", 2, 2), (items, "$.items", "array", 2, 2), (items, "$.items[]", "object", 1, 2), (items, "$.items[]", "array", 1, 1),
        (items, "$.items[].id", "string", 1, 1), (items, "$.items[].id", "number", 1, 1), (items, "$.n", "null", 1, 1), (items, "$.ok", "boolean", 1, 1),
        (items, "$.a.b", "object", 1, 1), (items, "$.a.b.c", "number", 1, 1), ("https://h.example/y", "$", "number", 1, 1),
    }


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_jobs_cover_every_listing(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    priced = jobs.priced_listings(spark, base)
    assert jobs.comparable_listings(spark, base).count() == priced.where("area_sqft > 0").count()
    assert jobs.distinct_properties(spark, base).groupBy().sum("n_urls").first()[0] == priced.count()
    trend = jobs.city_price_trend(spark, base).orderBy("city_id", "month").collect()
    assert all(a.listings <= b.listings for a, b in zip(trend, trend[1:]) if a.city_id == b.city_id)
    assert sum(r.listings for r in trend if r.month == max(t.month for t in trend)) == jobs.listing_history(spark, base).select("city_id", "url").distinct().count()
    fields = jobs.api_response_fields(spark, base)
    assert fields.where("path = '$'").count() > 0
