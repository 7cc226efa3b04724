"""Prices, areas, medians, merged crawls and listing histories on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import product
from statistics import median

import pytest

from parcelflow import jobs
from parcelflow.operators import archive, market

LISTING = "city_id bigint, city string, city_slug string, url string, price string, location string, size string, contact string"


@pytest.mark.parametrize(
    "figure, want",
    [
        ("price_inr", {"₹ 1,250": 1250.0, "₹1.5 Cr": 1.5e7, " 45 LAKH ": 4.5e6, "₹\xa02 Lac": 2e5, "3crore": 3e7, "7": 7.0,
                       "₹5,000 per sqft": None, "₹1 - 2 Cr": None, "{'a': 1}": None, "": None, None: None}),
        ("area_sqft", {"1,200 sqft": 1200.0, "Plot 3 BHK 900.5 Sq. Ft.": 900.5, "10 sq yards": 90.0, "10 sq.yd": 90.0,
                       "2 sqm": 21.5278208, "5FTK": 5.0, "5 sqmeter": None, "sqft": None, "": None, None: None}),
    ],
)
def test_texts_become_numbers(spark, figure, want):
    text = "price" if figure == "price_inr" else "size"
    rows = [{"city_id": i, "url": "u", text: t} for i, t in enumerate(want)]
    got = market.priced_listings(spark.createDataFrame(rows, LISTING)).orderBy("city_id").collect()
    assert [r[figure] for r in got] == [pytest.approx(v) if v else v for v in want.values()]


def test_no_rate_without_an_area(spark):
    rows = [{"city_id": 1, "url": "a", "price": "100", "size": "0 sqft"}, {"city_id": 2, "url": "b", "price": "100", "size": "8 sqft"}]
    got = market.priced_listings(spark.createDataFrame(rows, LISTING))
    assert {r.url: r.price_per_sqft for r in got.collect()} == {"a": None, "b": 12.5}


def test_medians_are_exact(spark):
    draw = random.Random(5)
    groups = {k: [draw.choice([0.0, 7.0, draw.random() * 10**k]) for _ in range(size)] for k, size in enumerate([1, 2, 3, 50, 501])}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in [*vs, None]] + [(9, None)], "k int, value double")
    got = {r.k: r["median"] for r in market.medians(df, ["k"]).collect()}
    assert got == {k: pytest.approx(median(vs)) for k, vs in groups.items()}


def test_city_summary_counts_and_medians(spark):
    rows = [(1, "A", "a", "u1", "10", None, "2 sqft", None), (1, "A", "a", "u2", "30", None, None, None),
            (1, "A", "a", "u3", "ask", None, None, None), (2, "B", "b", "u1", None, None, None, None)]
    got = market.city_price_summary(market.priced_listings(spark.createDataFrame(rows, LISTING)))
    assert {tuple(r) for r in got.collect()} == {(1, "A", 3, 2, 1, 20.0, 5.0), (2, "B", 1, 0, 0, None, None)}


def test_cube_subtotals_equal_separate_sums(spark):
    draw = random.Random(3)
    rows = [(draw.choice([1, 1, 1, 2, None]), draw.choice([None, 0.0, 499.0, 500.0, 9e3]), draw.choice([None, 2.5e6, 4e6, 6e7])) for _ in range(200)]
    priced = spark.createDataFrame(rows, "city_id int, area_sqft double, price_inr double").selectExpr("*", "try_divide(price_inr, area_sqft) AS price_per_sqft")
    got = {tuple(r)[:6]: tuple(r)[6:] for r in market.market_cube(priced).collect()}
    areas, prices = {None: None, 0.0: 0, 499.0: 0, 500.0: 500, 9e3: 5000}, {None: None, 2.5e6: 2500000, 4e6: 2500000, 6e7: 50000000}
    want = {}
    for city, area, price in rows:
        for over in product([False, True], repeat=3):
            key = tuple(None if o else v for o, v in zip(over, (city, areas[area], prices[price])))
            want.setdefault((*key, *over), []).append((price, price / area if price and area else None))
    assert got.keys() == want.keys()
    for key, members in want.items():
        known = [[v for v in values if v is not None] for values in zip(*members)]
        means = [pytest.approx(sum(v) / len(v)) if v else None for v in known]
        assert got[key] == (len(members), len(known[0]), *means)
    assert market.market_cube(priced.where("false")).where("listings > 0").count() == 0


def test_merged_listings_take_structured_values_first(spark):
    one = [(1, "A", "a", "both", "5", "N/A", None, "Rao"), (1, "A", "a", "left", None, None, None, None)]
    two = [(1, "A", "a", "both", "6", "Loc", "9 sqft", None), (2, "B", "b", "right", "7", "N/A", None, None)]
    got = market.consolidated_listings(spark.createDataFrame(one, LISTING), spark.createDataFrame(two, LISTING))
    assert sorted(map(tuple, got.collect())) == [
        (1, "both", "A", "a", "5", "Loc", "9 sqft", "Rao", "both", ["location", "size"]),
        (1, "left", "A", "a", None, None, None, None, "structured", []),
        (2, "right", "B", "b", "7", None, None, None, "deep", ["price"]),
    ]


def test_history_has_one_row_per_unchanged_period(spark):
    day = [datetime(2026, 1, d) for d in range(1, 6)]
    old = [(1, "u", "A", p, "L", "N/A", "N/A", t) for p, t in zip("5565", day)]
    old = spark.createDataFrame(old + old[:1], "city_id int, url string, city string, price string, location string, size string, contact string, scraped_at timestamp")
    now = spark.createDataFrame([(1, "A", "u", "5", "L", None, None, day[4])], "city_id int, city string, url string, price string, location string, size string, contact string, fetched_at timestamp")
    for current in (now, now.union(now)):
        got = archive.listing_history(old, current).orderBy("version").collect()
        assert [(r.version, r.price, r.valid_from, r.valid_to, r.sightings) for r in got] == [
            (1, "5", day[0], day[2], 2), (2, "6", day[2], day[3], 1), (3, "5", day[3], None, 2),
        ]


def test_market_jobs_cover_every_listing(spark, data_root):
    base = f"{data_root}/sf0.001"
    n = jobs.structured_listings(spark, base).count()
    assert jobs.priced_listings(spark, base).where("price_inr > 0").count() > 0
    assert jobs.city_price_summary(spark, base).groupBy().sum("listings").first()[0] == n
    assert jobs.market_cube(spark, base).where("all_cities AND all_areas AND all_prices").first().listings == n
    assert jobs.consolidated_listings(spark, base).where("found_by <> 'deep'").count() == n
    assert jobs.listing_history(spark, base).where("valid_to <= valid_from").count() == 0
