"""Archive jobs on small made-up rows with ties, repeats and new URLs."""

from __future__ import annotations

from datetime import datetime

from parcelflow.operators import archive

ARCHIVE = "url string, city_id bigint, city string, price string, location string, size string, contact string, scraped_at timestamp"
CURRENT = "city_id bigint, city string, url string, price string, location string, size string, contact string, fetched_at timestamp"
T1, T2, T3 = datetime(2025, 9, 1), datetime(2025, 10, 1), datetime(2026, 4, 1)


def frames(spark):
    old = spark.createDataFrame(
        [
            ("u/changed", 1, "A", "₹1", "Loc", "N/A", "N/A", T1),
            ("u/changed", 1, "A", "₹2", "Loc", "N/A", "N/A", T2),
            ("u/tie", 1, "A", "₹5", "Loc", "N/A", "N/A", T2),
            ("u/tie", 1, "A", "₹6", "Loc", "N/A", "N/A", T2),
            ("u/repeat", 1, "A", "₹7", "Loc", "N/A", "Rao", T2),
            ("u/repeat", 1, "A", "₹7", "Loc", "N/A", "Rao", T2),
            ("u/gone", 1, "A", "₹8", "N/A", "N/A", "N/A", T1),
        ],
        ARCHIVE,
    )
    cur = spark.createDataFrame(
        [
            (1, "A", "u/changed", "₹3", "Loc", None, None, T3),
            (1, "A", "u/tie", "₹9", "Loc", None, None, T3),
            (1, "A", "u/repeat", "₹7", "Loc", "900 sqft", "Rao", T3),
            (1, "A", "u/new", "₹1", None, None, None, T3),
        ],
        CURRENT,
    )
    return old, cur


def test_listing_changes(spark):
    old, cur = frames(spark)
    got = {tuple(r) for r in archive.listing_changes(old, cur).collect()}
    assert got == {("u/changed", "price", "₹2", "₹3"), ("u/repeat", "size", "N/A", "900 sqft")}


def test_archive_latest_counts_runs(spark):
    old, _ = frames(spark)
    got = {r.url: (r.price, r.runs) for r in archive.archive_latest(old).collect()}
    assert got["u/changed"] == ("₹2", 2) and got["u/repeat"] == ("₹7", 1) and got["u/gone"] == ("₹8", 1)
    assert got["u/tie"][0] in ("₹5", "₹6")


def test_upsert_prefers_newest_then_current(spark):
    old, cur = frames(spark)
    got = {r.url: (r.price, r.source) for r in archive.listing_archive_upsert(old, cur).collect()}
    assert got == {
        "u/changed": ("₹3", "current"), "u/tie": ("₹9", "current"), "u/repeat": ("₹7", "current"),
        "u/new": ("₹1", "current"), "u/gone": ("₹8", "archive"),
    }


def test_fill_trend_counts_repeats_once(spark):
    old, _ = frames(spark)
    got = {(str(r.day), r.field): (r.total, r.missing, r.pct) for r in archive.archive_fill_trend(old).collect()}
    assert got[("2025-10-01", "contact")] == (4, 3, 25)
    assert got[("2025-09-01", "location")] == (2, 1, 50)
