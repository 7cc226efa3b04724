"""The crawl jobs against plain-Python versions written straight from their rules."""

from __future__ import annotations

import os

import pytest

from parcelflow import jobs

LISTING = ["city_id", "city", "city_slug", "page_no", "pos", "url", "price", "location", "size", "contact"]
SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_listing_keys_are_unique(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    for job in (jobs.structured_listings, jobs.deep_listings):
        df = job(spark, base)
        assert df.count() == df.select("city_id", "url").distinct().count()
