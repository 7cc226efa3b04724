"""Whole runs: CSV round trip, reports, resumable deep runs and idempotent archive merges."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from parcelflow import jobs
from parcelflow.plans import runs
from parcelflow.plans.deep import seen_update, unseen_run
from parcelflow.sinks.files import  read_listings_csv
from parcelflow.sources.tables import read_table
from tests.conftest import as_set, table_rows


def test_csv_rows_keep_discovery_order(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "run")
    listings = runs.write_structured_run(jobs.structured_run(spark, base), out)
    folder = os.path.join(out, "listings")
    for city in sorted(os.listdir(folder)):
        if not city.startswith("city_slug="):
            continue
        parts = sorted(f for f in os.listdir(os.path.join(folder, city)) if f.endswith(".csv"))
        urls = []
        for f in parts:
            rows = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(os.path.join(folder, city, f))
            urls += [r["URL"] for r in rows.collect()]
        slug = city.split("=", 1)[1]
        want = [r.url for r in listings.filter(listings.city_slug == slug).orderBy("city_id", "page_no", "pos").collect()]
        if len({r.city_id for r in listings.filter(listings.city_slug == slug).collect()}) == 1:
            assert urls == want


def test_deep_run_resumes_without_repeats(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    roots = {"seen_root": str(tmp_path / "seen"), "out": str(tmp_path / "out")}
    first = jobs.deep_incremental_listings(spark, base, **roots)
    earlier = {(r["city_id"], r["url"]) for r in table_rows(base, "seen")}
    want = as_set(jobs.deep_listings(spark, base), ["city_id", "url"]) - earlier
    assert as_set(first, ["city_id", "url"]) == want and want
    written = read_listings_csv(spark, f"{roots['out']}/run=1/attempt=1/listings")
    assert written.count() == len(want)
    seen_now = spark.read.parquet(f"{roots['seen_root']}/version=2")
    assert as_set(seen_now, ["city_id", "url"]) == as_set(jobs.seen_update(spark, base), ["city_id", "url"])
    assert jobs.deep_incremental_listings(spark, base, **roots).count() == 0
    # The update is idempotent: applying the same run to its own result changes nothing.
    twice = seen_update(jobs.deep_run(spark, base), seen_now)
    assert as_set(twice, ["city_id", "url"]) == as_set(seen_now, ["city_id", "url"])


def test_run_without_new_links_parses_no_detail_page(spark, data_root):
    base = os.path.join(data_root, "odd")
    found = jobs.deep_run(spark, base, search_only=True)
    run = unseen_run(found, jobs.page_captures(spark, base), found.distinct_links)
    assert run.captures.count() == 0 and run.listings.count() == 0


def test_card_run_writes_csv_counts_and_rejects(spark, data_root, tmp_path):
    base, out = os.path.join(data_root, "odd"), str(tmp_path / "cards")
    rows = jobs.card_listings(spark, base, out=out)
    assert read_listings_csv(spark, f"{out}/listings", with_url=False).count() == rows.count() > 0
    for name, job in (("counts", jobs.card_run_counts), ("rejects", jobs.card_rejects)):
        assert spark.read.parquet(f"{out}/{name}").count() == job(spark, base).count()


def test_archive_merge_is_idempotent(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    root = str(tmp_path / "archive")
    current = jobs.structured_run(spark, base).listings
    once = runs.merge_into_archive(current, root, first_archive=read_table(spark, base, "listing_archive"))
    cols = once.columns
    assert once.count() == once.select("url").distinct().count()
    assert as_set(once, cols) == as_set(jobs.listing_archive_upsert(spark, base), cols)
    twice = runs.merge_into_archive(current, root)
    assert as_set(twice, cols) == as_set(once, cols)
    assert spark.read.parquet(f"{root}/version=3").count() == once.count()


def test_command_line_structured_run(spark, data_root, tmp_path):
    from parcelflow.__main__ import main

    out = str(tmp_path / "cli")
    archive = str(tmp_path / "archive")
    main(["structured", "--tables", os.path.join(data_root, "sf0.001"), "--out", out, "--archive-root", archive])
    assert sorted(d for d in os.listdir(archive) if not d.startswith(".")) == ["version=1", "version=2"]
    assert sorted(d for d in os.listdir(out) if not d.startswith(".")) == ["fill_rates", "listings", "rejects"]
    assert spark.read.parquet(os.path.join(out, "fill_rates")).count() > 0


def test_command_line_one_city(spark, data_root, tmp_path):
    from parcelflow.__main__ import main

    base = os.path.join(data_root, "sf0.01")
    found = jobs.deep_listings(spark, base).groupBy("city_id").count().orderBy(F.desc("count"), "city_id").first()
    city = read_table(spark, base, "cities").filter(f"city_id = {found.city_id}").first()
    out = str(tmp_path / "one")
    pages = min(2, city.max_pages)
    main(["deep", "--city", city.city, "--pages", str(pages), "--tables", base, "--out", out])
    got = read_listings_csv(spark, os.path.join(out, "listings"))
    want = jobs.deep_listings(spark, base).filter(f"city_id = {city.city_id} AND page_no <= {pages}")
    assert got.count() == want.count() > 0


def test_captures_from_json_lines_and_raw_html(spark, data_root, tmp_path):
    from datetime import datetime

    from parcelflow.sources.tables import read_captures

    base = os.path.join(data_root, "sf0.001")
    caps = read_table(spark, base, "captures")
    caps.write.json(str(tmp_path / "json"))
    back = read_captures(spark, str(tmp_path / "json"), "json")
    assert as_set(back, ["page_id", "url", "status"]) == as_set(caps, ["page_id", "url", "status"])
    # Two made-up page files and their manifest.
    folder = tmp_path / "html"
    folder.mkdir()
    (folder / "a.html").write_text("<html><title>A</title><p>₹ 5 Lac</p></html>", encoding="utf-8")
    (folder / "b.html").write_text("<html><p>x</p></html>", encoding="utf-8")
    manifest = spark.createDataFrame(
        [("a.html", 1, "https://h.example/a-spid-1", None, 200, None, None, datetime(2026, 3, 1)),
         ("b.html", 2, "https://h.example/b-spid-2", None, 404, None, None, datetime(2026, 3, 2))],
        "file string, page_id bigint, url string, final_url string, status int, title string, body_text string, fetched_at timestamp",
    )
    got = read_captures(spark, str(folder), "html", manifest)
    rows = {r.page_id: (r.url, r.status, r.html) for r in got.collect()}
    assert rows[1] == ("https://h.example/a-spid-1", 200, "<html><title>A</title><p>₹ 5 Lac</p></html>")
    assert rows[2][1] == 404 and len(rows) == 2
