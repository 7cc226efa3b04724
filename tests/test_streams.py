"""Streaming jobs: results equal the batch jobs, and a restart neither repeats nor loses rows."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from parcelflow import jobs
from parcelflow.operators.traffic import json_responses, xhr_requests
from parcelflow.sources.tables import read_table, stream_table
from parcelflow.streaming import captures as stream_captures
from parcelflow.streaming import links as stream_links
from parcelflow.streaming import traffic as stream_traffic
from parcelflow.streaming.captures import read_output
from parcelflow.streaming.runs import append_to_files, finish


def land_in_parts(src_base: str, dst_base: str, name: str, order: str, parts: int) -> list[str]:
    """Split a table into ``parts`` files in arrival order; return them, not yet visible."""
    table = pq.read_table(os.path.join(src_base, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, [(order, "ascending")]))
    staging = os.path.join(dst_base, "_staging", name)
    os.makedirs(staging, exist_ok=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    os.makedirs(os.path.join(dst_base, f"{name}.parquet"), exist_ok=True)
    return files


def publish(files: list[str], dst_base: str, name: str) -> None:
    for f in files:
        os.rename(f, os.path.join(dst_base, f"{name}.parquet", os.path.basename(f)))


def copy_table(src_base: str, dst_base: str, name: str) -> None:
    pq.write_table(pq.read_table(os.path.join(src_base, f"{name}.parquet")), os.path.join(dst_base, f"{name}.parquet"))


def run_twice(tmp_path, files, base, name, start):
    """Publish the first half, run, publish the rest, run again on the same checkpoint."""
    half = len(files) // 2
    publish(files[:half], str(base), name)
    start()
    publish(files[half:], str(base), name)
    start()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_new_links_stream_survives_restart(spark, data_root, tmp_path, scale):
    src = os.path.join(data_root, scale)
    base = tmp_path / "in"
    files = land_in_parts(src, str(base), "captures", "page_id", 4)
    copy_table(src, str(base), "cities")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    conf = jobs.crawl_config(spark)

    def start():
        caps = stream_table(spark, str(base), "captures", max_files=1)
        keys = stream_links.new_link_keys(caps, read_table(spark, str(base), "cities"), conf)
        finish(append_to_files(keys, out, ck))

    run_twice(tmp_path, files, base, "captures", start)
    got = read_output(spark, out, stream_links.LINK_KEY_SCHEMA).collect()
    assert len(got) == len(set(got)), "a key was emitted twice"
    want = jobs.distinct_links(spark, src).select("city_id", "url").collect()
    assert set(got) == set(want)


def test_capture_quarantine_stream_keeps_every_row_once(spark, data_root, tmp_path):
    src = os.path.join(data_root, "odd")
    base = tmp_path / "in"
    files = land_in_parts(src, str(base), "captures", "page_id", 4)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def start():
        caps = stream_table(spark, str(base), "captures", max_files=1)
        finish(stream_captures.quarantine_captures(caps, out, ck))

    run_twice(tmp_path, files, base, "captures", start)
    got = stream_captures.validated_captures(spark, out)
    caps = read_table(spark, src, "captures")
    want = caps.select("page_id", "url", "status", stream_captures.capture_reason().alias("reason"))
    assert Counter(tuple(r) for r in got.select("page_id", "url", "status", "reason").collect()) == Counter(
        tuple(r) for r in want.collect()
    )
    assert got.filter("good <> (reason IS NULL)").count() == 0
    good_ids = {r.page_id for r in stream_captures.page_table(spark, out).collect()}
    bad = {r.page_id: r.reason for r in stream_captures.quarantine_table(spark, out).collect()}
    assert good_ids == {r.page_id for r in want.filter("reason IS NULL").collect()}
    assert bad == {r.page_id: r.reason for r in want.filter("reason IS NOT NULL").collect()}


def test_traffic_stream_emits_each_input_row_once(spark, data_root, tmp_path):
    src = os.path.join(data_root, "odd")
    base = tmp_path / "in"
    req_files = land_in_parts(src, str(base), "requests", "seq", 4)
    resp_files = land_in_parts(src, str(base), "responses", "seq", 4)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def start():
        events = stream_traffic.traffic_events(
            stream_table(spark, str(base), "requests", max_files=1),
            stream_table(spark, str(base), "responses", max_files=1),
        )
        finish(append_to_files(events, out, ck))

    publish(req_files[:2], str(base), "requests")
    publish(resp_files[:2], str(base), "responses")
    start()
    publish(req_files[2:], str(base), "requests")
    publish(resp_files[2:], str(base), "responses")
    start()
    got = read_output(spark, out, stream_traffic.TRAFFIC_SCHEMA)
    calls = xhr_requests(read_table(spark, src, "requests"))
    replies = json_responses(read_table(spark, src, "responses"))
    assert Counter(tuple(r) for r in got.filter("kind = 'request'").select("seq", "url", "resource_type", "method").collect()) == Counter(
        tuple(r) for r in calls.collect()
    )
    assert Counter(tuple(r) for r in got.filter("kind = 'response'").select("seq", "url", "length", "sample").collect()) == Counter(
        tuple(r) for r in replies.select("seq", "url", "length", "sample").collect()
    )


def test_new_links_with_bounded_state_cover_the_same_keys(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    base = tmp_path / "in"
    files = land_in_parts(src, str(base), "captures", "page_id", 2)
    publish(files, str(base), "captures")
    copy_table(src, str(base), "cities")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    caps = stream_table(spark, str(base), "captures")
    keys = stream_links.new_link_keys(caps, read_table(spark, str(base), "cities"), jobs.crawl_config(spark), "400 days")
    finish(append_to_files(keys, out, ck))
    got = read_output(spark, out, stream_links.LINK_KEY_SCHEMA).collect()
    assert len(got) == len(set(got))
    assert set(got) == set(jobs.distinct_links(spark, src).select("city_id", "url").collect())


def test_streamed_listings_run_no_python_for_each_url(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    rows = stream_links.streamed_listings(stream_table(spark, src, "captures"), read_table(spark, src, "cities"), jobs.crawl_config(spark))
    assert "FlatMapGroups" not in rows._jdf.queryExecution().analyzed().toString()
