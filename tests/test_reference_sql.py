"""Jobs against the reference SQL that states what they return, run in DuckDB on the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from parcelflow import jobs
from parcelflow.operators import archive, captures, frontier, traffic

TABLES = ["cities", "captures", "seen", "requests", "responses", "listing_archive"]

CASES = {
    "fetched_ok": (jobs.fetched_ok, captures.FETCHED_OK_SQL),
    "latest_captures": (jobs.latest_captures, captures.LATEST_CAPTURES_SQL),
    "capture_scan": (jobs.capture_scan, captures.CAPTURE_SCAN_SQL),
    "refetch_changes": (jobs.refetch_changes, captures.REFETCH_CHANGES_SQL),
    "fetch_volume_by_hour": (jobs.fetch_volume_by_hour, captures.FETCH_VOLUME_BY_HOUR_SQL),
    "xhr_requests": (jobs.xhr_requests, traffic.XHR_REQUESTS_SQL),
    "json_responses": (jobs.json_responses, traffic.JSON_RESPONSES_SQL),
    "request_summary": (jobs.request_summary, traffic.REQUEST_SUMMARY_SQL),
    "response_summary": (jobs.response_summary, traffic.RESPONSE_SUMMARY_SQL),
    "api_endpoint_stats": (jobs.api_endpoint_stats, traffic.API_ENDPOINT_STATS_SQL),
    "request_response_pairs": (jobs.request_response_pairs, traffic.REQUEST_RESPONSE_PAIRS_SQL),
    "response_content_types": (jobs.response_content_types, traffic.RESPONSE_CONTENT_TYPES_SQL),
    "archive_fill_trend": (jobs.archive_fill_trend, archive.ARCHIVE_FILL_TREND_SQL),
    "city_dimension": (jobs.city_dimension, frontier.CITY_DIMENSION_SQL),
    "search_frontier": (jobs.search_frontier, frontier.SEARCH_FRONTIER_SQL),
}


def norm(v):
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def duck_rows(base: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(v) for v in row) for row in rel.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    base = os.path.join(data_root, scale)
    job, sql = CASES[name]
    cols, want = duck_rows(base, sql)
    got_df = job(spark, base)
    assert got_df.columns == cols
    got = [tuple(norm(v) for v in r) for r in got_df.collect()]
    assert Counter(got) == Counter(want)
