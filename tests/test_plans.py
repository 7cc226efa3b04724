"""Physical plans: no row-at-a-time Python, and raw HTML never crosses a join or aggregation shuffle."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from parcelflow import jobs
from parcelflow.operators.common import spread_small_scan
from parcelflow.operators.frontier import search_frontier
from parcelflow.plans.deep import deep_page_fields
from parcelflow.sources.tables import read_table

CRAWL_JOBS = [
    "structured_listings", "deep_listings", "card_listings", "crawl_rejects", "recrawl_queue",
    "profile_disagreement", "link_details", "refetch_changes", "capture_scan", "fill_rates",
]


def _seq(scala_seq):
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _nodes(plan):
    stack = [plan]
    while stack:
        node = stack.pop()
        yield node
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            stack.append(node.initialPlan())
        stack.extend(_seq(node.children()))
        if hasattr(node, "subqueries"):
            stack.extend(_seq(node.subqueries()))


def _physical(df):
    return df._jdf.queryExecution().executedPlan()


@pytest.mark.parametrize("name", CRAWL_JOBS)
def test_no_html_in_join_or_aggregate_shuffles(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    for node in _nodes(_physical(df)):
        kind = node.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec" and node.shuffleOrigin().toString() != "ENSURE_REQUIREMENTS":
            continue  # an explicit spread of a small scan, not a join or grouping
        if kind in ("ShuffleExchangeExec", "BroadcastExchangeExec"):
            names = [a.name() for a in _seq(node.output())]
            assert "html" not in names, f"{name}: {kind} carries html"
        assert kind not in ("BatchEvalPythonExec", "ArrowEvalPythonExec"), f"{name}: row-wise Python in plan"


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = jobs.fetched_ok(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), IsNotNull(html), EqualTo(status,200), Not(EqualTo(html,))]" in plan
    assert "ReadSchema: struct<page_id:bigint,url:string,final_url:string,status:int,html:string,fetched_at:timestamp>" in plan


def _times_read(df, part: str) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count(part)


def test_lines_are_not_split_anew_for_each_line(spark, data_root):
    """The contact rule looks at the line before; once for the value and once for the filter on it is enough."""
    assert _times_read(jobs.keyword_contact(spark, os.path.join(data_root, "sf0.001")), "split(") <= 2


def test_links_and_lines_are_worked_out_once_per_page(spark, data_root):
    fields = deep_page_fields(read_table(spark, os.path.join(data_root, "sf0.001"), "captures"))
    assert _times_read(fields, ".deep_items") == 1
    assert _times_read(fields, "split(") <= 2


def test_larger_captures_get_more_tasks(spark, data_root):
    captures = read_table(spark, os.path.join(data_root, "sf0.01"), "captures")
    assert spread_small_scan(captures, "page_id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread_small_scan(captures, "page_id", task_bytes=20_000).rdd.getNumPartitions() > 4 * spark.sparkContext.defaultParallelism


def test_search_pages_of_one_city_are_listed_by_several_tasks(spark):
    cities = spark.createDataFrame([(1, "Agra", 100_001)], "city_id bigint, city string, max_pages int")
    pages = search_frontier(cities, jobs.crawl_config(spark), ["structured"])
    assert sorted(r.page_no for r in pages.select("page_no").collect()) == list(range(1, 100_002))
    shares = pages.groupBy(F.spark_partition_id()).count().collect()
    assert len(shares) > 1 and max(r["count"] for r in shares) < 70_000


def test_search_captures_are_found_where_search_urls_are_too_many_to_broadcast(spark, data_root, monkeypatch):
    base = os.path.join(data_root, "sf0.001")
    want = jobs.resolved_search_pages(spark, base).collect()
    monkeypatch.setattr(jobs, "BROADCAST_MAX_BYTES", 0)
    found = jobs.search_captures(spark, base, read_table(spark, base, "cities"), jobs.crawl_config(spark), "deep")
    for node in _nodes(_physical(found)):
        assert node.getClass().getSimpleName() != "SortMergeJoinExec"
    assert sorted(jobs.resolved_search_pages(spark, base).collect()) == sorted(want)
