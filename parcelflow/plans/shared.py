"""One page pass for several crawl profiles over the same captures.

Parsing HTML is the costliest step of every crawl. A job that compares profiles parses
each capture once, works out both profiles' per-capture fields from that one pass, keeps
the latest capture per URL once, and hands each profile its own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.config import LINK_MARKERS
from parcelflow.functions.pagepass import page_pass
from parcelflow.operators.captures import latest_by_url
from parcelflow.operators.common import cut_lineage
from parcelflow.plans.deep import DEEP_KEEP, deep_fields_of, deep_inputs
from parcelflow.plans.structured import STRUCTURED_KEEP, structured_fields_of, structured_inputs
from parcelflow.sources.tables import with_capture_defaults

_STRUCTURED_OUT = [
    "status", "usable", "empty_html", "verdict", "links", "bad_entries", "price", "jsonld_location", "size", "contact",
]
_DEEP_OUT = ["search_verdict", "detail_verdict", "found", "price", "size", "contact"]


def latest_for_profiles(captures: DataFrame, markers=LINK_MARKERS) -> tuple[DataFrame, DataFrame]:
    """(structured latest, deep latest): each profile's per-URL table, from one page pass."""
    caps = with_capture_defaults(captures).filter(F.col("url").isNotNull())
    inputs = {**structured_inputs(), **deep_inputs()}
    pre = caps.select(
        "page_id", "url", "fetched_at", "status", "final_url", "html", *[c.alias(n) for n, c in inputs.items()]
    ).withColumn("needs_text", F.col("usable") | F.col("needs_node_text"))
    keep = list(dict.fromkeys(["page_id", "url", "fetched_at", *STRUCTURED_KEEP, *DEEP_KEEP]))
    parsed = page_pass(
        pre,
        ["jsonld", "node_text", "title_html", "anchors"],
        keep=keep,
        base_col="final_url",
        only_where={"node_text": "needs_text", "title_html": "needs_title"},
    )
    deep_needs = [*DEEP_KEEP, "title_html", "node_text", "objects", "anchors"]
    with_structured = structured_fields_of(parsed, keep=deep_needs, prefix="s_")
    both = deep_fields_of(with_structured, keep=[f"s_{c}" for c in _STRUCTURED_OUT], prefix="d_", markers=markers)
    cols = [c for c in both.columns if c != "url"]
    latest = cut_lineage(latest_by_url(both, cols))
    common = ["url", "page_id", "fetched_at"]
    structured = latest.select(*common, *[F.col(f"s_{c}").alias(c) for c in _STRUCTURED_OUT], "n_captures")
    deep = latest.select(*common, *[F.col(f"d_{c}").alias(c) for c in _DEEP_OUT], "n_captures")
    return structured, deep
