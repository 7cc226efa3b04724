"""The request and response filters applied to the event logs as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.traffic import json_responses, xhr_requests

TRAFFIC_SCHEMA = (
    "kind string, seq bigint, url string, resource_type string, method string, length int, sample string"
)


def traffic_events(requests_stream: DataFrame, responses_stream: DataFrame) -> DataFrame:
    """Data calls and JSON responses as one append-only stream of tagged rows.

    Both filters are stateless, so every input row is judged once as it arrives and
    repeated input rows pass as often as they occur.
    """
    calls = xhr_requests(requests_stream).select(
        F.lit("request").alias("kind"),
        "seq",
        "url",
        "resource_type",
        "method",
        F.lit(None).cast("int").alias("length"),
        F.lit(None).cast("string").alias("sample"),
    )
    replies = json_responses(responses_stream).select(
        F.lit("response").alias("kind"),
        "seq",
        "url",
        F.lit(None).cast("string").alias("resource_type"),
        F.lit(None).cast("string").alias("method"),
        "length",
        "sample",
    )
    return calls.unionByName(replies)
