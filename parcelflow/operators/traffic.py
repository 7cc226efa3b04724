"""Network request and response logs: data-call filters, summaries and endpoint stats.

The request log is the largest table and one beacon URL holds a large share of it, so
every grouping here either combines map-side (partial aggregates) or groups by ``seq``,
which is unique per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.json_fields import count_fields
from parcelflow.functions.pagepass import ship_package
from parcelflow.operators.common import carry_forward

DATA_CALL_TYPES = ("xhr", "fetch")
PAGE_LOAD_TYPE = "document"
CONTENT_TYPE = "content-type"
JSON_MARK = "json"
MIN_BODY_CHARS = 200
SAMPLE_CHARS = 120


def xhr_requests(requests: DataFrame) -> DataFrame:
    """Requests whose resource type is exactly ``xhr`` or ``fetch`` (case-sensitive)."""
    return requests.filter(F.col("resource_type").isin(*DATA_CALL_TYPES)).select(
        "seq", "url", "resource_type", "method"
    )


def content_type(headers="headers"):
    return F.col(headers).getItem(CONTENT_TYPE)


def json_responses(responses: DataFrame) -> DataFrame:
    """JSON responses with a body over 200 characters, with a 120-character sample."""
    ct = content_type()
    keep = F.coalesce(ct.contains(JSON_MARK), F.lit(False)) & F.coalesce(
        F.length("body") > MIN_BODY_CHARS, F.lit(False)
    )
    return responses.filter(keep).select(
        "seq",
        "url",
        F.length("body").cast("int").alias("length"),
        F.substring("body", 1, SAMPLE_CHARS).alias("sample"),
        "body",
    )


def request_summary(requests: DataFrame, n: int = 30, width: int = 100) -> DataFrame:
    """The first ``n`` data calls by seq, URLs cut to ``width``, each with the total count."""
    calls = xhr_requests(requests)
    total = calls.select(F.count(F.lit(1))).scalar()
    first = calls.orderBy("seq", "url", "method", "resource_type").limit(n)
    ranked = first.withColumn(
        "rank", F.row_number().over(_global_order("seq", "url", "method", "resource_type"))
    ).withColumn("total", total)
    return ranked.select(
        F.col("rank").cast("int"),
        "seq",
        "method",
        "resource_type",
        F.substring("url", 1, width).alias("url"),
        F.col("total").cast("bigint"),
    )


def response_summary(responses: DataFrame, n: int = 25, width: int = 90) -> DataFrame:
    data = json_responses(responses)
    total = data.select(F.count(F.lit(1))).scalar()
    first = data.orderBy("seq").limit(n)
    ranked = first.withColumn("rank", F.row_number().over(_global_order("seq"))).withColumn("total", total)
    return ranked.select(
        F.col("rank").cast("int"),
        "seq",
        F.substring("url", 1, width).alias("url"),
        "length",
        "sample",
        F.col("total").cast("bigint"),
    )


def _global_order(*cols):
    """Order for ranking the at most ``n`` rows that a top-n limit already gathered."""
    return Window.orderBy(*cols)


def api_endpoint_stats(requests: DataFrame) -> DataFrame:
    """Per endpoint (URL before '?'): distinct calls, methods, first and last seq."""
    calls = xhr_requests(requests)
    endpoint = F.substring_index("url", "?", 1)
    return (
        calls.select(endpoint.alias("endpoint"), "seq", F.upper("method").alias("method"))
        .groupBy("endpoint")
        .agg(
            F.count_distinct("seq").alias("calls"),
            F.array_sort(F.collect_set("method")).alias("methods"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def page_loads(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per page load (a request of type ``document``): the requests up to the next one, their endpoints and JSON received.

    A request belongs to the last page load before it; those before the first are left out.
    """
    log = requests.dropDuplicates(["seq"]).select(
        "seq",
        F.coalesce(F.col("resource_type") == PAGE_LOAD_TYPE, F.lit(False)).alias("loads"),
        F.coalesce(F.col("resource_type").isin(*DATA_CALL_TYPES), F.lit(False)).alias("calls"),
        "url",
    )
    log = log.withColumn("own", F.when(F.col("loads"), F.col("seq")))
    # Only a page load and a data call are asked for their URL later on.
    log = log.withColumn("url", F.when(F.col("loads"), F.col("url")).when(F.col("calls"), F.substring_index("url", "?", 1)))
    received = json_responses(responses).select("seq", "length")
    return (
        carry_forward(log, "seq", "own", "page")
        .where("page IS NOT NULL")
        .join(received, "seq", "left")
        .groupBy(F.col("page").alias("seq"))
        .agg(
            F.max(F.when(F.col("loads"), F.col("url"))).alias("url"),
            F.count_if(~F.col("loads")).alias("n_requests"),
            F.count_if("calls").alias("data_calls"),
            F.array_sort(F.collect_set(F.when(F.col("calls"), F.col("url")))).alias("endpoints"),
            F.coalesce(F.sum(F.when(~F.col("loads"), F.col("length"))), F.lit(0)).cast("long").alias("json_chars"),
        )
    )


def api_response_fields(responses: DataFrame) -> DataFrame:
    """Per data endpoint, the fields of its JSON answers: path, type, in how many answers and how often.

    Digits that are a whole part of an endpoint's path stand for ids and are written ``{id}``. Bodies that are not exactly one
    JSON value are left out.
    """
    endpoint = F.regexp_replace(F.substring_index("url", "?", 1), r"(?<=/)(?<!://)[0-9]+(?=/|\z)", "{id}")
    bodies = json_responses(responses).select(endpoint.alias("endpoint"), "body")
    ship_package(responses.sparkSession)
    found = bodies.mapInArrow(count_fields, "endpoint string, path string, type string, n_responses bigint, n_values bigint")
    totals = [F.sum(c).alias(c) for c in ("n_responses", "n_values")]
    return found.groupBy("endpoint", "path", "type").agg(*totals)


def request_response_pairs(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Each distinct request seq with its response's content type and body length."""
    reqs = requests.dropDuplicates(["seq"]).select("seq", "url", "resource_type", "method")
    resp = responses.select(
        "seq",
        content_type().alias("content_type"),
        F.length("body").cast("int").alias("body_length"),
        F.lit(True).alias("_answered"),
    )
    return reqs.join(resp, "seq", "left").select(
        "seq",
        "url",
        "resource_type",
        "method",
        F.coalesce("_answered", F.lit(False)).alias("answered"),
        "content_type",
        "body_length",
    )


def response_content_types(responses: DataFrame) -> DataFrame:
    """Per stored content type (NULL when absent): responses, NULL bodies, and JSON-filter passes."""
    ct = content_type()
    kept = F.coalesce(ct.contains(JSON_MARK), F.lit(False)) & F.coalesce(
        F.length("body") > MIN_BODY_CHARS, F.lit(False)
    )
    return (
        responses.select(ct.alias("content_type"), F.col("body").isNull().alias("_null"), kept.alias("_kept"))
        .groupBy("content_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("_null").alias("null_bodies"),
            F.count_if("_kept").alias("kept"),
        )
    )


# Reference SQL (DuckDB dialect, tables as views under their names) stating what these
# jobs return; the tests compare each job with its statement.

XHR_REQUESTS_SQL = """
SELECT seq, url, resource_type, method
FROM requests
WHERE resource_type IN ('xhr', 'fetch')
"""

JSON_RESPONSES_SQL = """
SELECT seq, url, CAST(length(body) AS INTEGER) AS length, substr(body, 1, 120) AS sample, body
FROM responses
WHERE contains(headers['content-type'], 'json') AND length(body) > 200
"""

REQUEST_SUMMARY_SQL = """
WITH calls AS (
    SELECT seq, url, resource_type, method FROM requests WHERE resource_type IN ('xhr', 'fetch')
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY seq, url, method, resource_type) AS rn FROM calls
)
SELECT CAST(rn AS INTEGER) AS rank, seq, method, resource_type, substr(url, 1, 100) AS url,
       (SELECT CAST(count(*) AS BIGINT) FROM calls) AS total
FROM ranked
WHERE rn <= 30
"""

RESPONSE_SUMMARY_SQL = """
WITH kept AS (
    SELECT seq, url, CAST(length(body) AS INTEGER) AS length, substr(body, 1, 120) AS sample
    FROM responses
    WHERE contains(headers['content-type'], 'json') AND length(body) > 200
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY seq) AS rn FROM kept
)
SELECT CAST(rn AS INTEGER) AS rank, seq, substr(url, 1, 90) AS url, length, sample,
       (SELECT CAST(count(*) AS BIGINT) FROM kept) AS total
FROM ranked
WHERE rn <= 25
"""

API_ENDPOINT_STATS_SQL = """
SELECT split_part(url, '?', 1) AS endpoint,
       CAST(count(DISTINCT seq) AS BIGINT) AS calls,
       list_sort(list_distinct(list(upper(method)))) AS methods,
       min(seq) AS first_seq,
       max(seq) AS last_seq
FROM requests
WHERE resource_type IN ('xhr', 'fetch')
GROUP BY 1
"""

REQUEST_RESPONSE_PAIRS_SQL = """
WITH reqs AS (
    SELECT DISTINCT ON (seq) seq, url, resource_type, method FROM requests ORDER BY seq
)
SELECT r.seq, r.url, r.resource_type, r.method,
       p.seq IS NOT NULL AS answered,
       p.headers['content-type'] AS content_type,
       CAST(length(p.body) AS INTEGER) AS body_length
FROM reqs r LEFT JOIN responses p ON r.seq = p.seq
"""

RESPONSE_CONTENT_TYPES_SQL = """
SELECT headers['content-type'] AS content_type,
       CAST(count(*) AS BIGINT) AS n,
       CAST(count_if(body IS NULL) AS BIGINT) AS null_bodies,
       CAST(count_if(coalesce(contains(headers['content-type'], 'json'), false)
                     AND coalesce(length(body) > 200, false)) AS BIGINT) AS kept
FROM responses
GROUP BY 1
"""
