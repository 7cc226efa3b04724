"""Captured pages: validation, the usable-page filter and one capture per URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow import config
from parcelflow.operators.common import bounded_broadcast, cut_lineage
from parcelflow.sources.tables import CAPTURE_COLUMNS, with_capture_defaults


def capture_scan(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split captures into (pages, quarantine).

    Pages have page_id, url and html, and a page_id no other row uses; ``final_url`` and
    ``status`` get their defaults. The quarantine holds the other rows with a reason. The
    repeated-id check aggregates page ids alone, so HTML never shuffles.
    """
    caps = with_capture_defaults(captures)
    repeated = (
        caps.filter(F.col("page_id").isNotNull())
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
        .select("page_id", F.lit(True).alias("_repeated"))
    )
    # Repeated ids are few. They are counted once, then broadcast behind a size check, so the captures
    # (with their HTML) are tagged where they were scanned instead of being shuffled.
    tagged = caps.join(bounded_broadcast(cut_lineage(repeated)), "page_id", "left")
    reason = (
        F.when(F.col("page_id").isNull(), "missing_page_id")
        .when(F.col("url").isNull(), "missing_url")
        .when(F.col("html").isNull(), "missing_html")
        .when(F.col("_repeated"), "repeated_page_id")
    )
    tagged = tagged.withColumn("reason", reason).drop("_repeated")
    pages = tagged.filter(F.col("reason").isNull()).select(*CAPTURE_COLUMNS)
    quarantine = tagged.filter(F.col("reason").isNotNull()).select(*CAPTURE_COLUMNS, "reason")
    return pages, quarantine


def usable_condition(status="status", html="html"):
    """Fetched successfully: status exactly 200 and a non-empty body (NULL when unknown).

    As a filter it is pushed into the parquet scan; wrap it in :func:`usable` for a value.
    """
    return (F.col(status) == 200) & (F.col(html) != "")


def usable(status="status", html="html"):
    """:func:`usable_condition` as a boolean value, false when status or body is NULL."""
    return F.coalesce(usable_condition(status, html), F.lit(False))


def fetched_ok(captures: DataFrame) -> DataFrame:
    return captures.filter(usable_condition()).select("page_id", "url", "final_url", "fetched_at")


def latest_by_url(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per url: ``cols`` of the row with the latest fetched_at, then highest page_id.

    A grouped ``max_by`` combines map-side, so each task ships one candidate per URL.
    """
    chosen = F.max_by(
        F.struct(*[F.col(c) for c in cols]),
        F.struct(F.col("fetched_at"), F.col("page_id")),
    )
    return (
        df.groupBy("url")
        .agg(chosen.alias("_c"), F.count(F.lit(1)).alias("n_captures"))
        .select("url", "_c.*", "n_captures")
    )


def latest_captures(captures: DataFrame) -> DataFrame:
    caps = captures.filter(F.col("url").isNotNull())
    return latest_by_url(caps, ["page_id", "status", "fetched_at"])


def is_detail_url(url="url"):
    cond = F.lit(False)
    for m in config.LINK_MARKERS:
        cond = cond | F.col(url).contains(m)
    return F.coalesce(cond, F.lit(False))


def refetch_changes(captures: DataFrame) -> DataFrame:
    """URLs captured twice or more: first and latest status, times, and whether HTML changed.

    The HTML comparison uses a 128-bit digest pair per capture, so only digests shuffle.
    """
    caps = captures.filter(F.col("url").isNotNull()).select(
        "url", "page_id", "status", "fetched_at",
        F.struct(F.xxhash64("html"), F.md5(F.coalesce("html", F.lit(""))), F.col("html").isNull()).alias("digest"),
    )
    order = F.struct("fetched_at", "page_id")
    agg = caps.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.min_by(F.struct("status", "fetched_at", "digest"), order).alias("_first"),
        F.max_by(F.struct("status", "fetched_at", "digest"), order).alias("_last"),
    )
    return agg.filter(F.col("n_captures") >= 2).select(
        "url",
        "n_captures",
        F.col("_first.status").alias("first_status"),
        F.col("_last.status").alias("latest_status"),
        F.col("_first.fetched_at").alias("first_at"),
        F.col("_last.fetched_at").alias("latest_at"),
        (F.col("_first.digest") != F.col("_last.digest")).alias("html_changed"),
    )


def fetch_volume_by_hour(captures: DataFrame) -> DataFrame:
    """Captures per (hour fetched, page kind, status class), late rows in their own hour."""
    kind = F.when(is_detail_url(), "detail").otherwise("search")
    return (
        captures.select(
            F.date_trunc("hour", "fetched_at").alias("hour"),
            kind.alias("kind"),
            ((F.col("status") / 100).cast("int") * 100).cast("int").alias("status_class"),
            (F.col("html") == "").alias("_empty"),
        )
        .groupBy("hour", "kind", "status_class")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.coalesce(F.col("_empty"), F.lit(False))).alias("empty_html"),
        )
    )



# Reference SQL (DuckDB dialect, tables as views under their names) stating what some of
# these jobs return; the tests compare each job with its statement.

FETCHED_OK_SQL = """
SELECT page_id, url, final_url, fetched_at
FROM captures
WHERE status = 200 AND html IS NOT NULL AND html <> ''
"""

LATEST_CAPTURES_SQL = """
SELECT url, page_id, status, fetched_at, n_captures
FROM (
    SELECT url, page_id, status, fetched_at,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn,
           CAST(count(*) OVER (PARTITION BY url) AS BIGINT) AS n_captures
    FROM captures
    WHERE url IS NOT NULL
)
WHERE rn = 1
"""

CAPTURE_SCAN_SQL = """
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY page_id) AS copies FROM captures
)
SELECT page_id, url, coalesce(final_url, url) AS final_url, coalesce(status, 200) AS status,
       html, title, body_text, fetched_at
FROM counted
WHERE page_id IS NOT NULL AND url IS NOT NULL AND html IS NOT NULL AND copies = 1
"""

REFETCH_CHANGES_SQL = """
WITH ordered AS (
    SELECT url, status, fetched_at, html,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS first_rn,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS last_rn,
           count(*) OVER (PARTITION BY url) AS n
    FROM captures
    WHERE url IS NOT NULL
)
SELECT f.url, CAST(f.n AS BIGINT) AS n_captures,
       f.status AS first_status, l.status AS latest_status,
       f.fetched_at AS first_at, l.fetched_at AS latest_at,
       f.html IS DISTINCT FROM l.html AS html_changed
FROM ordered f JOIN ordered l ON f.url = l.url AND l.last_rn = 1
WHERE f.first_rn = 1 AND f.n >= 2
"""

FETCH_VOLUME_BY_HOUR_SQL = """
SELECT date_trunc('hour', fetched_at) AS hour,
       CASE WHEN url LIKE '%-spid-%' OR url LIKE '%-npxid-%' THEN 'detail' ELSE 'search' END AS kind,
       CAST(CAST(trunc(status / 100) AS INTEGER) * 100 AS INTEGER) AS status_class,
       CAST(count(*) AS BIGINT) AS n,
       CAST(count_if(html = '') AS BIGINT) AS empty_html
FROM captures
GROUP BY ALL
"""
