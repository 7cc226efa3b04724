"""Run requests: city names to slugs, display names and search URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.config import CrawlConfig
from parcelflow.functions.text import capitalized, city_slug, display_name


# Search pages of a city that one row stands for until they are spread over tasks.
BLOCK_PAGES = 1000


def city_dimension(cities: DataFrame) -> DataFrame:
    """One row per requested city: slug, display name, card-view name and validity flags."""
    slug = city_slug("city")
    return (
        cities.select("city_id", "city", "max_pages", slug.alias("slug"))
        .select(
            "city_id",
            "slug",
            display_name("slug").alias("name"),
            capitalized("city").alias("card_name"),
            (F.coalesce((F.col("slug") != "") & (F.col("max_pages") >= 1), F.lit(False))).alias(
                "valid_deep"
            ),
            F.coalesce(F.col("max_pages") >= 1, F.lit(False)).alias("valid_structured"),
            "city",
            "max_pages",
        )
    )


def search_frontier(cities: DataFrame, conf: CrawlConfig, profiles=("deep", "structured", "cards")) -> DataFrame:
    """Every search URL to try: (profile, city_id, page_no, template_rank, url).

    Page 1 has no suffix and page n the suffix ``-page-n``. Cities with fewer than one page
    are left out, and for the deep profile so are cities whose slug is empty.
    """
    dim = city_dimension(cities)
    tasks = cities.sparkSession.sparkContext.defaultParallelism
    parts = []
    for profile in profiles:
        valid = "valid_deep" if profile == "deep" else "valid_structured"
        templates = conf.template_sql(profile)
        key = "city" if profile == "cards" else "slug"
        # A few cities can ask for millions of pages, which the task that reads the cities would list alone.
        blocks = dim.filter(F.col(valid)).select(
            "city_id",
            F.col(key).alias("key"),
            "max_pages",
            F.explode(F.sequence(F.lit(1), F.col("max_pages"), F.lit(BLOCK_PAGES))).alias("first"),
        )
        last = F.least(F.col("first") + (BLOCK_PAGES - 1), F.col("max_pages"))
        base = blocks.repartition(tasks, "city_id", "first").select(
            "city_id", "key", F.explode(F.sequence(F.col("first"), last)).alias("page_no")
        )
        suffix = F.when(F.col("page_no") == 1, F.lit("")).otherwise(
            F.concat(F.lit("-page-"), F.col("page_no").cast("string"))
        )
        ranked = base.select(
            "city_id",
            "page_no",
            suffix.alias("suffix"),
            "key",
            F.posexplode(F.array(*[F.lit(t) for t in templates])).alias("rank0", "template"),
        )
        parts.append(
            ranked.select(
                F.lit(profile).alias("profile"),
                "city_id",
                F.col("page_no").cast("int").alias("page_no"),
                (F.col("rank0") + 1).cast("int").alias("template_rank"),
                F.expr("format_string(template, key, suffix)").alias("url"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect, tables as views under their names). DuckDB's regular
# expressions know only ASCII blanks, so Python's whitespace set is spelled out.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_SLUG = (
    "trim(regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(city, "
    f"'^{_WS}+|{_WS}+$', '', 'g')), '(?:{_WS}|_)+', '-', 'g'), '[^a-z0-9-]', '', 'g'), '-{{2,}}', '-', 'g'), '-')"
)

CITY_DIMENSION_SQL = f"""
WITH slugged AS (
    SELECT city_id, city, max_pages, {_SLUG} AS slug FROM cities
), spaced AS (
    SELECT *, replace(slug, '-', ' ') AS s FROM slugged
)
SELECT city_id, slug,
       CASE WHEN slug = '' THEN NULL ELSE array_to_string(list_transform(range(1, length(s) + 1), lambda i:
           CASE WHEN substr(s, i, 1) BETWEEN 'a' AND 'z'
                     AND (i = 1 OR NOT (substr(s, i - 1, 1) BETWEEN 'a' AND 'z'))
                THEN upper(substr(s, i, 1)) ELSE substr(s, i, 1) END), '') END AS name,
       upper(substr(city, 1, 1)) || lower(substr(city, 2)) AS card_name,
       slug <> '' AND coalesce(max_pages >= 1, false) AS valid_deep,
       coalesce(max_pages >= 1, false) AS valid_structured
FROM spaced
"""

SEARCH_FRONTIER_SQL = f"""
WITH pages AS (
    SELECT city_id, city, {_SLUG} AS slug, CAST(unnest(range(1, max_pages + 1)) AS INTEGER) AS page_no
    FROM cities
    WHERE max_pages >= 1
), suffixed AS (
    SELECT *, CASE WHEN page_no = 1 THEN '' ELSE '-page-' || page_no END AS suffix FROM pages
)
SELECT 'deep' AS profile, city_id, page_no, 1 AS template_rank,
       'https://www.gharkhoj.example/property-in-' || slug || '-ffid' || suffix AS url
FROM suffixed WHERE slug <> ''
UNION ALL
SELECT 'deep', city_id, page_no, 2,
       'https://www.gharkhoj.example/property-for-sale-in-' || slug || '-ffid' || suffix
FROM suffixed WHERE slug <> ''
UNION ALL
SELECT 'structured', city_id, page_no, 1,
       'https://www.gharkhoj.example/property-in-' || slug || '-ffid' || suffix
FROM suffixed
UNION ALL
SELECT 'cards', city_id, page_no, 1,
       'https://www.gharkhoj.example/search/property/buy/' || city || suffix || '?city=1&preference=S&res_com=R'
FROM suffixed
"""
