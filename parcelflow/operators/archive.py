"""The listing archive of earlier exports: latest rows, upserts, changes, history and fill trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.config import FIELDS, MISSING
from parcelflow.functions.text import fill_pct

ARCHIVE_COLUMNS = ["url", "city_id", "city", "price", "location", "size", "contact", "scraped_at"]
_VALUES = ["city_id", "city", "price", "location", "size", "contact"]


def archive_latest(archive: DataFrame) -> DataFrame:
    """Per URL: the row with the greatest scraped_at, and how many export runs held the URL."""
    rows = archive.select(*ARCHIVE_COLUMNS)
    latest = F.max_by(F.struct(*_VALUES, "scraped_at"), F.col("scraped_at"))
    return (
        rows.groupBy("url")
        .agg(latest.alias("r"), F.count_distinct("scraped_at").alias("runs"))
        .select("url", *[F.col(f"r.{c}").alias(c) for c in _VALUES], F.col("r.scraped_at").alias("scraped_at"), "runs")
    )


def as_archive_rows(listings: DataFrame) -> DataFrame:
    """Current listings in archive shape: gaps as 'N/A', scraped_at = detail fetch time."""
    return listings.select(
        "url",
        "city_id",
        "city",
        *[F.coalesce(F.col(f), F.lit(MISSING)).alias(f) for f in FIELDS],
        F.col("fetched_at").alias("scraped_at"),
    )


def listing_archive_upsert(archive: DataFrame, current: DataFrame) -> DataFrame:
    """One row per URL across archive and current rows: the latest wins, current on ties.

    Of rows tied in both, as for a URL listed under two cities, the one with the larger city id
    and values wins, so merging the same rows again changes nothing.
    """
    rows = archive.select(*ARCHIVE_COLUMNS).withColumn("_rank", F.lit(0)).unionByName(
        as_archive_rows(current).withColumn("_rank", F.lit(1))
    )
    winner = F.max_by(
        F.struct(*_VALUES, "scraped_at", "_rank"), F.struct("scraped_at", "_rank", "city_id", *_VALUES)
    )
    return (
        rows.groupBy("url")
        .agg(winner.alias("w"))
        .select(
            "url",
            *[F.col(f"w.{c}").alias(c) for c in _VALUES],
            F.col("w.scraped_at").alias("scraped_at"),
            F.when(F.col("w._rank") == 1, "current").otherwise("archive").alias("source"),
        )
    )


def listing_changes(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Per current listing URL found in the archive, the fields that changed since its latest row.

    When distinct archive rows share the latest time, the URL is ambiguous and left out.
    """
    rows = archive.select(*ARCHIVE_COLUMNS).distinct()
    # Two grouped steps instead of a self-join, so a URL with very many archive rows is
    # combined map-side rather than sent whole to one task.
    per_time = rows.groupBy("url", "scraped_at").agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(f).alias(f"a_{f}") for f in FIELDS]
    )
    latest = per_time.groupBy("url").agg(
        F.max_by(F.struct("_n", *[f"a_{f}" for f in FIELDS]), F.col("scraped_at")).alias("_l")
    )
    unique_latest = latest.filter(F.col("_l._n") == 1).select(
        "url", *[F.col(f"_l.a_{f}").alias(f"a_{f}") for f in FIELDS]
    )
    # A URL listed for two cities is one current row per city; equal rows count once.
    cur = as_archive_rows(current).select("url", *[F.col(f).alias(f"c_{f}") for f in FIELDS]).distinct()
    j = cur.join(unique_latest, "url", "inner")
    return (
        j.select(
            "url",
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f).alias("field"),
                            F.col(f"a_{f}").alias("old_value"),
                            F.col(f"c_{f}").alias("new_value"),
                        )
                        for f in FIELDS
                    ]
                )
            ).alias("x"),
        )
        .filter(~F.col("x.old_value").eqNullSafe(F.col("x.new_value")))
        .select("url", "x.field", "x.old_value", "x.new_value")
    )


def listing_history(archive: DataFrame, current: DataFrame) -> DataFrame:
    """One row per period in which a listing's values stayed the same, over the archive and current rows.

    Equal rows count once, so a listing has at most one row per export, value and city. Values that
    return after a change begin a new version.
    """
    key = ["city_id", "url"]
    columns = [*key, *FIELDS, "scraped_at"]
    rows = archive.select(*columns).unionByName(as_archive_rows(current).select(*columns)).distinct()
    in_time = Window.partitionBy(*key).orderBy("scraped_at", *FIELDS)
    values = F.struct(*FIELDS)
    # Each value is compared with the row before; a listing's first row has none and differs.
    changed = ~values.eqNullSafe(F.lag(values).over(in_time))
    versions = (
        rows.withColumn("_changed", changed.cast("int"))
        .withColumn("version", F.sum("_changed").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
        .groupBy(*key, "version")
        .agg(*[F.first(f).alias(f) for f in FIELDS], F.min("scraped_at").alias("valid_from"), F.count("*").alias("sightings"))
    )
    following = F.lead("valid_from").over(Window.partitionBy(*key).orderBy("version"))
    return versions.select(*key, "version", *FIELDS, "valid_from", following.alias("valid_to"), "sightings")


def archive_fill_trend(archive: DataFrame) -> DataFrame:
    """Per export day and field: rows, rows with 'N/A', and the fill percentage."""
    rows = archive.select(*ARCHIVE_COLUMNS).distinct()
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(F.col(f) == MISSING).alias(f"m_{f}") for f in FIELDS]
    per_day = rows.groupBy(F.to_date("scraped_at").alias("day")).agg(*aggs)
    stacked = per_day.select(
        "day",
        F.col("total").cast("bigint").alias("total"),
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"m_{f}").alias("missing")) for f in FIELDS])
        ).alias("m"),
    )
    return stacked.select(
        "day",
        F.col("m.field").alias("field"),
        "total",
        F.col("m.missing").cast("bigint").alias("missing"),
        fill_pct(F.col("m.missing"), F.col("total")).alias("pct"),
    )


# Reference SQL (DuckDB dialect, tables as views under their names) for the fill trend.

ARCHIVE_FILL_TREND_SQL = """
WITH rows AS (SELECT DISTINCT * FROM listing_archive),
per_day AS (
    SELECT CAST(scraped_at AS DATE) AS day, count(*) AS total,
           count_if(price = 'N/A') AS m_price, count_if(location = 'N/A') AS m_location,
           count_if(size = 'N/A') AS m_size, count_if(contact = 'N/A') AS m_contact
    FROM rows GROUP BY 1
), stacked AS (
    SELECT day, total, 'price' AS field, m_price AS missing FROM per_day
    UNION ALL SELECT day, total, 'location', m_location FROM per_day
    UNION ALL SELECT day, total, 'size', m_size FROM per_day
    UNION ALL SELECT day, total, 'contact', m_contact FROM per_day
)
SELECT day, field, CAST(total AS BIGINT) AS total, CAST(missing AS BIGINT) AS missing,
       CAST(round_even((1 - CAST(missing AS DOUBLE) / CAST(total AS DOUBLE)) * 100, 0) AS INTEGER) AS pct
FROM stacked
"""
