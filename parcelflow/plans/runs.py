"""Whole crawl runs: compute a profile's listings and write every output it promises.

A run writes its listing CSVs (one folder per city), its completeness report and its
rejects table under one output folder. Incremental runs keep the seen set and the
listing archive as versioned tables, so a repeated or resumed run never double-counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators import archive as archive_ops
from parcelflow.operators import quality
from parcelflow.operators.common import cut_lineage
from parcelflow.plans.cards import CardRun
from parcelflow.plans.deep import DeepRun, deep_rejects, missing_counts, seen_update, unseen_run
from parcelflow.plans.structured import StructuredRun
from parcelflow.sinks.files import write_listings_csv
from parcelflow.sinks.tables import complete_attempt, latest_version, read_latest, write_new_version
from parcelflow.sources.tables import SCHEMAS

SEEN_SCHEMA = SCHEMAS["seen"]
ARCHIVE_SCHEMA = SCHEMAS["listing_archive"]


def write_structured_run(run: StructuredRun, out_dir: str) -> DataFrame:
    """Listings CSV, per-city fill rates and the rejects table of a structured run."""
    listings = cut_lineage(run.listings)
    write_listings_csv(listings, os.path.join(out_dir, "listings"))
    quality.fill_rates(listings).write.parquet(os.path.join(out_dir, "fill_rates"))
    quality.crawl_rejects(run).write.parquet(os.path.join(out_dir, "rejects"))
    return listings


def write_deep_run(run: DeepRun, out_dir: str) -> DataFrame:
    """Listings CSV, per-city missing counts and the rejects table of a deep run."""
    listings = cut_lineage(run.listings)
    write_listings_csv(listings, os.path.join(out_dir, "listings"))
    missing_counts(listings).write.parquet(os.path.join(out_dir, "missing_counts"))
    deep_rejects(run).write.parquet(os.path.join(out_dir, "rejects"))
    return listings


def write_card_run(run: CardRun, out_dir: str) -> DataFrame:
    """Listings CSV (no URL column), audit counts and the rejects table of a card run."""
    listings = cut_lineage(run.listings.withColumn("city_slug", run.listings["city"]))
    write_listings_csv(listings, os.path.join(out_dir, "listings"), with_url=False)
    run.counts.write.parquet(os.path.join(out_dir, "counts"))
    run.rejects.write.parquet(os.path.join(out_dir, "rejects"))
    return listings


def current_seen(spark: SparkSession, seen_root: str, first_seen: DataFrame | None = None) -> tuple[int, DataFrame]:
    """The newest version of the seen set and its number; ``first_seen`` becomes the first version."""
    if latest_version(spark, seen_root) is None:
        seed = first_seen if first_seen is not None else spark.createDataFrame([], SEEN_SCHEMA)
        write_new_version(seed.select("city_id", "url"), seen_root)
    return latest_version(spark, seen_root), read_latest(spark, seen_root, SEEN_SCHEMA)


def write_seen(found: DeepRun, seen: DataFrame, seen_root: str) -> DataFrame:
    """Add the links of ``found`` to ``seen`` as the next version of the seen set."""
    v = write_new_version(seen_update(found, seen), seen_root)
    return found.cities.sparkSession.read.schema(SEEN_SCHEMA).parquet(f"{seen_root}/version={v}")


def resume_deep_run(
    found: DeepRun, captures: DataFrame, seen_root: str, out_root: str, first_seen: DataFrame | None = None
) -> DataFrame:
    """A deep run that skips links earlier runs attempted and then records its own.

    ``found`` needs no captures but search pages; of ``captures`` only the new links' pages are parsed. The
    seen set is a versioned table at ``seen_root`` (``first_seen`` seeds it when it has no version yet).
    The outputs of the run that consumed seen version v go to ``out_root/run=v``; the new seen set
    becomes version v+1. A run stopped after writing its outputs but before the new seen version
    redoes only the seen update, and a run over the newest seen set emits nothing already emitted.
    """
    spark = captures.sparkSession
    v, seen = current_seen(spark, seen_root, first_seen)
    folder = os.path.join(out_root, f"run={v}")
    out, attempt = complete_attempt(spark, folder, last="rows")
    if out is None:
        out = f"{folder}/attempt={attempt}"
        write_deep_run(unseen_run(found, captures, seen), out).write.parquet(f"{out}/rows")
    write_seen(found, seen, seen_root)
    return spark.read.parquet(f"{out}/rows")


def merge_into_archive(current: DataFrame, archive_root: str, first_archive: DataFrame | None = None) -> DataFrame:
    """Upsert current listings into the versioned archive by URL; return its rows and where each came from.

    The newest scraped_at wins and current rows win ties, so merging the same rows again
    gives the same archive.
    """
    spark = current.sparkSession
    if latest_version(spark, archive_root) is None:
        seed = first_archive if first_archive is not None else spark.createDataFrame([], ARCHIVE_SCHEMA)
        write_new_version(seed.select(*archive_ops.ARCHIVE_COLUMNS), archive_root)
    archive = read_latest(spark, archive_root, ARCHIVE_SCHEMA)
    merged = cut_lineage(archive_ops.listing_archive_upsert(archive, current))
    write_new_version(merged.select(*archive_ops.ARCHIVE_COLUMNS), archive_root)
    return merged
