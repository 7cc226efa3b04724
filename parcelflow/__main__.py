"""Command line: run one crawl profile over a folder of crawl tables and write its outputs.

    python -m parcelflow structured --tables /data/crawl --out /data/runs/run-1
    python -m parcelflow structured --tables DIR --out DIR --archive-root DIR
    python -m parcelflow deep --tables DIR --out DIR --seen-root DIR
    python -m parcelflow deep --city "New Delhi" --pages 3 --tables DIR --out DIR

With ``--seen-root`` a deep run reads and writes only what no earlier run attempted.
With ``--city`` (and ``--pages``, default 1) the run covers that one city instead of the
``cities`` table.

The Spark session comes from the launcher settings (``PYSPARK_SUBMIT_ARGS``, Spark defaults) or a local default.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from parcelflow import jobs
from parcelflow.plans import runs
from parcelflow.session import configure
from parcelflow.plans.cards import CardRun
from parcelflow.plans.deep import DeepRun
from parcelflow.plans.structured import StructuredRun
from parcelflow.sources.tables import SCHEMAS, read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="parcelflow", description=__doc__.splitlines()[0])
    parser.add_argument("profile", choices=["structured", "deep", "cards"])
    parser.add_argument("--tables", required=True, help="folder holding cities, captures and seen")
    parser.add_argument("--out", required=True, help="new folder for this run's outputs")
    parser.add_argument("--host", help="portal host the search URLs start with")
    parser.add_argument("--seen-root", help="deep only: versioned seen table to resume from and extend")
    parser.add_argument("--archive-root", help="structured only: versioned listing archive to merge the listings into")
    parser.add_argument("--city", help="crawl this one city instead of the cities table")
    parser.add_argument("--pages", type=int, default=1, help="with --city: search pages to read")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"parcelflow-{args.profile}").getOrCreate())
    if args.host:
        spark.conf.set("parcelflow.host", args.host)
    cities = read_table(spark, args.tables, "cities")
    if args.city is not None:
        cities = spark.createDataFrame([(1, args.city, args.pages)], SCHEMAS["cities"])
    captures = jobs.page_captures(spark, args.tables)
    conf = jobs.crawl_config(spark)
    if args.profile == "structured":
        listings = runs.write_structured_run(StructuredRun(cities, captures, conf), args.out)
        if args.archive_root:
            first = read_table(spark, args.tables, "listing_archive")
            runs.merge_into_archive(listings, args.archive_root, first_archive=first)
    elif args.profile == "deep" and args.seen_root:
        found = DeepRun(cities, jobs.search_captures(spark, args.tables, cities, conf, "deep"), conf)
        first = read_table(spark, args.tables, "seen")
        runs.resume_deep_run(found, captures, args.seen_root, args.out, first_seen=first)
    elif args.profile == "deep":
        runs.write_deep_run(DeepRun(cities, captures, conf), args.out)
    else:
        runs.write_card_run(CardRun(cities, captures, conf), args.out)


if __name__ == "__main__":
    main()
