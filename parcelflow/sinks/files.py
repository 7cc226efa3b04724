"""Listing CSVs: fixed headers and column order, ``N/A`` for gaps, one folder per city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.config import CSV_HEADERS, MISSING

BOM = "\ufeff"


def listing_records(listings: DataFrame, with_url: bool = True) -> DataFrame:
    """Listing rows under the export headers, in export order, with ``N/A`` for every gap.

    The card profile has no URL column. An empty string counts as a gap.
    """
    cols = ["city", "price", "location", "size", "contact"] + (["url"] if with_url else [])
    out = [
        F.coalesce(F.when(F.col(c) != "", F.col(c)), F.lit(MISSING)).alias(CSV_HEADERS[c]) for c in cols
    ]
    return listings.select("city_slug", "city_id", "page_no", "pos", *out)


def write_listings_csv(listings: DataFrame, path: str, with_url: bool = True, mode: str = "errorifexists") -> None:
    """Write ``path/city_slug=<slug>/part-*.csv``, each file headed and BOM-marked, rows in discovery order.

    Cities that share a slug follow one another in its folder.
    Range partitioning on (city_slug, city_id, page_no, pos) keeps each city's rows in order across
    its part files while splitting a large city over several tasks, so one busy city does
    not become one long task. A city without rows gets no folder.
    """
    records = listing_records(listings, with_url)
    first = CSV_HEADERS["city"]
    ordered = (
        records.repartitionByRange("city_slug", "city_id", "page_no", "pos")
        .sortWithinPartitions("city_slug", "city_id", "page_no", "pos")
        .drop("city_id", "page_no", "pos")
        .withColumnRenamed(first, BOM + first)
    )
    (
        ordered.write.mode(mode)
        .partitionBy("city_slug")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_listings_csv(spark, path: str, with_url: bool = True) -> DataFrame:
    """Read back a folder written by :func:`write_listings_csv`.

    The schema is given (every column a string, ``city_slug`` included), so header names
    carry no BOM and slugs that look like numbers stay strings.
    """
    cols = ["city", "price", "location", "size", "contact"] + (["url"] if with_url else [])
    schema = T.StructType(
        [T.StructField(CSV_HEADERS[c], T.StringType()) for c in cols]
        + [T.StructField("city_slug", T.StringType())]
    )
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
