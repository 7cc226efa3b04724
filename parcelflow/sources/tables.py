"""Declared schemas and readers for the crawl tables.

Every table is read with its schema spelled out, so a file with a missing or retyped column
fails loudly or defaults explicitly instead of being inferred differently run to run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.common import bounded_broadcast

SCHEMAS = {
    "cities": "city_id bigint, city string, max_pages int",
    "captures": (
        "page_id bigint, url string, final_url string, status int, html string, "
        "title string, body_text string, fetched_at timestamp"
    ),
    "seen": "city_id bigint, url string",
    "requests": "seq bigint, url string, resource_type string, method string",
    "responses": "seq bigint, url string, headers map<string,string>, body string",
    "listing_archive": (
        "url string, city_id bigint, city string, price string, location string, "
        "size string, contact string, scraped_at timestamp"
    ),
}

CAPTURE_COLUMNS = [
    "page_id", "url", "final_url", "status", "html", "title", "body_text", "fetched_at",
]


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one crawl table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one crawl table as a stream with its declared schema.

    The table is either a folder of parquet files (new files are picked up as they land)
    or a single ``{name}.parquet`` file inside ``base``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(base, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def with_capture_defaults(df: DataFrame) -> DataFrame:
    """Fill the optional capture columns: ``final_url`` defaults to ``url``, ``status`` to 200.

    Absent optional columns are added as NULL (``final_url``/``status`` then default too).
    """
    for name, kind in [
        ("final_url", "string"), ("status", "int"), ("title", "string"),
        ("body_text", "string"), ("fetched_at", "timestamp"),
    ]:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(kind))
    return df.withColumn("final_url", F.coalesce("final_url", "url")).withColumn(
        "status", F.coalesce(F.col("status"), F.lit(200))
    )


MANIFEST_SCHEMA = (
    "file string, page_id bigint, url string, final_url string, status int, title string, "
    "body_text string, fetched_at timestamp"
)


def read_captures(spark: SparkSession, path: str, fmt: str = "parquet", manifest: DataFrame | None = None) -> DataFrame:
    """Captured pages from ``path`` in one of three layouts, always with the capture schema.

    ``parquet`` and ``json`` (JSON lines) hold capture rows directly. ``html`` is a folder
    of raw page files, one page per file; ``manifest`` then gives each file's capture
    fields (:data:`MANIFEST_SCHEMA`, ``file`` being the file name). The manifest is joined
    by file name where the files are read: broadcast when its row count is within the
    bound, otherwise by a shuffle join.
    """
    if fmt in ("parquet", "json"):
        return spark.read.schema(SCHEMAS["captures"]).format(fmt).load(path)
    if fmt != "html":
        raise ValueError(f"unknown capture format {fmt!r}")
    if manifest is None:
        raise ValueError("raw HTML captures need a manifest naming each file's url and page_id")
    pages = spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file"),
        F.col("value").alias("html"),
    )
    meta = bounded_broadcast(manifest.select(*[c.split(" ")[0] for c in MANIFEST_SCHEMA.split(", ")]))
    return pages.join(meta, "file", "inner").select(*CAPTURE_COLUMNS)
