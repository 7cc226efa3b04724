"""Validating captures as they arrive: good rows to the page table, bad rows to quarantine.

One stream writes one file-sink table partitioned by ``kind``: ``kind=pages`` holds the
good captures and ``kind=quarantine`` the rest with their reason. The file sink's commit
log makes each micro-batch land exactly once, so a restart from the checkpoint neither
repeats nor loses rows and never has to remove anything it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.text import ustrip
from parcelflow.sources.tables import CAPTURE_COLUMNS, SCHEMAS, is_directory
from parcelflow.streaming.runs import finish

OUTPUT_SCHEMA = SCHEMAS["captures"] + ", reason string, kind string"


def capture_reason() -> Column:
    """Why a capture cannot be used, first applicable; NULL for a good capture."""
    return (
        F.when(F.col("url").isNull() | (ustrip("url") == ""), "missing_url")
        .when(F.col("html").isNull() | (F.col("html") == ""), "empty_html")
        .when(F.col("status").isNull() | ~F.col("status").between(100, 599), "bad_status")
    )


def quarantine_captures(captures_stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the validating stream into ``out_dir`` (``kind=pages`` and ``kind=quarantine``)."""
    tagged = captures_stream.select(*CAPTURE_COLUMNS, capture_reason().alias("reason")).withColumn(
        "kind", F.when(F.col("reason").isNull(), "pages").otherwise("quarantine")
    )
    writer = (
        tagged.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("kind")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stream's output folder; empty with ``schema`` before its first batch."""
    if is_directory(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def page_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The good captures the stream has accepted so far."""
    return read_output(spark, out_dir, OUTPUT_SCHEMA).filter(F.col("kind") == "pages").select(*CAPTURE_COLUMNS)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected captures so far, with the reason."""
    rows = read_output(spark, out_dir, OUTPUT_SCHEMA).filter(F.col("kind") == "quarantine")
    return rows.select(*CAPTURE_COLUMNS, "reason")


def validated_captures(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both outputs of :func:`quarantine_captures` as one verdict per capture."""
    rows = read_output(spark, out_dir, OUTPUT_SCHEMA)
    return rows.select("page_id", "url", "status", F.col("reason").isNull().alias("good"), "reason")


def run_quarantine(spark: SparkSession, captures_stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    finish(quarantine_captures(captures_stream, out_dir, checkpoint))
    return validated_captures(spark, out_dir)

