"""Write captured pages as web-archive (WARC 1.1) files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.sources.web_archive import PAGE_ID, RECORD_END

VERSION = "WARC/1.1"


def record(kind: str, record_id: Column, date: Column, content_type: str, block: Column, url: Column | None = None) -> Column:
    """One record without its closing line breaks. ``block`` is its content, whose length in bytes the header states."""
    zulu = F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    lines = [
        F.lit(VERSION),
        F.lit(f"WARC-Type: {kind}"),
        F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
        F.concat(F.lit("WARC-Date: "), zulu),
        *([F.concat(F.lit("WARC-Target-URI: "), url)] if url is not None else []),
        F.lit(f"Content-Type: {content_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block)


def capture_records(captures: DataFrame) -> DataFrame:
    """(``record``) for each capture: its HTTP response, with the page in UTF-8. Captures without HTML have an empty page."""
    html = F.coalesce("html", F.lit(""))
    status = F.coalesce("status", F.lit(200)).cast("string")
    head = F.concat(F.lit("HTTP/1.1 "), status, F.lit(" \r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit("\r\n\r\n"))
    page_id = F.concat(F.lit(PAGE_ID), F.col("page_id").cast("string"))
    found = record("response", page_id, F.col("fetched_at"), "application/http;msgtype=response", F.concat(head, html), F.col("url"))
    return captures.select(found.alias("record"))


def write_web_archive(records: DataFrame, path: str) -> None:
    """Write rows of (``record``) to archive files, one from each task."""
    records.write.option("lineSep", RECORD_END).text(path)
