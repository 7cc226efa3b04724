"""Versioned tables: each run writes a new version folder and readers take the newest.

Tables that a run reads and then replaces (the seen set, the listing archive) are never
overwritten in place: the new content goes to ``root/version=N+1`` and the old versions
stay, so a failed or repeated run cannot lose the table it was reading.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION_RE = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """(number, complete) of every ``version=N`` folder under ``root``."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        m = _VERSION_RE.match(status.getPath().getName())
        if m and status.isDirectory():
            done = fs.exists(status.getPath().suffix("/_SUCCESS"))
            out.append((int(m.group(1)), bool(done)))
    return out


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest complete version under ``root`` (one with a ``_SUCCESS`` marker), or None."""
    done = [v for v, complete in _versions(spark, root) if complete]
    return max(done) if done else None


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    v = latest_version(spark, root)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/version={v}")


def write_new_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table at ``root``; return its number.

    The number is past every existing folder, complete or not, so a version left half
    written by a stopped run is skipped rather than removed.
    """
    spark = df.sparkSession
    v = max((n for n, _ in _versions(spark, root)), default=0) + 1
    df.write.mode("errorifexists").parquet(f"{root}/version={v}")
    return v


def complete_attempt(spark: SparkSession, folder: str, last: str) -> tuple[str | None, int]:
    """The first complete ``attempt=N`` under ``folder`` (or None), and the next free N.

    An attempt is complete once its sub-folder ``last`` is, which is written after all others.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done, used = [], [0]
    if fs.exists(path):
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("attempt=") and name[8:].isdigit():
                used.append(int(name[8:]))
                if fs.exists(status.getPath().suffix(f"/{last}/_SUCCESS")):
                    done.append(int(name[8:]))
    first = f"{folder}/attempt={min(done)}" if done else None
    return first, max(used) + 1
