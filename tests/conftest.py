"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from parcelflow import jobs
from parcelflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the sf0.001, sf0.01, sf0.1 and odd tables")
    return root


def table_rows(base: str, name: str) -> list[dict]:
    """A whole table as plain Python rows, for the row-by-row versions of the jobs."""
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def as_set(df, cols) -> set:
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


_crawls: dict[str, tuple[list[dict], list[dict]]] = {}


def crawl_rows(spark, base: str) -> tuple[list[dict], list[dict]]:
    """The cities with their names and the captures with their text fields, as plain rows."""
    if base not in _crawls:
        names = {r.city_id: {"slug": r.slug, "name": r.name} for r in jobs.city_dimension(spark, base).collect()}
        rules = {
            "contact": (jobs.keyword_contact, "contact"),
            "deep_size": (jobs.labelled_size, "size"),
            "deep_contact": (jobs.labelled_contact, "contact"),
        }
        found = {k: dict(map(tuple, job(spark, base).select("page_id", c).collect())) for k, (job, c) in rules.items()}
        cities = [c | names[c["city_id"]] for c in table_rows(base, "cities")]
        captures = [c | {k: v.get(c["page_id"]) for k, v in found.items()} for c in table_rows(base, "captures")]
        _crawls[base] = cities, captures
    return _crawls[base]
