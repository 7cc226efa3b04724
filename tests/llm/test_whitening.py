"""Whitening against a dense eigendecomposition, with odd vectors and eigenvalues that lie close together."""

from __future__ import annotations

import math

import numpy as np
import pytest

from parcelflow.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, whitened int"


@pytest.fixture(scope="module")
def vectors() -> list[list[float] | None]:
    rng = np.random.default_rng(3)
    # Two pairs of components have the same spread but for chance.
    good = (rng.normal(0, 1, (300, 6)) * [3, 2, 2, 1, 1, 0.2] + rng.normal(0, 4, 6)).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5, [math.nan] * 6, [math.inf, *[0.0] * 5], [None, *[0.0] * 5], [0.0] * 6, [-0.0] * 6]
    return [*good, *good[:40], *[good[0]] * 50, *odd]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def usable(v) -> bool:
    return v is not None and len(v) == 6 and all(c is not None and math.isfinite(c) for c in v)


def test_query_matches_a_dense_version(spark, table, vectors, tmp_path):
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = {i: [math.floor(np.float64(np.float32(c)) * 256) for c in v] for i, v in enumerate(vectors) if usable(v)}
    fit = np.array(sorted(set(map(tuple, x.values()))))
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert sorted(found.vec_id) == sorted([*x] * 4) and set(found.n) == {n}
    assert found.identity_error.max() < 1e-9
    for k, own in found.groupby("component"):
        own = own.set_index("vec_id")
        expected = np.array([(np.array(x[i]) - total / n) @ directions[:, -k] / math.sqrt(values[-k]) for i in own.index])
        sign = np.sign(expected @ own.whitened)
        np.testing.assert_allclose(own.whitened * sign, expected, atol=1e-9)
        np.testing.assert_allclose(own.explained, values[-k] / values.sum(), rtol=1e-10)
        assert own.deviation.tolist() == [sum((n * c - int(t)) ** 2 for c, t in zip(x[i], total)) for i in own.index]


@pytest.mark.parametrize("kept", ["vec_id < 0", "vec_id = 0", "embedding IS NULL"])
def test_vectors_without_variance_give_no_rows(spark, table, tmp_path, kept):
    table.where(kept).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("gap", [0, 1e-14, 1e-9, 1e-5, 1])
def test_close_eigenvalues_are_told_apart(gap):
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(0, 1, (40, 40)))[0].astype(np.longdouble)
    for _ in range(3):  # orthonormal beyond double precision
        turn = turn @ (1.5 * np.eye(40, dtype=np.longdouble) - 0.5 * (turn.T @ turn))
    given = np.concatenate([[9, 9 - gap, 9 - 3 * gap], np.linspace(5, 1, 37)]).astype(np.longdouble)
    a = turn * given @ turn.T
    values, vectors = whitening.refined(a)
    np.testing.assert_allclose(values, given.astype(float), rtol=1e-15)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(40), atol=1e-15)
    assert float(np.abs(a @ vectors - vectors * values).max()) < 1e-14
    apart = slice(3, None) if gap < 1e-9 else slice(None)
    both = np.abs(np.einsum("ij,ij->j", turn[:, apart], vectors[:, apart]))
    np.testing.assert_allclose(both.astype(float), 1, atol=1e-12)


def test_no_more_than_the_driver_holds(spark):
    rows = spark.range(2).selectExpr("id AS vec_id", "array_repeat(1.0F, 5000) AS embedding")
    with pytest.raises(ValueError, match="at most"):
        whitening.whiten(rows, 2)
