"""Whitening against numpy's own decomposition, and odd vectors."""

import math

import numpy as np
import pytest

from cdplake.llm.eigen import leading
from cdplake.llm.whitening import fit, usable, whiten, whitened_components

SCHEMA = "vec_id long, embedding array<float>, n int, deviation string"


def made_up_vectors(n=400, width=13):
    r = np.random.default_rng(4)
    return (r.normal(size=(n, width)) @ r.normal(size=(width, width)) * np.linspace(0.01, 2, width)).astype(np.float32)


@pytest.mark.parametrize("matrix", [
    np.cov(made_up_vectors().T), np.diag([4.0, 1.0, 4.0, 0.0, 4.0]), np.eye(7), np.zeros((4, 4)), np.ones((6, 6)), np.array([[2.0]]),
    np.array([[2.0, 1.0], [1.0, 2.0]]), 1e12 * np.cov(made_up_vectors(30, 9).T)], ids=str)
def test_leading_eigenvectors_equal_numpy(matrix):
    values, vectors = leading(matrix, 5)
    want = np.linalg.eigvalsh(matrix)[::-1][:5]
    size = max(want[0], 1e-300)
    assert np.allclose(values, want, atol=1e-13 * size)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_components_equal_brute_force(spark, tmp_path):
    rows = [(i, [float(c) for c in v], 1, "x") for i, v in enumerate(made_up_vectors())]
    odd = [(900, None, 1, "x"), (901, [1.0, None], 1, "x"), (902, [math.nan] * 13, 1, "x"), (903, [math.inf] * 13, 1, "x")]
    rows += [rows[0], (None, rows[1][1], 1, "x"), (904, [0.5, 0.25], 1, "x"), (905, [], 1, "x")]
    spark.createDataFrame(rows + odd, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_components(spark, str(tmp_path)).collect()
    assert len(got) == 8 * len(rows)
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v + [0.0] * (13 - len(v))] for _, v, _, _ in rows])
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    exact = {(i, sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0)))) for (i, *_), v in zip(rows, x)}
    assert {(r["vec_id"], r["deviation"]) for r in got} == exact and {r["n"] for r in got} == {n}
    assert all(r["identity_error"] < 1e-9 for r in got)
    for k in range(8):
        own = {r["vec_id"]: r["whitened"] for r in got if r["component"] == k + 1}
        want = centred @ vectors[:, k] / math.sqrt(values[k])
        sign = np.sign(want[5] * own[5])
        assert np.allclose([own[i] for i, *_ in rows], sign * want, atol=1e-8)
        assert {r["explained"] for r in got if r["component"] == k + 1}.pop() == pytest.approx(values[k] / values.sum(), rel=1e-9)


def test_flat_and_missing_vectors(spark, tmp_path):
    same = spark.createDataFrame([(1, [0.5, 2.0], 1, "x")] * 3, SCHEMA)
    assert [r["whitened"] for r in whiten(same, fit(same)).collect()] == [[]] * 3  # nothing varies
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], 1, "x") for i in range(5)], SCHEMA)
    assert all(len(r["whitened"]) == 1 for r in whiten(line, fit(line)).collect())
    large = usable(spark.createDataFrame([(1, [1e15], 1, "x"), (2, [-1e15], 1, "x"), (3, [1e30], 1, "x")], SCHEMA))
    assert [(abs(r["whitened"][0]), r["deviation"]) for r in whiten(large, fit(large)).collect()] == [(1.0, None)] * 2
    same.limit(0).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_components(spark, str(tmp_path)).count() == 0
