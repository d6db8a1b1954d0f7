"""Whitening against numpy's full eigenvectors, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from travelbill.llm import jobs, whitening


@pytest.mark.parametrize("size, count", [(1, 16), (10, 16), (64, 16), (200, 5)])
def test_leading_eigenvectors_to_double_precision(size, count):
    draw = np.random.default_rng(size)
    rows = draw.standard_normal((500, size)) * np.linspace(1, 1.2, size)
    matrix = rows.T @ rows / 500
    values, vectors = whitening.leading_eigenvectors(lambda x: matrix @ x, size, count)
    want = np.linalg.eigvalsh(matrix)[::-1][:count]
    assert np.allclose(values, want, rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * want[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_equal_eigenvalues_and_missing_directions():
    values, vectors = whitening.leading_eigenvectors(lambda x: np.diag([3.0, 3, 3, 1, 0, 0]) @ x, 6, 5)
    assert np.allclose(values, [3, 3, 3, 1, 0]) and np.allclose(vectors.T @ vectors, np.eye(5))


def test_job_equals_full_decomposition(spark, tmp_path):
    draw = np.random.default_rng(8)
    rows = [(i, [float(x) for x in draw.standard_normal(6) * [3, 1, 1, 1, 0.5, 0]], "x") for i in range(300)]
    rows += [(301, rows[0][1], "x"), (0, rows[0][1], "x"), (302, None, "x"), (303, [None] * 6, "x"), (304, [float("inf")] * 6, "x")]
    rows += [(305, [1.0], "x"), (306, [], "x"), (None, rows[1][1], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")
    table.repartition(4).write.parquet(f"{tmp_path}/some/embeddings.parquet")
    found = jobs.whitened_vectors(spark, f"{tmp_path}/some").toPandas()

    kept = [(i, v) for i, v, _ in rows if v and len(v) == 6 and all(x is not None and np.isfinite(x) for x in v)]
    grid = np.floor(64 * np.array([v for _, v in kept], np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(grid, axis=0)
    n, mean = len(fit), fit.mean(0)
    covariance = (fit - mean).T @ (fit - mean) / n
    values, vectors = np.linalg.eigh(covariance)
    assert len(found) == 5 * len(kept) and set(found.n) == {n}  # one column never varies
    assert found.identity_error.max() < 1e-9
    for k in range(1, 6):
        part = found[found.component == k].sort_values(["vec_id", "whitened"])
        want = (grid - mean) @ vectors[:, -k] / np.sqrt(values[-k])
        assert np.allclose(np.sort(np.abs(part.whitened)), np.sort(np.abs(want)), atol=1e-7)
        assert np.allclose(part.explained, values[-k] / np.trace(covariance))
        assert sorted(part.deviation) == sorted(((n * grid - fit.sum(0)) ** 2).sum(1))


def test_nothing_to_whiten(spark, tmp_path):
    for name, rows in (("none", []), ("one", [(1, [2.0, 3.0])])):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert jobs.whitened_vectors(spark, f"{tmp_path}/{name}").count() == 0


def test_deviations_beyond_a_long_are_null():
    offsets = np.array([[1 << 40, 0], [3, -4]])
    assert whitening._deviations(offsets, 2**20, np.array([0, 0])).to_pylist() == [None, 25 * 2**40]
