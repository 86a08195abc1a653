import math

import numpy as np
import pytest

from vitrine.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


def made_up_vectors(n: int, dims: int, rank: int, seed: int = 1) -> np.ndarray:
    rng = np.random.default_rng(seed)
    spread = rng.normal(size=(n, rank)) * 1.5 ** -np.arange(rank)
    return (20 * spread @ rng.normal(size=(rank, dims)) + rng.normal(size=dims) * 100).astype(np.float32)


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else list(v), 0) for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("dims", [1, 5, 16])
def test_eigenvalues_and_vectors_agree_with_a_direct_solver(spark, dims):
    vectors = made_up_vectors(300, dims, dims)
    rows, found = whitening.usable(table(spark, vectors.tolist()).repartition(7))
    model = whitening.fit_whitening(rows, found)
    grid = np.floor(64 * vectors.astype(float))
    values, axes = np.linalg.eigh(np.cov(grid.T, bias=True).reshape(dims, dims))
    assert np.allclose(model.variances, values[::-1], rtol=1e-9)
    assert np.allclose(np.abs((model.components * axes[:, ::-1]).sum(0)), 1, atol=1e-9)
    assert math.isclose(model.explained.sum(), 1, rel_tol=1e-12)
    assert whitening.identity_error(rows, model) < 1e-9
    out = sorted(whitening.whiten(rows, model).collect(), key=lambda r: r.vec_id)
    whitened = np.array([r.whitened for r in out])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(dims), atol=1e-9) and np.allclose(whitened.mean(0), 0, atol=1e-9)
    sums = [int(s) for s in grid.sum(0)]
    assert [int(r.deviation) for r in out] == [sum((300 * int(x) - s) ** 2 for x, s in zip(row, sums)) for row in grid]


def test_factor_and_turned_columns():
    rng = np.random.default_rng(3)
    for rank in (0, 1, 6, 9):
        half = rng.normal(size=(9, rank)) * 10.0 ** -np.arange(rank)
        matrix = half @ half.T
        factor = whitening.pivoted_cholesky(matrix)
        assert factor.shape[1] <= rank and np.allclose(factor @ factor.T, matrix, atol=1e-12)
        turned = whitening.orthogonal_columns(factor)
        products = turned.T @ turned
        assert np.allclose(turned @ turned.T, matrix, atol=1e-12)
        assert np.allclose(products, np.diag(np.diag(products)), atol=1e-13)


def test_flat_directions_have_no_component(spark):
    vectors = np.hstack([made_up_vectors(50, 3, 3), np.ones((50, 2), np.float32)])
    rows, dims = whitening.usable(table(spark, vectors.tolist()))
    model = whitening.fit_whitening(rows, dims)
    assert (dims, len(model.variances)) == (5, 3) and whitening.identity_error(rows, model) < 1e-9


def test_odd_vectors_are_left_out(spark):
    good = [[1.0, 2.0], [3.0, -2.0], [3.0, -2.0], [0.0, 5.0]]
    odd = [None, [], [1.0], [1.0, None], [float("nan"), 1.0], [1.0, float("inf")], [1e30, 1.0], [1.0, 2.0, 3.0]]
    rows, dims = whitening.usable(table(spark, good + odd))
    assert (dims, sorted(r.vec_id for r in rows.collect())) == (2, [0, 1, 2, 3])
    huge = table(spark, [[2.0**50, 0.0], [0.0, 1.0], [0.0, 0.0]])
    model = whitening.fit_whitening(huge, 2)
    grid = [(2**56, 0), (0, 64), (0, 0)]
    want = [sum((3 * x - s) ** 2 for x, s in zip(row, (2**56, 64))) for row in grid]
    assert sorted(int(r.deviation) for r in whitening.whiten(huge, model).collect()) == sorted(want)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[], []]])
def test_nothing_to_tell_vectors_apart(spark, vectors):
    rows, dims = whitening.usable(table(spark, vectors))
    model = whitening.fit_whitening(rows, dims)
    assert len(model.variances) == 0 and whitening.identity_error(rows, model) == 0
    assert all(r.whitened == [] for r in whitening.whiten(rows, model).collect())


def test_embeddings_query(spark, odd_dir):
    rows = whitening.run_whiten(spark, odd_dir).toPandas()
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").filter("embedding is not null")
    assert len(rows) == 32 * table.count() and set(rows["component"]) == set(range(1, 33))
    assert rows["identity_error"].max() < 1e-9
    assert np.allclose(rows.groupby("component")["whitened"].var(ddof=0), 1)
