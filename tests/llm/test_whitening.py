import numpy as np
import pytest

from cutpoint.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, label int, component string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "clash") for i, v in enumerate(vectors)], SCHEMA).repartition(5)


def table(found, k):
    rows = sorted(found.collect(), key=lambda r: (r.vec_id, r.component))
    return [r.vec_id for r in rows[::k]], np.array([r.whitened for r in rows]).reshape(-1, k), rows


def test_components_equal_an_eigendecomposition(spark):
    """Random vectors whose dimensions differ in scale by a factor of 1,000, and rows that must be left out."""
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(300, 6)) * np.geomspace(1000, 1, 6)) @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    ids, whitened, rows = table(whitening.whiten_embeddings(frame(spark, good.tolist() + odd), 4), 4)
    x = np.floor(1024 * good).astype(int) + 100_000
    a = x - x.mean(0)
    variance, directions = np.linalg.eigh(a.T @ a / len(x))
    variance, directions = variance[::-1], directions[:, ::-1]
    expected = a @ directions[:, :4] / np.sqrt(variance[:4])
    assert ids == list(range(300))
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-9)
    assert np.allclose([r.explained for r in rows[:4]], variance[:4] / variance.sum(), rtol=1e-10)
    exact = [sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(0))) for row in x]
    assert [int(r.deviation) for r in rows[::4]] == exact
    assert {r.n for r in rows} == {300} and rows[0].identity_error < 1e-12


def test_dependent_dimensions_give_fewer_components(spark):
    """Made-up vectors with a constant dimension and two equal ones span two directions."""
    rng = np.random.default_rng(6)
    vectors = [[float(a), float(a), 0.5, float(b)] for a, b in rng.integers(-9, 9, (50, 2))]
    _, whitened, rows = table(whitening.whiten_embeddings(frame(spark, vectors), 8), 2)
    assert {r.component for r in rows} == {1, 2}
    assert np.allclose(whitened.T @ whitened / 50, np.eye(2), atol=1e-9)


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]], [[0.3, 0.7]] * 4])
def test_tables_without_variation_give_no_rows(spark, vectors):
    assert whitening.whiten_embeddings(frame(spark, vectors)).count() == 0


def test_large_deviations_stay_exact():
    assert whitening._squares(np.array([[1 << 40, 3], [5, 0]])) == [(1 << 80) + 9, 25]
