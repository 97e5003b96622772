import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from cutpoint.operators import classify
from cutpoint.operators.features import fit_scaling


def _design(spark, n=400, seed=0):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(0, 1, n)
    grp = rng.choice(["a", "b", "c"], n)
    logit = 0.3 + 1.2 * x1 - 0.8 * (grp == "b")
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(i, float(a), str(g), int(t), bool(i % 5 == 0)) for i, (a, g, t) in enumerate(zip(x1, grp, y))]
    df = spark.createDataFrame(rows, "id long, x1 double, grp string, y int, is_test boolean")
    return classify.encode(df, ["id"], "y", ["grp"], ["x1"])


def _train_matrix(design):
    scaled = classify.standardized(design).table.where(~F.col("is_test")).orderBy("id").collect()
    X = np.array([[r[f] for f in design.features] for r in scaled], dtype=float)
    y = np.array([r.label for r in scaled])
    return X, y


@pytest.mark.parametrize("C", [1.0, 0.1])
def test_ridge_meets_optimality_conditions(spark, C):
    design = _design(spark)
    model, pred, n_train = classify.fit_logistic(design, "l2", C)
    X, y = _train_matrix(design)
    w, b = model.coefficients.toArray(), model.intercept
    p = 1 / (1 + np.exp(-(X @ w + b)))
    grad_w = X.T @ (p - y) + w / C
    grad_b = np.sum(p - y)
    assert n_train == len(y)
    assert np.max(np.abs(grad_w)) < 1e-3 and abs(grad_b) < 1e-3
    assert pred.count() == 80


def test_lasso_meets_subgradient_conditions(spark):
    C = 0.05
    design = _design(spark)
    model, _, _ = classify.fit_logistic(design, "l1", C)
    X, y = _train_matrix(design)
    w, b = model.coefficients.toArray(), model.intercept
    p = 1 / (1 + np.exp(-(X @ w + b)))
    g = X.T @ (p - y)
    for gj, wj in zip(g, w):
        if abs(wj) > 1e-8:
            assert gj + np.sign(wj) / C == pytest.approx(0, abs=1e-2)
        else:
            assert abs(gj) <= 1 / C + 1e-2
    assert abs(np.sum(p - y)) < 1e-2


def test_fit_on_counts_equals_fit_on_rows(spark):
    # Factor-only features: 400 rows collapse to at most 3 x 2 x 2 x 2 counts.
    rng = np.random.default_rng(3)
    n = 400
    grp = rng.choice(["a", "b", "c"], n)
    band = rng.choice(["lo", "hi"], n)
    y = (rng.random(n) < np.where(grp == "a", 0.7, 0.4)).astype(int)
    rows = [(i, str(g), str(b), 7.1, int(t), bool(i % 4 == 0)) for i, (g, b, t) in enumerate(zip(grp, band, y))]
    df = spark.createDataFrame(rows, "id long, grp string, band string, same double, y int, is_test boolean")
    counts = classify.count_rows(df, ["grp", "band", "same"], "y")
    assert counts.count() <= 24
    design = classify.encode(counts, [], "y", ["grp", "band"], ["same"], weight="weight")
    by_row = design.encode_rows(df, ["id"], "y")
    model, pred, n_train = classify.fit_logistic(design, "l2", 0.5, score=by_row)
    assert n_train == 300
    row_model, row_pred, row_n = classify.fit_logistic(by_row, "l2", 0.5)
    assert row_n == 300
    assert np.allclose(model.coefficients.toArray(), row_model.coefficients.toArray(), atol=1e-5)
    assert model.intercept == pytest.approx(row_model.intercept, abs=1e-5)
    a = {r.id: r.p_pass for r in pred.collect()}
    b = {r.id: r.p_pass for r in row_pred.collect()}
    assert a.keys() == b.keys() and len(a) == 100
    assert max(abs(a[k] - b[k]) for k in a) < 1e-6
    # Metrics of the counts are those of the rows.
    counted = classify.evaluate(classify.fit_logistic(design, "l2", 0.5)[1]).first()
    assert counted.n_test == 100
    assert counted == pytest.approx(tuple(classify.evaluate(row_pred).first()), abs=1e-9)


def test_scaling_counts_rows_by_weight(spark):
    df = spark.createDataFrame([(2021.0, 0.1, 1), (2024.0, 0.1, 3), (2022.0, 0.1, 6)], "year double, same double, weight long")
    scaling = fit_scaling(df, ["year", "same"], "weight")
    years = np.repeat([2021.0, 2024.0, 2022.0], [1, 3, 6])
    assert scaling.mean["year"] == pytest.approx(years.mean(), abs=1e-9)
    assert scaling.sd["year"] == pytest.approx(years.std(), abs=1e-9)
    assert scaling.sd["same"] == 1.0


def _cells(spark, scale=1):
    """Assembled counts of two factors and a label; 3 x 2 x 2 training cells and as many test cells."""
    passed = {("a", "lo"): 9, ("a", "hi"): 7, ("b", "lo"): 5, ("b", "hi"): 2, ("c", "lo"): 6, ("c", "hi"): 1}
    rows = [(g, b, y, t, (n if y else 10 - n) * 4 * scale) for (g, b), n in passed.items() for y in (0, 1) for t in (False, True)]
    counts = spark.createDataFrame(rows, "grp string, band string, label int, is_test boolean, weight long")
    return classify.assemble(classify.encode(counts, [], "label", ["grp", "band"], [], weight="weight"))


def test_forest_on_counts_is_one_of_rows(spark):
    cells = _cells(spark)
    keyed = cells.withColumn("key", F.col("features").cast("string"))
    counted = {r.key: r.p_pass for r in classify.random_forest(cells, trees=60).predictions(keyed.where("is_test"), ["key"]).collect()}
    rows = cells.where("not is_test").select("label", "features", F.explode(F.sequence(F.lit(1), F.col("weight"))))
    model = RandomForestClassifier(numTrees=60, maxDepth=6, featureSubsetStrategy="sqrt", seed=1).fit(rows)
    by_row = {r.key: r.p_pass for r in classify.predictions(model, keyed.where("is_test"), ["key"]).collect()}
    assert counted.keys() == by_row.keys() and len(counted) == 6
    assert max(abs(counted[k] - by_row[k]) for k in counted) < 0.08


def test_forest_of_billions_of_rows(spark):
    """So many rows leave nothing to chance in a draw, and none of them is read."""
    cells = _cells(spark, 10**8)
    forest = classify.random_forest(cells, trees=4)
    assert forest.importances().sum() == pytest.approx(1)
    pred = forest.predictions(cells.where("is_test"))
    assert pred.agg(F.sum("weight")).first()[0] == 240 * 10**8
    assert pred.agg(F.sum(F.col("p_pass") * F.col("weight")) / F.sum("weight")).first()[0] == pytest.approx(0.5, abs=0.01)


def test_draws_of_a_count_vary_like_those_of_its_rows(spark):
    drawn = classify._with_draws(_cells(spark).where("not is_test"), 4000, 42).collect()
    for r in drawn:
        assert np.mean(r.draws) == pytest.approx(r.weight, rel=0.1)
        assert np.var(r.draws) == pytest.approx(r.weight, rel=0.15)


def test_forest_of_one_row(spark):
    """Trees that draw nothing of a single row still learn its label."""
    cells = _cells(spark).where("not is_test and label = 1").limit(1).withColumn("weight", F.lit(1).cast("long"))
    assert [r.p_pass for r in classify.random_forest(cells, trees=6).predictions(cells).collect()] == [1.0]
