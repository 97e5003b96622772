"""Summaries and models whose figures are stated anew here, from the cohort rows or the training tables."""

import os

import duckdb
import numpy as np
import pytest

from cutpoint.plans import cohort, models, study

TABLES = ("inspection_rows", "violation_codes", "area_shapes", "area_demographics", "area_economics", "cuisine_groups")


@pytest.fixture(scope="module")
def con(sf01):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(sf01, t + '.parquet')}'")
    c.execute(f"CREATE TABLE c AS {cohort.CLEAN_COHORT_SQL}")
    c.execute(f"CREATE TABLE p AS {study.CONSECUTIVE_VISIT_PAIRS_SQL}")
    c.execute(f"CREATE TABLE v AS {cohort.INITIAL_VISITS_SQL}")
    return c


DATASET = """
SELECT count(*) AS n_rows, count(DISTINCT restaurant_id) AS n_restaurants, list_sort(list(DISTINCT borough)) AS boroughs,
       list_sort(list(DISTINCT hypercategory)) AS cuisine_groups, min(year) AS min_year, max(year) AS max_year, avg(grade_binary) AS a_rate,
       avg(score) AS mean_score, stddev_samp(score) AS sd_score, median(score) AS median_score FROM c
"""
TRAJECTORY = """
SELECT prior_grade, count(*) AS n, avg(change) AS mean_change, avg(change) - 1.96 * stddev_samp(change) / sqrt(count(*)) AS ci_low,
       median(next_score) AS median_next, avg(CAST(next_grade = 'A' AS INTEGER)) AS p_next_a FROM p GROUP BY prior_grade
"""
RANKS = """
SELECT hypercategory, count(*) AS n, median(score) AS median_score, row_number() OVER (ORDER BY median(score), hypercategory) AS rank
FROM c GROUP BY hypercategory
"""
ACCURACY = """
SELECT v.borough, count(*) AS n, avg(CAST((p.next_score <= 13) = (p.prior_score <= 13) AS INTEGER)) AS accuracy
FROM p JOIN v USING (restaurant_id, inspection_date) GROUP BY v.borough
"""
BASELINE = "SELECT count(*) AS n, avg(CAST(next_score <= 13 AS INTEGER)) AS p, greatest(avg(CAST(next_score <= 13 AS INTEGER)), 1 - avg(CAST(next_score <= 13 AS INTEGER))) AS accuracy FROM p"


@pytest.mark.parametrize(
    "job, sql",
    [(study.dataset_summary, DATASET), (study.grade_trajectory_summary, TRAJECTORY), (study.rank_cuisines_by_median, RANKS), (study.accuracy_by_borough, ACCURACY), (study.majority_baseline, BASELINE)],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_summaries(spark, sf01, con, job, sql):
    want = con.execute(sql)
    columns = [c[0] for c in want.description]
    want = sorted(map(tuple, want.fetchall()), key=repr)
    got = sorted((tuple(r[c] for c in columns) for r in job(spark, sf01).collect()), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(a == b or a == pytest.approx(b, rel=1e-9) for a, b in zip(g, w)), (g, w)


def test_trend_slope(spark, sf01, con):
    x, y = np.array(con.execute("SELECT year, avg(score) FROM c WHERE inspection_type LIKE '%Initial%' AND year BETWEEN 2015 AND 2025 GROUP BY year").fetchall()).T
    out = study.trend_slope(spark, sf01).first()
    slope, intercept = np.polyfit(x, y, 1)
    assert (out.n_years, out.slope, out.intercept, out.r2) == pytest.approx((len(x), slope, intercept, np.corrcoef(x, y)[0, 1] ** 2), rel=1e-6)
    assert 0 <= out.p_value <= 1


def test_score_density(spark, sf01, con):
    rows = study.score_density_by_cuisine(spark, sf01).collect()
    groups = [g for g, in con.execute("SELECT DISTINCT hypercategory FROM c").fetchall()]
    assert sorted({r.hypercategory for r in rows}) == sorted(groups)
    for group in groups:
        s = np.array(con.execute("SELECT score FROM c WHERE score BETWEEN 0 AND 60 AND hypercategory = ?", [group]).fetchall(), float)[:, 0]
        x, h = np.linspace(s.min(), s.max(), 100), s.std(ddof=1) * len(s) ** -0.2
        density = np.exp(-(((x[:, None] - s) / h) ** 2) / 2).sum(1) / (len(s) * h * np.sqrt(2 * np.pi))
        mine = sorted((r.k, r.x, r.density) for r in rows if r.hypercategory == group)
        assert np.allclose(mine, np.column_stack([np.arange(1, 101), x, density]), rtol=1e-8)


def test_approximate_figures_stay_near_the_exact_ones(spark, sf01, con):
    for r in study.approx_score_quantiles(spark, sf01).collect():
        below, up_to = con.execute("SELECT avg(CAST(score < ? AS INTEGER)), avg(CAST(score <= ? AS INTEGER)) FROM c WHERE borough = ?", [r.value, r.value, r.borough]).fetchone()
        assert below - 1e-3 <= r.q <= up_to + 1e-3
    exact = {(y, b): (n, k) for y, b, n, k in con.execute("SELECT year, borough, count(*), count(DISTINCT restaurant_id) FROM c GROUP BY ALL").fetchall()}
    found = {(r.year, r.borough): (r.n_rows, r.approx_restaurants) for r in study.approx_distinct_restaurants(spark, sf01).collect()}
    assert found.keys() == exact.keys()
    assert all(found[k][0] == n and found[k][1] == pytest.approx(m, rel=0.03, abs=1) for k, (n, m) in exact.items())


def ridge(x, y, test):
    """Coefficients on the scale of the training rows, and P(label 1) of the test rows, by Newton's method."""
    mean, sd = x[~test].mean(0), x[~test].std(0)
    x = np.column_stack([np.ones(len(x)), (x - mean) / np.where(sd > 0, sd, 1)])
    a, b, penalty, w = x[~test], y[~test], np.diag([0.0] + [1.0] * (x.shape[1] - 1)), np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-a @ w))
        w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + penalty, a.T @ (p - b) + penalty @ w)
    return w[1:], 1 / (1 + np.exp(-x[test] @ w))


def scores(p, y):
    wins = (p[y == 1][:, None] > p[y == 0]).mean() + (p[y == 1][:, None] == p[y == 0]).mean() / 2
    return len(y), ((p > 0.5) == y).mean(), wins


def wide(table, keys, split):
    frame = table.toPandas().pivot_table(index=[*keys, "label", split], columns="feature", values="value", dropna=False, observed=True).dropna(how="all").reset_index()
    return frame.drop(columns=[*keys, "label", split]), frame.label.to_numpy(float), frame[split].to_numpy(bool)


def test_record_model_and_ablation(spark, sf001):
    table = models.record_model_features(spark, sf001).fillna("", ["nta2020"])
    found = {(r.split, r.penalty): (r.n_test, r.accuracy, r.auc) for r in models.record_model(spark, sf001).collect()}
    assert len(found) == 4
    for split in ("stratified", "grouped"):
        x, y, test = wide(table, ["row_id", "nta2020"], f"is_test_{split}")
        assert found[split, "l2"] == pytest.approx(scores(ridge(x.to_numpy(), y, test)[1], y[test]), abs=0.01)
        assert found[split, "l1"][0] == found[split, "l2"][0]
    x, y, test = wide(table, ["row_id", "nta2020"], "is_test_stratified")
    ablated = {r.variant: (r.n_features, r.accuracy, r.auc) for r in models.feature_ablation(spark, sf001).collect()}
    dropped = {"full": (), "no_area": ("mdewrke", "pop_1e"), "no_violation": ("violation_category_",), "no_type": ("inspection_type_",), "no_violation_type": ("violation_category_", "inspection_type_")}
    assert ablated.keys() == dropped.keys()
    for variant, prefixes in dropped.items():
        part = x[[c for c in x.columns if not c.startswith(prefixes)]] if prefixes else x
        _, accuracy, auc = scores(ridge(part.to_numpy(), y, test)[1], y[test])
        assert ablated[variant] == pytest.approx((part.shape[1], accuracy, auc), abs=0.01)


def test_entity_model(spark, sf001):
    x, y, test = wide(models.entity_model_features(spark, sf001), ["restaurant_id"], "is_test")
    found = {(r.variant, r.penalty, r.c): (r.n_test, r.accuracy, r.auc) for r in models.entity_model(spark, sf001).collect()}
    assert len(found) == 6
    base = x[[c for c in x.columns if not c.startswith("cited_")]]
    for variant, part in (("base", base), ("multi_hot", x)):
        assert found[variant, "l2", 1.0] == pytest.approx(scores(ridge(part.to_numpy(), y, test)[1], y[test]), abs=0.01)


def test_violation_coefficients(spark, sf001):
    x, y, test = wide(models.violation_model_features(spark, sf001).fillna("", ["nta2020"]), ["row_id", "nta2020"], "is_test")
    prefix = "violation_category_"
    exact = {c.removeprefix(prefix): w for c, w in zip(x.columns, ridge(x.to_numpy(), y, test)[0]) if c.startswith(prefix)}
    rows = models.violation_coefficients(spark, sf001).collect()
    assert {r.violation_category: r.coefficient for r in rows} == pytest.approx(exact, abs=1e-3)
    assert [r["rank"] for r in sorted(rows, key=lambda r: (-r.magnitude, r.violation_category))] == list(range(1, len(exact) + 1))


def test_forest_importances(spark, sf001):
    rows = models.forest_feature_importances(spark, sf001, k=1000, trees=5).collect()
    assert sum(r.importance for r in rows) == pytest.approx(1)
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r.importance for r in rows] == sorted((r.importance for r in rows), reverse=True)
    assert {"mdewrke", "pop_1e", "year"} <= {r.feature for r in rows}
