"""Regressions, intervals and rankings against numpy, on the sample tables."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cutpoint.operators import bunching, sampling
from cutpoint.functions.hashing import hash52
from cutpoint.plans import models, study
from cutpoint.plans.cohort import cohort, initial_visits


@pytest.fixture(scope="module")
def visits(spark, sf01):
    rows = initial_visits(cohort(spark, sf01)).where("mdewrke is not null and pop_1e is not null")
    return rows.select("restaurant_id", "inspection_date", "score", "borough", "hypercategory", "mdewrke", "pop_1e").toPandas().sort_values(["restaurant_id", "inspection_date"])


def indicators(frame, columns):
    return {f"{c}_{level}": (frame[c] == level).to_numpy(float) for c in columns for level in sorted(frame[c].unique())[1:]}


def test_context_regression_equals_numpy(spark, sf01, visits):
    years = (np.array(visits.inspection_date, "datetime64[D]") - np.datetime64("2015-01-01")).astype(float) / 365.25
    terms = {"intercept": np.ones(len(visits)), **indicators(visits, ["borough", "hypercategory"]), "years": years, "mdewrke": visits.mdewrke, "pop_1e": visits.pop_1e}
    x, y = np.column_stack(list(terms.values())), visits.score.to_numpy(float)
    scale = x.std(0) + (x.std(0) == 0)
    beta = np.linalg.lstsq(x / scale, y, rcond=None)[0] / scale
    inverse = np.linalg.inv((x / scale).T @ (x / scale)) / np.outer(scale, scale)
    scores = visits[["restaurant_id"]].assign(**{str(i): c for i, c in enumerate((x * (y - x @ beta)[:, None]).T)}).groupby("restaurant_id").sum().to_numpy()
    groups, n, p = len(scores), *x.shape
    errors = np.sqrt(groups / (groups - 1) * (n - 1) / (n - p) * np.diag(inverse @ (scores.T @ scores) @ inverse))
    rows = {r.term: r for r in study.score_context_regression(spark, sf01).collect()}
    assert list(rows) == list(terms)
    for term, b, e in zip(terms, beta, errors):
        assert (rows[term].estimate, rows[term].std_error, rows[term].t_value) == pytest.approx((b, e, b / e), rel=1e-6)
        assert rows[term].ci_low < b < rows[term].ci_high and 0 <= rows[term].p_value <= 1


def test_risk_ranking_equals_a_newton_fit(spark, sf01, visits):
    place = visits.groupby("restaurant_id").cumcount()
    following = visits.groupby("restaurant_id").score.shift(-1)
    x = np.column_stack([*indicators(visits, ["borough", "hypercategory"]).values(), visits.score, place, visits.mdewrke, visits.pop_1e]).astype(float)
    train = following.notna().to_numpy()
    mean, sd = x[train].mean(0), x[train].std(0)
    x = np.column_stack([np.ones(len(x)), (x - mean) / np.where(sd > 0, sd, 1)])
    a, y, ridge = x[train], (following[train] <= 13).to_numpy(float), np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-a @ w))
        w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + ridge, a.T @ (p - y) + ridge @ w)
    latest = visits[~train].assign(p_fail=1 - 1 / (1 + np.exp(-x[~train] @ w)), n=place[~train] + 1).set_index("restaurant_id")
    rows = models.next_visit_risk(spark, sf01).collect()
    assert sorted(r.restaurant_id for r in rows) == sorted(latest.index)
    for r in rows:
        one = latest.loc[r.restaurant_id]
        assert (r.inspection_date, r.last_score, r.n_visits) == (one.inspection_date, one.score, one.n)
        assert r.p_fail == pytest.approx(one.p_fail, rel=1e-2)
    assert [r["rank"] for r in sorted(rows, key=lambda r: (-r.p_fail, r.restaurant_id))] == list(range(1, len(rows) + 1))


def test_sensitivity_intervals_share_their_resamples(spark, sf01):
    rows = {(r.degree, r.half_width): r for r in study.excess_sensitivity_intervals(spark, sf01).collect()}
    again = study.excess_sensitivity_intervals(spark, sf01).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in rows.values()}
    counts = {r.score: r.n for r in cohort(spark, sf01).where("score between 1 and 50").groupBy("score").agg(F.count("*").alias("n")).collect()}
    n = np.array([counts.get(s, 0) for s in range(1, 51)])
    draws = np.random.default_rng(1).multinomial(n.sum(), n / n.sum(), 20_000)
    assert len(rows) == 8
    for (degree, half), r in rows.items():
        fit = np.array([s for s in range(1, 46) if abs(s - 13) > half])
        weights = np.vander([-0.55, -0.5], degree + 1) @ np.linalg.pinv(np.vander((fit - 23) / 20, degree + 1))
        excess = lambda h: h[..., 11:13].sum(-1) - np.maximum(h[..., fit - 1] @ weights.T, 0).sum(-1)
        low, high = np.percentile(excess(draws), [2.5, 97.5])
        assert r.excess == pytest.approx(excess(n), rel=1e-6) and r.n_boot == 2000
        assert abs(r.ci_low - low) < 0.1 * (high - low) and abs(r.ci_high - high) < 0.1 * (high - low)


def test_replicates_of_the_main_specification_equal_the_plain_bootstrap(spark):
    hist = spark.createDataFrame([(s, 1000 - 15 * s + 300 * (s == 13)) for s in range(1, 51)], "score int, n long")
    one = bunching.bootstrap_sensitivity(hist, n_boot=20, degrees=[4], half_widths=[5]).select("replicate", "excess")
    plain = bunching.bootstrap_excess(hist, n_boot=20, exclude=(8, 18), histogram=hist).select("replicate", "excess")
    assert sorted(r.replicate for r in one.collect()) == list(range(1, 21))
    assert [r.excess for r in one.sort("replicate").collect()] == pytest.approx([r.excess for r in plain.sort("replicate").collect()])


def test_restaurants_are_profiled_without_a_shuffle_by_row(spark, sf001):
    plan = models.restaurant_profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(row_id#\d+L?, \d+\)", plan)


@pytest.mark.parametrize("n", [5, 400, 2000])
def test_sample_is_the_head_of_the_order(spark, n):
    df = spark.range(9000).withColumn("k", F.col("id") % 1500)
    order = [hash52("s", F.col("k")), F.col("k"), F.col("id")]
    assert sampling.sample_n(df, n, order, order[0]).collect() == df.orderBy(*order).limit(n).collect()
    same = df.withColumn("k", F.lit(1))
    assert sampling.sample_n(same, n, order, order[0]).count() == n
