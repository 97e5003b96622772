"""Jobs over consecutive visits and neighbourhoods against their statements in SQL, on the tables with and without odd rows."""

import os

import duckdb
import numpy as np
import pytest

from cutpoint.operators import linear
from cutpoint.plans import panel, places

TABLES = ("inspection_rows", "violation_codes", "area_shapes", "area_demographics", "area_economics", "cuisine_groups")


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def tables(request):
    folder = request.getfixturevalue(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t + '.parquet')}'")
    return folder, con


@pytest.mark.parametrize(
    "job, sql",
    [
        (panel.trend_within_restaurants, panel.TREND_WITHIN_RESTAURANTS_SQL),
        (panel.standing_grades_by_month, panel.STANDING_GRADES_BY_MONTH_SQL),
        (panel.repeat_violations, panel.REPEAT_VIOLATIONS_SQL),
        (panel.a_grade_survival, panel.A_GRADE_SURVIVAL_SQL),
        (places.neighbourhood_profile, places.NEIGHBOURHOOD_PROFILE_SQL),
        (places.cohort_attrition, places.COHORT_ATTRITION_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_jobs_equal_their_sql(spark, tables, job, sql):
    folder, con = tables
    want = con.execute(sql)
    columns = [c[0] for c in want.description]
    want = sorted(map(tuple, want.fetchall()), key=repr)
    got = sorted((tuple(r[c] for c in columns) for r in job(spark, folder).collect()), key=repr)
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert all(a == b or a == pytest.approx(b, rel=1e-9, abs=1e-12) for a, b in zip(g, w)), (g, w)


def test_absorbed_slope_equals_a_fit_with_one_dummy_per_entity(spark):
    """Random visits of 30 made-up restaurants, some with one visit only."""
    rng = np.random.default_rng(3)
    rows = [(int(e), int(x), int(3 * x + e + rng.integers(0, 9))) for e in range(30) for x in rng.integers(0, 10, e % 5 + 1)]
    out = linear.absorbed_slope(spark.createDataFrame(rows, "e int, x int, y int"), "y", "x", "e").first()
    e, x, y = np.array(rows).T
    design = np.column_stack([x, e[:, None] == np.unique(e)]).astype(float)
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    df = len(y) - 31
    error = np.sqrt(((y - design @ beta) ** 2).sum() / df * np.linalg.inv(design.T @ design)[0, 0])
    assert (out.n, out.n_entities, out.df) == (len(y), 30, df)
    assert (out.within_slope, out.std_error, out.overall_slope) == pytest.approx((beta[0], error, np.polyfit(x, y, 1)[0]), rel=1e-9)


@pytest.mark.parametrize("rows, expected", [([(1, 0, 5), (2, 1, 7)], (2.0, None, None)), ([(1, 0, 5), (1, 0, 7)], (None, None, None)), ([(1, 0, 5), (1, 1, 7), (1, 2, 9)], (2.0, 2.0, 0.0))])
def test_absorbed_slope_without_variation_or_error(spark, rows, expected):
    out = linear.absorbed_slope(spark.createDataFrame(rows, "e int, x int, y int"), "y", "x", "e").first()
    assert (out.overall_slope, out.within_slope, out.std_error) == expected


def test_least_squares_on_continuous_regressors_equals_numpy(spark):
    """As many regressor values as rows; standard errors clustered by 20 made-up restaurants."""
    rng = np.random.default_rng(4)
    n = 500
    a, b, g, c = rng.normal(50_000, 9_000, n), rng.random(n), rng.integers(0, 3, n), rng.integers(0, 20, n)
    y = 1e-4 * a + 3 * b + g + rng.normal(size=n) + c / 9
    frame = spark.createDataFrame([(float(p), float(q), "xyz"[r], int(s), float(t)) for p, q, r, s, t in zip(a, b, g, c, y)], "a double, b double, g string, c int, y double")
    x = np.column_stack([np.ones(n), g == 1, g == 2, a, b])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    inverse, u = np.linalg.inv(x.T @ x), y - x @ beta
    plain = np.sqrt(np.diag(inverse) * (u @ u) / (n - 5))
    scores = np.array([(x * u[:, None])[c == k].sum(0) for k in range(20)])
    clustered = np.sqrt(20 / 19 * (n - 1) / (n - 5) * np.diag(inverse @ scores.T @ scores @ inverse))
    for rows, errors in ((linear.coefficient_rows(linear.fit_ols(frame, "y", ["g"], ["a", "b"])), plain), (linear.clustered_coefficients(frame, "y", ["g"], ["a", "b"], "c"), clustered)):
        assert [r["term"] for r in rows] == ["intercept", "g_y", "g_z", "a", "b"]
        assert [r["estimate"] for r in rows] == pytest.approx(beta.tolist(), rel=1e-7)
        assert [r["std_error"] for r in rows] == pytest.approx(errors.tolist(), rel=1e-7)
    dependent = frame.selectExpr("*", "a + b as d")
    assert {r["estimate"] for r in linear.clustered_coefficients(dependent, "y", ["g"], ["a", "b", "d"], "c")} == {None}
