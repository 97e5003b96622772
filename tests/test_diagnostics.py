from statistics import NormalDist

import numpy as np

from cutpoint.plans import study


def test_qq_points_match_brute_force(spark, sf001):
    res = study.residual_diagnostics(spark, sf001).collect()
    order = sorted(res, key=lambda r: (r.residual, r.row_id, r.nta2020 is not None, r.nta2020 or ""))
    n = len(order)
    assert n > 10

    def plotting_position(i):
        if i == 1:
            return 1 - 0.5 ** (1 / n)
        if i == n:
            return 0.5 ** (1 / n)
        return (i - 0.3175) / (n + 0.365)

    theo = np.array([NormalDist().inv_cdf(plotting_position(i)) for i in range(1, n + 1)])
    sample = np.array([r.residual for r in order])
    slope, intercept = np.polyfit(theo, sample, 1)
    got = sorted(study.qq_points(spark, sf001).collect(), key=lambda r: r.i)
    assert [r.i for r in got] == list(range(1, n + 1))
    assert np.allclose([r.sample for r in got], sample)
    assert np.allclose([r.theoretical for r in got], theo, atol=1e-7)
    assert np.allclose([r.line_value for r in got], intercept + slope * theo, atol=1e-6)


def test_residuals_sum_to_zero_per_factor_level(spark, sf001):
    res = study.residual_diagnostics(spark, sf001).collect()
    sample = {r.row_id: r for r in study.sample_rows(spark, sf001).collect()}
    by_borough = {}
    for r in res:
        by_borough.setdefault(sample[r.row_id].borough, []).append(r.residual)
    # Least squares with a factor leaves residuals summing to zero within each of its levels.
    for values in by_borough.values():
        assert abs(sum(values)) < 1e-6


def _boundary_by_definition(spark, data_dir):
    """The clustering statistics straight from their definition: per-restaurant rates and the row rate."""
    from pyspark.sql import functions as F

    from cutpoint.plans.cohort import cohort

    rates = study.entity_boundary_rates(spark, data_dir).collect()
    rows = cohort(spark, data_dir).agg(F.avg(F.col("score").isin(12, 13).cast("double"))).collect()[0][0]
    pct = [r.pct_at_boundary for r in rates if r.pct_at_boundary is not None]
    ever = [float(r.ever_at_boundary) for r in rates if r.ever_at_boundary is not None]
    return len(rates), float(np.mean(pct)), float(np.mean(ever)), float(np.std(pct, ddof=1)), rows


def test_boundary_clustering_matches_its_definition(spark, sf01, odd_dir):
    for d in (sf01, odd_dir):
        n, mean, ever, sd, marginal = _boundary_by_definition(spark, d)
        got = study.boundary_clustering(spark, d).collect()[0]
        assert got.n_restaurants == n and got.df == n - 1
        assert abs(got.mean_pct_at_boundary - mean) < 1e-12
        assert abs(got.share_ever_at_boundary - ever) < 1e-12
        assert abs(got.marginal_rate - marginal) < 1e-12
        assert abs(got.t - (mean - marginal) / (sd / np.sqrt(n))) < 1e-9


def test_bootstrap_interval_by_borough(spark, sf001):
    from cutpoint.operators import bunching
    from cutpoint.plans.cohort import cohort

    got = {r.borough: r for r in study.bootstrap_interval_by_borough(spark, sf001).collect()}
    again = {r.borough: r for r in study.bootstrap_interval_by_borough(spark, sf001).collect()}
    assert got == again
    rows = cohort(spark, sf001)
    boroughs = sorted(r.borough for r in rows.select("borough").distinct().collect())
    assert sorted(got) == boroughs
    for b, r in got.items():
        alone = bunching.polynomial_excess(rows.where(rows.borough == b)).collect()[0]
        assert r.observed == alone.observed
        assert (r.excess_pct is None and alone.excess_pct is None) or abs(r.excess_pct - alone.excess_pct) < 1e-9
        assert r.n_boot == 2000
        if r.ci_low is not None:
            assert r.ci_low <= r.ci_high


def test_polynomial_excess_by_year_matches_single_year_fits(spark, sf001):
    from pyspark.sql import functions as F

    from cutpoint.operators import bunching
    from cutpoint.plans.cohort import cohort

    got = {r.year: r for r in study.polynomial_excess_by_year(spark, sf001).collect()}
    rows = cohort(spark, sf001)
    years = sorted(r.year for r in rows.select("year").distinct().collect())
    assert sorted(got) == years
    for y, r in got.items():
        alone = bunching.polynomial_excess(rows.where(F.col("year") == y)).collect()[0]
        assert r.observed == alone.observed and r.n_boot == 2000
        assert (r.excess_pct is None and alone.excess_pct is None) or abs(r.excess_pct - alone.excess_pct) < 1e-9
