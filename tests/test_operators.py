import numpy as np
import pytest
from pyspark.sql import functions as F

from cutpoint.operators import bunching, inference, linear, sampling, summaries
from cutpoint.operators.collapse import collapse_code_mapping, collapse_first, order_key
from cutpoint.operators.ranking import running_totals

HIST = [(12, 30), (13, 50), (14, 10), (16, 20)]


def _rows(spark, hist, by=None):
    """Expand (score, count) pairs into rows."""
    data = [(s, by) for s, n in hist for _ in range(n)]
    return spark.createDataFrame(data, "score int, borough string")


def test_flat_excess_example(spark):
    hist = summaries.score_histogram(_rows(spark, HIST), hi=None, grades=False)
    r = bunching.flat_excess(hist).first()
    assert (r.observed, r.baseline, r.expected, r.excess) == (80, 15.0, 30.0, 50.0)
    assert r.excess_pct == pytest.approx(100 * 50 / 30)


def test_flat_excess_without_control_is_null(spark):
    hist = summaries.score_histogram(_rows(spark, [(12, 3)]), hi=None, grades=False)
    r = bunching.flat_excess(hist).first()
    assert r.observed == 3 and r.baseline is None and r.excess_pct is None


def test_missing_mass_example(spark):
    hist = summaries.score_histogram(_rows(spark, HIST), hi=None, grades=False)
    r = bunching.missing_mass(hist).first()
    assert (r.reference_mean, r.zone_bins, r.expected, r.actual, r.deficit) == (27.5, 2, 55.0, 30, 25.0)


def test_chi2_uniform_example(spark):
    hist = summaries.score_histogram(_rows(spark, HIST), hi=None, grades=False)
    r = bunching.chi2_uniform_stats(hist).first()
    assert r.k == 4 and r.df == 3
    assert r.statistic == pytest.approx(31.818182, rel=1e-6)


def test_projection_weights_match_polyfit():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 500, 50).astype(float)
    w = bunching.projection_weights(4)
    scores = np.arange(1, 51)
    fit = np.array([s for s in range(1, 46) if not 8 <= s <= 16])
    coef = np.polyfit(fit, counts[fit - 1], 4)
    assert np.allclose(w @ counts[fit - 1], np.polyval(coef, scores), rtol=1e-9, atol=1e-7)


def test_polynomial_excess_matches_numpy(spark):
    rng = np.random.default_rng(7)
    hist = [(int(s), int(n)) for s, n in zip(range(1, 51), rng.integers(1, 40, 50))]
    out = bunching.polynomial_excess(_rows(spark, hist)).first()
    counts = np.array([n for _, n in hist], dtype=float)
    fit = np.array([s for s in range(1, 46) if not 8 <= s <= 16])
    expected = np.maximum(np.polyval(np.polyfit(fit, counts[fit - 1], 4), [12, 13]), 0).sum()
    assert out.observed == counts[11] + counts[12]
    assert out.expected == pytest.approx(expected, rel=1e-9)


def test_excess_sensitivity_has_every_spec(spark):
    rows = _rows(spark, [(s, 5 + s % 7) for s in range(1, 51)])
    out = bunching.excess_sensitivity(rows).collect()
    assert sorted((r.degree, r.half_width) for r in out) == [(d, h) for d in (2, 3, 4, 5) for h in (6, 8)]
    assert all(r.expected is not None for r in out)


def test_bootstrap_is_reproducible_and_centred(spark):
    rows = _rows(spark, [(s, 20 + (30 if s in (12, 13) else 0)) for s in range(1, 51)])
    a = bunching.bootstrap_excess(rows, n_boot=200).orderBy("replicate").collect()
    b = bunching.bootstrap_excess(rows, n_boot=200, partitions=3).orderBy("replicate").collect()
    assert [r.excess for r in a] == [r.excess for r in b]
    assert len(a) == 200 and all(r.observed > 0 for r in a)
    point = bunching.polynomial_excess(rows).first().excess
    assert abs(np.mean([r.excess for r in a]) - point) < 0.2 * abs(point)


def test_chi2_independence_yates(spark):
    data = [("r1", "c1")] * 10 + [("r1", "c2")] * 20 + [("r2", "c1")] * 20 + [("r2", "c2")] * 10
    df = spark.createDataFrame(data, "a string, b string")
    r = inference.chi2_independence(df, "a", "b").first()
    assert r.df == 1 and r.n == 60
    assert r.statistic == pytest.approx(5.4)


def test_chi2_independence_counts_empty_cells(spark):
    data = [("r1", "c1")] * 5 + [("r2", "c2")] * 5 + [("r3", "c1")] * 4
    r = inference.chi2_independence(spark.createDataFrame(data, "a string, b string"), "a", "b").first()
    # expected counts with the empty cells included
    obs = np.array([[5, 0], [0, 5], [4, 0]], dtype=float)
    e = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    assert r.df == 2 and r.statistic == pytest.approx(((obs - e) ** 2 / e).sum())


def test_kruskal_wallis_example(spark):
    data = [("g1", 1), ("g1", 1), ("g1", 2), ("g2", 2), ("g2", 3), ("g2", 3)]
    r = inference.kruskal_wallis(spark.createDataFrame(data, "g string, v int"), "v", "g").first()
    assert r.df == 1 and r.n == 6
    assert r.statistic == pytest.approx(3.333333, rel=1e-6)


def test_two_sample_t(spark):
    data = [("A", float(v)) for v in (1, 2, 3, 4, 5)] + [("B", float(v)) for v in (2, 4, 6, 8, 10, 12)]
    out = {r.method: r for r in inference.ttest_two_sample(spark.createDataFrame(data, "g string, v double"), "v", "g", "A", ["B"]).collect()}
    a, b = np.array([1, 2, 3, 4, 5.0]), np.array([2, 4, 6, 8, 10, 12.0])
    sp2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
    t_pooled = (b.mean() - a.mean()) / np.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
    t_welch = (b.mean() - a.mean()) / np.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
    assert out["pooled"].t == pytest.approx(t_pooled) and out["pooled"].df == 9
    assert out["welch"].t == pytest.approx(t_welch)


def test_two_sample_t_needs_the_base_group(spark):
    data = [("B", 1.0), ("B", 2.0), ("C", 3.0), ("C", 5.0)]
    assert inference.ttest_two_sample(spark.createDataFrame(data, "g string, v double"), "v", "g", "A", ["B", "C"]).count() == 0
    one_a = data + [("A", 1.0)]
    out = inference.ttest_two_sample(spark.createDataFrame(one_a, "g string, v double"), "v", "g", "A", ["B", "C"]).collect()
    assert len(out) == 4 and all(r.t is None for r in out)


def test_one_sample_t_example(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5)], "v double")
    s = df.agg(F.count("v").alias("n"), F.avg("v").alias("m"), F.stddev_samp("v").alias("sd"))
    t, dof = inference.ttest_one_sample_stats(F.col("n"), F.col("m"), F.col("sd"), F.lit(2.0))
    r = s.select(t.alias("t"), dof.alias("df")).first()
    assert r.t == pytest.approx(1.414214, rel=1e-6) and r.df == 4


def _roc_reference(lab, sc):
    order = sorted(set(sc), reverse=True)
    fps = [sum(1 for a, b in zip(lab, sc) if a == 0 and b >= t) for t in order]
    tps = [sum(1 for a, b in zip(lab, sc) if a == 1 and b >= t) for t in order]
    keep = [True] + [
        (fps[i + 1] - 2 * fps[i] + fps[i - 1]) != 0 or (tps[i + 1] - 2 * tps[i] + tps[i - 1]) != 0 for i in range(1, len(order) - 1)
    ] + [True]
    pts = [(None, 0, 0)] + [(t, f, p) for t, f, p, k in zip(order, fps, tps, keep) if k]
    n_neg, n_pos = lab.count(0), lab.count(1)
    return [(t, f / n_neg, p / n_pos) for t, f, p in pts]


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(11)
    vals = rng.permutation(500)
    w = rng.integers(1, 9, 500)
    df = spark.createDataFrame([(int(v), int(x), "g" if v % 3 else "h") for v, x in zip(vals, w)], "v long, w long, g string")
    got = {r.v: r.below_w for r in running_totals(df, [F.col("v")], ["w"], by=["g"], order_col="v", n_buckets=16).collect()}
    for g in ("g", "h"):
        sel = sorted((int(v), int(x)) for v, x in zip(vals, w) if (("g" if v % 3 else "h") == g))
        acc = 0
        for v, x in sel:
            assert got[v] == acc
            acc += x


def test_collapse_first_takes_first_non_null_per_column(spark):
    df = spark.createDataFrame([(1, 1, None, "x"), (1, 2, 12, "y")], "k int, rid int, score int, t string")
    r = collapse_first(df, ["k"], ["score", "t"], order_key("rid")).first()
    assert (r.score, r.t) == (12, "x")


def test_collapse_code_mapping_mixes_lines(spark):
    rows = [(1, "V1", None, "first", None), (2, "V1", "II", None, "COLD"), (3, "V1", "III", "x", "DECOY"), (4, "V2", None, None, None)]
    df = spark.createDataFrame(rows, "line_no long, violation_code string, condition_level string, violation_summary string, category_description string")
    got = {r.violation_code: r for r in collapse_code_mapping(df).collect()}
    assert (got["V1"].line_no, got["V1"].condition_level, got["V1"].violation_summary, got["V1"].category_description) == (1, "II", "first", "COLD")
    assert got["V2"].category_description is None


def test_box_stats_interpolate(spark):
    vals = [1, 2, 3, 4, 100]
    df = spark.createDataFrame([("b", v) for v in vals], "borough string, score int")
    r = summaries.box_stats(df, "score", ["borough"]).first()
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    assert (r.q1, r.median, r.q3) == (q1, med, q3)
    assert r.whisker_low == 1 and r.whisker_high == 4 and r.n_outliers == 1


def test_binned_histogram_puts_max_in_last_bin(spark):
    df = spark.createDataFrame([(0,), (5,), (10,), (10,)], "score int")
    out = {r.bin: r.n for r in summaries.binned_histogram(df, "score", 5).collect()}
    assert out == {1: 1, 2: 0, 3: 1, 4: 0, 5: 2}


def test_crosstab_keeps_empty_cells(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "y"), ("b", "y")], "r string, c string")
    got = {(r.r, r.c): r.n for r in summaries.crosstab_long(df, "r", "c").collect()}
    assert got == {("a", "x"): 1, ("a", "y"): 0, ("b", "x"): 0, ("b", "y"): 2}


def test_stratified_split_quotas_and_disjointness(spark):
    data = [(i, 1 if i % 3 == 0 else 0) for i in range(103)]
    df = spark.createDataFrame(data, "id long, label int")
    out = sampling.stratified_split(df, "label", F.col("id").cast("string"), tag="42").collect()
    assert len(out) == 103
    test = [r for r in out if r.is_test]
    assert len(test) == 21  # ceil(0.2 * 103)
    counts = {0: 68, 1: 35}
    quotas = sampling.class_quotas(counts)
    assert sum(quotas.values()) == 21
    for c in (0, 1):
        assert sum(1 for r in test if r.label == c) == quotas[c]


def test_stratified_split_takes_smallest_hashes(spark):
    import hashlib

    data = [(i, 0) for i in range(40)]
    df = spark.createDataFrame(data, "id long, label int")
    got = sorted(r.id for r in sampling.stratified_split(df, "label", F.col("id").cast("string"), tag="42").collect() if r.is_test)
    h = sorted(range(40), key=lambda i: (int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:13], 16), str(i)))
    assert got == sorted(h[:8])


def test_threshold_key_is_found_in_ever_smaller_ranges(spark):
    # Hashes crowd in one range of every size, some repeat, and equal keys differ in a last field that may be missing.
    rows = [(h, str(h), t) for h in (0, 5, 5 << 40, *(((7 << 40) + i) for i in range(30)), 9 << 45) for t in (None, "a")]
    keys = spark.createDataFrame(rows, "h long, x string, t string").select(F.struct("h", "x", "t").alias("key"))
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2] is not None, r[2] or ""))
    for place in (1, 4, 5, 17, 40, len(rows)):
        assert tuple(sampling._key_at(keys, place, few=2)) == ordered[place - 1]


def test_stratified_split_breaks_ties_with_missing_values_first(spark):
    df = spark.createDataFrame([(1, area, 0) for area in ("c", None, "b", "a", "d")], "id long, area string, label int")
    out = sampling.stratified_split(df, "label", F.col("id").cast("string"), fraction=0.4, tiebreak=[F.col("area")])
    assert {r.area for r in out.collect() if r.is_test} == {None, "a"}


def test_group_split_is_whole_entities(spark):
    df = spark.createDataFrame([(e, k) for e in range(25) for k in range(3)], "restaurant_id long, k int")
    out = sampling.group_split(df, "restaurant_id").collect()
    assert len(out) == 25 and sum(r.is_test for r in out) == 5


def test_balanced_sample_raises_naming_short_cells(spark):
    rows = [(i, "x", "B1", 10) for i in range(5)] + [(100 + i, "y", "B2", 10) for i in range(2)]
    df = spark.createDataFrame(rows, "row_id long, hypercategory string, borough string, score int")
    with pytest.raises(sampling.SparseCellsError) as err:
        sampling.balanced_sample(df, "hypercategory", "borough", 3, [F.col("row_id")])
    assert ("x", "B2", 0) in err.value.cells and ("y", "B2", 2) in err.value.cells


def test_ols_matches_lstsq_and_marks_aliased_terms(spark):
    rng = np.random.default_rng(2)
    a = rng.choice(["p", "q", "r"], 300)
    b = rng.choice(["u", "v"], 300)
    keep = ~((a == "r") & (b == "v"))  # one empty cell
    a, b = a[keep], b[keep]
    y = 3 + (a == "q") * 1.5 + (b == "v") * -2 + rng.normal(0, 1, len(a))
    df = spark.createDataFrame([(str(x), str(z), float(v)) for x, z, v in zip(a, b, y)], "a string, b string, y double")
    fit = linear.fit_ols(df, "y", ["a", "b"], interactions=[("a", "b")])
    rows = {r["term"]: r for r in linear.coefficient_rows(fit, with_tests=False)}
    assert rows["a_r:b_v"]["estimate"] is None
    X = np.column_stack([np.ones(len(a)), a == "q", a == "r", b == "v", (a == "q") & (b == "v")]).astype(float)
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    for name, val in zip(["intercept", "a_q", "a_r", "b_v", "a_q:b_v"], beta):
        assert rows[name]["estimate"] == pytest.approx(val, rel=1e-8, abs=1e-9)


def test_anova_sums_add_up(spark):
    rng = np.random.default_rng(4)
    rows = [(x, z, float(rng.normal((x == "p") * 2, 1))) for x in ("p", "q", "r") for z in ("u", "v") for _ in range(10)]
    df = spark.createDataFrame(rows, "a string, b string, y double")
    table = {r["source"]: r for r in linear.anova_sequential(df, "y", "a", "b")}
    y = np.array([r[2] for r in rows])
    total = ((y - y.mean()) ** 2).sum()
    assert sum(r["sum_sq"] for r in table.values()) == pytest.approx(total)
    assert [table[s]["df"] for s in ("a", "b", "a:b", "residuals")] == [2, 1, 2, 54]


def test_group_shares_long_and_wide(spark):
    df = spark.createDataFrame([("b1", "x"), ("b1", "x"), ("b1", "y"), ("b2", "y"), ("b2", None)], "g string, c string")
    long = {(r.g, r.c): r.pct for r in summaries.group_shares(df, "g", "c").collect()}
    assert long == {("b1", "x"): pytest.approx(200 / 3), ("b1", "y"): pytest.approx(100 / 3), ("b2", "y"): 100.0}
    wide = {r.g: (r.x, r.y) for r in summaries.group_shares(df, "g", "c", wide=True).collect()}
    assert wide["b2"] == (0.0, 100.0)


def test_join_features_keeps_rows(spark):
    from cutpoint.operators.joins import join_features

    a = spark.createDataFrame([(1, "p"), (2, "q")], "id int, v string")
    b = spark.createDataFrame([(1, 3.0)], "id int, f double")
    assert sorted((r.id, r.f) for r in join_features(a, b, "id").collect()) == [(1, 3.0), (2, None)]


def test_bunching_on_empty_input(spark):
    hist = summaries.score_histogram(spark.createDataFrame([], "score int, borough string"), hi=None, grades=False)
    r = bunching.flat_excess(hist).first()
    assert r.observed == 0 and r.baseline is None and r.excess_pct is None
    m = bunching.missing_mass(hist).first()
    assert m.actual == 0 and m.zone_bins == 0 and m.deficit_pct is None


def test_with_constants_attaches_one_row_without_a_join(spark):
    from cutpoint.operators.joins import with_constants

    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    stats = df.agg(F.sum("x").alias("s"), F.count(F.lit(1)).alias("n"))
    out = with_constants(df, stats)
    assert out.columns == ["x", "s", "n"]
    assert sorted(out.collect(), key=lambda r: (r.x is None, r.x)) == [(1, 3, 3), (2, 3, 3), (None, 3, 3)]
    assert "CartesianProduct" not in out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in out._jdf.queryExecution().executedPlan().toString()
    empty = with_constants(df, stats.where(F.lit(False)))
    assert [(r.s, r.n) for r in empty.collect()] == [(None, None)] * 3
    with pytest.raises(Exception):
        with_constants(df, df.select(F.col("x").alias("y"))).collect()


def test_group_split_flags_given_rows_without_a_join(spark):
    df = spark.createDataFrame([(e, k) for e in [None, *range(25)] for k in range(3)], "restaurant_id long, k int")
    flags = {r.restaurant_id: r.is_test for r in sampling.group_split(df, "restaurant_id").collect()}
    out = sampling.group_split(df, "restaurant_id", rows=df)
    assert "Join" not in out._jdf.queryExecution().toString()
    assert sorted((r.restaurant_id or -1, r.k, r.is_test) for r in out.where("restaurant_id is not null").collect()) == sorted((e or -1, k, f) for e, f in flags.items() for k in range(3))
    assert [r.is_test for r in out.where("restaurant_id is null").collect()] == [None] * 3
