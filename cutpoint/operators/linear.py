"""Least-squares models on factors, numbers and their interactions.

Rows with equal regressors have equal design rows, so Spark first aggregates
the count, the sum of y and the sum of y squared per combination of regressor
values.  The tasks then sum the cross products of the design rows, and only the
p x p normal equations reach the driver, which solves them.  A continuous
regressor may thus have as many values as there are rows.

Columns that are linear combinations of earlier ones (for instance the
interaction of an empty cell) are detected in column order and reported with
NULL estimates, as a pivoting QR solver does.

A factor with very many levels, such as the restaurant, is absorbed instead:
:func:`absorbed_slope` needs only sums per level.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutpoint.functions.distributions import f_sf, t_ppf, t_sf_two_sided
from cutpoint.sources.shared import materialize

# Relative size below which a column's residual (after the kept columns) counts as zero.
ALIAS_TOLERANCE = 1e-10


@dataclass
class Design:
    """Terms of a treatment-coded design."""

    factors: list[str]
    levels: dict[str, list[str]]
    base: dict[str, str]
    numerics: list[str]
    interactions: list[tuple[str, str]]
    terms: list[str] = field(default_factory=list)

    def __post_init__(self):
        terms = ["intercept"]
        for f in self.factors:
            terms += [f"{f}_{lvl}" for lvl in self.levels[f] if lvl != self.base[f]]
        terms += list(self.numerics)
        for a, b in self.interactions:
            for la in self.levels[a]:
                if la == self.base[a]:
                    continue
                for lb in self.levels[b]:
                    if lb == self.base[b]:
                        continue
                    terms.append(f"{a}_{la}:{b}_{lb}")
        self.terms = terms

    def columns(self) -> list[Column]:
        """The design row as expressions over the regressor columns, in the order of the terms."""
        level = {f: {lvl: (F.col(f) == F.lit(lvl)).cast("double") for lvl in self.levels[f] if lvl != self.base[f]} for f in self.factors}
        out = [F.lit(1.0), *(c for f in self.factors for c in level[f].values()), *(F.col(c).cast("double") for c in self.numerics)]
        return out + [x * y for a, b in self.interactions for x in level[a].values() for y in level[b].values()]


@dataclass
class CellStats:
    """Normal equations of a design."""

    design: Design
    gram: np.ndarray
    xty: np.ndarray
    yty: float
    sum_y: float
    n: int


@dataclass
class Fit:
    terms: list[str]
    kept: list[int]
    beta: np.ndarray
    cov_unscaled: np.ndarray
    n: int
    rss: float
    tss: float

    @property
    def p(self) -> int:
        return len(self.kept)

    @property
    def df_resid(self) -> int:
        return self.n - self.p


def cell_table(df: DataFrame, y: str, regressors: Sequence[str]) -> DataFrame:
    """Count, sum and sum of squares of ``y`` per combination of regressor values (rows with NULLs dropped); checkpointed."""
    yy = F.col(y).cast("double")
    cells = (
        df.dropna(subset=[y, *regressors])
        .groupBy(*regressors)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(yy).alias("_sy"), F.sum(yy * yy).alias("_syy"))
    )
    return materialize(cells)


def make_design(cells: DataFrame, factors: Sequence[str], numerics: Sequence[str] = (), base_levels: dict | None = None, interactions: Sequence[tuple[str, str]] = ()) -> Design:
    """Design over the levels present in the cells; bases default to the alphabetically first level."""
    found = cells.agg(F.count(F.lit(1)), *[F.collect_set(f).alias(f) for f in factors]).first()
    levels = {f: sorted(found[f]) for f in factors}
    base = {}
    for f in factors:
        wanted = (base_levels or {}).get(f)
        base[f] = wanted if wanted in levels[f] else (levels[f][0] if levels[f] else None)
    return Design(list(factors), levels, base, list(numerics), list(interactions))


def cross_products(rows: DataFrame, vector: Column, weight: Column | None = None) -> np.ndarray:
    """Sum over all rows of weight times the outer product of ``vector`` (an array of doubles) with itself.

    Each task sums its rows, Spark adds up the tasks' sums, and the driver gets
    the p x p totals.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                products = (x * batch.column(1).to_numpy()[:, None]).T @ x
                total = products if total is None else total + products
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    vectors = rows.select(vector.cast("array<double>").alias("x"), (F.lit(1.0) if weight is None else weight.cast("double")).alias("w"))
    found = vectors.mapInArrow(partial, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    width = math.isqrt(len(found))
    return np.array([value for _, value in sorted(found)]).reshape(width, width)


def normal_equations(cells: DataFrame, design: Design) -> CellStats:
    """Sums over the cell table; with the mean of y per cell as one more design column, they hold X'X and X'y."""
    p = len(design.terms)
    products = cross_products(cells, F.array(*design.columns(), F.col("_sy") / F.col("_n")), F.col("_n"))
    if not products.size:
        products = np.zeros((p + 1, p + 1))
    yty = cells.agg(F.sum("_syy")).first()[0] or 0.0
    return CellStats(design, products[:p, :p], products[:p, p], float(yty), float(products[0, p]), int(round(products[0, 0])))


def solve(stats: CellStats, columns: Sequence[int] | None = None) -> Fit:
    """Least squares on the chosen columns, dropping those aliased with earlier ones."""
    cols = list(range(len(stats.design.terms))) if columns is None else list(columns)
    kept: list[int] = []
    for j in cols:
        gjj = stats.gram[j, j]
        if gjj <= 0:
            continue
        if kept:
            gkk = stats.gram[np.ix_(kept, kept)]
            gkj = stats.gram[kept, j]
            resid = gjj - gkj @ np.linalg.solve(gkk, gkj)
        else:
            resid = gjj
        if resid > ALIAS_TOLERANCE * gjj:
            kept.append(j)
    g = stats.gram[np.ix_(kept, kept)]
    b = stats.xty[kept]
    # Scaled to a unit diagonal, so that regressors in the thousands do not cost precision.
    scale = 1 / np.sqrt(np.diag(g))
    inv = np.linalg.inv(g * np.outer(scale, scale)) * np.outer(scale, scale) if kept else np.zeros((0, 0))
    beta = inv @ b if kept else np.zeros(0)
    rss = float(stats.yty - beta @ b)
    tss = float(stats.yty - stats.sum_y**2 / stats.n) if stats.n else float("nan")
    return Fit(stats.design.terms, kept, beta, inv, stats.n, max(rss, 0.0), tss)


def coefficient_rows(fit: Fit, level: float = 0.95, with_tests: bool = True) -> list[dict]:
    """One dict per term: estimate, std_error, t_value, p_value, ci_low, ci_high (NULL if aliased)."""
    dfr = fit.df_resid
    sigma2 = fit.rss / dfr if dfr > 0 else None
    q = t_ppf(0.5 + level / 2, dfr) if (with_tests and dfr > 0) else None
    out = []
    pos = {j: i for i, j in enumerate(fit.kept)}
    for j, term in enumerate(fit.terms):
        row = {"term": term, "estimate": None, "std_error": None, "t_value": None, "p_value": None, "ci_low": None, "ci_high": None}
        if j in pos:
            i = pos[j]
            est = float(fit.beta[i])
            row["estimate"] = est
            if sigma2 is not None:
                se = float(np.sqrt(sigma2 * fit.cov_unscaled[i, i]))
                row["std_error"] = se
                if with_tests and se > 0:
                    t = est / se
                    row["t_value"] = t
                    row["p_value"] = t_sf_two_sided(t, dfr)
                    row["ci_low"] = est - q * se
                    row["ci_high"] = est + q * se
        out.append(row)
    return out


def fit_ols(df: DataFrame, y: str, factors: Sequence[str], numerics: Sequence[str] = (), base_levels: dict | None = None, interactions: Sequence[tuple[str, str]] = ()) -> Fit:
    """Fit ``y`` on treatment-coded factors, numeric regressors and factor interactions."""
    cells = cell_table(df, y, [*factors, *numerics])
    design = make_design(cells, factors, numerics, base_levels, interactions)
    return solve(normal_equations(cells, design))


def anova_sequential(df: DataFrame, y: str, a: str, b: str) -> list[dict]:
    """Sequential (type I) two-way ANOVA table for a, b and a:b from nested fits."""
    cells = cell_table(df, y, [a, b])
    design = make_design(cells, [a, b], interactions=[(a, b)])
    stats = normal_equations(cells, design)
    terms = design.terms
    idx_a = [i for i, t in enumerate(terms) if t.startswith(f"{a}_") and ":" not in t]
    idx_b = [i for i, t in enumerate(terms) if t.startswith(f"{b}_") and ":" not in t]
    idx_ab = [i for i, t in enumerate(terms) if ":" in t]
    fits = [solve(stats, [0]), solve(stats, [0, *idx_a]), solve(stats, [0, *idx_a, *idx_b]), solve(stats, [0, *idx_a, *idx_b, *idx_ab])]
    full = fits[-1]
    res_df = full.df_resid
    res_ms = full.rss / res_df if res_df > 0 else None
    rows = []
    for name, lo, hi in ((a, fits[0], fits[1]), (b, fits[1], fits[2]), (f"{a}:{b}", fits[2], fits[3])):
        d = hi.p - lo.p
        ss = lo.rss - hi.rss
        ms = ss / d if d > 0 else None
        f = ms / res_ms if (ms is not None and res_ms) else None
        rows.append({"source": name, "df": d, "sum_sq": ss, "mean_sq": ms, "f_value": f, "p_value": f_sf(f, d, res_df) if f is not None else None})
    rows.append({"source": "residuals", "df": res_df, "sum_sq": full.rss, "mean_sq": res_ms, "f_value": None, "p_value": None})
    return rows


def prediction(fit: Fit, design: Design) -> Column:
    """Column expression of the fitted value for rows carrying the regressor columns."""
    coef = {design.terms[j]: float(fit.beta[i]) for i, j in enumerate(fit.kept)}
    expr = F.lit(coef.get("intercept", 0.0))
    for f in design.factors:
        for lvl in design.levels[f]:
            term = f"{f}_{lvl}"
            if term in coef:
                expr = expr + F.when(F.col(f) == lvl, F.lit(coef[term])).otherwise(F.lit(0.0))
    for c in design.numerics:
        if c in coef:
            expr = expr + F.lit(coef[c]) * F.col(c).cast("double")
    for a, b in design.interactions:
        for la in design.levels[a]:
            for lb in design.levels[b]:
                term = f"{a}_{la}:{b}_{lb}"
                if term in coef:
                    expr = expr + F.when((F.col(a) == la) & (F.col(b) == lb), F.lit(coef[term])).otherwise(F.lit(0.0))
    return expr


def clustered_coefficients(df: DataFrame, y: str, factors: Sequence[str], numerics: Sequence[str], cluster: str, level: float = 0.95) -> list[dict]:
    """Least squares with standard errors that allow for dependence within a ``cluster``.

    One dict per term as in :func:`coefficient_rows`.  Residual scores are summed
    per cluster on the executors.  All values are None if terms are linearly
    dependent, and all but the estimates with a single cluster or no degree of
    freedom.  ``df`` is read twice.
    """
    rows = df.dropna(subset=[y, *factors, *numerics])
    cells = cell_table(rows, y, [*factors, *numerics])
    design = make_design(cells, factors, numerics)
    fit = solve(normal_equations(cells, design))
    out = [dict.fromkeys(("term", "estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high")) | {"term": t} for t in design.terms]
    if fit.p < len(design.terms):
        return out
    residual = F.col(y).cast("double") - prediction(fit, design)
    scores = rows.groupBy(cluster).agg(*[F.sum(c * residual).alias(f"_s{i}") for i, c in enumerate(design.columns())])
    scores = materialize(scores.select(F.array(*[f"_s{i}" for i in range(fit.p)]).alias("s")))
    groups = scores.count()
    errors = None
    if groups > 1 and fit.df_resid > 0:
        factor = groups / (groups - 1) * (fit.n - 1) / fit.df_resid
        errors = np.sqrt(factor * np.diag(fit.cov_unscaled @ cross_products(scores, F.col("s")) @ fit.cov_unscaled))
        quantile = t_ppf(0.5 + level / 2, groups - 1)
    for i, (row, estimate) in enumerate(zip(out, fit.beta.tolist())):
        row["estimate"] = estimate
        if errors is not None:
            error = float(errors[i])
            row.update(std_error=error, ci_low=estimate - quantile * error, ci_high=estimate + quantile * error)
            if error > 0:
                row.update(t_value=estimate / error, p_value=t_sf_two_sided(estimate / error, groups - 1))
    return out


def absorbed_slope(df: DataFrame, y: str, x: str, entity: str, by: Sequence[str] = ()) -> DataFrame:
    """Slope of ``y`` on ``x`` with one common intercept, and with an intercept for every ``entity``, per ``by``.

    ``x`` and ``y`` are whole numbers.  Returns n, n_entities, overall_slope,
    within_slope, its classical std_error and df.  The entities' intercepts drop
    out when sums are taken per entity, so there may be any number of them.  A
    slope is NULL without variation of ``x`` (for ``within_slope``: within an
    entity), and the error is NULL without a degree of freedom.
    """
    px, py = F.col(x).cast("bigint"), F.col(y).cast("bigint")
    sums = {"n": F.count(F.lit(1)), "x": F.sum(px), "y": F.sum(py), "xx": F.sum(px * px), "xy": F.sum(px * py), "yy": F.sum(py * py)}
    per = df.dropna(subset=[x, y]).groupBy(*by, entity).agg(*[c.alias(f"_{k}") for k, c in sums.items()])

    def around_mean(a: str, b: str) -> Column:
        n, ab, a, b = (F.col(f"_{c}").cast("decimal(19,0)") for c in ("n", a + b, a, b))
        return (n * ab - a * b).cast("double") / F.col("_n")

    pairs = [("x", "x"), ("x", "y"), ("y", "y")]
    total = per.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_entities"),
        *[F.sum(around_mean(a, b)).alias(f"_w{a}{b}") for a, b in pairs],
        *[F.sum(f"_{k}").alias(f"_{k}") for k in sums],
    )
    slope = F.when(F.col("_wxx") > 0, F.col("_wxy") / F.col("_wxx"))
    left_over = F.col("_wyy") - slope * F.col("_wxy")
    # A perfect fit leaves rounding errors only.
    left_over = F.when(left_over > 1e-12 * F.col("_wyy"), left_over).when(left_over.isNotNull(), 0.0)
    df_ = F.col("_n") - F.col("n_entities") - 1
    return total.select(
        *by, F.col("_n").alias("n"), "n_entities",
        F.when(around_mean("x", "x") > 0, around_mean("x", "y") / around_mean("x", "x")).alias("overall_slope"),
        slope.alias("within_slope"),
        F.when(df_ >= 1, F.sqrt(left_over / df_ / F.col("_wxx"))).alias("std_error"),
        df_.alias("df"),
    )
