"""Bunching of scores at a grade cutoff.

All measures start from one distributed histogram -- counts per (group,
score), the only pass over the rows -- and work on that small table:

* flat baselines: the mean count of a control window of scores;
* the polynomial counterfactual: a least-squares polynomial through the
  histogram bins outside an exclusion window around the cutoff;
* the bootstrap of the polynomial excess.

The polynomial fit is linear in the counts, and the design (which bins, which
degree) does not depend on the data, so expected counts are a fixed linear
map of the counts: ``expected = W n``.  ``W`` is computed once on the driver
from the design alone (a few hundred numbers) and joined as a broadcast
table, so any number of groups, replicates or specifications is one join and
one aggregate.

Resampling N rows with replacement and counting them per bin has exactly the
distribution of one multinomial draw over the bins, so each bootstrap
replicate is a multinomial draw from the histogram; replicates are spread
over executors and their cost does not depend on N.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from cutpoint.operators.summaries import dense_histogram, score_histogram


def _in(col: str, lo: int, hi: int):
    return (F.col(col) >= lo) & (F.col(col) <= hi)


def flat_excess(hist: DataFrame, value: str = "score", target: tuple[int, int] = (12, 13), control: tuple[int, int] = (14, 21), by: Sequence[str] = ()) -> DataFrame:
    """Excess over a flat baseline, from a histogram with columns (*by, value, n).

    baseline = mean count over the control scores that occur; expected =
    baseline x the target width; excess and its percentage of expected.
    """
    width = target[1] - target[0] + 1
    out = hist.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(_in(value, *target), F.col("n")).otherwise(0)), F.lit(0)).cast("bigint").alias("observed"),
        F.avg(F.when(_in(value, *control), F.col("n").cast("double"))).alias("baseline"),
    )
    out = out.withColumn("expected", F.col("baseline") * width)
    out = out.withColumn("excess", F.col("observed") - F.col("expected"))
    return out.withColumn("excess_pct", F.when(F.col("expected") != 0, 100 * F.col("excess") / F.col("expected")))


def missing_mass(hist: DataFrame, value: str = "score", reference: tuple[int, int] = (12, 16), zone: tuple[int, int] = (14, 16), by: Sequence[str] = ()) -> DataFrame:
    """Deficit in a zone above the cutoff against the mean count of a reference window."""
    out = hist.groupBy(*by).agg(
        F.avg(F.when(_in(value, *reference), F.col("n").cast("double"))).alias("reference_mean"),
        F.count(F.when(_in(value, *zone) & (F.col("n") > 0), F.lit(1))).cast("int").alias("zone_bins"),
        F.coalesce(F.sum(F.when(_in(value, *zone), F.col("n")).otherwise(0)), F.lit(0)).cast("bigint").alias("actual"),
    )
    out = out.withColumn("expected", F.col("reference_mean") * F.col("zone_bins"))
    out = out.withColumn("deficit", F.col("expected") - F.col("actual"))
    out = out.withColumn("deficit_pct", F.when(F.col("expected") != 0, 100 * F.col("deficit") / F.col("expected")))
    return out.select(*by, "reference_mean", "zone_bins", "expected", "actual", "deficit", "deficit_pct")


def projection_weights(degree: int, domain: tuple[int, int] = (1, 50), fit: tuple[int, int] = (1, 45), exclude: tuple[int, int] = (8, 16)) -> np.ndarray | None:
    """Matrix W with fitted(s) = sum_t W[s, t] n(t) for the least-squares polynomial.

    Rows run over the domain scores, columns over the fit scores (``fit``
    minus ``exclude``).  Scores are centred and scaled before the powers are
    taken, which keeps the normal equations well conditioned.  Returns None
    when the fit bins cannot determine the polynomial.
    """
    fit_scores = np.array([s for s in range(fit[0], fit[1] + 1) if not exclude[0] <= s <= exclude[1]], dtype=float)
    if len(fit_scores) < degree + 1:
        return None
    all_scores = np.arange(domain[0], domain[1] + 1, dtype=float)
    centre = (domain[0] + domain[1]) / 2.0
    half = max((domain[1] - domain[0]) / 2.0, 1.0)
    z_fit = np.vander((fit_scores - centre) / half, degree + 1, increasing=True)
    z_all = np.vander((all_scores - centre) / half, degree + 1, increasing=True)
    gram = z_fit.T @ z_fit
    if np.linalg.matrix_rank(gram) < degree + 1:
        return None
    return z_all @ np.linalg.solve(gram, z_fit.T)


def weight_table(spark: SparkSession, specs: Iterable[dict], domain: tuple[int, int] = (1, 50), fit: tuple[int, int] = (1, 45)) -> DataFrame:
    """Long table (spec columns..., score, fit_score, w) for a list of fit specifications.

    Each spec is a dict with ``degree`` and ``exclude`` (lo, hi) plus any
    label columns to carry (e.g. ``half_width``).  A spec that cannot be
    fitted contributes rows with NULL weight, so its expected counts are NULL.
    """
    rows = []
    labels: list[str] = []
    for spec in specs:
        extra = {k: v for k, v in spec.items() if k not in ("exclude",)}
        labels = list(extra)
        w = projection_weights(spec["degree"], domain, fit, spec["exclude"])
        fit_scores = [s for s in range(fit[0], fit[1] + 1) if not spec["exclude"][0] <= s <= spec["exclude"][1]]
        for i, s in enumerate(range(domain[0], domain[1] + 1)):
            if w is None:
                rows.append((*extra.values(), s, None, None))
            else:
                for j, t in enumerate(fit_scores):
                    rows.append((*extra.values(), s, t, float(w[i, j])))
    schema = StructType(
        [StructField(k, IntegerType()) for k in labels]
        + [StructField("score", IntegerType()), StructField("fit_score", IntegerType()), StructField("w", DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def counterfactual(dense: DataFrame, weights: DataFrame, value: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """Expected counts per (by, spec, score) = max(0, sum_t w n(t)); NULL when unfittable.

    ``dense`` has (*by, value, n) for every domain score; ``weights`` comes from
    :func:`weight_table`.
    """
    spec_cols = [c for c in weights.columns if c not in ("score", "fit_score", "w")]
    w = weights
    counts = dense.select(*by, F.col(value).alias("fit_score"), F.col("n").alias("_nt"))
    # Every key of the fitted side is renamed, so the join and the result use plain, unique
    # column names: both sides derive from ``dense``, and qualified references would be ambiguous.
    keys = [*by, *spec_cols, "score"]
    renamed = {c: f"_k{i}" for i, c in enumerate(keys)}
    fitted = (
        counts.join(w.where(F.col("w").isNotNull()), "fit_score")
        .groupBy(*[F.col(c).alias(renamed[c]) for c in keys])
        # At most one term per fitted score; added in the order of the scores, so that every run gives the same last digit.
        .agg(F.array_sort(F.collect_list(F.struct("fit_score", (F.col("w") * F.col("_nt")).alias("term")))).alias("_terms"))
        .withColumn("_fit", F.aggregate("_terms", F.lit(0.0), lambda total, t: total + t["term"]))
        .drop("_terms")
    )
    spine = dense.select(*by, F.col(value).alias("score"), "n").join(w.select(*spec_cols, "score").distinct(), "score")
    out = spine.join(fitted, [F.col(c).eqNullSafe(F.col(renamed[c])) for c in keys], "left")
    return out.select(
        *by,
        *spec_cols,
        F.col("score").cast("int").alias("score"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("_fit").isNotNull(), F.greatest(F.col("_fit"), F.lit(0.0))).alias("expected"),
    )


def excess_from_counterfactual(cf: DataFrame, target: tuple[int, int] = (12, 13), keys: Sequence[str] = ()) -> DataFrame:
    """Observed, expected, excess and percentage at the target scores per key."""
    in_t = _in("score", *target)
    out = cf.groupBy(*keys).agg(
        F.sum(F.when(in_t, F.col("n")).otherwise(0)).cast("bigint").alias("observed"),
        F.sum(F.when(in_t, F.col("expected"))).alias("expected"),
        F.count(F.when(in_t & F.col("expected").isNull(), F.lit(1))).alias("_unfit"),
    )
    out = out.withColumn("expected", F.when(F.col("_unfit") == 0, F.col("expected"))).drop("_unfit")
    out = out.withColumn("excess", F.col("observed") - F.col("expected"))
    return out.withColumn("excess_pct", F.when(F.col("expected") != 0, 100 * F.col("excess") / F.col("expected")))


def polynomial_excess(df: DataFrame, value: str = "score", degree: int = 4, exclude: tuple[int, int] = (8, 16), target: tuple[int, int] = (12, 13), domain: tuple[int, int] = (1, 50), fit: tuple[int, int] = (1, 45), by: Sequence[str] = (), histogram: DataFrame | None = None) -> DataFrame:
    """Observed, polynomial-expected, excess and percentage at the target, per group.

    ``histogram`` may pass the :func:`dense_histogram` of ``df`` over the
    domain when it is already built, so the rows are not read again.
    """
    dense = histogram if histogram is not None else dense_histogram(df, value, domain[0], domain[1], by)
    w = weight_table(df.sparkSession, [{"degree": degree, "exclude": exclude}], domain, fit).drop("degree")
    return excess_from_counterfactual(counterfactual(dense, w, value, by), target, by)


def bootstrap_excess(df: DataFrame, value: str = "score", n_boot: int = 2000, seed: int = 42, degree: int = 4, exclude: tuple[int, int] = (8, 16), target: tuple[int, int] = (12, 13), domain: tuple[int, int] = (1, 50), fit: tuple[int, int] = (1, 45), by: str | None = None, partitions: int | None = None, histogram: DataFrame | None = None) -> DataFrame:
    """One row per bootstrap replicate of the polynomial excess (and per group with ``by``).

    Rows scoring inside the domain are resampled with replacement, same
    count, not stratified; within ``by`` groups when given.  Replicates are
    spread over the cluster with ``mapInPandas``; each is seeded by (seed,
    group, replicate), so results do not depend on partitioning.
    ``histogram`` may pass the :func:`dense_histogram` of ``df`` (by ``by``).
    """
    spark = df.sparkSession
    keys = [by] if by else []
    hist = histogram if histogram is not None else dense_histogram(df, value, domain[0], domain[1], keys)
    # The histogram is bounded by (groups x domain scores); it is the only thing the driver sees.
    pdf = hist.toPandas()
    scores = list(range(domain[0], domain[1] + 1))
    hists: dict = {}
    if by:
        levels = sorted(pdf[by].dropna().unique().tolist())
        has_null = pdf[by].isna().any()
        groups = [(lvl, i) for i, lvl in enumerate(levels)] + ([(None, len(levels))] if has_null else [])
    else:
        groups = [(None, 0)]
    for lvl, gi in groups:
        sub = pdf if not by else (pdf[pdf[by].isna()] if lvl is None else pdf[pdf[by] == lvl])
        counts = np.zeros(len(scores), dtype=np.int64)
        for s, n in zip(sub[value], sub["n"]):
            counts[int(s) - domain[0]] = int(n)
        hists[(lvl, gi)] = counts
    w = projection_weights(degree, domain, fit, exclude)
    fit_idx = np.array([s - domain[0] for s in range(fit[0], fit[1] + 1) if not exclude[0] <= s <= exclude[1]])
    target_idx = np.array([s - domain[0] for s in range(target[0], target[1] + 1)])

    def run(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for part in batches:
            out_rows = []
            for rep in part["replicate"].to_numpy():
                for (lvl, gi), counts in hists.items():
                    total = int(counts.sum())
                    rng = np.random.default_rng([seed, gi, int(rep)])
                    draw = rng.multinomial(total, counts / total) if total > 0 else counts.copy()
                    observed = int(draw[target_idx].sum())
                    if w is None:
                        expected = None
                    else:
                        fitted = np.maximum(w @ draw[fit_idx], 0.0)
                        expected = float(fitted[target_idx].sum())
                    excess = None if expected is None else observed - expected
                    pct = 100.0 * excess / expected if expected not in (None, 0.0) else None
                    out_rows.append((lvl, int(rep), observed, expected, excess, pct))
            yield pd.DataFrame(out_rows, columns=["_group", "replicate", "observed", "expected", "excess", "excess_pct"])

    group_type = hist.schema[by].dataType if by else StringType()
    schema = StructType(
        [
            StructField("_group", group_type),
            StructField("replicate", IntegerType()),
            StructField("observed", LongType()),
            StructField("expected", DoubleType()),
            StructField("excess", DoubleType()),
            StructField("excess_pct", DoubleType()),
        ]
    )
    n_parts = partitions or max(1, min(n_boot, spark.sparkContext.defaultParallelism))
    reps = spark.range(1, n_boot + 1, numPartitions=n_parts).select(F.col("id").cast("int").alias("replicate"))
    out = reps.mapInPandas(run, schema)
    out = out.withColumnRenamed("_group", by) if by else out.drop("_group")
    return out


def percentile_interval(df: DataFrame, col: str, level: float = 0.95, by: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated (1-level)/2 and (1+level)/2 percentiles of ``col``."""
    lo, hi = (1 - level) / 2, (1 + level) / 2
    out = df.groupBy(*by).agg(
        F.percentile(F.col(col), F.array(F.lit(lo), F.lit(hi))).alias("_p"),
        F.count(F.lit(1)).cast("int").alias("n_boot"),
    )
    return out.select(*by, F.col("_p")[0].alias("ci_low"), F.col("_p")[1].alias("ci_high"), "n_boot")


def _sensitivity_specs(degrees: Sequence[int], half_widths: Sequence[int], centre: int) -> list[dict]:
    return [{"degree": d, "half_width": h, "exclude": (centre - h, centre + h)} for d in degrees for h in half_widths]


def excess_sensitivity(df: DataFrame, value: str = "score", degrees: Sequence[int] = (2, 3, 4, 5), half_widths: Sequence[int] = (6, 8), centre: int = 13, target: tuple[int, int] = (12, 13), domain: tuple[int, int] = (1, 50), fit: tuple[int, int] = (1, 45), histogram: DataFrame | None = None) -> DataFrame:
    """Polynomial excess for every (degree, exclusion half-width): one join, one aggregate."""
    dense = histogram if histogram is not None else dense_histogram(df, value, domain[0], domain[1])
    w = weight_table(df.sparkSession, _sensitivity_specs(degrees, half_widths, centre), domain, fit)
    cf = counterfactual(dense, w, value)
    return excess_from_counterfactual(cf, target, ["degree", "half_width"])


def bootstrap_sensitivity(histogram: DataFrame, value: str = "score", n_boot: int = 2000, seed: int = 42, degrees: Sequence[int] = (2, 3, 4, 5), half_widths: Sequence[int] = (6, 8), centre: int = 13, target: tuple[int, int] = (12, 13), domain: tuple[int, int] = (1, 50), fit: tuple[int, int] = (1, 45)) -> DataFrame:
    """The excess of every specification of :func:`excess_sensitivity` in each of ``n_boot`` resamples of the rows.

    ``histogram`` is the dense histogram over the domain.  The weights of all
    specifications are stacked, so one product with a resampled histogram gives
    all their expected counts.  Resamples are seeded by their number.
    """
    spark = histogram.sparkSession
    found = {int(r[value]): int(r["n"]) for r in histogram.collect()}  # one row per score of the domain
    counts = np.array([found.get(s, 0) for s in range(domain[0], domain[1] + 1)])
    at_target = slice(target[0] - domain[0], target[1] - domain[0] + 1)
    specs = _sensitivity_specs(degrees, half_widths, centre)
    stacked = np.full((len(specs), target[1] - target[0] + 1, len(counts)), np.nan)
    for i, spec in enumerate(specs):
        w = projection_weights(spec["degree"], domain, fit, spec["exclude"])
        if w is not None:
            low, high = spec["exclude"]
            stacked[i] = 0.0
            stacked[i][:, [s - domain[0] for s in range(fit[0], fit[1] + 1) if not low <= s <= high]] = w[at_target]

    def run(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        total = int(counts.sum())
        for part in batches:
            for replicate in part["replicate"]:
                draw = np.random.default_rng([seed, 0, int(replicate)]).multinomial(total, counts / total) if total else counts
                excess = draw[at_target].sum() - np.maximum(stacked @ draw, 0.0).sum(1)
                yield pd.DataFrame({"replicate": replicate, "degree": [s["degree"] for s in specs], "half_width": [s["half_width"] for s in specs], "excess": excess})

    replicates = spark.range(1, n_boot + 1, numPartitions=max(1, min(n_boot, spark.sparkContext.defaultParallelism))).select(F.col("id").cast("int").alias("replicate"))
    out = replicates.mapInPandas(run, "replicate int, degree int, half_width int, excess double")
    return out.withColumn("excess", F.nanvl("excess", F.lit(None).cast("double")))


def chi2_uniform_stats(hist: DataFrame, value: str = "score", lo: int = 12, hi: int = 21, by: Sequence[str] = ()) -> DataFrame:
    """Chi-square statistic of equal frequency over the k observed scores in lo..hi.

    sum((n - m)^2 / m) = k var_pop(n) / m, with m the mean count; df = k - 1.
    """
    sub = hist.where(_in(value, lo, hi) & (F.col("n") > 0))
    out = sub.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.avg(F.col("n").cast("double")).alias("_m"),
        F.var_pop(F.col("n").cast("double")).alias("_v"),
    )
    stat = F.when(F.col("k") >= 2, F.col("k") * F.col("_v") / F.col("_m"))
    return out.select(*by, "k", stat.alias("statistic"), (F.col("k") - 1).cast("int").alias("df"))


__all__ = [
    "flat_excess",
    "missing_mass",
    "projection_weights",
    "weight_table",
    "counterfactual",
    "excess_from_counterfactual",
    "polynomial_excess",
    "bootstrap_excess",
    "percentile_interval",
    "excess_sensitivity",
    "bootstrap_sensitivity",
    "chi2_uniform_stats",
    "score_histogram",
    "dense_histogram",
]
