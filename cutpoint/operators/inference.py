"""Hypothesis tests reduced to sufficient statistics on Spark.

Each test aggregates the rows to a small table (cell counts, per-group
moments, counts per distinct value), computes its statistic there, and adds
the p-value from the tail-probability helpers, which run only over the few
result rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutpoint.functions.distributions import chi2_upper_tail, t_two_sided_p
from cutpoint.operators.joins import with_constants
from cutpoint.operators.ranking import running_totals
from cutpoint.operators.summaries import crosstab_long, value_counts
from cutpoint.sources.shared import materialize


def chi2_independence(df: DataFrame, row: str, col: str) -> DataFrame:
    """Pearson chi-square test of independence over the present levels, empty cells included.

    expected = row total x column total / n; df = (r - 1)(c - 1); with df = 1
    each |observed - expected| is reduced by 0.5 (not below 0).  Works on the
    cell table (levels x levels), never on the rows.
    """
    cells = crosstab_long(df, row, col, count="n_cell").select(
        "*",
        F.sum("n_cell").over(Window.partitionBy(row)).alias("_rt"),
        F.sum("n_cell").over(Window.partitionBy(col)).alias("_ct"),
    )
    stats = cells.agg(
        F.sum("n_cell").cast("bigint").alias("n"),
        F.count_distinct(row).alias("_r"),
        F.count_distinct(col).alias("_c"),
    )
    j = with_constants(cells, stats)
    dof = (F.col("_r") - 1) * (F.col("_c") - 1)
    e = F.col("_rt").cast("double") * F.col("_ct") / F.col("n")  # two margins can pass 64 bits
    diff = F.abs(F.col("n_cell") - e)
    diff = F.when(dof == 1, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
    per = j.select("n", dof.cast("int").alias("df"), (F.pow(diff, 2) / e).alias("_term"))
    out = per.groupBy("n", "df").agg(F.sum("_term").alias("_stat"))
    out = stats.select("n").join(out, "n", "left").select(
        "n", F.when(F.col("df") > 0, F.col("_stat")).alias("statistic"), F.coalesce(F.col("df"), F.lit(0)).alias("df")
    )
    return out.withColumn("p_value", F.when(F.col("statistic").isNotNull(), chi2_upper_tail("statistic", "df")))


def kruskal_wallis(df: DataFrame, value: str, group: str) -> DataFrame:
    """Kruskal-Wallis H on mid-ranks with the tie correction; df = groups - 1."""
    counts = materialize(value_counts(df.where(F.col(value).isNotNull()), [group, value]))
    per_value = counts.groupBy(value).agg(F.sum("n").alias("t"))
    ranked = running_totals(per_value, [F.col(value)], ["t"], order_col=value)
    ranked = ranked.withColumn("_mid", F.col("below_t") + (F.col("t") + 1) / 2.0)
    rank_sums = counts.join(ranked.select(value, "_mid"), value).groupBy(group).agg(
        F.sum(F.col("n") * F.col("_mid")).alias("_r"), F.sum("n").alias("_ng")
    )
    tot = per_value.agg(
        F.sum("t").cast("double").alias("_N"),
        F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("_ties"),
        F.count(F.lit(1)).alias("_nv"),
    )
    g = rank_sums.agg(F.sum(F.pow(F.col("_r"), 2) / F.col("_ng")).alias("_s"), F.count(F.lit(1)).alias("_k"))
    j = with_constants(tot, g)
    n = F.col("_N")
    h = (12.0 / (n * (n + 1)) * F.col("_s") - 3 * (n + 1)) / (1 - F.col("_ties") / (F.pow(n, 3) - n))
    ok = (F.col("_k") >= 2) & (F.col("_nv") >= 2)
    out = j.select(
        F.col("_N").cast("bigint").alias("n"),
        F.when(ok, h).alias("statistic"),
        F.when(ok, F.col("_k") - 1).cast("int").alias("df"),
    )
    return out.withColumn("p_value", F.when(F.col("statistic").isNotNull(), chi2_upper_tail("statistic", "df")))


def moments(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """n, mean and sample variance of ``value`` per group."""
    v = F.col(value).cast("double")
    return df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("var")
    )


def ttest_two_sample(df: DataFrame, value: str, group: str, base: str, levels: Sequence[str]) -> DataFrame:
    """Two-sided two-sample t-tests of each level against ``base``, pooled and Welch.

    t and p are NULL when a group has fewer than two values or no variance.
    """
    # One row per group, read for the base and for the compared levels: checkpointed once.
    m = materialize(moments(df.where(F.col(group).isin(base, *levels)), value, [group]))
    b = m.where(F.col(group) == base).select(F.col("n").alias("n0"), F.col("mean").alias("m0"), F.col("var").alias("v0"))
    o = m.where(F.col(group).isin(*levels)).select(F.col(group).alias("prior_grade"), "n", "mean", "var")
    # Levels are compared only when the base group is present.
    j = with_constants(o, b).where(F.col("n0").isNotNull())
    ok = (F.col("n") >= 2) & (F.col("n0") >= 2) & (F.col("var") > 0) & (F.col("v0") > 0)
    dfp = F.col("n") + F.col("n0") - 2
    sp2 = ((F.col("n") - 1) * F.col("var") + (F.col("n0") - 1) * F.col("v0")) / dfp
    t_pooled = (F.col("mean") - F.col("m0")) / F.sqrt(sp2 * (1.0 / F.col("n") + 1.0 / F.col("n0")))
    a = F.col("var") / F.col("n")
    c = F.col("v0") / F.col("n0")
    t_welch = (F.col("mean") - F.col("m0")) / F.sqrt(a + c)
    # Defined as long as either group has variance.
    df_welch = F.when((F.col("n") >= 2) & (F.col("n0") >= 2) & (a + c > 0), F.pow(a + c, 2) / (F.pow(a, 2) / (F.col("n") - 1) + F.pow(c, 2) / (F.col("n0") - 1)))
    rows = j.select(
        "prior_grade",
        F.explode(
            F.array(
                F.struct(F.lit("pooled").alias("method"), F.when(ok, t_pooled).alias("t"), dfp.cast("double").alias("df")),
                F.struct(F.lit("welch").alias("method"), F.when(ok, t_welch).alias("t"), df_welch.alias("df")),
            )
        ).alias("r"),
        (F.col("mean") - F.col("m0")).alias("mean_diff"),
    )
    out = rows.select("prior_grade", "r.method", "mean_diff", "r.t", "r.df")
    return out.withColumn("p_value", F.when(F.col("t").isNotNull(), t_two_sided_p("t", "df")))


def ttest_one_sample_stats(n, mean, sd, mu):
    """Column expressions t and df for a one-sample t-test (NULL when undefined)."""
    ok = (n >= 2) & (sd > 0)
    t = F.when(ok, (mean - mu) / (sd / F.sqrt(n.cast("double"))))
    return t, (n - 1)
