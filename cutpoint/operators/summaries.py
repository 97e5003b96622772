"""Descriptive summaries of a scored table: histograms, rates, trends, spreads.

Every summary first reduces the rows to counts per (group, value) -- a
partial-aggregated shuffle whose output is bounded by the number of distinct
values, not by the rows -- and computes quantiles, whiskers, densities and
ranks from that small table.  Quantiles use Spark's exact ``percentile`` with
the count as frequency, so a heavily repeated value costs one map entry.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutpoint.functions.grades import grade_band
from cutpoint.operators.joins import densify, with_constants
from cutpoint.sources.shared import materialize


def value_counts(df: DataFrame, cols: Sequence[str], count: str = "n") -> DataFrame:
    """Row count per level combination."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count))


def score_histogram(df: DataFrame, value: str = "score", lo: int | None = None, hi: int | None = 50, by: Sequence[str] = (), grades: bool = True) -> DataFrame:
    """Count per observed integer value within [lo, hi], with its grade band."""
    cond = F.col(value).isNotNull()
    if lo is not None:
        cond = cond & (F.col(value) >= lo)
    if hi is not None:
        cond = cond & (F.col(value) <= hi)
    out = value_counts(df.where(cond), [*by, value])
    if grades:
        out = out.withColumn("grade", grade_band(value))
    return out


def dense_histogram(df: DataFrame, value: str = "score", lo: int = 1, hi: int = 50, by: Sequence[str] = ()) -> DataFrame:
    """Count per integer lo..hi with zeros for absent values (per group).

    The counts are checkpointed once: the spine and the join both read them.
    """
    counts = materialize(score_histogram(df, value, lo, hi, by, grades=False))
    return densify(counts, value, "n", lo, hi, by)


def band_counts(df: DataFrame, group: str, value: str = "score") -> DataFrame:
    """Rows per (group, grade band) and the band's share of the group."""
    counts = df.where(F.col(value).isNotNull()).groupBy(group, grade_band(value).alias("grade")).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(group)))


def rate_summary(df: DataFrame, flag: str, by: Sequence[str] = (), z: float = 1.96) -> DataFrame:
    """Rate p, count n, SE sqrt(p(1-p)/n) and the unclipped normal interval."""
    out = df.groupBy(*by).agg(F.count(F.col(flag)).alias("n"), F.avg(F.col(flag).cast("double")).alias("a_rate"))
    se = F.sqrt(F.col("a_rate") * (1 - F.col("a_rate")) / F.col("n"))
    return out.withColumn("se", se).withColumns(
        {"ci_low": F.col("a_rate") - z * F.col("se"), "ci_high": F.col("a_rate") + z * F.col("se")}
    )


def mean_summary(df: DataFrame, value: str, by: Sequence[str] = (), z: float = 1.96) -> DataFrame:
    """n, mean, exact median, SEM = sample SD / sqrt(n) and mean -/+ z SEM per group."""
    v = F.col(value).cast("double")
    out = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("mean_score"),
        F.median(v).alias("median_score"),
        F.stddev_samp(v).alias("_sd"),
    )
    sem = F.when(F.col("n") > 1, F.col("_sd") / F.sqrt(F.col("n")))
    return (
        out.withColumn("sem", sem)
        .withColumns({"ci_low": F.col("mean_score") - z * F.col("sem"), "ci_high": F.col("mean_score") + z * F.col("sem")})
        .drop("_sd")
    )


def dataset_summary(df: DataFrame, entity: str, value: str, flag: str, group_a: str, group_b: str, period: str) -> DataFrame:
    """One row describing a table: size, entities, sorted levels, period range, rate and score statistics."""
    v = F.col(value).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(entity).alias("n_restaurants"),
        F.sort_array(F.collect_set(group_a)).alias("boroughs"),
        F.sort_array(F.collect_set(group_b)).alias("cuisine_groups"),
        F.min(period).alias("min_year"),
        F.max(period).alias("max_year"),
        F.avg(F.col(flag).cast("double")).alias("a_rate"),
        F.avg(v).alias("mean_score"),
        F.stddev_samp(v).alias("sd_score"),
        F.median(v).alias("median_score"),
    )


def crosstab_long(df: DataFrame, row: str, col: str, count: str = "n") -> DataFrame:
    """Counts for every pair of a present row level and a present column level, 0 if empty.

    The level lists come from the (partially aggregated) cell counts, so the
    spine is the product of two small level lists.
    """
    cells = materialize(value_counts(df, [row, col], "_n").select(F.col(row).alias("_r"), F.col(col).alias("_c"), "_n"))
    rows = cells.select(F.col("_r").alias("_row")).distinct()
    # Column levels as one small array (wrapped in structs so a NULL level is kept), exploded per row level.
    cols = cells.agg(F.array_distinct(F.collect_list(F.struct(F.col("_c").alias("_col")))).alias("_cols"))
    spine = with_constants(rows, cols).select("_row", F.explode("_cols").alias("_cs")).select("_row", "_cs._col")
    joined = spine.join(cells, F.col("_row").eqNullSafe(F.col("_r")) & F.col("_col").eqNullSafe(F.col("_c")), "left")
    return joined.select(
        F.col("_row").alias(row), F.col("_col").alias(col), F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(count)
    )


def group_shares(df: DataFrame, group: str, category: str, scale: float = 100.0, wide: bool = False) -> DataFrame:
    """Share of each category among a group's categorised rows, in percent.

    With ``wide``, one row per group and one column per category (0 where a
    category never occurs in the group); the category levels come from the
    small count table.
    """
    counts = value_counts(df.where(F.col(category).isNotNull()), [group, category])
    long = counts.withColumn("pct", F.lit(scale) * F.col("n") / F.sum("n").over(Window.partitionBy(group)))
    if not wide:
        return long
    levels = sorted(r[0] for r in counts.select(category).distinct().collect())
    return long.groupBy(group).pivot(category, levels).agg(F.first("pct")).fillna(0.0, subset=levels)


def rank_by_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Groups with their count and exact median, ranked ascending by median then name."""
    counts = value_counts(df.where(F.col(value).isNotNull()), [group, value])
    stats = counts.groupBy(group).agg(
        F.sum("n").cast("bigint").alias("n"),
        F.percentile(F.col(value).cast("double"), F.lit(0.5), F.col("n")).alias("median_score"),
    )
    w = Window.orderBy(F.col("median_score").asc(), F.col(group).asc())
    return stats.withColumn("rank", F.row_number().over(w).cast("int"))


def binned_histogram(df: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Equal-width bins over min..max of ``value``; the maximum falls in the last bin.

    Works from the counts per distinct value; a constant column puts every
    row in bin 1.
    """
    counts = materialize(value_counts(df.where(F.col(value).isNotNull()), [value]))
    bounds = counts.agg(F.min(value).cast("double").alias("lo"), F.max(value).cast("double").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = with_constants(counts, bounds).select(
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col(value) - F.col("lo")) / w) + 1, F.lit(bins)))
        .cast("int")
        .alias("bin"),
        "n",
    )
    per_bin = binned.groupBy("bin").agg(F.sum("n").alias("n"))
    spine = bounds.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = spine.join(per_bin, "bin", "left")
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return out.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def box_stats(df: DataFrame, value: str, by: Sequence[str], lo: float | None = None, hi: float | None = None, whisker: float = 1.5) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the last values within 1.5 IQR, outlier count.

    Quartiles are window aggregates over the counts per (group, value), so
    the whole computation stays on that small table.
    """
    cond = F.col(value).isNotNull()
    if lo is not None:
        cond = cond & (F.col(value) >= lo)
    if hi is not None:
        cond = cond & (F.col(value) <= hi)
    counts = value_counts(df.where(cond), [*by, value])
    g = Window.partitionBy(*by)
    q = F.percentile(F.col(value).cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n")).over(g)
    c = counts.select("*", q.alias("_q"), F.sum("n").over(g).alias("_nt"))
    c = c.select("*", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    low, high = F.col("q1") - whisker * iqr, F.col("q3") + whisker * iqr
    v = F.col(value)
    return c.groupBy(*by).agg(
        F.first("_nt").cast("bigint").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= low, v)).cast("int").alias("whisker_low"),
        F.max(F.when(v <= high, v)).cast("int").alias("whisker_high"),
        F.sum(F.when((v < low) | (v > high), F.col("n")).otherwise(0)).cast("bigint").alias("n_outliers"),
    )


def density_curve(df: DataFrame, value: str, by: Sequence[str], points: int = 100, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Gaussian kernel density on an evenly spaced min..max grid per group.

    Bandwidth is Scott's rule, sample SD * n^(-1/5).  Groups with fewer than
    two rows or no spread have no rows.  The density is a weighted sum over
    the distinct values (count as weight), so its cost does not grow with
    the number of rows.
    """
    cond = F.col(value).isNotNull()
    if lo is not None:
        cond = cond & (F.col(value) >= lo)
    if hi is not None:
        cond = cond & (F.col(value) <= hi)
    counts = materialize(value_counts(df.where(cond), [*by, value]).withColumn("_x", F.col(value).cast("double")))
    stats = counts.groupBy(*by).agg(
        F.sum("n").alias("_n"),
        F.sum(F.col("n") * F.col("_x")).alias("_s1"),
        F.sum(F.col("n") * F.col("_x") * F.col("_x")).alias("_s2"),
        F.min("_x").alias("_min"),
        F.max("_x").alias("_max"),
    )
    var = (F.col("_s2") - F.col("_s1") * F.col("_s1") / F.col("_n")) / (F.col("_n") - 1)
    stats = stats.where((F.col("_n") >= 2) & (F.col("_max") > F.col("_min"))).withColumn(
        "_h", F.sqrt(F.greatest(var, F.lit(0.0))) * F.pow(F.col("_n"), F.lit(-0.2))
    ).where(F.col("_h") > 0)
    grid = stats.select(
        *by, "_n", "_h", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("k"), "_min", "_max"
    ).withColumn("x", F.col("_min") + (F.col("k") - 1) * (F.col("_max") - F.col("_min")) / F.lit(points - 1))
    # A group's distinct values with their counts form one small array; each grid point sums its kernel over it.
    support = counts.groupBy(*by).agg(F.collect_list(F.struct("_x", "n")).alias("_pts"))
    j = grid.join(support, list(by), "inner") if by else with_constants(grid, support)
    total = F.aggregate("_pts", F.lit(0.0), lambda acc, p: acc + p["n"] * F.exp(-F.pow((F.col("x") - p["_x"]) / F.col("_h"), 2) / 2))
    density = total / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    return j.select(*by, F.col("k").cast("int").alias("k"), "x", density.alias("density"))


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """Rows in the given order, the first ``k`` only (Spark plans a bounded top-k)."""
    out = df.orderBy(*order)
    return out.limit(k) if k is not None else out
