"""Do marks recur within the same entity more often than its groups explain?

Every row belongs to an entity and to a stratum, and some rows are marked.  The
figure is the number of pairs of marked rows of one entity.  It is compared with
its exact mean and variance when the marks of each stratum are dealt out anew
among the stratum's rows, so nothing is simulated: both follow from counts per
entity and stratum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutpoint.operators.joins import with_constants
from cutpoint.sources.shared import materialize

# Variances below this share of the number of pairs are rounding errors of zero.
ROUNDING = 1e-12


def _over(value: Column, rest: Column) -> Column:
    """``value / rest``, or 0 where a stratum has too few rows for such a tuple to exist."""
    return F.when(rest > 0, F.try_divide(value, rest)).otherwise(0.0)


def _stratum_moments(strata: DataFrame) -> DataFrame:
    """Add the moments of a stratum's centred marks; ``m211`` is E[Y1^2 Y2 Y3] over three different rows.

    The centred marks of a stratum add up to zero, so each moment follows from
    those with one row less.
    """
    n, p, q = F.col("size"), F.col("marks") / F.col("size"), 1 - F.col("marks") / F.col("size")
    out = strata.withColumns({"p": p, "both": _over(p * (F.col("marks") - 1), n - 1), "m2": p * q, "m3": p * q * (q - p), "m4": p * q * (p * p * p + q * q * q)})
    out = out.withColumns({"m11": _over(-F.col("m2"), n - 1), "m21": _over(-F.col("m3"), n - 1), "m22": _over(n * F.col("m2") * F.col("m2") - F.col("m4"), n - 1)})
    out = out.withColumns({"m111": _over(-2 * F.col("m21"), n - 2), "m211": _over(_over(F.col("m4"), n - 1) - F.col("m22"), n - 2)})
    return out.withColumn("m1111", _over(-3 * F.col("m211"), n - 3))


def marked_pairs(df: DataFrame, entity: str, strata: Sequence[str], marked: Column) -> DataFrame:
    """One row: pairs of marked rows within an entity against deals of the marks within strata.

    ``n_rows``; ``n_pairs`` of rows of one entity; ``observed`` pairs with both
    rows marked; ``expected`` and ``null_sd``, the mean and standard deviation of
    that number when every deal is equally likely; ``ratio`` and ``z``, NULL where
    they would divide by zero.  A NULL mark counts as none, NULL in a stratum
    column is a value like others, and an empty table gives zeros.

    Rows are counted before anything else.  Only an entity's counts meet each
    other, one per stratum that it occurs in.
    """
    cells = df.groupBy(entity, *strata).agg(F.count(F.lit(1)).alias("a"), F.count_if(marked).alias("k"))
    cells = materialize(cells.select(F.col(entity).alias("entity"), F.to_json(F.struct(*strata)).alias("s"), "a", "k"))
    moments = materialize(_stratum_moments(cells.groupBy("s").agg(F.sum("a").alias("size"), F.sum("k").alias("marks"))))
    a = F.col("a")

    totals = cells.groupBy("entity").agg(F.sum("a").alias("a"), F.sum("k").alias("k"))
    totals = totals.agg(
        F.coalesce(F.sum("a"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.expr("a * (a - 1) div 2")), F.lit(0)).alias("n_pairs"),
        F.coalesce(F.sum(F.expr("k * (k - 1) div 2")), F.lit(0)).alias("observed"),
    )

    # Within strata; ``others`` is the number of marks expected on an entity's other rows.
    rates = cells.join(moments.select("s", "p"), "s")
    others = F.sum(a * F.col("p")).over(Window.partitionBy("entity")) - F.col("p")
    within = rates.withColumn("others", others).groupBy("s").agg(
        F.sum(F.expr("a * (a - 1) div 2")).cast("double").alias("pairs"),
        F.sum((a * (a - 1) * (a - 2)).cast("double")).alias("chains"),
        F.sum(a * F.col("others")).alias("o1"),
        F.sum(a * F.col("others") * F.col("others")).alias("o2"),
        F.sum(a * (a - 1) * F.col("others")).alias("o_pairs"),
    )
    linear = "m2 * size * coalesce(try_divide(o2 - o1 * o1 / size, size - 1), 0)"
    mixed = "m21 * o_pairs + m111 * (pairs * o1 - o_pairs)"
    square = "pairs * m22 + chains * m211 + (pairs * pairs - pairs - chains) * m1111 - pairs * pairs * m11 * m11"
    within = within.join(moments, "s").select(F.expr("pairs * both").alias("mean"), F.expr(f"{linear} + 2 * ({mixed}) + {square}").alias("variance"))

    # Across strata: every two strata in which an entity occurs.
    other = cells.select("entity", F.col("s").alias("t"), F.col("a").alias("b"))
    across = cells.join(other, "entity").where("s < t").groupBy("s", "t").agg(
        F.sum(F.expr("double(a * b)")).alias("pairs"), F.sum(F.expr("double(a * b * (b - 1))")).alias("s_tt"), F.sum(F.expr("double(a * b * (a - 1))")).alias("t_ss")
    )
    second = moments.select(F.col("s").alias("t"), F.col("p").alias("q"), F.col("m2").alias("t2"), F.col("m11").alias("t11"))
    across = across.join(moments.select("s", "p", "m2", "m11"), "s").join(second, "t").select(
        F.expr("pairs * p * q").alias("mean"),
        F.expr("pairs * m2 * t2 + s_tt * m2 * t11 + t_ss * t2 * m11 + (pairs * pairs - pairs - s_tt - t_ss) * m11 * t11").alias("variance"),
    )

    null = within.unionByName(across).agg(F.coalesce(F.sum("mean"), F.lit(0.0)).alias("expected"), F.coalesce(F.sum("variance"), F.lit(0.0)).alias("variance"))
    out = with_constants(totals, null)
    sd = F.when(F.col("variance") > ROUNDING * F.col("n_pairs"), F.sqrt("variance")).otherwise(0.0)
    return out.withColumn("null_sd", sd).select(
        "n_rows", "n_pairs", "observed", "expected", F.expr("try_divide(observed, expected)").alias("ratio"), "null_sd", F.expr("try_divide(observed - expected, null_sd)").alias("z")
    )
