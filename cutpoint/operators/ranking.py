"""Global ranks and running totals without a single-task window.

A window ordered over a whole table runs in one task.  Instead, rows are cut
into order-preserving buckets, each bucket is totalled, the small table of
bucket totals is prefix-summed, and the offsets are added to a window that is
partitioned by bucket.  Every task then sees about 1/B of the rows.

The offsets table has one row per bucket; Spark broadcasts it when the
shuffle that built it turns out small, which it is (B rows per group).

Buckets come either from a column the caller knows to be monotone in the
order (the high bits of a uniform hash), or from approximate quantiles of the
order column, which keep buckets balanced for any distribution.  Callers
pre-aggregate to distinct order values first, so a value repeated on a third
of all rows is still one row here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutpoint.operators.joins import with_constants


DEFAULT_BUCKETS = 256


def quantile_bucket(df: DataFrame, col: str, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_bucket``: the number of approximate quantile bounds at or below ``col``.

    Equal values share a bucket and the bucket grows with the value.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, 10000).alias("_bounds"))
    return with_constants(df, bounds).withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b <= F.col(col).cast("double")))
    ).drop("_bounds")


def hash_bucket(h: Column, bits: int = 12, hash_bits: int = 52) -> Column:
    """Bucket of a uniform ``hash_bits``-bit hash: its top ``bits`` bits (monotone in the hash)."""
    return F.shiftright(h, hash_bits - bits)


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    sums: Sequence[str],
    by: Sequence[str] = (),
    bucket: Column | None = None,
    order_col: str | None = None,
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``below_<c>``: the sum of ``c`` over rows of the same ``by`` group that come earlier.

    Rows must be unique in ``order`` within a group (pre-aggregate ties).
    ``bucket`` is a monotone bucket expression; without one, buckets are
    approximate quantiles of ``order_col``.
    """
    if bucket is not None:
        b = df.withColumn("_bucket", bucket)
    else:
        if order_col is None:
            raise ValueError("give a bucket expression or an order column for quantile buckets")
        b = quantile_bucket(df, order_col, n_buckets)
    keys = [*by, "_bucket"]
    totals = b.groupBy(*keys).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    prior = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_ok{i}") for i, k in enumerate(keys)],
        *[F.coalesce(F.sum(f"_t_{c}").over(prior), F.lit(0)).alias(f"_o_{c}") for c in sums],
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_ok{i}")) for i, k in enumerate(keys)]
    j = b.join(offsets, cond, "inner").select(*b.columns, *[f"_o_{c}" for c in sums])
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return j.select(
        *[j[c] for c in b.columns if c != "_bucket"],
        *[(F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"below_{c}") for c in sums],
    )
