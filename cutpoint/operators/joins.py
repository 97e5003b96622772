"""Equi-joins of fact rows to side tables.

Lookup joins carry no broadcast hint: Spark broadcasts a side table when its
size, from file statistics or -- with adaptive execution -- from the actual
output of the stage that built it, is under the broadcast threshold, and
otherwise plans a shuffle join.  That runtime size is the check.  A table
whose size Spark cannot estimate from its inputs gets an explicit check:
:func:`broadcast_if_small` counts rows, and the polygon cell index measures
its rows and bytes itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side table, in rows, that is shipped to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check scans at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large; then the plain DataFrame is returned and
    Spark picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_join(
    df: DataFrame,
    dim: DataFrame,
    left_key: str,
    right_key: str,
    columns: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Left join adding ``columns`` of ``dim``; ``dim`` must be unique on its key.

    With ``null_safe`` a missing key matches a missing key, as dplyr does.
    """
    right = dim.select(F.col(right_key).alias("__k"), *columns)
    cond = F.col(left_key).eqNullSafe(F.col("__k")) if null_safe else F.col(left_key) == F.col("__k")
    return df.join(right, cond, "left").drop("__k")


def attach_attributes(
    df: DataFrame,
    key: str,
    dims: Sequence[tuple[DataFrame, str, Sequence[str]]],
) -> DataFrame:
    """Chain of left lookups: each ``(table, table_key, columns)`` adds columns by ``key``."""
    out = df
    for table, table_key, cols in dims:
        out = lookup_join(out, table, key, table_key, cols)
    return out


def with_constants(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table (a global aggregate) to every row of ``df``.

    The row is read as a scalar subquery: Spark computes it once and inlines
    it as a value, so no join is planned.  A table with more than one row is
    an error; an empty one gives NULLs.
    """
    names = list(one_row.columns)
    packed = one_row.select(F.struct(*[one_row[c] for c in names]).alias("__row")).scalar()
    out = df.withColumn("__row", packed)
    return out.select(*[out[c] for c in df.columns], *[F.col("__row").getField(c).alias(c) for c in names])


def densify(counts: DataFrame, value: str, count: str = "n", lo: int = 1, hi: int = 50, by: Sequence[str] = ()) -> DataFrame:
    """Add zero-count rows for the integers lo..hi absent from a count table.

    The spine is ``groups x sequence(lo, hi)`` built from the distinct groups of
    the (already aggregated) count table, so it is small.
    """
    by = list(by)
    groups = counts.select(*by).distinct() if by else counts.sparkSession.range(1).select()
    spine = groups.select(*by, F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias(value))
    keys = [*by, value]
    # The count side's columns are renamed: the spine derives from the same table.
    right = counts.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col(count).alias("_count"))
    joined = spine.join(right, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)], "left")
    return joined.select(*keys, F.coalesce(F.col("_count"), F.lit(0)).cast("bigint").alias(count))


def join_features(df: DataFrame, features: DataFrame, entity: str) -> DataFrame:
    """One-to-one left join of two entity-grain tables; both grow with the data, so no hint.

    Spark shuffles both sides on the entity key (or broadcasts one that turns
    out small); rows of ``df`` without features keep NULLs.
    """
    return df.join(features, entity, "left")
