"""Collapse rows to one row per key, taking the first non-missing value per column.

Exports repeat an entity's attributes on every detail row, with gaps.  A
collapse keeps, for each column separately, the first non-NULL value in an
explicit order, so one result row may combine values from different source
rows.  It is a plain ``groupBy`` with ``min_by`` aggregates: Spark combines
partial results before the shuffle, so a key holding a large share of the rows
costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_key(*cols, nulls_last: Sequence[str] = ()) -> Column:
    """A struct usable as a total order: ascending over ``cols``.

    Columns named in ``nulls_last`` sort their NULLs after every value
    (struct comparison otherwise puts NULL first).
    """
    fields = []
    for i, c in enumerate(cols):
        col = F.col(c) if isinstance(c, str) else c
        if isinstance(c, str) and c in nulls_last:
            fields.append(col.isNull().alias(f"_n{i}"))
        fields.append(col.alias(f"_v{i}"))
    return F.struct(*fields)


def first_non_null(c: str, order: Column) -> Column:
    """Aggregate: value of ``c`` at the smallest ``order`` among rows where ``c`` is not NULL."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)


def collapse_first(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    order: Column,
    drop_null_keys: bool = False,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys`` with the first non-NULL value of each of ``cols`` in ``order``.

    A NULL key forms its own group unless ``drop_null_keys``.  ``extra`` adds
    further aggregate columns (counts, bounds) computed in the same pass.
    """
    src = df.dropna(subset=list(keys)) if drop_null_keys else df
    return src.groupBy(*keys).agg(*[first_non_null(c, order) for c in cols], *extra)


def collapse_code_mapping(
    codes: DataFrame,
    key: str = "violation_code",
    order: str = "line_no",
    cols: Sequence[str] = ("condition_level", "violation_summary", "category_description"),
) -> DataFrame:
    """Code mapping with repeated codes to one row per code.

    Each column takes its first non-NULL value in ``order``; ``order`` itself
    becomes the smallest line of the code.
    """
    return codes.groupBy(key).agg(
        F.min(order).alias(order),
        *[first_non_null(c, F.col(order)) for c in cols],
    )
