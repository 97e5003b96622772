"""Reproducible sampling and train/test splitting.

Every draw orders rows by a seeded hash of a unique key, so the same rows are
drawn under any partitioning, on any cluster size, and by any engine that has
MD5.  Large selections (a fifth of all rows for a test set) sort no table:
quotas come from class counts, the last key within a quota is searched through
counts of ever smaller hash ranges, and every row compares itself with that key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cutpoint.functions.hashing import hash52
from cutpoint.operators.ranking import hash_bucket
from cutpoint.operators.summaries import crosstab_long
from cutpoint.sources.shared import materialize, store


class SparseCellsError(ValueError):
    """A balanced design was asked for but some cells have too few rows."""

    def __init__(self, cells: list[tuple]):
        self.cells = cells
        names = ", ".join(f"({a}, {b}: {n})" for a, b, n in cells)
        super().__init__(f"cells with too few rows for a balanced sample: {names}")


def sample_n(df: DataFrame, n: int, order: Sequence[Column], draw: Column) -> DataFrame:
    """The first ``n`` rows in ``order``, whose first column is ``draw``, a 52-bit hash that spreads evenly.

    Only rows below a bound that some 2 n hashes fall under are sorted, however
    many there are.  ``df`` is read twice.
    """
    total = df.count()
    bound = int((1 << 52) * min(1.0, (2 * n + 1000) / max(total, 1)))
    drawn = materialize(df.where(draw < bound).orderBy(*order).limit(n))
    # Falling short takes many more equal hashes than chance gives, as when one key is on most rows.
    return drawn if drawn.count() == min(n, total) else df.orderBy(*order).limit(n)


def sparse_cells(df: DataFrame, a: str, b: str, n_per_cell: int) -> DataFrame:
    """Cells of two factors (all present level pairs) with fewer than ``n_per_cell`` rows."""
    return crosstab_long(df, a, b).where(F.col("n") < n_per_cell)


def balanced_sample(df: DataFrame, a: str, b: str, n_per_cell: int, order: Sequence[Column]) -> DataFrame:
    """Exactly ``n_per_cell`` rows per (a, b) cell, the first in ``order``.

    Raises :class:`SparseCellsError` naming the short cells (empty ones
    included).  Spark applies the per-cell limit before the shuffle, so a
    cell holding most of the rows sends only ``n_per_cell`` of them per task.
    """
    w = Window.partitionBy(a, b).orderBy(*order)
    # Checkpointed, for the drawn rows also tell which cells are short.
    drawn = materialize(df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n_per_cell).drop("_rn"))
    short = sparse_cells(drawn, a, b, n_per_cell).orderBy(a, b).collect()
    if short:
        raise SparseCellsError([(r[a], r[b], r["n"]) for r in short])
    return drawn


def class_quotas(counts: dict, fraction: float = 0.2) -> dict:
    """Test places per class: floor(f n_c), then the rest to the largest remainders (ties by label).

    Total is ceil(f n).  Exact rational arithmetic keeps 0.2 n from
    rounding the wrong way.
    """
    from fractions import Fraction

    f = Fraction(fraction).limit_denominator(10**6)
    n = sum(counts.values())
    total = int(-((-(f * n)) // 1))
    base = {c: int((f * m) // 1) for c, m in counts.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(f * counts[c] - base[c]), c))
    for c in order[: max(left, 0)]:
        base[c] += 1
    return base


def _key_at(keys: DataFrame, place: int, few: int = 10_000) -> Row:
    """The ``place``-th smallest ``key`` (from 1), a struct whose first field ``h`` is a 52-bit hash.

    Counts per hash range tell which range holds it; the search goes on within
    that range until few enough keys are left to sort.
    """
    for bits in (12, 24, 36, 48):
        bucket = hash_bucket(F.col("key.h"), bits)
        for found, n in keys.groupBy(bucket.alias("bucket")).count().orderBy("bucket").collect():
            if place <= n:
                break
            place -= n
        keys = keys.where(bucket == found)
        if n <= few:
            break
    return keys.orderBy("key").offset(place - 1).limit(1).first()["key"]


def _up_to(key: Column, keys: DataFrame, last: Row) -> Column:
    """Whether ``key`` is at most ``last``, a value of the ``key`` column of ``keys``."""
    return key <= F.struct(*[F.lit(last[f.name]).cast(f.dataType).alias(f.name) for f in keys.schema["key"].dataType])


def stratified_split(df: DataFrame, label: str, key_text: Column, tag: str = "42", fraction: float = 0.2, tiebreak: Sequence[Column] = ()) -> DataFrame:
    """Add ``is_test``: per label class, its quota of rows with the smallest H(tag, key).

    Ties of the hash are broken by the key text, then by the ``tiebreak``
    columns, ascending with NULL first, which must make the order total.  The
    driver gets counts of hash ranges and one key per class; rows are neither
    shuffled nor sorted.  ``df`` is read twice, whatever the number of classes:
    once for the counts, and once for the keys of the ranges where quotas end.
    """
    key = F.struct(hash52(tag, key_text).alias("h"), key_text.cast("string").alias("x"), *[c.alias(f"t{i}") for i, c in enumerate(tiebreak)])
    bucket = hash_bucket(key["h"])
    ranges = defaultdict(list)
    for c, found, n in df.groupBy(label, bucket.alias("bucket")).count().orderBy("bucket").collect():
        ranges[c].append((found, n))
    places, near = {}, F.lit(False)
    for c, place in class_quotas({c: sum(n for _, n in r) for c, r in ranges.items()}, fraction).items():
        if place:
            for found, n in ranges[c]:
                if place <= n:
                    break
                place -= n
            places[c] = place
            near = near | ((F.col(label) == F.lit(c)) & (bucket == found))
    is_test = F.lit(False)
    if places:
        keys = materialize(df.where(near).select(F.col(label).alias("class"), key.alias("key")))
        for c, place in places.items():
            last = _key_at(keys.where(F.col("class") == F.lit(c)).select("key"), place)
            is_test = F.when(F.col(label) == F.lit(c), _up_to(key, keys, last)).otherwise(is_test)
    return df.withColumn("is_test", is_test)


def group_split(df: DataFrame, entity: str, tag: str = "62", fraction: float = 0.2, rows: DataFrame | None = None) -> DataFrame:
    """One row per distinct entity with ``is_test``: the ceil(f g) smallest H(tag, entity) are test.

    With ``rows``, whose entities all occur in ``df``, those rows get the flag of
    their entity instead (NULL without one), which takes no join.
    """
    ents = store(df.select(entity).where(F.col(entity).isNotNull()).distinct())
    key = F.struct(hash52(tag, F.col(entity)).alias("h"), F.col(entity).alias("x"))
    keys = ents.select(key.alias("key"))
    k = class_quotas({0: ents.count()}, fraction)[0]
    is_test = _up_to(key, keys, _key_at(keys, k)) if k else F.lit(False)
    return (ents if rows is None else rows).withColumn("is_test", F.when(F.col(entity).isNotNull(), is_test))
