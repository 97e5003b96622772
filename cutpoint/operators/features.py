"""Model features: indicator encoding and standardisation.

Level lists and the training means and standard deviations are the only
values brought to the driver -- a few dozen numbers -- and come back as
literals in column expressions, so encoding and scaling stay inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def factor_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted (code point order) non-NULL levels of each column, in one pass."""
    if not cols:
        return {}
    row = df.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in cols]).first()
    return {c: list(row[c] or []) for c in cols}


def indicator_columns(levels: dict[str, list[str]], drop_first: bool = True) -> list[tuple[str, Column]]:
    """(name, 0/1 expression) for ``<col>_<level>`` indicators; the first level is dropped."""
    out = []
    for c, lv in levels.items():
        for lvl in lv[1:] if drop_first else lv:
            out.append((f"{c}_{lvl}", F.when(F.col(c) == F.lit(lvl), F.lit(1)).otherwise(F.lit(0))))
    return out


@dataclass
class Scaling:
    """Training-set mean and population SD per feature (SD 0 counts as 1)."""

    mean: dict[str, float]
    sd: dict[str, float]

    def columns(self, features: Sequence[str]) -> list[Column]:
        return [((F.col(f).cast("double") - F.lit(self.mean[f])) / F.lit(self.sd[f])).alias(f) for f in features]


def fit_scaling(train: DataFrame, features: Sequence[str], weight: str) -> Scaling:
    """Mean and population SD of each feature over rows that each count ``weight`` times, in two aggregates.

    Squared distances are summed from the known mean, so a feature whose
    values lie close together far from 0 keeps its precision.
    """
    w = F.col(weight)
    x = [F.col(f).cast("double") for f in features]
    first = train.agg(F.sum(w), *[F.sum(w * c) for c in x], *[F.min(c) != F.max(c) for c in x]).first()
    n, sums, varies = first[0], first[1 : 1 + len(x)], first[1 + len(x) :]
    if not n:
        return Scaling(dict.fromkeys(features, 0.0), dict.fromkeys(features, 1.0))
    mean = [s / n if s is not None else 0.0 for s in sums]
    squares = train.agg(F.lit(0), *[F.sum(w * (c - m) * (c - m)) for c, m in zip(x, mean)]).first()[1:]
    sd = [math.sqrt(s / n) if v else 1.0 for s, v in zip(squares, varies)]
    return Scaling(dict(zip(features, mean)), dict(zip(features, sd)))


def long_format(df: DataFrame, keys: Sequence[str], features: Sequence[str], value_type: str = "double") -> DataFrame:
    """One row per key and feature: (keys..., feature, value)."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast(value_type).alias("value")) for f in features])
    return df.select(*keys, F.inline(pairs))
