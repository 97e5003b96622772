"""Threshold grading of scores where lower is better."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def threshold_flag(c, cutoff: float = 13) -> Column:
    """1 when the value is at most the cutoff, 0 above it, NULL stays NULL."""
    v = _col(c)
    return F.when(v.isNotNull(), (v <= F.lit(cutoff)).cast("int"))


def grade_band(c, cuts: Sequence[float] = (13, 27), labels: Sequence[str] = ("A", "B", "C")) -> Column:
    """Right-closed bands: label i covers (cuts[i-1], cuts[i]]; the last is open above."""
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one more label than cuts")
    v = _col(c)
    expr = None
    for cut, label in zip(cuts, labels):
        expr = F.when(v <= F.lit(cut), F.lit(label)) if expr is None else expr.when(v <= F.lit(cut), F.lit(label))
    return expr.when(v.isNotNull(), F.lit(labels[-1]))
