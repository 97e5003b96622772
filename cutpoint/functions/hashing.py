"""Seeded hashing used for reproducible sampling and splitting.

Sampling by the rank of a hash of a unique key gives the same rows under any
partitioning and on any engine that has MD5, which makes splits reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash52(tag: str, x) -> Column:
    """Integer value of the first 13 hex digits of md5(tag || ':' || x)."""
    xc = F.col(x) if isinstance(x, str) else x
    text = F.concat(F.lit(f"{tag}:"), xc.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")
