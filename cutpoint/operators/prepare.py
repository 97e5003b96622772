"""Row and column preparation: selection, missing values, filters, recoding, clipping.

Each operator is a plain ``DataFrame -> DataFrame`` function of column
expressions, so chains of them fuse into one stage and their filters reach
the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutpoint.functions.parse import parse_int, parse_mdy_date, parse_number


def select_columns(df: DataFrame, keep: Sequence[str] | None = None, rename: Mapping[str, str] | None = None, prefixes: Sequence[str] = (), drop: Sequence[str] = ()) -> DataFrame:
    """Keep named columns and columns starting with a prefix, drop others, then rename."""
    cols = list(df.columns)
    if keep is not None or prefixes:
        wanted = set(keep or ())
        cols = [c for c in cols if c in wanted or any(c.startswith(p) for p in prefixes)]
    cols = [c for c in cols if c not in set(drop)]
    out = df.select(*cols)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows missing any of ``cols`` (default: any column)."""
    return df.dropna(subset=list(cols) if cols else None)


def fill_missing(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    """Fill missing values of ``cols`` with ``value``."""
    return df.fillna(value, subset=list(cols))


def valid_coordinates(df: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Rows whose coordinates are both present and neither is 0."""
    return df.where(F.col(lon).isNotNull() & F.col(lat).isNotNull() & (F.col(lon) != 0) & (F.col(lat) != 0))


def after_date(df: DataFrame, col: str, floor: str = "1990-01-01") -> DataFrame:
    """Rows whose date is strictly after ``floor``."""
    return df.where(F.col(col) > F.lit(floor).cast("date"))


def filter_levels(df: DataFrame, col: str, allow: Sequence[str] | None = None, deny: Sequence[str] | None = None, keep_null: bool = False) -> DataFrame:
    """Allow-list or deny-list on a category; missing values are kept only with ``keep_null``."""
    c = F.col(col)
    cond = F.lit(True)
    if allow is not None:
        cond = cond & c.isin(*allow)
    if deny is not None:
        cond = cond & ~c.isin(*deny)
    cond = F.coalesce(cond, F.lit(False))
    return df.where(cond | c.isNull()) if keep_null else df.where(cond & c.isNotNull())


def filter_text(df: DataFrame, col: str, pattern: str = "Initial", exact: bool = False) -> DataFrame:
    """Case-sensitive containment (or equality); missing text never matches."""
    c = F.col(col)
    return df.where(F.coalesce(c == pattern if exact else c.contains(pattern), F.lit(False)))


def filter_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Inclusive range, either end optional."""
    cond = F.col(col).isNotNull()
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) <= hi)
    return df.where(cond)


def coerce_numeric(df: DataFrame, col: str, integer: bool = False, out: str | None = None) -> DataFrame:
    """Text to number (junk, NaN and empty text to NULL); the integer form truncates."""
    return df.withColumn(out or col, parse_int(col) if integer else parse_number(col))


def parse_dates(df: DataFrame, col: str, out: str | None = None, year: str | None = "year") -> DataFrame:
    """Month/day/year text to DATE (junk to NULL), with its calendar year."""
    out = out or col
    df = df.withColumn(out, parse_mdy_date(col))
    return df.withColumn(year, F.year(out)) if year else df


def recode(df: DataFrame, col: str, mapping: Mapping[str, str], out: str, overwrite: bool = False) -> DataFrame:
    """Exact-match recode through a literal map; unmapped values give NULL.

    An existing ``out`` column is kept unless ``overwrite``.  For a mapping
    held in a table, use :func:`cutpoint.operators.joins.lookup_join`.
    """
    if out in df.columns and not overwrite:
        return df
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return df.withColumn(out, F.try_element_at(F.create_map(*pairs), F.col(col)))


def clip_values(df: DataFrame, col: str, lo=None, hi=None, out: str | None = None) -> DataFrame:
    """Cap values at ``lo`` and ``hi`` without dropping rows; NULL stays NULL."""
    c = F.col(col)
    expr = c
    if lo is not None:
        expr = F.when(c < lo, F.lit(lo)).otherwise(expr)
    if hi is not None:
        expr = F.when(c > hi, F.lit(hi)).otherwise(expr)
    return df.withColumn(out or col, expr)


def center(df: DataFrame, col: str, origin: float = 2015, out: str | None = None) -> DataFrame:
    """Subtract a fixed origin."""
    return df.withColumn(out or f"{col}_c", F.col(col) - F.lit(origin))


def select_terms(df: DataFrame, col: str, prefix: str, labels: Mapping[str, str] | None = None) -> DataFrame:
    """Rows whose term starts with ``prefix``, the prefix stripped (or relabelled through ``labels``)."""
    stripped = F.substring(F.col(col), len(prefix) + 1, 1 << 30)
    out = df.where(F.col(col).startswith(prefix)).withColumn(col, stripped)
    if labels:
        pairs = [x for k, v in labels.items() for x in (F.lit(k), F.lit(v))]
        out = out.withColumn(col, F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(col)), F.col(col)))
    return out
