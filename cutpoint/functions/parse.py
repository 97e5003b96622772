"""Parsing of exported text columns into typed values.

Exports carry scores and dates as text with junk in them.  These expressions
turn junk into NULL instead of failing the job (Spark's ANSI casts raise on
bad input), and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# Month/day/year with one- or two-digit month and day and a four-digit year.
MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around exported text: space, tab, line breaks, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(c) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_decimal_text(c) -> Column:
    """True when the text, white space stripped, is a finite decimal number."""
    return strip_space(c).rlike(DECIMAL_PATTERN)


def parse_number(c) -> Column:
    """Text to DOUBLE; empty text, junk, NaN and infinities become NULL."""
    s = strip_space(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))


def parse_int(c) -> Column:
    """Text to INT by truncating the decimal value; junk and values outside INT become NULL."""
    s = strip_space(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double").try_cast("int"))


def is_mdy_date_text(c) -> Column:
    """True when the text (white space stripped) has the month/day/year layout."""
    return strip_space(c).rlike(MDY_PATTERN)


def parse_mdy_date(c) -> Column:
    """Month/day/year text to DATE; other layouts and impossible dates give NULL."""
    s = strip_space(c)
    return F.when(s.rlike(MDY_PATTERN), F.try_to_date(s, "M/d/yyyy"))
