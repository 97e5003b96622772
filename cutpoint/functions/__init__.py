"""Column expressions shared by the operators."""

from cutpoint.functions.parse import parse_number, parse_int, parse_mdy_date, is_mdy_date_text, is_decimal_text
from cutpoint.functions.grades import threshold_flag, grade_band
from cutpoint.functions.hashing import hash52

__all__ = [
    "parse_number",
    "parse_int",
    "parse_mdy_date",
    "is_mdy_date_text",
    "is_decimal_text",
    "threshold_flag",
    "grade_band",
    "hash52",
]
