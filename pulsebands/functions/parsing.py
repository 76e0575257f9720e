"""Typing rules for raw extract text, as built-in column expressions.

All of these stay inside whole-stage codegen; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction. This
# rejects text that Spark's lenient cast would take, such as 'nan' or '1d'.
PLAIN_NUMBER = r"^[+-]?[0-9]+([.][0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: str | Column) -> Column:
    """First ten characters of the trimmed field as an ISO date; NULL if blank or invalid."""
    text = F.substring(F.trim(_col(c)), 1, 10)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def plain_number(c: str | Column) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def plain_integer(c: str | Column) -> Column:
    """Trimmed text as an int when it is a plain integer, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("int"))


def empty_to_null(c: str | Column) -> Column:
    """NULL for an empty field; any other text as given."""
    col = _col(c)
    return F.when(col != "", col)


def blank_to_null(c: str | Column) -> Column:
    """NULL for empty or space-only text; other values kept untrimmed."""
    col = _col(c)
    return F.when(F.trim(col) != "", col)


def pseudonym(c: str | Column) -> Column:
    """First 16 lower-case hex digits of the SHA-256 of the UTF-8 text."""
    return F.substring(F.sha2(_col(c), 256), 1, 16)


def collapse_spaces(c: str | Column) -> Column:
    """Display text: runs of spaces collapsed to one, ends stripped."""
    return F.trim(F.regexp_replace(_col(c), " {2,}", " "))
