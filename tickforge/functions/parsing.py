"""Parsing of the text fields of landed price files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens of the price files, compared in lower case after trimming.
MISSING_TOKENS = ("", "n/a", "n.a.", "null", "nan", "-")
# A decimal number with optional sign and exponent; an integer for volumes.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def numeric_text(c: Column) -> Column:
    """Trimmed text with thousands separators removed."""
    return F.regexp_replace(F.trim(c), ",", "")


def is_missing(c: Column) -> Column:
    t = numeric_text(c)
    return c.isNull() | F.lower(t).isin(*MISSING_TOKENS)


def is_bad_number(c: Column, integer: bool = False) -> Column:
    """True when the field is present, not a missing token and not a number."""
    pattern = INTEGER_PATTERN if integer else NUMBER_PATTERN
    return ~is_missing(c) & ~numeric_text(c).rlike(pattern)


def parse_number(c: Column, integer: bool = False) -> Column:
    """The field as a double (or long); null for missing tokens and bad text."""
    pattern = INTEGER_PATTERN if integer else NUMBER_PATTERN
    t = numeric_text(c)
    target = "long" if integer else "double"
    return F.when(~is_missing(c) & t.rlike(pattern), t.try_cast(target))


def parse_iso_date(c: Column) -> Column:
    """``yyyy-MM-dd`` text (trimmed) as a date, null when it is not a valid date."""
    t = F.trim(c)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date"))
