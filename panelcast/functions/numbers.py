"""Numeric parsing of text columns and finite-value guards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.text import strip_ws

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Thousands separators, words and NaN fail.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Value of a plain decimal number held as text, else null.

    Numeric input columns are cast directly, so the same call works before
    and after a table has been typed.
    """
    s = strip_ws(_col(c).cast("string"))
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def integral_year(c: Column | str) -> Column:
    """Integer year from text such as ``2019`` or ``2019.0``; fractions and junk give null."""
    v = parse_number(c)
    return F.when((v % 1) == 0, v.try_cast("int"))


def finite_or_null(c: Column | str) -> Column:
    """NaN and +/-infinity become null, other values pass unchanged."""
    v = _col(c)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
