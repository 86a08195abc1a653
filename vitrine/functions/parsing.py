"""Typing of raw form text, read the way a browser form's numbers are read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.sources.schemas import MONEY, WEIGHT

# Longest numeric prefix after leading white space: sign, digits, at most
# one point, optional exponent ("89,90" reads 89; "R$ 9" reads nothing).
FLOAT_PREFIX = r"^(?U:\s)*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
# Integer prefix after leading white space ("3.9" reads 3, "12abc" 12).
INT_PREFIX = r"^(?U:\s)*([+-]?[0-9]+)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _prefix(col, pattern: str) -> Column:
    raw = F.regexp_extract(F.coalesce(_c(col), F.lit("")), pattern, 1)
    return F.when(raw != "", raw)


def parse_money(col) -> Column:
    """Decimal(10,2) of the numeric prefix, rounded half up; null without a number."""
    num = _prefix(col, FLOAT_PREFIX).try_cast("decimal(38,18)")
    return F.round(num, 2).try_cast(MONEY)


def parse_weight(col) -> Column:
    num = _prefix(col, FLOAT_PREFIX).try_cast("decimal(38,18)")
    return F.round(num, 3).try_cast(WEIGHT)


def parse_stock(col) -> Column:
    """Integer prefix, else 0."""
    return F.coalesce(_prefix(col, INT_PREFIX).try_cast("int"), F.lit(0))


def parse_checkbox(col) -> Column:
    """A form checkbox is on only when it sent exactly 'on'."""
    return F.coalesce(_c(col) == "on", F.lit(False))
