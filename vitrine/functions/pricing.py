"""Catalog price expressions, in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.sources.schemas import MONEY

INSTALLMENTS = 6
INSTALLMENT_MINIMUM = "30.00"
PIX_FACTOR = "0.98"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def discount_percent(price="price", compare_price="compare_price",
                     integer_division: bool = False) -> Column:
    """Whole-number discount of ``price`` against ``compare_price``.

    ``(compare - price) * 100 / compare`` rounded half up, when the compare
    price is set, non-zero and above the price; else null.  The quotient keeps
    13 decimals, so rounding it to an integer is exact for money values.
    ``integer_division`` reproduces a store that keeps whole prices as
    integers: for two whole prices the ratio is truncated before the
    multiplication by 100, so 105 against 130 gives 0.
    """
    p, cp = _c(price), _c(compare_price)
    value = F.round(((cp - p) * F.lit(100)) / cp, 0)
    if integer_division:
        whole = (p == F.floor(p)) & (cp == F.floor(cp))
        value = F.when(whole, ((cp - p) / cp).cast("long") * 100).otherwise(value)
    return F.when(cp.isNotNull() & (cp != 0) & (cp > p), value.cast("int"))


def installment_price(price="price") -> Column:
    """Price of one of six instalments, offered from 30.00 up."""
    p = _c(price)
    return F.when(p >= F.lit(INSTALLMENT_MINIMUM).cast(MONEY),
                  F.round(p / F.lit(INSTALLMENTS), 2).cast(MONEY))


def pix_price(price="price") -> Column:
    """Instant-payment price: 2% off any positive price."""
    p = _c(price)
    return F.when(p > 0, F.round(p * F.lit(PIX_FACTOR).cast("decimal(3,2)"), 2).cast(MONEY))
