"""Portuguese labels and money/date text for order exports."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status codes and their Portuguese labels.
ORDER_STATUS_LABELS = {
    "pending": "Pendente",
    "processing": "Processando",
    "shipped": "Enviado",
    "delivered": "Entregue",
    "cancelled": "Cancelado",
}

# Payment status codes and their Portuguese labels.
PAYMENT_STATUS_LABELS = {
    "pending": "Pendente",
    "paid": "Pago",
    "failed": "Falhou",
    "refunded": "Reembolsado",
}

GUEST_NAME = "Cliente Visitante"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def label(col, labels: dict[str, str]) -> Column:
    """Label a code exactly; unknown codes (null included) pass through."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(labels.items())])
    c = _c(col)
    return F.coalesce(F.try_element_at(mapping, c), c)


def money_text(col, prefix: str = "R$ ") -> Column:
    """'R$ 1234,50': two decimals, decimal comma, no thousands mark."""
    c = _c(col)
    return F.concat(F.lit(prefix), F.translate(c.cast("decimal(38,2)").cast("string"), ".", ","))
