"""Money, dates and spend bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit-year hour:minute, each with or without a leading zero.
INVOICE_DATE_FORMAT = "M/d/yyyy H:mm"


def line_amount(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Exact value of one invoice line: ``decimal(19,3)`` from int x ``decimal(8,3)``."""
    return F.col(quantity) * F.col(unit_price)


def parse_invoice_date(text: Column | str) -> Column:
    """Parse month-first invoice text such as ``12/1/2025 8:26`` into a timestamp without zone.

    Under ANSI mode text that does not match the format (a month of 13, a
    two-digit year) raises an error instead of silently becoming NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.to_timestamp_ntz(c, F.lit(INVOICE_DATE_FORMAT))


def bin_label(lower: int, width: int, bins: int) -> str:
    """Label of the bin starting at ``lower``: ``'10000-19999'``, or ``'90000+'`` for the top bin."""
    if lower >= (bins - 1) * width:
        return f"{lower}+"
    return f"{lower}-{lower + width - 1}"


def spend_bin_index(amount: Column | str, width: int = 10000, bins: int = 10) -> Column:
    """Index 0..bins-1 of the half-open spend bin holding ``amount``.

    Everything below ``width`` (negative amounts included) is bin 0; the last
    bin is open-ended and also takes NULL and NaN, because those fail every
    range test of the bin chain.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    expr = F.lit(bins - 1)
    for k in range(bins - 2, 0, -1):
        expr = F.when((a >= k * width) & (a < (k + 1) * width), F.lit(k)).otherwise(expr)
    return F.when(a < width, F.lit(0)).otherwise(expr)


def spend_bin(amount: Column | str, width: int = 10000, bins: int = 10) -> Column:
    """Label of the spend bin holding ``amount`` (see :func:`spend_bin_index`)."""
    labels = F.array(*[F.lit(bin_label(k * width, width, bins)) for k in range(bins)])
    return F.element_at(labels, spend_bin_index(amount, width, bins) + 1)
