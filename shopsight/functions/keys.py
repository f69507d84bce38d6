"""Customer keys.

Reviews carry the customer id as free text (``cid``). A key is usable when,
after removing surrounding spaces, it is an optional sign followed by decimal
digits that fits a 32-bit integer; leading zeros are allowed, so ``'07'`` and
``'7'`` name the same customer. Anything else (NULL, empty text, ``'12.0'``,
words, inner spaces) names no customer and therefore never joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def review_customer_id(cid: Column | str = "cid") -> Column:
    """The integer customer id named by a review's ``cid`` text, or NULL."""
    c = F.col(cid) if isinstance(cid, str) else cid
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("int"))
