"""Money as exact two-decimal numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
MONEY_LIMIT = 100_000_000


def to_money(c: Column | str) -> Column:
    """The double amount rounded half up to two decimals; one that does not fit is an error."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(MONEY)


def money_total(c: Column | str) -> Column:
    """Exact sum of the amounts, each taken as ``decimal(10,2)``: ``decimal(20,2)``."""
    return F.sum(to_money(c))
