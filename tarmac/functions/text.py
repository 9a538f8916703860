"""Text cleansing expressions used by the silver layer.

Every function returns a Spark ``Column`` built from built-in expressions, so
it runs inside whole-stage code generation on batch and streaming input alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent.  Text such as "1,234.00", "n/a", "12.5.0", "EUR 99" or
# Java-style suffixes ("1.5d") is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An ISO calendar date written as yyyy-mm-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Lower-case the value, then upper-case each letter at the start or after a space.

    Nothing is trimmed: ``"anne-lise o'vannen PHD"`` becomes
    ``"Anne-lise O'vannen Phd"``.  This is Spark's ``initcap``.
    """
    return F.initcap(_col(c))


def parse_amount(c: Column | str) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_iso_date(c: Column | str) -> Column:
    """The trimmed text as a date when it is a valid ``yyyy-mm-dd`` date, else null.

    Impossible dates (``2024-02-30``), other separators and partial dates give null.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
