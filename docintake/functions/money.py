"""Typed business values from raw extracted strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# An optional minus, 1 to 16 digits, optionally a point and more digits.
_AMOUNT = r"^-?[0-9]{1,16}(\.[0-9]+)?\z"
ITALIAN_VAT_PREFIX = "IT"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(raw: Column | str) -> Column:
    """Exact money from a plain decimal string, rounded half away from zero to cents.

    Outer spaces are removed; anything else (thousands separators, a currency,
    a comma as decimal point, more than 16 integer digits) gives NULL.
    """
    t = F.trim(_col(raw))
    return F.when(t.rlike(_AMOUNT), t.try_cast(MONEY))


def has_prefix(value: Column | str, prefix: str = ITALIAN_VAT_PREFIX) -> Column:
    """Case-sensitive prefix test with no trimming; NULL for NULL."""
    return F.startswith(_col(value), F.lit(prefix))
