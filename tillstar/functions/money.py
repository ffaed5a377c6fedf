"""Exact decimal money. Amounts never pass through floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
RATE = DecimalType(6, 4)
# Sums of many money values are reported at a wider precision so that large
# totals never overflow under ANSI mode.
WIDE_MONEY = DecimalType(28, 2)


def money(col: Column | str) -> Column:
    """Cast to money; decimal casts round halves away from zero."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def rate(col: Column | str) -> Column:
    return F.col(col).cast(RATE) if isinstance(col, str) else col.cast(RATE)


def wide_money(col: Column | str) -> Column:
    return F.col(col).cast(WIDE_MONEY) if isinstance(col, str) else col.cast(WIDE_MONEY)


def round_cents(col: Column) -> Column:
    """Round to cents, halves away from zero, as money."""
    return F.round(col, 2).cast(MONEY)


def sum_or_zero(col: Column | str) -> Column:
    """Sum skipping NULLs, 0 when every value is NULL, as wide money."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(WIDE_MONEY)


def sum_strict(col: Column | str) -> Column:
    """Sum that is NULL as soon as any value is NULL, as wide money."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(F.when(c.isNull(), 1)) > 0, F.lit(None)).otherwise(F.sum(c)).cast(WIDE_MONEY)
