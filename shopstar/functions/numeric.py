"""Exact two-place rounding of a quotient.

Spark's decimal division keeps a limited scale and ``round`` then rounds a
second time, so ``round(100.00 / 20001, 2)`` gives 0.01 instead of 0.00, and a
double can misround too (23/160*100 is 14.37 as a double). ``ratio`` does the
division in integers instead: for ``den > 0``

    q = (200 * |num| + den) div (2 * den)

is ``|num| / den`` in hundredths, rounded half away from zero; the sign of
``num`` is put back afterwards. A zero denominator gives NULL.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ratio(num: Column, den: Column, precision: int = 31) -> Column:
    """``num / den`` rounded half away from zero to two places, typed
    ``decimal(precision, 2)``; NULL when ``den`` is 0 or either side is NULL."""
    safe_den = F.nullif(den, F.lit(0))
    hundredths = F.call_function("div", F.abs(num) * F.lit(200) + safe_den, safe_den * F.lit(2))
    signed = F.when(num < 0, -hundredths).otherwise(hundredths)
    return (signed * F.lit(Decimal("0.01"))).cast(T.DecimalType(precision, 2))


def percent(part: Column, whole: Column, precision: int = 5) -> Column:
    """``100 * part / whole`` rounded exactly to two places."""
    return ratio(part * F.lit(100), whole, precision)
