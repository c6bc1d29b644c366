"""Exact decimal helpers built from Spark SQL expressions.

Percentages in the reports are rounded half away from zero to one place
from the exact fraction. Dividing decimals in Spark first rounds the
quotient to a fixed scale and would then round a second time (12.2499999
would become 12.3), so the tenths are computed with exact integer
arithmetic on unscaled decimals instead: for positive integers a and b,
``floor(a / b) = (a - a % b) / b``, and that last division is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for non-negative whole decimals, b > 0."""
    return ((a - a % b) / b).cast(_WHOLE)


def _tenths_to_decimal(tenths: Column, precision: int) -> Column:
    return (tenths.cast(f"decimal({precision},0)") * F.lit(0.1).cast("decimal(1,1)")
            ).cast(f"decimal({precision},1)")


def ratio_pct_1dp(numerator: Column, denominator: Column, precision: int = 28) -> Column:
    """``round(100 * numerator / denominator, 1)``, half away from zero, exact.

    Both inputs are decimals with scale 2. NULL when either is NULL or the
    denominator is zero; the sign follows the operands and nothing is clamped.
    """
    n = (numerator * 100).cast(_WHOLE)
    d = (denominator * 100).cast(_WHOLE)
    safe_d = F.when(d != 0, d)
    q = _floor_div((F.abs(n) * 2000 + F.abs(safe_d)).cast(_WHOLE),
                   (F.abs(safe_d) * 2).cast(_WHOLE))
    signed = F.when((n < 0) != (safe_d < 0), -q).otherwise(q)
    return _tenths_to_decimal(signed, precision)


def count_pct_1dp(count: Column, total: Column) -> Column:
    """``round(100 * count / total, 1)`` for non-negative counts, as decimal(4,1).

    NULL when ``total`` is zero.
    """
    safe_total = F.when(total > 0, total).cast(_WHOLE)
    q = _floor_div((count.cast(_WHOLE) * 2000 + safe_total).cast(_WHOLE),
                   (safe_total * 2).cast(_WHOLE))
    return _tenths_to_decimal(q, 4)
