"""Exact percentage rounding agrees with decimal arithmetic on random inputs."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardflow.functions.exact import count_pct_1dp, ratio_pct_1dp

CENTS = st.integers(min_value=-10**15, max_value=10**15)


def _expected_ratio(n_cents: int, d_cents: int):
    """round(100 * n / d, 1), half away from zero, in exact decimal arithmetic."""
    if d_cents == 0:
        return None
    with localcontext() as context:
        context.prec = 80
        tenths = (Decimal(abs(1000 * n_cents)) / Decimal(abs(d_cents))).quantize(
            Decimal(1), rounding=ROUND_HALF_UP)
    negative = (n_cents < 0) != (d_cents < 0) and tenths != 0
    return ((-tenths if negative else tenths) / 10).quantize(Decimal("0.1"))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(CENTS, CENTS), min_size=50, max_size=200))
def test_ratio_matches_decimal_arithmetic(spark, pairs):
    # Add exact ties and near-ties, the cases floating point gets wrong.
    pairs = pairs + [(4900, 40000), (122499999, 1000000000), (1, 3), (-2, 3), (0, 7), (5, 0)]
    frame = spark.createDataFrame(
        [(Decimal(n) / 100, Decimal(d) / 100) for n, d in pairs],
        "n decimal(28,2), d decimal(28,2)")
    got = [r[0] for r in frame.select(ratio_pct_1dp(F.col("n"), F.col("d"))).collect()]
    assert got == [_expected_ratio(n, d) for n, d in pairs]


def test_count_percentages(spark):
    rows = [(0, 10), (1, 8), (1, 3), (2, 3), (1, 2000), (5, 0), (7, 7)]
    frame = spark.createDataFrame(rows, "c long, t long")
    got = [r[0] for r in frame.select(count_pct_1dp(F.col("c"), F.col("t"))).collect()]
    assert got == [Decimal("0.0"), Decimal("12.5"), Decimal("33.3"), Decimal("66.7"),
                   Decimal("0.1"), None, Decimal("100.0")]
