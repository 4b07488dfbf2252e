"""Exact half-away-from-zero division, checked against rational arithmetic."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.functions.measures import ratio, ratio_or_zero


def half_away(value: Fraction, scale: int) -> Decimal:
    x = value * 10 ** scale
    sign = -1 if x < 0 else 1
    whole, rest = divmod(abs(x), 1)
    if rest >= Fraction(1, 2):
        whole += 1
    return Decimal(sign * int(whole)).scaleb(-scale)


pairs = st.lists(st.tuples(st.integers(-10 ** 12, 10 ** 12), st.integers(-5000, 5000)),
                 min_size=1, max_size=200)


@settings(max_examples=5, deadline=None)
@given(pairs)
def test_ratio_is_exact(spark, rows):
    df = spark.createDataFrame([(Decimal(n).scaleb(-2), d) for n, d in rows],
                               "n decimal(18,2), d bigint")
    out = df.select("n", "d", ratio(F.col("n"), F.col("d"), 2, num_scale=2).alias("r2"),
                    ratio(F.col("n"), F.col("d"), 4, num_scale=2).alias("r4")).collect()
    for r in out:
        if r.d == 0:
            assert r.r2 is None and r.r4 is None
        else:
            exact = Fraction(r.n) / r.d
            assert r.r2 == half_away(exact, 2) and r.r4 == half_away(exact, 4)


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(9, 8), (-9, 8), (1, 3), (0, 0)], "n long, d long")
    got = [tuple(r) for r in df.select(ratio(F.col("n"), F.col("d"), 2),
                                       ratio_or_zero(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [(Decimal("1.13"), Decimal("1.13")), (Decimal("-1.13"), Decimal("-1.13")),
                   (Decimal("0.33"), Decimal("0.33")), (None, Decimal("0.00"))]
