"""Exact money arithmetic against Python's decimal module on generated values."""

from __future__ import annotations

from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from travelbill.functions.money import money_round, percent_of, share

amounts = st.decimals(min_value=Decimal("-99999999.9999"), max_value=Decimal("99999999.9999"), places=4)
positive = st.decimals(min_value=Decimal("0.0001"), max_value=Decimal("99999999.9999"), places=4)
rates = st.decimals(min_value=Decimal("0"), max_value=Decimal("100"), places=4)
FOUR = Decimal("0.0001")
TWO = Decimal("0.01")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(amounts, positive, positive, rates), min_size=20, max_size=40))
def test_share_and_percentages_are_exact(spark, generated):
    # A share's numerator never exceeds its denominator (a cash part of a fare).
    rows = [(v, min(a, b), max(a, b), r) for v, a, b, r in generated]
    df = spark.createDataFrame(rows, "v decimal(19,4), n decimal(19,4), d decimal(19,4), r decimal(8,4)")
    got = df.select(
        share(F.col("v"), F.col("n"), F.col("d")).alias("s"),
        percent_of(F.col("v"), F.col("r")).alias("p"),
        percent_of(F.col("v"), F.col("r"), truncate=True).alias("t"),
        money_round(F.col("v"), 2).alias("m"),
    ).collect()
    for (v, n, d, r), row in zip(rows, got):
        assert row.s == (v * n / d).quantize(FOUR, rounding=ROUND_HALF_UP)
        assert row.p == (v * r / 100).quantize(TWO, rounding=ROUND_HALF_UP)
        assert row.t == (v * r / 100).quantize(TWO, rounding=ROUND_DOWN)
        assert row.m == v.quantize(TWO, rounding=ROUND_HALF_UP)


def test_share_rounds_only_once(spark):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from travelbill.functions.money import share

    rows = [("1", "1000", "20000001"), ("1", "1000", "20000000"), ("-1", "1000", "20000000"), ("10", "-1", "3"), ("0", "5", "7")]
    amounts = spark.createDataFrame([tuple(map(Decimal, r)) for r in rows], "v decimal(19,4), n decimal(19,4), d decimal(19,4)")
    got = [r[0] for r in amounts.select(share(F.col("v"), F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal(x) for x in ("0.0000", "0.0001", "-0.0001", "-3.3333", "0.0000")]
