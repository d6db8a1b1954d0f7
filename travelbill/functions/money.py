"""Exact decimal money arithmetic.

Amounts stay ``decimal(19,4)``. Products are cast back after each step because
Spark widens decimal precision with every operation and cuts scale once it
passes 38 digits. Percentages are multiplied by ``0.01`` rather than divided by
100, and ratios multiply before they divide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from travelbill.functions.codes import col
from travelbill.sources.schema import MONEY, PCT

# Operand type for ratios: wide enough for any ticket amount (below 10^12), and
# narrow enough that a product divided by an amount keeps nine decimals.
_RATIO_OPERAND = "decimal(16,4)"


def money(c: Column | str | int | float) -> Column:
    """Cast to money, ``decimal(19,4)``."""
    if isinstance(c, (int, float)):
        return F.lit(c).cast(MONEY)
    return col(c).cast(MONEY)


def zero_if_null(c: Column | str) -> Column:
    """Money value with null counted as 0."""
    return F.coalesce(col(c).cast(MONEY), F.lit(0).cast(MONEY))


def money_round(c: Column, scale: int = 2, truncate: bool = False) -> Column:
    """Round half away from zero to ``scale`` decimals, or cut toward zero."""
    if truncate:
        cut = F.when(c >= 0, F.floor(c, F.lit(scale))).otherwise(F.ceil(c, F.lit(scale)))
        return cut.cast(MONEY)
    return F.round(c, scale).cast(MONEY)


def percent_of(value: Column, rate: Column, scale: int = 2, truncate: bool = False) -> Column:
    """``value * rate / 100`` rounded (or truncated) to ``scale`` decimals."""
    exact = value.cast(MONEY) * rate.cast(PCT) * F.lit(0.01).cast("decimal(3,2)")
    return money_round(exact, scale, truncate)


def share(value: Column, numerator: Column, denominator: Column) -> Column:
    """``value * numerator / denominator``, exact, rounded half away from zero to 4 decimals."""
    value, numerator, denominator = (
        (c.cast(_RATIO_OPERAND) * 10000).cast("decimal(16,0)") for c in (value, numerator, denominator)
    )
    # Whole ten-thousandths, rounded once: floor(|x| + 1/2) with the sign put back.
    product, parts = value * numerator, F.abs(denominator) * 2
    doubled = F.abs(product) * 2 + F.abs(denominator)
    units = ((doubled - doubled % parts) / parts).cast("decimal(19,0)")
    size = (units * F.lit(0.0001).cast("decimal(4,4)")).cast(MONEY)
    return F.when((product < 0) != (denominator < 0), -size).otherwise(size).cast(MONEY)


def quotient(value: Column, divisor: Column) -> Column:
    """``value / divisor``, exact, rounded half away from zero to 2 decimals; null for a null or zero divisor."""
    value, divisor = ((c.cast(MONEY) * 10000).cast("decimal(19,0)") for c in (value, divisor))
    divisor = F.when(divisor != 0, divisor)
    parts = F.abs(divisor) * 2
    doubled = F.abs(value) * 200 + F.abs(divisor)
    cents = ((doubled - doubled % parts) / parts).cast("decimal(21,0)")
    size = (cents * F.lit(0.01).cast("decimal(3,2)")).cast(MONEY)
    return F.when((value < 0) != (divisor < 0), -size).otherwise(size).cast(MONEY)


def cash_part(value: Column, fare: Column, fare_cash: Column, vat_cash: Column) -> Column:
    """Cash part of an amount by the ticket's cash fare ratio.

    ``value * fare_cash / fare`` when the fare is positive; otherwise all of it
    when some VAT was paid in cash, else nothing. Nulls count 0.
    """
    fare0 = zero_if_null(fare)
    return F.when(fare0 > 0, share(zero_if_null(value), zero_if_null(fare_cash), fare0)).when(
        zero_if_null(vat_cash) > 0, zero_if_null(value)
    ).otherwise(F.lit(0).cast(MONEY))


def msum(*cols: Column) -> Column:
    """Sum of money columns, as money."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total.cast(MONEY)
