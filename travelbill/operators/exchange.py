"""Daily exchange rates, each applied to the day it was in force.

A rate holds from its day until the next one of its currency. These intervals are
written out as one row per calendar day, so a sale finds its rate by equality of
currency and day, and a rate entered later changes no earlier sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from travelbill.sources.schema import MONEY

LOCAL_CURRENCY = "COP"
# Narrow enough that the product of two amounts keeps all its decimals.
_FACTOR = "decimal(18,4)"


def daily_rates(fx_rates: DataFrame) -> DataFrame:
    """``currency``, ``day`` and ``rate`` (local units each) for every day from a
    currency's first rate to its last, with the day of the last one in ``last_day``.

    The latest correction of a day wins; zero rates don't count.
    """
    quoted = (
        fx_rates.filter(F.col("rate") != 0)
        .groupBy(F.upper(F.trim("currency")).alias("currency"), "day")
        .agg(F.max_by(F.col("rate").cast(MONEY), "rate_id").alias("rate"))
    )
    later = Window.partitionBy("currency").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(later), 1), "day")
    days = quoted.select("currency", "day", "rate", until.alias("until"), F.max("day").over(Window.partitionBy("currency")).alias("last_day"))
    return days.select("currency", F.explode(F.sequence("day", "until")).alias("day"), "rate", "last_day")


def with_rate(sales: DataFrame, fx_rates: DataFrame, currency: str, day: Column, out: str) -> DataFrame:
    """``sales`` with ``out``: the rate of column ``currency`` in force on ``day``.

    One for the local currency; null before a currency's first rate, without a day,
    or for a currency without rates. Currencies are compared trimmed and upper-cased.
    """
    rates = daily_rates(fx_rates)
    ends = rates.groupBy(F.col("currency").alias("_code")).agg(F.max("last_day").alias("_last"))
    known = rates.select(F.col("currency").alias("_code"), F.col("day").alias("_day"), F.col("rate").alias("_rate"))
    keyed = sales.withColumn("_code", F.upper(F.trim(currency))).withColumn("_sold", F.to_date(day))
    found = keyed.join(ends, "_code", "left").withColumn("_day", F.least("_sold", "_last"))
    rate = F.when(F.col("_code") == LOCAL_CURRENCY, F.lit(1).cast(MONEY)).otherwise(
        F.when(F.col("_sold").isNotNull(), F.col("_rate"))
    )
    return found.join(known, ["_code", "_day"], "left").withColumn(out, rate).drop("_code", "_day", "_sold", "_last", "_rate")


def in_local(amount: Column, rate: Column) -> Column:
    """``amount`` at ``rate``, rounded half away from zero to 2 decimals."""
    return F.round(amount.cast(_FACTOR) * rate.cast(_FACTOR), 2).cast(MONEY)


def airline_settlement(tickets: DataFrame, bookings: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """What is owed to each airline per month of sale, in local currency.

    Void tickets don't count. Card payments reach the airline directly, so the
    agency remits the cash less its commission. Tickets in a currency without a rate
    on their day are counted as ``unvalued`` and add nothing.
    """
    live = tickets.filter(~F.coalesce("void", F.lit(False))).select(
        "booking_id",
        F.upper(F.trim("airline")).alias("airline"),
        F.upper(F.trim("currency")).alias("currency"),
        (F.col("fare_cash") + F.col("vat_cash") + F.col("other_cash")).alias("cash"),
        (F.col("fare_card") + F.col("vat_card") + F.col("other_card")).alias("card"),
        "commission",
    )
    sold = live.join(bookings.select("booking_id", "booked_at"), "booking_id", "left")
    valued = with_rate(sold, fx_rates, "currency", F.col("booked_at"), "rate")
    local = F.col("currency") == LOCAL_CURRENCY
    amounts = {name: F.when(local, F.col(name)).otherwise(in_local(F.col(name), F.col("rate"))) for name in ("cash", "card", "commission")}
    sums = [F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias(name) for name, amount in amounts.items()]
    return (
        valued.groupBy("airline", F.date_format("booked_at", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("rate").isNull()).alias("unvalued"), *sums)
        .withColumn("remittance", (F.col("cash") - F.col("commission")).cast(MONEY))
    )
