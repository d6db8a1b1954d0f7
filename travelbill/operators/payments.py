"""Payment lines of billed tickets and their rebalancing against the charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travelbill.functions.codes import norm_code
from travelbill.functions.money import zero_if_null
from travelbill.sources.loaders import method_id
from travelbill.sources.schema import MONEY

CASH = 1
CARD = 2
FARE_FALLBACK_SLOT = 0


def _slot_payments(tickets: DataFrame) -> DataFrame:
    """Payments derived from a ticket's two payment slots, or the fare in cash.

    A slot with a positive amount is a card payment when it names a card, else
    cash. When both slots are empty (0 or null) and the fare is positive the
    whole fare is one cash payment (slot 0).
    """
    slots = F.array(
        F.struct(
            F.lit(1).alias("slot"),
            zero_if_null("pay1_amount").alias("amount"),
            norm_code("pay1_card_code").alias("card_code"),
            F.coalesce("pay1_instalments", F.lit(1)).alias("instalments"),
        ),
        F.struct(
            F.lit(2).alias("slot"),
            zero_if_null("pay2_amount").alias("amount"),
            norm_code("pay2_card_code").alias("card_code"),
            F.lit(1).alias("instalments"),
        ),
        F.struct(
            F.lit(FARE_FALLBACK_SLOT).alias("slot"),
            zero_if_null("fare").alias("amount"),
            F.lit(None).cast("string").alias("card_code"),
            F.lit(None).cast("int").alias("instalments"),
        ),
    )
    both_empty = (zero_if_null("pay1_amount") == 0) & (zero_if_null("pay2_amount") == 0)
    exploded = tickets.select(
        "ticket_id", both_empty.alias("both_empty"), F.inline(slots)
    )
    kept = exploded.filter(
        ((F.col("slot") != FARE_FALLBACK_SLOT) & (F.col("amount") > 0))
        | ((F.col("slot") == FARE_FALLBACK_SLOT) & F.col("both_empty") & (F.col("amount") > 0))
    )
    is_card = (F.col("slot") != FARE_FALLBACK_SLOT) & F.col("card_code").isNotNull()
    return kept.select(
        "ticket_id",
        F.col("slot").cast("int").alias("slot"),
        F.when(is_card, F.lit(CARD)).otherwise(F.lit(CASH)).alias("method_id"),
        F.when(is_card, F.col("card_code")).alias("card_code"),
        F.when(is_card, F.col("instalments")).cast("int").alias("instalments"),
        F.col("amount").cast(MONEY).alias("amount"),
    )


def default_payments(tickets: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments of tickets that carry no source payment, from their slots."""
    with_source = payments.filter(F.col("ticket_id").isNotNull()).select("ticket_id")
    lacking = tickets.join(with_source, "ticket_id", "left_anti")
    return _slot_payments(lacking)


def item_payments(tickets: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments of each ticket: its cash and card source payments, else derived ones."""
    with_ticket = payments.filter(F.col("ticket_id").isNotNull())
    source = (
        with_ticket.join(tickets.select("ticket_id"), "ticket_id", "left_semi")
        .withColumn("method_id", method_id(F.col("method")))
        .filter(F.col("method_id").isNotNull())
        .select(
            "ticket_id",
            F.lit("source").alias("source"),
            F.col("payment_id").alias("payment_ref"),
            "method_id",
            F.col("amount").cast(MONEY).alias("amount"),
        )
    )
    derived = default_payments(tickets, payments).select(
        "ticket_id",
        F.lit("derived").alias("source"),
        F.col("slot").cast("long").alias("payment_ref"),
        "method_id",
        "amount",
    )
    return source.unionByName(derived)


def rebalance_payments(lines: DataFrame, payments: DataFrame, key: str = "ticket_id") -> DataFrame:
    """Payments brought to the sum of the item's charge lines.

    The payment with the lowest reference absorbs the difference; the others
    keep their amounts. ``lines`` and ``payments`` are the outputs of
    :func:`travelbill.operators.charges.item_charges` and :func:`item_payments`
    (or any lines and payments sharing the item column ``key``). The window
    spans one item's few payments.
    """
    targets = lines.groupBy(key).agg(F.sum("amount").alias("target"))
    per_item = Window.partitionBy(key)
    with_totals = payments.select(
        *payments.columns,
        F.sum("amount").over(per_item).alias("_paid"),
        F.min("payment_ref").over(per_item).alias("_first_ref"),
    )
    joined = with_totals.join(targets, key, "left")
    adjusted = F.when(
        F.col("payment_ref") == F.col("_first_ref"),
        F.col("amount") + (F.coalesce("target", F.lit(0)) - F.col("_paid")),
    ).otherwise(F.col("amount"))
    return joined.select(
        *[adjusted.cast(MONEY).alias("amount") if c == "amount" else F.col(c) for c in payments.columns]
    )


def reconcile_invoices(tickets: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Charged and paid amounts of each invoice and currency, with the gap between them.

    ``tickets`` has ``ticket_id``, ``invoice_key`` and ``currency``; ``lines`` and
    ``payments`` are those of the tickets, before any rebalancing. Amounts are
    summed per ticket first, so a large invoice costs no more than its tickets.
    """
    charged = lines.groupBy("ticket_id").agg(F.sum("amount").alias("charged"))
    paid = payments.groupBy("ticket_id").agg(
        F.sum(F.when(F.col("method_id") == CASH, F.col("amount"))).alias("paid_cash"),
        F.sum(F.when(F.col("method_id") == CARD, F.col("amount"))).alias("paid_card"),
        F.lit(True).alias("has_payment"),
    )
    sums = {c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY) for c in ("charged", "paid_cash", "paid_card")}
    return (
        tickets.join(charged, "ticket_id", "left")
        .join(paid, "ticket_id", "left")
        .groupBy("invoice_key", F.upper(F.trim("currency")).alias("currency"))
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            *[total.alias(c) for c, total in sums.items()],
            F.count_if(F.col("has_payment").isNull()).alias("unpaid_tickets"),
        )
        .select(
            "invoice_key", "currency", "tickets", *sums,
            (F.col("charged") - F.col("paid_cash") - F.col("paid_card")).cast(MONEY).alias("gap"), "unpaid_tickets",
        )
    )
