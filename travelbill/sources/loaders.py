"""Child-table readers: charge, payment, segment and fee lines of queued bookings.

Each restricts its table to queued bookings with a semi join on ``booking_id``
(no queue row is duplicated into the result) and types the rows the way the
billing steps expect them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travelbill.functions.money import zero_if_null
from travelbill.functions.tickets import format_day, normalize_ticket_number
from travelbill.sources.schema import MONEY, PCT

# Charge line types: 1 charge, 2 discount, 3 tax, 4 withholding. Discounts and
# withholdings are stored positive and billed negative.
LINE_KINDS = {"1": "C", "2": "D", "3": "I", "4": "R"}
NEGATIVE_LINE_TYPES = ("2", "4")

# Payment methods the billing accepts: cash and card.
PAYMENT_METHODS = {"EFE": 1, "TC": 2}

# Card brands known to the card catalogue.
KNOWN_CARDS = ("VI", "MC", "AX", "DC")


def line_kind(line_type: Column) -> Column:
    """Kind letter of a trimmed charge line type, null when unknown."""
    kind = F.lit(None).cast("string")
    for code, letter in LINE_KINDS.items():
        kind = F.when(line_type == code, F.lit(letter)).otherwise(kind)
    return kind


def signed(value: Column, line_type: Column) -> Column:
    """Value negated for discount and withholding lines."""
    return F.when(line_type.isin(*NEGATIVE_LINE_TYPES), -value).otherwise(value).cast(MONEY)


def method_id(method: Column) -> Column:
    """1 for cash, 2 for card, null for any other method code."""
    code = F.upper(F.trim(method))
    result = F.lit(None).cast("int")
    for name, ident in PAYMENT_METHODS.items():
        result = F.when(code == name, F.lit(ident)).otherwise(result)
    return result


def _queued(df: DataFrame, queue: DataFrame) -> DataFrame:
    return df.join(queue.select("booking_id"), "booking_id", "left_semi")


def load_charges(charges: DataFrame, queue: DataFrame) -> DataFrame:
    """Source charge lines of queued bookings, signed and typed.

    Repeated lines (same content under a new line id) are kept: they are
    billed as the booking carries them.
    """
    line_type = F.trim("line_type")
    return _queued(charges, queue).select(
        "line_id",
        "booking_id",
        F.coalesce("ticket_id", F.lit(0).cast("long")).alias("ticket_id"),
        F.coalesce("service_id", F.lit(0).cast("long")).alias("service_id"),
        "seq",
        F.upper(F.trim("code")).alias("code"),
        line_kind(line_type).alias("kind"),
        "parent_code",
        F.coalesce(F.col("rate").cast(PCT), F.lit(0).cast(PCT)).alias("rate"),
        signed(F.col("cash"), line_type).alias("cash"),
        signed(F.col("card"), line_type).alias("card"),
        signed(F.col("amount"), line_type).alias("amount"),
    )


def load_payments(payments: DataFrame, queue: DataFrame) -> DataFrame:
    """Source payments of queued bookings paid by cash or card; other methods are dropped."""
    card_code = F.upper(F.trim("card_code"))
    return (
        _queued(payments, queue)
        .withColumn("method_id", method_id(F.col("method")))
        .filter(F.col("method_id").isNotNull())
        .select(
            "payment_id",
            "booking_id",
            "ticket_id",
            "service_id",
            "seq",
            "method_id",
            card_code.alias("card_code"),
            F.coalesce(card_code.isin(*KNOWN_CARDS), F.lit(False)).alias("card_known"),
            F.coalesce("card_number", F.lit("")).alias("card_number"),
            F.coalesce("voucher", F.lit("")).alias("voucher"),
            F.coalesce("expiry", F.lit("")).alias("expiry"),
            F.coalesce("approval", F.lit("")).alias("approval"),
            "instalments",
            "amount",
        )
    )


def load_segments(segments: DataFrame, queue: DataFrame) -> DataFrame:
    """Distinct flight segments of queued bookings with defaults and ``yyyy/MM/dd`` dates."""
    return (
        _queued(segments, queue)
        .distinct()
        .select(
            "booking_id",
            "seq",
            F.upper(F.trim("origin")).alias("origin"),
            F.upper(F.trim("destination")).alias("destination"),
            F.coalesce(F.upper(F.trim("carrier")), F.lit("")).alias("carrier"),
            F.coalesce(F.upper(F.trim("cabin")), F.lit("")).alias("cabin"),
            F.coalesce("flight", F.lit("")).alias("flight"),
            F.coalesce("fare_basis", F.lit("")).alias("fare_basis"),
            format_day("departs_at").alias("departs_on"),
            zero_if_null("amount").alias("amount"),
            zero_if_null("co2_kg").alias("co2_kg"),
        )
    )


def load_fees(fees: DataFrame, queue: DataFrame) -> DataFrame:
    """Booking fees of queued bookings with the ticket number in its ten-digit form."""
    return _queued(fees, queue).select(
        "fee_id",
        "booking_id",
        normalize_ticket_number("ticket_number").alias("ticket_number"),
        "seq",
        "concept",
        "subcode",
        "amount",
        "description",
    )


__all__ = [
    "KNOWN_CARDS",
    "LINE_KINDS",
    "PAYMENT_METHODS",
    "line_kind",
    "load_charges",
    "load_fees",
    "load_payments",
    "load_segments",
    "method_id",
    "signed",
]
