"""Reading the bookings table for billing, with a quarantine of unbillable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travelbill.functions.codes import norm_code
from travelbill.session import new_run_dir
from travelbill.sources.tables import read_table

CODE_COLUMNS = (
    "client_code", "branch", "implant", "agent", "seller", "office", "issuing_office",
    "tour_code", "cost_center", "transaction_type",
)
BILLING_COLUMNS = (
    "booking_id", "pnr", "gds", "booked_at", "client_code", "branch", "implant", "agent", "seller",
    "office", "issuing_office", "route", "nationality", "fx_rate", "is_quote",
)


def split_bookings(bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined) bookings.

    Rows without a booking time or record locator cannot be billed; they go
    to the quarantine with a ``reason``. Kept rows have their codes trimmed and
    upper-cased (blank or ``'0'`` becomes null) and only the billing columns.
    """
    reason = F.when(F.col("booked_at").isNull(), F.lit("no_booked_at")).when(
        F.col("pnr").isNull() | (F.trim("pnr") == ""), F.lit("blank_pnr")
    )
    tagged = bookings.withColumn("reason", reason)
    quarantine = tagged.filter(F.col("reason").isNotNull())
    normalised = tagged.filter(F.col("reason").isNull()).select(
        "*", *[norm_code(c).alias(f"_n_{c}") for c in CODE_COLUMNS]
    )
    for c in CODE_COLUMNS:
        normalised = normalised.withColumn(c, F.col(f"_n_{c}"))
    kept = normalised.withColumn("pnr", F.upper(F.trim("pnr"))).withColumn(
        "route", F.upper(F.trim("route"))
    ).select(*BILLING_COLUMNS)
    return kept, quarantine


def read_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billable bookings of a data folder, read with the declared schema.

    The others are written, with the reason, to a new ``quarantine`` folder under
    the shared state root.
    """
    kept, quarantine = split_bookings(read_table(spark, base_dir, "bookings"))
    quarantine.write.parquet(f"{new_run_dir(spark, 'quarantine')}/bookings")
    return kept
