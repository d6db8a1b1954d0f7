"""Reports over the billable tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelbill.functions.codes import norm_code
from travelbill.operators.fields import custom_field_values
from travelbill.sources.schema import MONEY


def client_travel(tickets: DataFrame, bookings: DataFrame, segments: DataFrame) -> DataFrame:
    """Air travel of each client per month, cost centre and currency: tickets, trips, spend and CO2.

    ``tickets`` are billable tickets with their ``source_amount``. The cost
    centre is the one typed into the reservation's remarks, else the booking's.
    Every passenger flies all segments of the booking; repeated segment rows
    count once. Tickets are summed per booking before they meet the wide
    booking rows, and the report's own groups are aggregated before the shuffle.
    """
    currency = F.upper(F.trim("currency")).alias("currency")
    per_booking = tickets.groupBy("booking_id", currency).agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("source_amount").alias("spend")
    )
    flown = bookings.join(per_booking, "booking_id", "left_semi")
    typed = custom_field_values(flown).filter(F.col("field") == "cost_center").select(
        "booking_id", F.col("value").alias("typed_cost_center")
    )
    emitted = segments.join(per_booking, "booking_id", "left_semi").distinct().groupBy("booking_id").agg(
        F.sum("co2_kg").alias("co2_kg")
    )
    facts = flown.select("booking_id", "client_code", "booked_at", "cost_center")
    return (
        per_booking.join(facts, "booking_id")
        .join(typed, "booking_id", "left")
        .join(emitted, "booking_id", "left")
        .groupBy(
            norm_code("client_code").alias("client_code"),
            F.date_format("booked_at", "yyyy-MM").alias("month"),
            norm_code(F.coalesce("typed_cost_center", "cost_center")).alias("cost_center"),
            "currency",
        )
        .agg(
            F.sum("tickets").alias("tickets"),
            F.count(F.lit(1)).alias("trips"),  # one row per booking and currency
            F.sum("spend").cast(MONEY).alias("spend"),
            F.coalesce(F.sum(F.col("co2_kg") * F.col("tickets").cast("decimal(10,0)")), F.lit(0)).cast(MONEY).alias("co2_kg"),
        )
    )
