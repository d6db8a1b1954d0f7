"""Report jobs over a folder of billing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from travelbill.operators import exchange, fields, numbering, reports
from travelbill.operators.feed import billable_item_feed, billable_tickets
from travelbill.sources.tables import Tables


def client_travel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's air travel per month, cost centre and currency."""
    t = Tables(spark, base_dir)
    tickets = billable_tickets(t.bookings, t.booking_queue, t.air_tickets, t.flight_segments, t.client_accounts)
    return reports.client_travel(tickets, t.bookings, t.flight_segments)


def airline_settlement_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the agency owes each airline per month, at the exchange rate of each sale's day."""
    t = Tables(spark, base_dir)
    return exchange.airline_settlement(t.air_tickets, t.bookings, t.fx_rates)


def invoice_number_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers of each issued series that were never used or used more than once."""
    return numbering.number_audit(Tables(spark, base_dir).issued_invoices)


# Formulas of the agency's accounting interface: what cost centre and purchase order come to.
LEDGER_FORMULAS = (
    (1, 0, "ledger_key", "Z!VAR_cost_center!&-&Z!VAR_purchase_order!"),
    (2, 1, "ledger_key", "Z!VAR_PURCHASE_ORDER!"),
    (3, 2, "Reason", "Z!VAR_cost_center!+Z!VAR_reason!"),
)


def invoice_custom_fields(spark: SparkSession, base_dir: str, formulas: DataFrame | None = None) -> DataFrame:
    """The custom fields of each pending invoice, read from its bookings or computed by ``formulas``."""
    t = Tables(spark, base_dir)
    if formulas is None:
        formulas = spark.createDataFrame(LEDGER_FORMULAS, fields.FORMULA_COLUMNS)
    items = billable_item_feed(
        t.bookings, t.booking_queue, t.air_tickets, t.flight_segments, t.booking_services, t.client_accounts
    )
    return fields.invoice_fields(items, t.bookings, formulas)
