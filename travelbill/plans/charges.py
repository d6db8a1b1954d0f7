"""Jobs over a folder of billing tables: child lines, charges, taxes and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from travelbill.operators import charges, payments
from travelbill.operators.feed import billable_tickets
from travelbill.sources import loaders
from travelbill.sources.tables import Tables


def load_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source charge lines of queued bookings, signed and typed."""
    t = Tables(spark, base_dir)
    return loaders.load_charges(t.source_charges, t.booking_queue)


def load_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cash and card source payments of queued bookings."""
    t = Tables(spark, base_dir)
    return loaders.load_payments(t.source_payments, t.booking_queue)


def load_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct flight segments of queued bookings."""
    t = Tables(spark, base_dir)
    return loaders.load_segments(t.flight_segments, t.booking_queue)


def load_fees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking fees of queued bookings."""
    t = Tables(spark, base_dir)
    return loaders.load_fees(t.booking_fees, t.booking_queue)


def fixed_charge_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed charge and tax lines of every ticket."""
    return charges.fixed_charge_lines(Tables(spark, base_dir).air_tickets)


def split_cash_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cash and card parts of each ticket's taxes."""
    return charges.split_cash_credit(Tables(spark, base_dir).air_tickets)


def item_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge lines of every ticket."""
    t = Tables(spark, base_dir)
    return charges.item_charges(t.air_tickets, t.source_charges)


def item_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments of every ticket."""
    t = Tables(spark, base_dir)
    return payments.item_payments(t.air_tickets, t.source_payments)


def default_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot payments of tickets without source payments."""
    t = Tables(spark, base_dir)
    return payments.default_payments(t.air_tickets, t.source_payments)


def rebalance_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket payments brought to the sum of the ticket's charge lines."""
    t = Tables(spark, base_dir)
    balanced = payments.rebalance_payments(
        charges.item_charges(t.air_tickets, t.source_charges),
        payments.item_payments(t.air_tickets, t.source_payments),
    )
    return balanced.select("ticket_id", "payment_ref", "amount")


def derive_taxes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source charge lines with zero-valued taxes computed from their parents."""
    return charges.derive_taxes(Tables(spark, base_dir).source_charges)


def _pairs(t: Tables) -> DataFrame:
    return charges.concept_pairs(t.booking_services, t.bookings, t.client_accounts)


def concept_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default charges per (concept, client) of billed services."""
    t = Tables(spark, base_dir)
    return charges.concept_charges(_pairs(t), t.charge_schedule)


def concept_taxes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default taxes per (concept, client) of billed services."""
    t = Tables(spark, base_dir)
    return charges.concept_taxes(_pairs(t), t.charge_schedule)


def fiscal_category_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines the client's fiscal category defines per concept."""
    t = Tables(spark, base_dir)
    return charges.fiscal_category_lines(_pairs(t), t.charge_schedule)


def client_discounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients' own discount lines per concept."""
    t = Tables(spark, base_dir)
    return charges.client_discounts(_pairs(t), t.charge_schedule)


def charge_schedule_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct charge and tax schedule per (concept, client)."""
    t = Tables(spark, base_dir)
    return charges.charge_schedule_lookup(_pairs(t), t.charge_schedule)


def service_charge_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice charge lines of every service."""
    t = Tables(spark, base_dir)
    services = t.booking_services.join(t.bookings.select("booking_id", "client_code"), "booking_id", "left")
    lines = charges.service_charge_lines(services, t.source_charges, t.charge_schedule, t.client_accounts)
    return lines.select("service_id", "source", "line_ref", "code", "kind", "amount")


def invoice_payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each pending air invoice charges against what its payments cover, per currency."""
    t = Tables(spark, base_dir)
    tickets = billable_tickets(t.bookings, t.booking_queue, t.air_tickets, t.flight_segments, t.client_accounts)
    return payments.reconcile_invoices(
        tickets.select("ticket_id", "invoice_key", "currency"),
        charges.item_charges(tickets, t.source_charges),
        payments.item_payments(tickets, t.source_payments),
    )
