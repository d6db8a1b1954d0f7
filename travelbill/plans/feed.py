"""Jobs over a folder of billing tables: the item feed, routes and invoice keys.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from travelbill.functions.tickets import mask_card as mask_card_expr
from travelbill.functions.tickets import normalize_ticket_number as ticket_number_expr
from travelbill.operators import feed, grouping, routes
from travelbill.sources.tables import Tables


def as_of_column(as_of: dt.datetime | str | None) -> Column:
    """The run's reference time as a ``timestamp_ntz`` literal (now when omitted)."""
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def pending_invoice_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each pending invoice of queued air bookings comes to, before fees."""
    t = Tables(spark, base_dir)
    return grouping.pending_invoice_totals(
        t.bookings, t.booking_queue, t.air_tickets, t.flight_segments, t.client_accounts
    )


def billable_item_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every invoice-mode billable item with invoice key and source amount."""
    t = Tables(spark, base_dir)
    return feed.billable_item_feed(
        t.bookings, t.booking_queue, t.air_tickets, t.flight_segments, t.booking_services, t.client_accounts
    )


def invoice_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source total and item count per invoice key (tickets and services)."""
    t = Tables(spark, base_dir)
    return grouping.invoice_totals(
        t.bookings, t.booking_queue, t.air_tickets, t.flight_segments, t.booking_services, t.client_accounts
    )


def air_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket items of queued bookings with description, concept and route."""
    t = Tables(spark, base_dir)
    return feed.air_items(t.bookings, t.booking_queue, t.air_tickets, t.flight_segments, t.client_accounts)


def car_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote-mode car items of queued bookings."""
    t = Tables(spark, base_dir)
    return feed.car_items(t.bookings, t.booking_queue, t.booking_services)


def hotel_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote-mode hotel items of queued bookings."""
    t = Tables(spark, base_dir)
    return feed.hotel_items(t.bookings, t.booking_queue, t.booking_services)


def service_items(
    spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None, default_concept: str = "ASI"
) -> DataFrame:
    """Invoice-mode service items of queued bookings."""
    t = Tables(spark, base_dir)
    return feed.service_items(
        t.bookings, t.booking_queue, t.booking_services, as_of_column(as_of), default_concept
    )


def filter_scope(
    spark: SparkSession, base_dir: str, branches: list[str] | None = None, implants: list[str] | None = None
) -> DataFrame:
    """Queue rows of the listed branches and implants (all when the lists are empty)."""
    t = Tables(spark, base_dir)
    return feed.filter_scope(t.booking_queue, branches, implants)


def filter_billable(spark: SparkSession, base_dir: str, enrolled_only: bool = False) -> DataFrame:
    """Tickets and services that may be billed."""
    t = Tables(spark, base_dir)
    return feed.filter_billable(t.air_tickets, t.booking_services, t.bookings, t.client_accounts, enrolled_only)


def require_itinerary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets whose booking has at least one flight segment."""
    t = Tables(spark, base_dir)
    return feed.require_itinerary(t.air_tickets.select("ticket_id", "booking_id"), t.flight_segments).select(
        "ticket_id", "booking_id"
    )


def gate_gds_services(spark: SparkSession, base_dir: str, enabled_gds=(1, 2)) -> DataFrame:
    """Services of reservation systems enabled for automatic service billing."""
    t = Tables(spark, base_dir)
    return feed.gate_gds_services(
        t.booking_services.select("service_id", "booking_id"), t.bookings, enabled_gds
    ).select("service_id", "booking_id", "gds")


def take_batch(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The next batch of queued bookings: the n lowest distinct booking ids."""
    return feed.take_batch(Tables(spark, base_dir).booking_queue, n)


def match_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client of each booking, by code or tax id."""
    t = Tables(spark, base_dir)
    return feed.match_client(t.bookings, t.client_accounts)


def fill_client_contact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking contact fields completed from the client master."""
    t = Tables(spark, base_dir)
    return feed.fill_client_contact(t.bookings, t.client_accounts)


def resolve_agent(spark: SparkSession, base_dir: str, issuing_office_rule: bool = False) -> DataFrame:
    """Agent credited on each booking."""
    t = Tables(spark, base_dir)
    return feed.resolve_agent(t.bookings, t.offices, issuing_office_rule)


def resolve_nationality(
    spark: SparkSession,
    base_dir: str,
    use_own: bool = False,
    emd_override: bool = False,
    emd_airlines: list[str] | None = None,
    emd_value: int = 2,
) -> DataFrame:
    """Domestic or international, for every ticket and service."""
    t = Tables(spark, base_dir)
    return feed.resolve_nationality(
        t.air_tickets, t.booking_services, t.bookings, use_own, emd_override, emd_airlines, emd_value
    )


def normalize_ticket_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket amounts normalised for billing."""
    t = Tables(spark, base_dir)
    return feed.normalize_ticket_amounts(t.air_tickets, t.bookings, t.client_accounts)


def classify_items(
    spark: SparkSession, base_dir: str, bsp_only: bool = False, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Transaction type, method, tour code and travel date of every item."""
    t = Tables(spark, base_dir)
    return feed.classify_items(
        t.air_tickets, t.booking_services, t.bookings, t.flight_segments, as_of_column(as_of), bsp_only
    )


def normalize_ticket_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket numbers in their ten-digit form."""
    t = Tables(spark, base_dir)
    return t.air_tickets.select("ticket_id", ticket_number_expr("number").alias("number"))


def mask_card(spark: SparkSession, base_dir: str, shown_type: str | None = None) -> DataFrame:
    """Fee card numbers masked to their last four characters."""
    t = Tables(spark, base_dir)
    return t.air_tickets.select(
        "ticket_id", mask_card_expr("fee_card_number", "fee_card_code", shown_type).alias("masked")
    )


def group_by_booking(spark: SparkSession, base_dir: str, per_ticket: bool = False) -> DataFrame:
    """Invoice key of every billable item, per locator (optionally per ticket)."""
    return grouping.group_by_booking(billable_item_feed(spark, base_dir), per_ticket)


def group_by_client(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Invoice key of every billable ticket, at most n tickets of a client per invoice."""
    t = Tables(spark, base_dir)
    tickets = feed.billable_tickets(
        t.bookings, t.booking_queue, t.air_tickets, t.flight_segments, t.client_accounts
    )
    return grouping.group_by_client(tickets, n)


def invoice_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header fields of each pending air invoice, from its lowest booking."""
    t = Tables(spark, base_dir)
    tickets = feed.billable_tickets(
        t.bookings, t.booking_queue, t.air_tickets, t.flight_segments, t.client_accounts
    )
    return grouping.invoice_header(tickets.select("invoice_key", "booking_id"), t.bookings)


def number_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line numbers of the items of every invoice."""
    return grouping.number_items(billable_item_feed(spark, base_dir))


def booking_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route of each booking composed from its segments."""
    return routes.booking_route(Tables(spark, base_dir).flight_segments)


def first_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    """First destination of each booking, or XXX."""
    t = Tables(spark, base_dir)
    return routes.first_destination(t.bookings, t.flight_segments)


def route_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legs of each booking's route text."""
    return routes.route_legs(Tables(spark, base_dir).bookings)


def trip_type(spark: SparkSession, base_dir: str, exempt_airports: list[str] | None = None) -> DataFrame:
    """One-way or return, and VAT exemption, of each booking's route."""
    return routes.trip_type(Tables(spark, base_dir).bookings, exempt_airports or [])


def booking_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket and flight summary per booking."""
    t = Tables(spark, base_dir)
    return routes.booking_facts(t.bookings, t.air_tickets, t.flight_segments)


def carrier_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carrier string of each ticket."""
    t = Tables(spark, base_dir)
    return routes.carrier_strings(t.air_tickets, t.bookings, t.flight_segments)


def unbillable_queued_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queued bookings without any billable item, with the first reason."""
    t = Tables(spark, base_dir)
    return feed.unbillable_queued_bookings(
        t.bookings, t.booking_queue, t.air_tickets, t.flight_segments, t.booking_services, t.client_accounts
    )



def resolve_lodge_card(
    spark: SparkSession, base_dir: str, force_lodge: bool = False, own_fee_method: bool = False
) -> DataFrame:
    """Fee payment card of every ticket with a fee."""
    t = Tables(spark, base_dir)
    return feed.resolve_lodge_card(t.air_tickets, t.bookings, t.client_accounts, force_lodge, own_fee_method)


def apply_card_authorizations(spark: SparkSession, base_dir: str, prefer_gateway: bool = False) -> DataFrame:
    """Ticket card fields after the card authorisations recorded in the booking's card payments.

    The authorisations are the card payment lines a booking carries for the
    ticket with an approval code (``source_payments`` of method ``TC``).
    """
    t = Tables(spark, base_dir)
    payments = t.source_payments
    auths = payments.filter(
        (F.upper(F.trim("method")) == "TC") & F.col("ticket_id").isNotNull() & (F.trim(F.coalesce("approval", F.lit(""))) != "")
    ).select("ticket_id", "card_number", "approval", "voucher", "instalments", F.lit(False).alias("reversed"))
    return feed.apply_card_authorizations(t.air_tickets, auths, t.client_accounts, t.bookings, prefer_gateway)


def resolve_ticket_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document type and distributor of every ticket."""
    return feed.resolve_ticket_parties(Tables(spark, base_dir).air_tickets)
