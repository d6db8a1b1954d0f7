"""Invoice keys and invoice-level totals.

Tickets of one record locator form one invoice; services of that locator form
a second one (key suffix ``-C``). Optionally tickets are grouped per client, a
fixed number per invoice, or each ticket gets its own invoice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelbill.functions.codes import norm_code
from travelbill.functions.ranking import id_bucket, rank_within
from travelbill.operators.feed import AIR, SERVICE, billable_item_feed, billable_tickets
from travelbill.sources.schema import MONEY

PER_TICKET_PAD = " " * 20


def pending_invoice_totals(
    bookings: DataFrame,
    queue: DataFrame,
    tickets: DataFrame,
    segments: DataFrame,
    clients: DataFrame,
) -> DataFrame:
    """What each pending invoice of queued air bookings comes to, before fees.

    The totals are aggregated per booking first, on the partitioning the
    ticket-booking join already produced, and then per locator; the second
    shuffle carries one row per booking instead of one per ticket.
    """
    items = billable_tickets(bookings, queue, tickets, segments, clients)
    per_booking = items.groupBy("booking_id", "invoice_key", "client_key").agg(
        F.sum("source_amount").alias("amount"),
        F.count(F.lit(1)).alias("tickets"),
    )
    return per_booking.groupBy("invoice_key").agg(
        F.sum("amount").cast(MONEY).alias("source_total"),
        F.sum("tickets").cast("long").alias("tickets"),
        F.count(F.lit(1)).cast("long").alias("bookings"),
        F.min_by("client_key", "booking_id").alias("client_code"),
    )


def invoice_totals(
    bookings: DataFrame,
    queue: DataFrame,
    tickets: DataFrame,
    segments: DataFrame,
    services: DataFrame,
    clients: DataFrame,
) -> DataFrame:
    """Source total and item count per invoice key, generated fees excluded."""
    feed = billable_item_feed(bookings, queue, tickets, segments, services, clients)
    return feed.groupBy("invoice_key").agg(
        F.sum("source_amount").cast(MONEY).alias("source_total"),
        F.count(F.lit(1)).cast("long").alias("items"),
    )


def group_by_booking(feed: DataFrame, per_ticket: bool = False) -> DataFrame:
    """Invoice key per item: the locator; with ``per_ticket`` one invoice per ticket.

    ``feed`` is the billable-item feed (``kind``, ``item_id``, ``booking_id``,
    ``invoice_key``). A per-ticket key is the locator, 20 spaces and the
    ticket's rank within the locator by booking and ticket id.
    """
    if not per_ticket:
        return feed.select("kind", "item_id", "invoice_key")
    air = feed.filter(F.col("kind") == AIR)
    ranked = rank_within(
        air,
        group=["invoice_key"],
        buckets=[id_bucket("booking_id")],
        order=["booking_id", "item_id"],
        out="ticket_rank",
    ).select(
        "kind",
        "item_id",
        F.concat("invoice_key", F.lit(PER_TICKET_PAD), F.col("ticket_rank").cast("string")).alias(
            "invoice_key"
        ),
    )
    rest = feed.filter(F.col("kind") != AIR).select("kind", "item_id", "invoice_key")
    return ranked.unionByName(rest)


def group_by_client(tickets: DataFrame, n: int) -> DataFrame:
    """Invoice key per billable ticket, at most ``n`` tickets of a client per invoice.

    ``tickets`` are billable tickets with ``client_key`` and ``invoice_key``.
    Tickets of a set client get ``<client>-<(rank - 1) div n>``, rank by
    booking and ticket id within the client; others keep their locator. The
    rank is computed with bucketed offsets, so one large client does not land
    on a single task.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    with_client = tickets.filter(F.col("client_key").isNotNull())
    ranked = rank_within(
        with_client,
        group=["client_key"],
        buckets=[id_bucket("booking_id")],
        order=["booking_id", "ticket_id"],
        out="client_rank",
    ).select(
        "ticket_id",
        F.concat(
            "client_key", F.lit("-"), F.floor((F.col("client_rank") - 1) / F.lit(n)).cast("string")
        ).alias("invoice_key"),
    )
    rest = tickets.filter(F.col("client_key").isNull()).select("ticket_id", "invoice_key")
    return ranked.unionByName(rest)


def invoice_header(items: DataFrame, bookings: DataFrame) -> DataFrame:
    """Header fields of each invoice, from its lowest booking id.

    ``items`` has ``invoice_key`` and ``booking_id``; the minimum is found per
    key before bookings are joined, so the join carries one row per invoice.
    """
    firsts = items.groupBy("invoice_key").agg(F.min("booking_id").alias("booking_id"))
    header_cols = bookings.select(
        "booking_id",
        norm_code("client_code").alias("client_code"),
        norm_code("branch").alias("branch"),
        norm_code("implant").alias("implant"),
        norm_code("agent").alias("agent"),
        norm_code("seller").alias("seller"),
        "booked_at",
    )
    return firsts.join(header_cols, "booking_id", "inner").select(
        "invoice_key", "booking_id", "client_code", "branch", "implant", "agent", "seller", "booked_at"
    )


def number_items(feed: DataFrame) -> DataFrame:
    """Line numbers within each invoice: tickets first, then services, by item id."""
    kind_order = F.when(F.col("kind") == AIR, F.lit(0)).when(F.col("kind") == SERVICE, F.lit(1)).otherwise(F.lit(2))
    keyed = feed.withColumn("_kind_order", kind_order)
    ranked = rank_within(
        keyed,
        group=["invoice_key"],
        buckets=[F.col("_kind_order"), id_bucket("item_id")],
        order=["_kind_order", "item_id"],
        out="line_no",
    )
    return ranked.select("kind", "item_id", "invoice_key", F.col("line_no").cast("int").alias("line_no"))
