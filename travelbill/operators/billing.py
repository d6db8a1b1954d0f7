"""The whole billing run: feed, fees, charges, payments, validation, numbering, log.

``bill`` composes the billing steps into one batch over the booking tables.
Items, lines and payments stay flat while they are computed; every item is
identified by ``item_key`` (kind, id and, for fees, the parent ticket), so
joins between them are plain equi-joins. Each output is stored or checkpointed
once, because later steps read it, and numbering happens only after
validation, so rejected invoices never consume a number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travelbill.functions.codes import is_set, is_true, norm_code, norm_text
from travelbill.functions.money import zero_if_null
from travelbill.functions.ranking import rank_within_ranges
from travelbill.operators import charges, fees, issue, payments, validate
from travelbill.operators.exchange import LOCAL_CURRENCY
from travelbill.operators.feed import (
    AIR,
    SERVICE,
    billable_services,
    billable_tickets,
    car_items,
    describe_tickets,
    filter_scope,
    hotel_items,
    queued_bookings,
    resolve_agent,
    resolve_lodge_card,
    resolve_nationality,
    service_amount,
    unbillable_queued_bookings,
)
from travelbill.operators.grouping import group_by_booking, group_by_client
from travelbill.operators.numbering import numbers_in_use
from travelbill.sources.loaders import method_id
from travelbill.sources.schema import MONEY
from travelbill.sources.settings import Settings
from travelbill.sources.tables import Tables

FEE_KINDS = {"booking_fee": "FEE", "admin_fee": "TAO", "rule": "RULE"}
ITEM_ORDER = {AIR: 0, SERVICE: 1, "FEE": 2, "TAO": 2, "RULE": 3}


@dataclass
class BillingResult:
    """Outputs of one billing run."""

    headers: DataFrame
    items: DataFrame
    lines: DataFrame
    payments: DataFrame
    violations: DataFrame
    log: DataFrame


# Writes an output of a run under its name in BillingResult and returns it as stored.
Store = Callable[[str, DataFrame], DataFrame]


def item_key(kind: Column, item_id: Column, parent: Column | None = None) -> Column:
    """Identity of an invoice item: kind, id and (for fees) the parent ticket."""
    parts = [kind, item_id.cast("string")]
    # concat_ws skips nulls, which would give an item without a parent two keys.
    parts.append(F.coalesce(parent.cast("string"), F.lit("")) if parent is not None else F.lit(""))
    return F.concat_ws(":", *parts)


def _key_in_currency(currency: Column) -> Column:
    """Invoice key of an item: those in a foreign currency are invoiced apart, so that
    no total adds two currencies."""
    foreign = F.coalesce(currency != LOCAL_CURRENCY, F.lit(False))
    return F.when(foreign, F.concat("invoice_key", F.lit("-"), currency)).otherwise(F.col("invoice_key"))


def _checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage: materialise ``df`` in the shared checkpoint folder."""
    return df.checkpoint(eager=True)


def _ticket_items(tickets: DataFrame, t: Tables, s: Settings) -> DataFrame:
    """Ticket items with their invoice key and concept under the run's settings.

    Keys: per client (at most ``tickets_per_invoice`` each) when grouping by
    client, else per locator or, with ``one_invoice_per_ticket``, per ticket.
    The concept is the ticket's nationality, resolved with the EMD and
    own-nationality settings when they are on.
    """
    described = describe_tickets(tickets, t.bookings, t.air_tickets, t.flight_segments)
    if s.group_by_client:
        keys = group_by_client(tickets.select("ticket_id", "booking_id", "client_key", "invoice_key"), s.tickets_per_invoice)
        described = described.drop("invoice_key").join(keys, "ticket_id")
    elif s.one_invoice_per_ticket:
        feed_rows = tickets.select(F.col("ticket_id").alias("item_id"), F.lit(AIR).alias("kind"), "booking_id", "invoice_key")
        keys = group_by_booking(feed_rows, per_ticket=True).select(F.col("item_id").alias("ticket_id"), "invoice_key")
        described = described.drop("invoice_key").join(keys, "ticket_id")
    if s.use_ticket_nationality or s.emd_override:
        resolved = resolve_nationality(
            tickets.select(*t.air_tickets.columns), t.booking_services.limit(0), t.bookings,
            s.use_ticket_nationality, s.emd_override, list(s.emd_airlines), s.emd_value,
        ).select(F.col("item_id").alias("ticket_id"), F.col("nationality").alias("resolved_nationality"))
        described = described.join(resolved, "ticket_id", "left").withColumn(
            "booking_nationality", F.coalesce("resolved_nationality", "booking_nationality")
        )
    currencies = tickets.select("ticket_id", norm_code("currency").alias("item_currency"))
    return described.join(currencies, "ticket_id", "left").select(
        _key_in_currency(F.col("item_currency")).alias("invoice_key"),
        F.col("item_currency").alias("currency"),
        F.lit(AIR).alias("kind"),
        F.col("ticket_id").alias("item_id"),
        F.lit(None).cast("long").alias("parent_ticket_id"),
        "booking_id",
        F.col("booking_nationality").cast("string").alias("concept"),
        "description",
        F.lit(None).cast("string").alias("supplier"),
        F.col("item_route").alias("route"),
        "source_amount",
        F.lit(0).cast(MONEY).alias("vat"),
        F.when(is_set("pay1_card_code"), F.lit(2)).otherwise(F.lit(1)).alias("method_id"),
        F.lit(True).alias("has_parent"),
    )


def quote_services(bookings: DataFrame, queue: DataFrame, services: DataFrame) -> DataFrame:
    """Quote-mode services of queued quote bookings, shaped like invoice-mode services.

    Car rentals and hotel stays with their details, neither used nor void; the
    item's rate is its fare, and the description is the car's route or the
    stay's nights and rooms.
    """
    quotes = bookings.filter(is_true("is_quote"))
    cars = car_items(quotes, queue, services).select(
        "service_id", "description", "amount", F.lit("CAR").alias("quote_concept")
    )
    hotels = hotel_items(quotes, queue, services).select(
        "service_id", F.col("label").alias("description"), "amount", F.lit("HOT").alias("quote_concept")
    )
    described = cars.unionByName(hotels)
    rows = services.drop("description").join(described, "service_id", "inner")
    booking_cols = bookings.select(
        "booking_id", "pnr", "client_code", F.col("nationality").alias("booking_nationality")
    )
    return (
        rows.join(booking_cols, "booking_id", "inner")
        .withColumn("invoice_key", F.concat(F.upper(F.trim("pnr")), F.lit("-C")))
        .withColumn("concept", F.col("quote_concept"))
        .withColumn("fare", F.col("amount"))
        .withColumn("vat", F.lit(0).cast(MONEY))
        .withColumn("other_tax", F.lit(0).cast(MONEY))
        .drop("amount", "quote_concept")
    )


def _service_items(services: DataFrame, s: Settings) -> DataFrame:
    currency = norm_code("currency")
    return services.select(
        _key_in_currency(currency).alias("invoice_key"),
        currency.alias("currency"),
        F.lit(SERVICE).alias("kind"),
        F.col("service_id").alias("item_id"),
        F.lit(None).cast("long").alias("parent_ticket_id"),
        "booking_id",
        F.coalesce(norm_code("concept"), F.lit(s.default_service_concept)).alias("concept"),
        F.trim("description").alias("description"),
        norm_code("supplier").alias("supplier"),
        F.lit(None).cast("string").alias("route"),
        service_amount().alias("source_amount"),
        F.lit(0).cast(MONEY).alias("vat"),
        F.when(is_set("pay_card_code"), F.lit(2)).otherwise(F.lit(1)).alias("method_id"),
        is_true("has_ticket").alias("has_parent"),
    )


def _fee_items(tickets: DataFrame, ticket_items: DataFrame, t: Tables, s: Settings, as_of: Column) -> DataFrame:
    """Fees on the invoices, and in the currency, of the tickets they belong to."""
    tariff = fees.AdminFeeTariff(
        s.fee_one_way, s.fee_return, s.fee_to_300, s.fee_to_500, s.fee_to_800, s.fee_above, global_on=s.admin_fee_on
    )
    generated = fees.generate_fees(
        tickets, t.bookings, t.booking_fees, t.flight_segments, t.client_accounts, t.fee_rules,
        t.fx_rates, as_of, tariff, s.decimals, s.truncate, s.fallback_vat_rate,
    )
    kind = F.lit(None).cast("string")
    for source, code in FEE_KINDS.items():
        kind = F.when(F.col("fee_source") == source, F.lit(code)).otherwise(kind)
    parents = ticket_items.select(F.col("item_id").alias("parent_ticket_id"), "invoice_key", "currency", "booking_id")
    lodge = resolve_lodge_card(
        tickets.select(*t.air_tickets.columns), t.bookings, t.client_accounts, s.force_lodge, s.own_fee_method
    ).select(
        F.col("ticket_id").alias("parent_ticket_id"),
        F.when(F.col("fee_method") == "TC", F.lit(2)).otherwise(F.lit(1)).alias("fee_method_id"),
    )
    generated = generated.join(lodge, "parent_ticket_id", "left").withColumn(
        "method_id",
        F.when(F.col("fee_source") == "admin_fee", F.coalesce("fee_method_id", "method_id")).otherwise(F.col("method_id")),
    )
    return generated.join(parents, "parent_ticket_id", "left").select(
        "invoice_key",
        "currency",
        kind.alias("kind"),
        F.coalesce("fee_ref", "parent_ticket_id").alias("item_id"),
        "parent_ticket_id",
        "booking_id",
        "concept",
        "description",
        F.lit(None).cast("string").alias("supplier"),
        F.lit(None).cast("string").alias("route"),
        F.col("amount").alias("source_amount"),
        "vat",
        "method_id",
        F.col("invoice_key").isNotNull().alias("has_parent"),
    )


def _ticket_lines(tickets: DataFrame, t: Tables) -> DataFrame:
    own = t.source_charges.join(tickets.select("ticket_id"), "ticket_id", "left_semi")
    lines = charges.item_charges(tickets.select(*t.air_tickets.columns), own)
    derived = charges.derive_taxes(own).filter("derived").select(
        F.col("line_id").alias("line_ref"), F.col("amount").alias("derived_amount")
    )
    parents = own.select(F.col("line_id").alias("line_ref"), F.upper(F.trim("parent_code")).alias("parent_code"))
    return (
        lines.join(derived, "line_ref", "left")
        .join(parents, "line_ref", "left")
        .select(
            item_key(F.lit(AIR), F.col("ticket_id")).alias("item_key"),
            "source",
            "line_ref",
            "code",
            "kind",
            F.coalesce("derived_amount", "amount").cast(MONEY).alias("amount"),
            F.when(F.col("kind").isin("I", "R"), F.coalesce("parent_code", F.lit("TAR"))).alias("parent_code"),
        )
    )


def _service_lines(services: DataFrame, t: Tables) -> DataFrame:
    lines = charges.service_charge_lines(services, t.source_charges, t.charge_schedule, t.client_accounts)
    return lines.select(
        item_key(F.lit(SERVICE), F.col("service_id")).alias("item_key"),
        "source", "line_ref", "code", "kind", "amount", "parent_code",
    )


def _fee_lines(fee_items: DataFrame) -> DataFrame:
    key = item_key(F.col("kind"), F.col("item_id"), F.col("parent_ticket_id"))
    return fee_items.select(
        key.alias("item_key"),
        F.inline(
            F.filter(
                F.array(
                    F.struct(F.lit("TAR").alias("code"), F.lit("C").alias("kind"), F.col("source_amount").alias("amount")),
                    F.struct(F.lit("IVA").alias("code"), F.lit("I").alias("kind"), F.col("vat").alias("amount")),
                ),
                lambda line: (line["code"] == "TAR") | (line["amount"] > 0),
            )
        ),
    ).select(
        "item_key",
        F.lit("fee").alias("source"),
        F.lit(None).cast("long").alias("line_ref"),
        "code",
        "kind",
        F.col("amount").cast(MONEY).alias("amount"),
        F.when(F.col("kind") == "I", F.lit("TAR")).alias("parent_code"),
    )


def _ticket_payments(tickets: DataFrame, t: Tables) -> DataFrame:
    # Items whose payments all have unknown methods get derived ones, so that none goes unpaid.
    known = t.source_payments.filter(method_id(F.col("method")).isNotNull())
    return payments.item_payments(tickets.select(*t.air_tickets.columns), known).select(
        item_key(F.lit(AIR), F.col("ticket_id")).alias("item_key"), "source", "payment_ref", "method_id", "amount"
    )


def _service_payments(services: DataFrame, t: Tables) -> DataFrame:
    own = t.source_payments.withColumn("method_id", method_id(F.col("method"))).filter(
        F.col("service_id").isNotNull() & F.col("method_id").isNotNull()
    )
    source = (
        own.join(services.select("service_id"), "service_id", "left_semi")
        .select(
            item_key(F.lit(SERVICE), F.col("service_id")).alias("item_key"),
            F.lit("source").alias("source"),
            F.col("payment_id").alias("payment_ref"),
            "method_id",
            F.col("amount").cast(MONEY).alias("amount"),
        )
    )
    lacking = services.join(own.select("service_id"), "service_id", "left_anti")
    pay = zero_if_null("pay_amount")
    derived = lacking.select(
        item_key(F.lit(SERVICE), F.col("service_id")).alias("item_key"),
        F.lit("derived").alias("source"),
        F.lit(1).cast("long").alias("payment_ref"),
        F.when((pay > 0) & is_set("pay_card_code"), F.lit(2)).otherwise(F.lit(1)).alias("method_id"),
        F.when(pay > 0, pay).otherwise(service_amount()).cast(MONEY).alias("amount"),
    ).filter(F.col("amount") > 0)
    return source.unionByName(derived)


def _fee_payments(fee_items: DataFrame) -> DataFrame:
    return fee_items.select(
        item_key(F.col("kind"), F.col("item_id"), F.col("parent_ticket_id")).alias("item_key"),
        F.lit("fee").alias("source"),
        F.lit(1).cast("long").alias("payment_ref"),
        "method_id",
        (F.col("source_amount") + F.col("vat")).cast(MONEY).alias("amount"),
    )


def _headers(items: DataFrame, lines: DataFrame, t: Tables, s: Settings) -> DataFrame:
    source_items = items.filter(F.col("kind").isin(AIR, SERVICE))
    firsts = source_items.groupBy("invoice_key").agg(
        F.min("booking_id").alias("booking_id"),
        F.first("currency", ignorenulls=True).alias("currency"),
        F.sum("source_amount").cast(MONEY).alias("source_total"),
    )
    item_counts = items.groupBy("invoice_key").agg(F.count(F.lit(1)).alias("items"))
    billed = (
        lines.join(items.select("item_key", "invoice_key"), "item_key")
        .groupBy("invoice_key")
        .agg(F.sum("amount").cast(MONEY).alias("billed_total"))
    )
    booking_cols = t.bookings.select(
        "booking_id",
        norm_code("client_code").alias("client_code"),
        norm_code("branch").alias("branch"),
        norm_code("implant").alias("implant"),
        norm_code("agent").alias("agent"),
        norm_code("seller").alias("seller"),
        "booked_at",
        F.upper(F.trim("pnr")).alias("pnr"),
    )
    header_bookings = t.bookings.join(firsts.select("booking_id"), "booking_id", "left_semi")
    resolved = issue.resolve_header(header_bookings, t.offices)
    agents = resolve_agent(header_bookings, t.offices, s.issuing_office_rule).withColumnRenamed("agent", "credited_agent")
    return (
        firsts.join(booking_cols, "booking_id", "left")
        .join(resolved, "booking_id", "left")
        .join(agents, "booking_id", "left")
        .withColumn("agent", F.coalesce("credited_agent", "agent"))
        .join(item_counts, "invoice_key", "left")
        .join(billed, "invoice_key", "left")
        .select(
            "invoice_key", "booking_id", "pnr", "client_code", "branch", "implant", "agent", "seller", "booked_at",
            "branch_id", "implant_id", "business_unit", "sale_type", "fx_rate",
            "currency", "source_total", F.coalesce("billed_total", F.lit(0).cast(MONEY)).alias("billed_total"),
            F.col("items").cast("long").alias("item_count"),
            F.lit(False).alias("manual"),
        )
    )


# Service concepts that only make sense next to a ticket of the same booking:
# travel insurance.
NEEDS_PARENT = ("SEG",)


def bill(
    t: Tables,
    s: Settings,
    as_of: Column,
    queue: DataFrame | None = None,
    billed_items: DataFrame | None = None,
    offices: DataFrame | None = None,
    needs_parent: tuple[str, ...] = NEEDS_PARENT,
    suppliers: DataFrame | None = None,
    checkpoint: bool = True,
    store: Store | None = None,
) -> BillingResult:
    """Bill the queued bookings of ``t`` (or of ``queue``).

    ``billed_items`` (``kind``, ``item_id``) lists items billed by earlier runs,
    which are skipped; ``offices`` may carry advanced ``last_number`` counters.
    ``suppliers`` is the supplier directory (``supplier``) that services are
    checked against, the supplier table unless given. Quote mode bills car and
    hotel services only. With a ``store``, outputs that later steps read are written
    there once and read from it; otherwise they are checkpointed.
    """

    def keep(name: str, rows: DataFrame) -> DataFrame:
        if store is not None:
            return store(name, rows)
        return _checkpoint(rows) if checkpoint else rows

    if suppliers is None:
        suppliers = t.suppliers.select(F.col("supplier_code").alias("supplier"))
    queue = t.booking_queue if queue is None else queue
    offices = t.offices if offices is None else offices
    scoped = filter_scope(queue, list(s.branches), list(s.implants))
    if not s.enabled:
        scoped = scoped.filter(F.lit(False))
    tickets = billable_tickets(t.bookings, scoped, t.air_tickets, t.flight_segments, t.client_accounts, s.enrolled_only)
    services = quote_services(t.bookings, scoped, t.booking_services) if s.quote_mode else billable_services(
        t.bookings, scoped, t.booking_services
    )
    if s.quote_mode:
        tickets = tickets.filter(F.lit(False))
    ticketed = tickets.select("booking_id", F.lit(True).alias("has_ticket")).distinct()
    services = services.join(ticketed, "booking_id", "left")
    if billed_items is not None:
        done_air = billed_items.filter(F.col("kind") == AIR).select(F.col("item_id").alias("ticket_id"))
        done_srv = billed_items.filter(F.col("kind") == SERVICE).select(F.col("item_id").alias("service_id"))
        tickets = tickets.join(done_air, "ticket_id", "left_anti")
        services = services.join(done_srv, "service_id", "left_anti")
    if checkpoint:
        tickets = _checkpoint(tickets)
        services = _checkpoint(services)

    ticket_items = _ticket_items(tickets, t, s)
    if checkpoint:
        ticket_items = _checkpoint(ticket_items)
    fee_items = _fee_items(tickets, ticket_items, t, s, as_of)
    items = ticket_items.unionByName(_service_items(services, s)).unionByName(fee_items)
    items = items.withColumn("item_key", item_key(F.col("kind"), F.col("item_id"), F.col("parent_ticket_id")))
    items = keep("items", items)
    fee_items = items.filter(F.col("kind").isin(*sorted(set(FEE_KINDS.values()))))

    lines = _ticket_lines(tickets, t).unionByName(_service_lines(services, t)).unionByName(_fee_lines(fee_items))
    lines = keep("lines", lines)
    paid = _ticket_payments(tickets, t).unionByName(_service_payments(services, t)).unionByName(_fee_payments(fee_items))
    balanced = keep("payments", payments.rebalance_payments(lines, paid, key="item_key"))

    headers = _headers(items, lines, t, s)
    if checkpoint:
        headers = _checkpoint(headers)
    numbering_office = issue.invoice_branch(items.select("invoice_key", "booking_id"), t.bookings, offices).select(
        "invoice_key", "office_id"
    )
    violations = (
        validate.header_violations(issue.check_header(headers, offices))
        .unionByName(
            issue.check_authorization(numbering_office, offices, as_of).transform(
                lambda df: validate.violation(df, "authorization_expired")
            )
        )
        .unionByName(validate.check_parent_service(items, needs_parent))
        .unionByName(validate.check_item_counts(headers, items, s.ticket_cap))
        .unionByName(validate.check_suppliers(items.filter(F.col("kind") == SERVICE), suppliers))
    )
    violations = keep("violations", violations)
    routed = validate.route_outcomes(headers, violations)
    accepted = routed.filter(F.col("status") == "accepted")
    numbered = issue.free_numbers(
        issue.number_invoices(accepted.select("invoice_key", "booking_id"), t.bookings, offices),
        offices, numbers_in_use(t.issued_invoices),
    ).select("invoice_key", "office_id", "source", "series", "number", "number_text")
    final = keep("headers", validate.reject_unnumbered(routed.join(numbered, "invoice_key", "left")))
    log = attempt_log(scoped, t, items, final, as_of)
    return BillingResult(final, items, lines, balanced, violations, log)


def attempt_log(queue: DataFrame, t: Tables, items: DataFrame, headers: DataFrame, as_of: Column) -> DataFrame:
    """One log row per billing attempt of a queued booking and invoice.

    Billed bookings log their invoice's number or rejection; queued bookings
    without billable items log the first reason.
    """
    queued = queued_bookings(t.bookings.select("booking_id", "branch", "agent"), queue)
    first_file = queue.groupBy("booking_id").agg(
        F.min(F.struct(F.col("queued_at"), F.col("file_name").isNull(), F.col("file_name"))).alias("first")
    ).select("booking_id", F.col("first.file_name").alias("file_name"))
    outcomes = items.select("booking_id", "invoice_key").distinct().join(
        headers.select("invoice_key", "status", "message", "source", "series", "number_text"), "invoice_key"
    )
    invoiced = outcomes.select(
        "booking_id",
        "invoice_key",
        F.when(
            F.col("status") == "accepted",
            F.concat(F.lit("Factura generada "), F.col("source"), F.lit("-"), F.col("series"), F.col("number_text")),
        ).otherwise(F.col("message")).alias("message"),
        (F.col("status") != "accepted").alias("error"),
    )
    unbillable = unbillable_queued_bookings(
        t.bookings, queue, t.air_tickets, t.flight_segments, t.booking_services, t.client_accounts,
        billed=items.select("booking_id").distinct(),
    ).select(
        "booking_id",
        F.lit(None).cast("string").alias("invoice_key"),
        F.concat(F.lit("Sin ítems facturables: "), F.col("reason")).alias("message"),
        F.lit(True).alias("error"),
    )
    attempts = invoiced.unionByName(unbillable)
    return (
        attempts.join(queued, "booking_id", "inner")
        .join(first_file, "booking_id", "left")
        .select(
            norm_code("branch").alias("branch"),
            as_of.alias("logged_at"),
            "booking_id",
            "invoice_key",
            "file_name",
            norm_code("agent").alias("agent"),
            "message",
            "error",
        )
    )


def settle_queue(queue: DataFrame, log: DataFrame) -> DataFrame:
    """Queue rows that stay: those of bookings without any attempt.

    An invoiced booking leaves the queue, and so does a failed one or one with
    nothing left to bill, as failures are not retried.
    """
    return queue.join(log.select("booking_id"), "booking_id", "left_anti")


def assemble_invoices(
    headers: DataFrame, items: DataFrame, lines: DataFrame, paid: DataFrame,
    segments: DataFrame, tickets: DataFrame, fields: DataFrame,
) -> DataFrame:
    """One nested document per invoice: header, custom fields, items, their charges with
    taxes, their payments, and the passenger and flight segments of each ticket.

    Taxes and withholdings nest under the item's charge line whose code is
    their parent code (the first such line); taxes without one are kept in
    ``unattached_taxes``. Each group collected is one invoice's or one item's,
    so its size is bounded by the invoice.
    """
    charge_lines = lines.filter(F.col("kind").isin("C", "D") | F.col("kind").isNull())
    tax_lines = lines.filter(F.col("kind").isin("I", "R"))
    first_charge = charge_lines.groupBy("item_key", "code").agg(F.min(F.coalesce("line_ref", F.lit(0))).alias("first_ref"))
    taxes = tax_lines.groupBy("item_key", F.col("parent_code").alias("code")).agg(
        F.array_sort(F.collect_list(F.struct("code", "kind", "amount", "line_ref"))).alias("taxes")
    ).withColumnRenamed("code", "tax_parent")
    attached = first_charge.join(
        taxes, (first_charge["item_key"] == taxes["item_key"]) & (first_charge["code"] == taxes["tax_parent"]), "inner"
    ).select(first_charge["item_key"], "code", "first_ref", "taxes")
    charges_nested = (
        charge_lines.withColumn("first_ref", F.coalesce("line_ref", F.lit(0)))
        .join(attached, ["item_key", "code", "first_ref"], "left")
        .groupBy("item_key")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("code", "kind", "amount", "line_ref", F.coalesce("taxes", F.array()).alias("taxes")))
            ).alias("charges")
        )
    )
    unattached = taxes.join(first_charge, (taxes["item_key"] == first_charge["item_key"]) & (taxes["tax_parent"] == first_charge["code"]), "left_anti")
    unattached = unattached.groupBy("item_key").agg(F.flatten(F.collect_list("taxes")).alias("unattached_taxes"))
    pays = paid.groupBy("item_key").agg(
        F.array_sort(F.collect_list(F.struct("payment_ref", "source", "method_id", "amount"))).alias("payments")
    )
    flown = segments.join(items.filter(F.col("kind") == AIR).select("booking_id"), "booking_id", "left_semi").distinct()
    flights = flown.groupBy("booking_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "departs_at", "arrives_at", "origin", "destination", "carrier", "flight", "cabin"))).alias("segments")
    ).withColumn("kind", F.lit(AIR))
    passengers = tickets.select(
        F.col("ticket_id").alias("item_id"), F.lit(AIR).alias("kind"), F.struct("first_name", "last_name").alias("passenger")
    )
    item_docs = (
        items.join(flights, ["booking_id", "kind"], "left").join(passengers, ["item_id", "kind"], "left")
        .join(charges_nested, "item_key", "left")
        .join(unattached, "item_key", "left")
        .join(pays, "item_key", "left")
    )
    item_struct = F.struct(
        F.col("item_order"), "kind", "item_id", "parent_ticket_id", "booking_id", "concept", "description", "supplier",
        "route", "source_amount",
        F.coalesce("charges", F.array()).alias("charges"),
        F.coalesce("unattached_taxes", F.array()).alias("unattached_taxes"),
        F.coalesce("payments", F.array()).alias("payments"),
        "passenger",
        F.coalesce("segments", F.array()).alias("segments"),
    )
    order = F.lit(9)
    for kind, rank in ITEM_ORDER.items():
        order = F.when(F.col("kind") == kind, F.lit(rank)).otherwise(order)
    per_invoice = item_docs.withColumn("item_order", order).groupBy("invoice_key").agg(
        F.array_sort(F.collect_list(item_struct)).alias("items")
    )
    named = fields.groupBy("invoice_key").agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields"))
    return headers.join(per_invoice, "invoice_key", "left").join(named, "invoice_key", "left")


def print_outbox(headers: DataFrame, automatic: bool = True, manual: bool = False) -> DataFrame:
    """Accepted invoices to print: automatic ones when enabled, manual ones when enabled."""
    wanted = F.lit(False)
    if automatic:
        wanted = wanted | ~is_true("manual")
    if manual:
        wanted = wanted | is_true("manual")
    return headers.filter((F.col("status") == "accepted") & wanted).select(
        "invoice_key", "source", "series", "number", F.lit(24).alias("entity_code")
    )


def einvoice_outbox(headers: DataFrame, enabled: bool = True, opted_out: DataFrame | None = None,
                    contingency_series: tuple[str, ...] = ()) -> DataFrame:
    """Electronic-invoice requests of accepted invoices, plus a contingency row for contingency series."""
    if not enabled:
        return headers.filter(F.lit(False)).select("invoice_key", F.lit(None).cast("string").alias("request"))
    accepted = headers.filter(F.col("status") == "accepted")
    if opted_out is not None:
        accepted = accepted.join(opted_out.select("client_code"), "client_code", "left_anti")
    contingency = F.col("series").isin(*contingency_series) if contingency_series else F.lit(False)
    requests = F.when(contingency, F.array(F.lit("contingency"), F.lit("request"))).otherwise(F.array(F.lit("request")))
    return accepted.select("invoice_key", "source", "series", "number", F.explode(requests).alias("request"))


def invoice_response(headers: DataFrame, offices: DataFrame, as_of: Column) -> DataFrame:
    """Result message of each created invoice, with an authorisation-expiry warning.

    The warning appears when the governing office warns (``warn_days`` > 0)
    and its authorisation expires within that many days.
    """
    auth = issue.resolve_authorization(offices).join(
        offices.select(F.col("office_id").alias("auth_office_id"), "auth_expires_at", "warn_days"), "auth_office_id", "left"
    )
    joined = headers.join(auth.select("office_id", "auth_expires_at", "warn_days"), "office_id", "left")
    days_left = F.datediff(F.to_date("auth_expires_at"), F.to_date(as_of))
    warn = (F.col("warn_days") > 0) & (days_left <= F.col("warn_days"))
    number = F.concat_ws("", F.concat_ws("-", "source", "series"), F.col("number_text"))
    message = F.when(
        F.col("status") == "accepted",
        F.concat_ws(
            " ",
            F.concat(F.lit("Factura "), number, F.lit(" creada")),
            F.when(warn, F.concat(F.lit("(la resolución vence en "), days_left.cast("string"), F.lit(" días)"))),
        ),
    ).otherwise(F.col("message"))
    return joined.select(
        "invoice_key", "status", number.alias("document"), message.alias("response"),
        F.coalesce(warn, F.lit(False)).alias("expiry_warning"),
    )


def normalize_header(headers: DataFrame, clients: DataFrame, accounting_date: Column, default_type: str = "FA") -> DataFrame:
    """Zero keys become null, a blank invoice type the default, due date the accounting date.

    Automatic invoices inherit the client's electronic-attachment choice
    (here: clients that have not opted out of automatic billing).
    """
    attach = clients.select(norm_code("client_code").alias("client_code"), (~is_true("opted_out")).alias("attach"))

    def zero_null(c: str) -> Column:
        return F.when(F.col(c) == 0, F.lit(None)).otherwise(F.col(c))

    joined = headers.join(attach, "client_code", "left")
    invoice_kind = F.col("invoice_type") if "invoice_type" in headers.columns else F.lit(None).cast("string")
    return joined.select(
        *[c for c in headers.columns if c not in ("branch_id", "implant_id", "invoice_type")],
        zero_null("branch_id").alias("branch_id"),
        zero_null("implant_id").alias("implant_id"),
        F.coalesce(norm_text(invoice_kind), F.lit(default_type)).alias("invoice_type"),
        F.when(~is_true("manual"), is_true("attach")).otherwise(F.lit(False)).alias("attach_document"),
        F.to_date(accounting_date).alias("due_date"),
    )


def fiscal_number(headers: DataFrame, clients: DataFrame, enabled: bool = True, prefix: str | None = None,
                  exempt: DataFrame | None = None) -> DataFrame:
    """Fiscal receipt number of accepted invoices of non-exempt clients.

    With a ``prefix`` the number is its first 7 characters plus the invoice
    number; otherwise the client's fiscal category is a series of its own, counted
    from 1 in the order of invoice keys.
    """
    accepted = headers.filter((F.col("status") == "accepted") & F.lit(enabled))
    categories = clients.select(
        norm_code("client_code").alias("client_code"),
        norm_code("fiscal_category").alias("fiscal_category"),
        is_true("vat_exempt").alias("vat_exempt"),
    )
    joined = accepted.join(categories, "client_code", "left").filter(~is_true("vat_exempt"))
    if exempt is not None:
        joined = joined.join(exempt.select("client_code"), "client_code", "left_anti")
    if prefix is not None:
        return joined.select("invoice_key", F.concat(F.lit(prefix[:7]), F.col("number_text")).alias("fiscal_number"))
    series = joined.select("invoice_key", F.coalesce("fiscal_category", F.lit("B01")).alias("fiscal_series"))
    counted = rank_within_ranges(series, ["fiscal_series"], ["invoice_key"], "place")
    return counted.select(
        "invoice_key", F.concat_ws("-", "fiscal_series", F.lpad(F.col("place").cast("string"), 8, "0")).alias("fiscal_number")
    )


def quote_status(quotes: DataFrame, billed: DataFrame) -> DataFrame:
    """State of each quote: 3 settled, or 2 partly settled.

    ``quotes`` has ``quote_id``, ``total``, ``services`` and ``closable``;
    ``billed`` has ``quote_id``, ``billed_amount`` and ``billed_services``.
    Partly settled when the total exceeds what was billed, or when several
    services exist and not all were billed; closable group quotes are settled.
    """
    joined = quotes.join(billed, "quote_id", "left")
    amount = F.coalesce("billed_amount", F.lit(0).cast(MONEY))
    count = F.coalesce("billed_services", F.lit(0))
    partial = (F.col("total") > amount) | ((F.col("services") > 1) & (count < F.col("services")))
    state = F.when(is_true("closable"), F.lit(3)).when(partial, F.lit(2)).otherwise(F.lit(3))
    return joined.select("quote_id", "total", amount.alias("billed_amount"), state.alias("state"))


def office_billing_summary(headers: DataFrame) -> DataFrame:
    """Per numbering office, booking day and currency: invoices attempted, accepted and rejected, and amounts billed."""
    accepted = F.col("status") == "accepted"
    return headers.groupBy("office_id", F.to_date("booked_at").alias("booked_on"), "currency").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(~accepted).alias("rejected"),
        F.sum(F.when(accepted, F.col("billed_total"))).cast(MONEY).alias("billed_total"),
        F.sum(F.when(accepted, F.col("source_total"))).cast(MONEY).alias("source_total"),
    )
