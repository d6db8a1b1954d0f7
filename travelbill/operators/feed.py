"""The billable-item feed: which tickets and services of queued bookings can be billed.

Every function takes DataFrames with the declared table schemas and returns a
DataFrame. Joins on ``booking_id`` share one hash partitioning, so a chain of
them shuffles each large input once; joins against client and office master
data are left to adaptive execution, which broadcasts them when they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from travelbill.functions.codes import (
    first_present,
    is_blank,
    is_set,
    is_true,
    norm_code,
    norm_text,
    normalize_kind,
    not_true,
)
from travelbill.functions.money import zero_if_null
from travelbill.sources.schema import MONEY

AIR = "AIRE"
SERVICE = "SRV"
HOTEL = "HOTEL"
CAR = "AUTO"
SERVICE_KEY_SUFFIX = "-C"
ROUTE_LENGTH = 63


# ---------------------------------------------------------------- bookings


def queued_bookings(bookings: DataFrame, queue: DataFrame) -> DataFrame:
    """Bookings named by at least one queue row; queue rows of absent bookings are ignored."""
    return bookings.join(queue.select("booking_id"), "booking_id", "left_semi")


def invoice_locator(pnr: Column | str) -> Column:
    """Invoice key of a booking's tickets: its record locator, trimmed and upper-cased."""
    column = F.col(pnr) if isinstance(pnr, str) else pnr
    return F.upper(F.trim(column))


def client_master(clients: DataFrame) -> DataFrame:
    """Client master keyed by normalised code (``client_key``), one row per key."""
    keyed = clients.withColumn("client_key", norm_code("client_code")).filter(
        F.col("client_key").isNotNull()
    )
    window = Window.partitionBy("client_key").orderBy("client_code")
    return (
        keyed.withColumn("_pick", F.row_number().over(window))
        .filter(F.col("_pick") == 1)
        .drop("_pick")
    )


def allowed_bookings(
    bookings: DataFrame, clients: DataFrame, enrolled_only: bool = False
) -> DataFrame:
    """Bookings whose client may be billed automatically.

    A client that opted out blocks its bookings; unknown and unset clients pass,
    unless ``enrolled_only``, which lets through only known enrolled clients.
    """
    keyed = bookings.withColumn("client_key", norm_code("client_code"))
    master = clients.select(norm_code("client_code").alias("client_key"), "opted_out", "enrolled")
    if enrolled_only:
        allowed = master.filter(is_true("enrolled") & not_true("opted_out")).select("client_key")
        return keyed.join(allowed, "client_key", "left_semi")
    blocked = master.filter(is_true("opted_out")).select("client_key")
    return keyed.join(blocked, "client_key", "left_anti")


def require_itinerary(items: DataFrame, segments: DataFrame) -> DataFrame:
    """Rows whose booking has at least one flight segment (repeats do not repeat rows)."""
    return items.join(segments.select("booking_id"), "booking_id", "left_semi")


# ---------------------------------------------------------------- amounts


def ticket_amounts(tickets: DataFrame) -> DataFrame:
    """Adds ``airport_tax0``, ``fuel0``, ``other_net`` and ``source_amount`` to tickets.

    Nulls count 0. Reservation systems report other taxes including airport tax
    and fuel; when all three are non-negative the other taxes are reduced by
    both, so that ``source_amount = fare + vat + airport tax + fuel + other``
    counts each once.
    """
    airport = zero_if_null("airport_tax")
    fuel = zero_if_null("fuel")
    other = zero_if_null("other_tax")
    other_net = F.when(
        (airport >= 0) & (fuel >= 0) & (other >= 0), other - fuel - airport
    ).otherwise(other)
    return (
        tickets.withColumn("airport_tax0", airport)
        .withColumn("fuel0", fuel)
        .withColumn("other_net", other_net.cast(MONEY))
        .withColumn(
            "source_amount",
            (
                zero_if_null("fare")
                + zero_if_null("vat")
                + F.col("airport_tax0")
                + F.col("fuel0")
                + F.col("other_net")
            ).cast(MONEY),
        )
    )


def service_amount() -> Column:
    """fare + vat + other tax of a service, nulls 0."""
    return (zero_if_null("fare") + zero_if_null("vat") + zero_if_null("other_tax")).cast(MONEY)


# ---------------------------------------------------------------- items


def billable_tickets(
    bookings: DataFrame,
    queue: DataFrame | None,
    tickets: DataFrame,
    segments: DataFrame,
    clients: DataFrame,
    enrolled_only: bool = False,
) -> DataFrame:
    """Billable tickets of queued bookings, with booking fields and amounts.

    A ticket is billable when it is neither used nor void, its client did not
    opt out of automatic billing and its booking has a flight segment.
    Returns the ticket columns plus ``pnr``, ``invoice_key``, ``client_key``,
    ``gds``, ``booking_nationality`` and the amount columns of
    :func:`ticket_amounts`. Without a ``queue`` every booking counts as queued
    (the streaming jobs apply the queue themselves).
    """
    booking_cols = bookings.select(
        "booking_id",
        "pnr",
        "client_code",
        "gds",
        F.col("nationality").alias("booking_nationality"),
    )
    scoped = booking_cols if queue is None else queued_bookings(booking_cols, queue)
    eligible = require_itinerary(
        allowed_bookings(scoped, clients, enrolled_only), segments
    ).withColumn("invoice_key", invoice_locator("pnr"))
    live = tickets.filter(not_true("used") & not_true("void"))
    return ticket_amounts(live.join(eligible.drop("client_code"), "booking_id", "inner"))


def billable_services(bookings: DataFrame, queue: DataFrame, services: DataFrame) -> DataFrame:
    """Invoice-mode services (kind ``SRV``) of queued bookings, neither used nor void."""
    booking_cols = bookings.select(
        "booking_id", "pnr", "client_code", F.col("nationality").alias("booking_nationality")
    )
    live = services.filter(
        (normalize_kind("kind") == SERVICE) & not_true("used") & not_true("void")
    )
    return live.join(queued_bookings(booking_cols, queue), "booking_id", "inner").withColumn(
        "invoice_key", F.concat(invoice_locator("pnr"), F.lit(SERVICE_KEY_SUFFIX))
    )


def billable_item_feed(
    bookings: DataFrame,
    queue: DataFrame,
    tickets: DataFrame,
    segments: DataFrame,
    services: DataFrame,
    clients: DataFrame,
) -> DataFrame:
    """Every invoice-mode billable item with its invoice key and source amount.

    Tickets are keyed by their booking's locator; services by the locator plus
    ``-C``, so they form a separate invoice. Nationality: the ticket's booking's;
    the service's own, else its booking's, else domestic (1).
    """
    air = billable_tickets(bookings, queue, tickets, segments, clients).select(
        F.col("ticket_id").alias("item_id"),
        F.lit(AIR).alias("kind"),
        "booking_id",
        "invoice_key",
        F.col("client_key").alias("client_code"),
        F.col("booking_nationality").alias("nationality"),
        "source_amount",
    )
    srv = billable_services(bookings, queue, services).select(
        F.col("service_id").alias("item_id"),
        F.lit(SERVICE).alias("kind"),
        "booking_id",
        "invoice_key",
        norm_code("client_code").alias("client_code"),
        F.coalesce("nationality", "booking_nationality", F.lit(1)).alias("nationality"),
        service_amount().alias("source_amount"),
    )
    return air.unionByName(srv)


def filter_billable(
    tickets: DataFrame,
    services: DataFrame,
    bookings: DataFrame,
    clients: DataFrame,
    enrolled_only: bool = False,
) -> DataFrame:
    """Tickets and services that may be billed: not used, not void, client allowed.

    Tickets of clients that opted out never pass. ``enrolled_only`` keeps only
    items of enrolled clients, services among them whether opted out or not.
    """
    allowed = allowed_bookings(bookings.select("booking_id", "client_code"), clients, enrolled_only)
    live_tickets = tickets.filter(not_true("used") & not_true("void"))
    if enrolled_only:
        live_tickets = live_tickets.join(allowed.select("booking_id"), "booking_id", "left_semi")
    else:
        blocked = bookings.select("booking_id").join(allowed.select("booking_id"), "booking_id", "left_anti")
        live_tickets = live_tickets.join(blocked, "booking_id", "left_anti")
    air = live_tickets.select(F.lit(AIR).alias("kind"), F.col("ticket_id").alias("item_id"), "booking_id")
    srv = services.filter(not_true("used") & not_true("void"))
    if enrolled_only:
        enrolled = clients.filter(is_true("enrolled")).select(norm_code("client_code").alias("client_key"))
        keyed = bookings.select("booking_id", norm_code("client_code").alias("client_key"))
        srv = srv.join(keyed.join(enrolled, "client_key", "left_semi").select("booking_id"), "booking_id", "left_semi")
    srv = srv.select(F.lit(SERVICE).alias("kind"), F.col("service_id").alias("item_id"), "booking_id")
    return air.unionByName(srv)


def filter_scope(
    queue: DataFrame, branches: list[str] | None = None, implants: list[str] | None = None
) -> DataFrame:
    """Queue rows of the listed branches and implants; an empty list keeps all.

    A null, blank or ``'0'`` implant counts as ``'0'``, so listing ``'0'``
    selects queue rows without an implant.
    """
    kept = queue
    branch_codes = sorted({b.strip().upper() for b in branches or []})
    implant_codes = sorted({i.strip().upper() or "0" for i in implants or []})
    if branch_codes:
        kept = kept.filter(F.upper(F.trim("branch")).isin(*branch_codes))
    if implant_codes:
        kept = kept.filter(F.coalesce(norm_code("implant"), F.lit("0")).isin(*implant_codes))
    return kept


def take_batch(queue: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` lowest distinct booking ids of the queue (a top-n report)."""
    return queue.select("booking_id").distinct().orderBy("booking_id").limit(n)


def gate_gds_services(services: DataFrame, bookings: DataFrame, enabled_gds=(1, 2)) -> DataFrame:
    """Services of bookings whose reservation system bills services automatically."""
    enabled = sorted(set(enabled_gds))
    joined = services.join(bookings.select("booking_id", "gds"), "booking_id", "inner")
    if not enabled:
        return joined.filter(F.lit(False))
    return joined.filter(F.col("gds").isin(*enabled))


# ---------------------------------------------------------------- item builders


def segment_route(segments: DataFrame) -> DataFrame:
    """Route of each booking's segments: first origin, then each destination in order.

    Exact repeated segment rows collapse; order is seq, then departure time.
    The segments of one booking are few, so collecting them per booking is
    bounded.
    """
    legs = segments.select(
        "booking_id", "seq", "departs_at", "origin", "destination", "cabin", "arrives_at",
        "carrier", "flight", "fare_basis", "amount", "co2_kg",
    ).distinct()
    ordered = legs.groupBy("booking_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "seq",
                    "departs_at",
                    F.upper(F.trim("origin")).alias("origin"),
                    F.upper(F.trim("destination")).alias("destination"),
                )
            )
        ).alias("legs")
    )
    return ordered.select(
        "booking_id",
        F.concat_ws(
            "-",
            F.try_element_at("legs", F.lit(1))["origin"],
            F.array_join(F.transform("legs", lambda leg: leg["destination"]), "-"),
        ).alias("route"),
    )


def describe_tickets(billable: DataFrame, bookings: DataFrame, tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Billable tickets with their item description and route.

    Route: the booking's for GDS 2; else the ticket's own when set and the
    booking has several tickets; else the route of the booking's segments.
    Cut to 63 characters.
    """
    wanted = billable.select("booking_id").distinct()
    per_booking = (
        tickets.join(wanted, "booking_id", "left_semi")
        .groupBy("booking_id")
        .agg(F.count(F.lit(1)).alias("booking_tickets"))
    )
    routes = segment_route(segments.join(wanted, "booking_id", "left_semi"))
    with_route = (
        billable.join(bookings.select("booking_id", F.col("route").alias("booking_route")), "booking_id")
        .join(per_booking, "booking_id")
        .join(routes.withColumnRenamed("route", "segment_route"), "booking_id", "left")
    )
    route = (
        F.when(F.col("gds") == 2, F.col("booking_route"))
        .when(~is_blank("route") & (F.col("booking_tickets") > 1), F.col("route"))
        .otherwise(F.col("segment_route"))
    )
    description = F.concat(
        F.lit("Tkt "), F.trim("number"), F.lit(" - "), F.trim("last_name"), F.lit(" "), F.trim("first_name")
    )
    return with_route.withColumn("description", description).withColumn(
        "item_route", F.substring(route, 1, ROUTE_LENGTH)
    )


def air_items(
    bookings: DataFrame,
    queue: DataFrame,
    tickets: DataFrame,
    segments: DataFrame,
    clients: DataFrame,
) -> DataFrame:
    """Ticket items with description, concept (nationality) and route."""
    billable = billable_tickets(bookings, queue, tickets, segments, clients)
    return describe_tickets(billable, bookings, tickets, segments).select(
        "ticket_id",
        "booking_id",
        "description",
        F.col("booking_nationality").alias("concept"),
        F.col("item_route").alias("route"),
    )


def car_items(bookings: DataFrame, queue: DataFrame, services: DataFrame) -> DataFrame:
    """Quote-mode car-rental items: ``Desde <city> hasta <drop-off day>``."""
    cars = services.filter(
        (normalize_kind("kind") == CAR)
        & F.col("car").isNotNull()
        & not_true("used")
        & not_true("void")
    )
    return cars.join(
        queued_bookings(bookings.select("booking_id", "pnr"), queue), "booking_id"
    ).select(
        "service_id",
        "booking_id",
        F.concat(invoice_locator("pnr"), F.lit(SERVICE_KEY_SUFFIX)).alias("invoice_key"),
        F.concat(
            F.lit("Desde "), F.col("car.city"), F.lit(" hasta "),
            F.date_format("car.dropoff_at", "yyyy-MM-dd"),
        ).alias("description"),
        norm_text(F.upper("supplier")).alias("supplier"),
        F.col("car.rate").cast(MONEY).alias("amount"),
    )


def hotel_items(bookings: DataFrame, queue: DataFrame, services: DataFrame) -> DataFrame:
    """Quote-mode hotel items with nights, a rooms label and the supplier.

    Nights come from the stay, else the days between check-in and check-out;
    the supplier falls back to the hotel's own code.
    """
    hotels = services.filter(
        (normalize_kind("kind") == HOTEL)
        & F.col("hotel").isNotNull()
        & not_true("used")
        & not_true("void")
    )
    nights = F.coalesce(
        F.col("hotel.nights"),
        F.datediff(F.to_date("hotel.checkout"), F.to_date("hotel.checkin")),
    ).cast("int")
    return hotels.join(
        queued_bookings(bookings.select("booking_id", "pnr"), queue), "booking_id"
    ).select(
        "service_id",
        "booking_id",
        F.concat(invoice_locator("pnr"), F.lit(SERVICE_KEY_SUFFIX)).alias("invoice_key"),
        nights.alias("nights"),
        F.concat(
            nights.cast("string"), F.lit(" noche(s), "), F.col("hotel.rooms").cast("string"),
            F.lit(" hab."),
        ).alias("label"),
        norm_text(F.upper(first_present("supplier", "hotel.hotel_code"))).alias("supplier"),
        F.col("hotel.rate").cast(MONEY).alias("amount"),
    )


def service_items(
    bookings: DataFrame,
    queue: DataFrame,
    services: DataFrame,
    as_of: Column,
    default_concept: str = "ASI",
) -> DataFrame:
    """Invoice-mode service items with stay dates (default ``as_of``) and concept."""
    return billable_services(bookings, queue, services).select(
        "service_id",
        "booking_id",
        "invoice_key",
        F.coalesce(norm_code("concept"), F.lit(default_concept)).alias("concept"),
        F.coalesce(F.col("hotel.checkin"), as_of).alias("checkin"),
        F.coalesce(F.col("hotel.checkout"), as_of).alias("checkout"),
        service_amount().alias("amount"),
    )


# ---------------------------------------------------------------- enrichment


def match_client(bookings: DataFrame, clients: DataFrame) -> DataFrame:
    """Client of each booking: by code, else by tax id (check digit dropped).

    Code beats tax id; among masters sharing a tax id the lowest code wins.
    Each booking appears once.
    """
    master = client_master(clients)
    by_code = master.select(F.col("client_key").alias("code_match"))
    tax_key = F.trim(F.regexp_replace(F.trim("tax_id"), r"-[^-]*$", ""))
    by_tax = (
        master.select(tax_key.alias("tax_key"), "client_key")
        .filter(F.col("tax_key") != "")
        .groupBy("tax_key")
        .agg(F.min("client_key").alias("tax_match"))
    )
    keyed = bookings.select(
        "booking_id",
        norm_code("client_code").alias("code_key"),
        norm_text("client_tax_id").alias("tax_key"),
    )
    matched = keyed.join(by_code, keyed["code_key"] == by_code["code_match"], "left").join(
        by_tax, "tax_key", "left"
    )
    return matched.select(
        "booking_id",
        F.coalesce("code_match", "tax_match").alias("client_code"),
        F.when(F.col("code_match").isNotNull(), F.lit("code"))
        .when(F.col("tax_match").isNotNull(), F.lit("tax_id"))
        .alias("matched_by"),
    )


CONTACT_FIELDS = (
    ("client_name", "name"),
    ("address", "address"),
    ("city", "city"),
    ("phone", "phone"),
    ("email", "email"),
)


def fill_client_contact(bookings: DataFrame, clients: DataFrame) -> DataFrame:
    """Blank booking contact fields filled from the client master, else ``''``."""
    master = client_master(clients).select(
        "client_key", *[F.col(m).alias(f"_m_{m}") for _, m in CONTACT_FIELDS]
    )
    keyed = bookings.withColumn("client_key", norm_code("client_code"))
    joined = keyed.join(master, "client_key", "left")
    return joined.select(
        "booking_id",
        *[
            F.when(F.trim(b) != "", F.col(b))
            .otherwise(F.coalesce(F.col(f"_m_{m}"), F.lit("")))
            .alias(b)
            for b, m in CONTACT_FIELDS
        ],
    )


def branch_offices(offices: DataFrame) -> DataFrame:
    """Offices of level branch keyed by normalised code."""
    return offices.filter(F.lower(F.trim("level")) == "branch").withColumn(
        "office_key", norm_code("code")
    )


def implant_offices(offices: DataFrame) -> DataFrame:
    """Offices of level implant keyed by normalised code."""
    return offices.filter(F.lower(F.trim("level")) == "implant").withColumn(
        "office_key", norm_code("code")
    )


def resolve_agent(
    bookings: DataFrame, offices: DataFrame, issuing_office_rule: bool = False
) -> DataFrame:
    """Ticketing agent credited on each booking's items.

    First of: the branch's fixed agent; the booking's seller when the branch
    credits sellers; with ``issuing_office_rule``, the seller when the booking
    was issued by another office that is not an implant; the booking's agent.
    """
    branches = branch_offices(offices).select(
        F.col("office_key").alias("branch_key"),
        norm_code("fixed_agent").alias("fixed_agent"),
        is_true("use_seller").alias("use_seller"),
    )
    implant_codes = implant_offices(offices).select(F.col("office_key").alias("issuing_key"))
    keyed = bookings.select(
        "booking_id",
        norm_code("branch").alias("branch_key"),
        norm_code("seller").alias("seller_key"),
        norm_code("agent").alias("agent_key"),
        norm_code("office").alias("office_key"),
        norm_code("issuing_office").alias("issuing_key"),
    )
    joined = keyed.join(branches, "branch_key", "left")
    choices = [
        F.col("fixed_agent"),
        F.when(F.col("use_seller"), F.col("seller_key")),
    ]
    if issuing_office_rule:
        foreign_issuer = joined.join(implant_codes, "issuing_key", "left_anti").select(
            "booking_id", F.lit(True).alias("issuer_not_implant")
        )
        joined = joined.join(foreign_issuer, "booking_id", "left")
        choices.append(
            F.when(
                F.col("issuing_key").isNotNull()
                & ~F.col("issuing_key").eqNullSafe(F.col("office_key"))
                & is_true("issuer_not_implant"),
                F.col("seller_key"),
            )
        )
    choices.append(F.col("agent_key"))
    return joined.select("booking_id", F.coalesce(*choices).alias("agent"))


def resolve_nationality(
    tickets: DataFrame,
    services: DataFrame,
    bookings: DataFrame,
    use_own: bool = False,
    emd_override: bool = False,
    emd_airlines: list[str] | None = None,
    emd_value: int = 2,
) -> DataFrame:
    """Domestic (1) or international (2) for every ticket and service.

    Tickets take their booking's nationality unless ``use_own`` lets their own
    win, or ``emd_override`` forces ``emd_value`` on miscellaneous documents
    (EMD) of the listed airlines: on GDS 2 a ticket with a penalty, on GDS 1 one
    of document type EMD. Services: own, booking's, else 1.
    """
    booking_cols = bookings.select(
        "booking_id", "gds", F.col("nationality").alias("booking_nationality")
    )
    air = tickets.join(booking_cols, "booking_id", "left")
    choice = F.col("booking_nationality")
    airlines = sorted({a.strip().upper() for a in emd_airlines or [] if a.strip()})
    if emd_override and airlines:
        is_emd = ((F.col("gds") == 2) & ~is_blank("penalty")) | (
            (F.col("gds") == 1) & (norm_code("doc_type") == "EMD")
        )
        choice = F.when(norm_code("airline").isin(*airlines) & is_emd, F.lit(emd_value)).otherwise(
            choice
        )
    if use_own:
        choice = F.coalesce(F.col("nationality"), choice)
    air_out = air.select(
        F.lit(AIR).alias("kind"), F.col("ticket_id").alias("item_id"), choice.cast("int").alias("nationality")
    )
    srv_out = services.join(booking_cols, "booking_id", "left").select(
        F.lit(SERVICE).alias("kind"),
        F.col("service_id").alias("item_id"),
        F.coalesce("nationality", "booking_nationality", F.lit(1)).cast("int").alias("nationality"),
    )
    return air_out.unionByName(srv_out)


def normalize_ticket_amounts(tickets: DataFrame, bookings: DataFrame, clients: DataFrame) -> DataFrame:
    """Ticket amounts as billing uses them.

    Other taxes lose fuel and airport tax (see :func:`ticket_amounts`); a
    VAT-exempt client's fee absorbs the fee VAT; GDS 1 counts conjunction
    tickets one too many; a partial share p in (0, 100) is stored as its
    complement.
    """
    exempt = client_master(clients).filter(is_true("vat_exempt")).select(
        "client_key", F.lit(True).alias("exempt")
    )
    booking_cols = bookings.select(
        "booking_id", "gds", norm_code("client_code").alias("client_key")
    ).join(exempt, "client_key", "left")
    joined = ticket_amounts(tickets).join(booking_cols, "booking_id", "left")
    fee = zero_if_null("fee")
    fee_vat = zero_if_null("fee_vat")
    exempt_flag = is_true("exempt")
    partial = F.col("partial_pct")
    return joined.select(
        "ticket_id",
        F.col("airport_tax0").alias("airport_tax"),
        F.col("fuel0").alias("fuel"),
        F.col("other_net").alias("other_tax"),
        F.when(exempt_flag, fee + fee_vat).otherwise(fee).cast(MONEY).alias("fee"),
        F.when(exempt_flag, F.lit(0)).otherwise(fee_vat).cast(MONEY).alias("fee_vat"),
        F.when((F.col("gds") == 1) & (F.col("conjunctions") > 0), F.col("conjunctions") - 1)
        .otherwise(F.col("conjunctions"))
        .cast("int")
        .alias("conjunctions"),
        F.when((partial > 0) & (partial < 100), F.lit(100) - partial)
        .otherwise(partial)
        .cast(MONEY)
        .alias("partial_pct"),
    )


def classify_items(
    tickets: DataFrame,
    services: DataFrame,
    bookings: DataFrame,
    segments: DataFrame,
    as_of: Column,
    bsp_only: bool = False,
) -> DataFrame:
    """Transaction type, payment method, tour code and travel date of each item.

    Tickets are BSP transactions (type ``'1'``) when ``bsp_only`` or the
    booking's type is A or B; the method is card (2) when the first payment
    slot names a card, else cash (1); the travel date is the first segment's
    departure, else ``as_of``.
    """
    booking_cols = bookings.select(
        "booking_id",
        norm_code("transaction_type").alias("booking_type"),
        norm_code("tour_code").alias("tour_code"),
    )
    first_departure = segments.groupBy("booking_id").agg(
        F.min_by("departs_at", F.struct("seq", "departs_at")).alias("first_departure")
    )
    air_type = (
        F.lit("1")
        if bsp_only
        else F.when(F.col("booking_type").isin("A", "B"), F.lit("1")).otherwise(F.col("booking_type"))
    )
    air = (
        tickets.join(booking_cols, "booking_id", "left")
        .join(first_departure, "booking_id", "left")
        .select(
            F.lit(AIR).alias("kind"),
            F.col("ticket_id").alias("item_id"),
            air_type.alias("transaction_type"),
            F.when(is_set("pay1_card_code"), F.lit(2)).otherwise(F.lit(1)).alias("method_id"),
            "tour_code",
            F.coalesce("first_departure", as_of).alias("depart_at"),
        )
    )
    srv = services.join(booking_cols, "booking_id", "left").select(
        F.lit(SERVICE).alias("kind"),
        F.col("service_id").alias("item_id"),
        F.col("booking_type").alias("transaction_type"),
        F.when(is_set("pay_card_code"), F.lit(2)).otherwise(F.lit(1)).alias("method_id"),
        "tour_code",
        as_of.alias("depart_at"),
    )
    return air.unionByName(srv)


def unbillable_queued_bookings(
    bookings: DataFrame,
    queue: DataFrame,
    tickets: DataFrame,
    segments: DataFrame,
    services: DataFrame,
    clients: DataFrame,
    billed: DataFrame | None = None,
) -> DataFrame:
    """Queued bookings that yield no billable item, with the first reason that holds.

    Reasons, in order: ``no_items`` (no ticket and no invoice-mode service),
    ``used_or_void`` (all of them used or void), ``client_opted_out``, and
    ``no_segments`` (tickets without any flight segment). ``billed`` names the
    bookings that did yield items, when the caller already knows them.
    """
    if billed is None:
        billed = billable_item_feed(bookings, queue, tickets, segments, services, clients).select("booking_id")
    queued = queued_bookings(bookings.select("booking_id", "client_code"), queue).join(
        billed.select("booking_id"), "booking_id", "left_anti"
    )
    tickets = tickets.join(queued.select("booking_id"), "booking_id", "left_semi")
    services = services.join(queued.select("booking_id"), "booking_id", "left_semi")
    ticket_stats = tickets.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.count_if(not_true("used") & not_true("void")).alias("live_tickets"),
    )
    service_stats = (
        services.filter(normalize_kind("kind") == SERVICE)
        .groupBy("booking_id")
        .agg(
            F.count(F.lit(1)).alias("n_services"),
            F.count_if(not_true("used") & not_true("void")).alias("live_services"),
        )
    )
    opted_out = clients.filter(is_true("opted_out")).select(
        norm_code("client_code").alias("client_key"), F.lit(True).alias("opted_out")
    ).distinct()
    candidates = (
        queued.join(ticket_stats, "booking_id", "left")
        .join(service_stats, "booking_id", "left")
        .withColumn("client_key", norm_code("client_code"))
        .join(opted_out, "client_key", "left")
    )
    n_tickets = F.coalesce("n_tickets", F.lit(0))
    n_services = F.coalesce("n_services", F.lit(0))
    live = F.coalesce("live_tickets", F.lit(0)) + F.coalesce("live_services", F.lit(0))
    reason = (
        F.when((n_tickets == 0) & (n_services == 0), F.lit("no_items"))
        .when(live == 0, F.lit("used_or_void"))
        .when(is_true("opted_out"), F.lit("client_opted_out"))
        .otherwise(F.lit("no_segments"))
    )
    return candidates.select("booking_id", reason.alias("reason"))


def resolve_lodge_card(
    tickets: DataFrame, bookings: DataFrame, clients: DataFrame, force_lodge: bool = False, own_fee_method: bool = False
) -> DataFrame:
    """Payment card of each ticket's agency fee: its own, or the client's corporate lodge card.

    The lodge card is used when the client has one and either ``force_lodge``
    holds or the ticket was paid with that card; ``own_fee_method`` always
    keeps the fee's own method and card.
    """
    with_fee = tickets.filter(F.col("fee").isNotNull())
    own = (norm_code("fee_method"), norm_code("fee_card_code"), norm_text("fee_card_number"))
    if own_fee_method:
        return with_fee.select(
            "ticket_id", own[0].alias("fee_method"), own[1].alias("card_code"), own[2].alias("card_number")
        )
    lodge = client_master(clients).select(
        "client_key", norm_code("lodge_card_code").alias("lodge_code"), norm_text("lodge_card_number").alias("lodge_number")
    )
    keyed = with_fee.join(
        bookings.select("booking_id", norm_code("client_code").alias("client_key")), "booking_id", "left"
    ).join(lodge, "client_key", "left")
    use_lodge = F.col("lodge_code").isNotNull() & (
        F.lit(force_lodge) | F.coalesce(norm_code("pay1_card_code") == F.col("lodge_code"), F.lit(False))
    )
    return keyed.select(
        "ticket_id",
        F.when(use_lodge, F.lit("TC")).otherwise(own[0]).alias("fee_method"),
        F.when(use_lodge, F.col("lodge_code")).otherwise(own[1]).alias("card_code"),
        F.when(use_lodge, F.col("lodge_number")).otherwise(own[2]).alias("card_number"),
    )


def apply_card_authorizations(
    tickets: DataFrame, authorizations: DataFrame, clients: DataFrame, bookings: DataFrame, prefer_gateway: bool = False
) -> DataFrame:
    """Card fields of each ticket's first payment after gateway authorisations.

    ``authorizations`` has ``ticket_id``, ``card_number``, ``approval``,
    ``voucher``, ``instalments`` and ``reversed``. A present authorisation
    replaces the card number, and its approval, voucher and instalments when
    set (always with ``prefer_gateway``). Before that, a lodge card that lacks
    approval or voucher takes the ticket number as both. An unreversed approval
    puts the agency fee on card (``TC``).
    """
    per_ticket = authorizations.groupBy("ticket_id").agg(
        F.min_by(F.struct("card_number", "approval", "voucher", "instalments", "reversed"), "approval").alias("auth")
    )
    lodge_codes = client_master(clients).select("client_key", norm_code("lodge_card_code").alias("lodge_code"))
    keyed = (
        tickets.join(bookings.select("booking_id", norm_code("client_code").alias("client_key")), "booking_id", "left")
        .join(lodge_codes, "client_key", "left")
        .join(per_ticket, "ticket_id", "left")
    )
    is_lodge = F.col("lodge_code").isNotNull() & F.coalesce(norm_code("pay1_card_code") == F.col("lodge_code"), F.lit(False))
    lacks = is_blank("pay1_approval") | is_blank("pay1_voucher")
    approval = F.when(is_lodge & lacks, F.trim("number")).otherwise(F.col("pay1_approval"))
    voucher = F.when(is_lodge & lacks, F.trim("number")).otherwise(F.col("pay1_voucher"))
    has_auth = F.col("auth").isNotNull()

    def gateway(field: str, current):
        value = F.col(f"auth.{field}")
        if prefer_gateway:
            return F.when(has_auth, value).otherwise(current)
        return F.when(has_auth & value.isNotNull() & (value.cast("string") != ""), value).otherwise(current)

    live_approval = has_auth & ~is_true("auth.reversed") & ~is_blank("auth.approval")
    return keyed.select(
        "ticket_id",
        F.when(has_auth & ~is_blank("auth.card_number"), F.col("auth.card_number"))
        .otherwise(F.col("pay1_card_number"))
        .alias("card_number"),
        gateway("approval", approval).alias("approval"),
        gateway("voucher", voucher).alias("voucher"),
        gateway("instalments", F.col("pay1_instalments")).cast("int").alias("instalments"),
        F.when(live_approval, F.lit("TC")).otherwise(norm_code("fee_method")).alias("fee_method"),
    )


# Document type ids by ticket document code: ticket 1, miscellaneous document 2.
DOCUMENT_TYPES = {"TKT": 1, "EMD": 2}
BSP = "BSP"


def resolve_ticket_parties(tickets: DataFrame, non_gds_airlines: tuple[str, ...] = ()) -> DataFrame:
    """Document type and distributor of each ticket.

    The document type comes from the ticket's document code, else type 1.
    Tickets of airlines that do not sell through a reservation system are
    distributed by the airline itself; all others by the settlement plan (BSP).
    """
    code = norm_code("doc_type")
    doc_type = F.lit(1)
    for name, ident in DOCUMENT_TYPES.items():
        doc_type = F.when(code == name, F.lit(ident)).otherwise(doc_type)
    direct = sorted({a.strip().upper() for a in non_gds_airlines if a.strip()})
    airline = norm_code("airline")
    distributor = F.when(airline.isin(*direct), airline).otherwise(F.lit(BSP)) if direct else F.lit(BSP)
    return tickets.select("ticket_id", airline.alias("airline"), doc_type.alias("document_type"), distributor.alias("distributor"))


def billable_items(
    bookings: DataFrame,
    queue: DataFrame,
    tickets: DataFrame,
    segments: DataFrame,
    services: DataFrame,
    clients: DataFrame,
    mode: str = "invoice",
) -> DataFrame:
    """Billable items of queued bookings for a billing mode, one schema for every kind.

    Invoice mode bills tickets and ``SRV`` services; quote mode bills the car
    and hotel services of quote bookings. Columns a kind lacks are null.
    """
    if mode == "invoice":
        return billable_item_feed(bookings, queue, tickets, segments, services, clients)
    if mode != "quote":
        raise ValueError("mode must be 'invoice' or 'quote'")
    quotes = bookings.filter(is_true("is_quote"))
    cars = car_items(quotes, queue, services).select(
        F.col("service_id").alias("item_id"), F.lit(CAR).alias("kind"), "booking_id", "invoice_key",
        "description", "supplier", F.col("amount").alias("source_amount"),
    )
    hotels = hotel_items(quotes, queue, services).select(
        F.col("service_id").alias("item_id"), F.lit(HOTEL).alias("kind"), "booking_id", "invoice_key",
        F.col("label").alias("description"), "supplier", "nights", F.col("amount").alias("source_amount"),
    )
    return cars.unionByName(hotels, allowMissingColumns=True)


# Presentation order of each output kind: the feed by locator, the charge
# schedule by charge and tax order, source lines and payments by item and sequence.
OUTPUT_ORDER = {
    "feed": ("invoice_key", "kind", "item_id"),
    "schedule": ("concept", "client_code", "charge_order", "tax_order", "schedule_id"),
    "charges": ("booking_id", "ticket_id", "service_id", "seq", "line_id"),
    "payments": ("booking_id", "ticket_id", "service_id", "seq", "payment_id"),
}
