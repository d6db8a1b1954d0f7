"""Routes, legs, carriers and per-booking flight facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travelbill.functions.codes import is_blank
from travelbill.functions.routes import route_legs as route_legs_expr
from travelbill.functions.routes import route_touches
from travelbill.functions.routes import trip_type as trip_type_expr
from travelbill.operators.feed import segment_route

CARRIERS_LENGTH = 47
NO_DESTINATION = "XXX"


def booking_route(segments: DataFrame) -> DataFrame:
    """Route of each booking with segments: first origin, then each destination."""
    return segment_route(segments)


def first_destination(bookings: DataFrame, segments: DataFrame) -> DataFrame:
    """Destination of each booking's first segment (lowest seq, then earliest), else ``XXX``."""
    firsts = segments.groupBy("booking_id").agg(
        F.min_by(F.upper(F.trim("destination")), F.struct("seq", "departs_at")).alias("destination")
    )
    return bookings.select("booking_id").join(firsts, "booking_id", "left").select(
        "booking_id", F.coalesce("destination", F.lit(NO_DESTINATION)).alias("destination")
    )


def route_legs(bookings: DataFrame) -> DataFrame:
    """One row per leg of each booking's route text (see ``functions.routes``)."""
    return (
        bookings.filter(~is_blank("route"))
        .select("booking_id", F.explode(route_legs_expr("route")).alias("leg"))
        .select("booking_id", "leg.leg", "leg.origin", "leg.destination")
    )


def trip_type(bookings: DataFrame, exempt_airports: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One-way or return, and VAT exemption, of each booking with a route."""
    return bookings.filter(~is_blank("route")).select(
        "booking_id",
        trip_type_expr("route").alias("trip"),
        route_touches("route", list(exempt_airports)).alias("exempt"),
    )


def booking_facts(bookings: DataFrame, tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Ticket count, distinct segment count, first departure and last arrival per booking."""
    ticket_counts = tickets.groupBy("booking_id").agg(F.count(F.lit(1)).alias("tickets"))
    flights = (
        segments.distinct()
        .groupBy("booking_id")
        .agg(
            F.count(F.lit(1)).alias("segments"),
            F.min("departs_at").alias("first_departure"),
            F.max("arrives_at").alias("last_arrival"),
        )
    )
    return (
        bookings.select("booking_id")
        .join(ticket_counts, "booking_id", "left")
        .join(flights, "booking_id", "left")
        .select(
            "booking_id",
            F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
            F.coalesce("segments", F.lit(0)).cast("long").alias("segments"),
            "first_departure",
            "last_arrival",
        )
    )


def carrier_strings(tickets: DataFrame, bookings: DataFrame, segments: DataFrame) -> DataFrame:
    """Carriers flying the legs of each ticket's route, joined by ``/`` (47 characters).

    The route is the ticket's own when set, else the booking's. Each leg takes
    the carrier of the lowest-seq segment of the same booking with that origin
    and destination. Without any, the booking's segment carriers in seq order,
    each once.
    """
    legs = (
        tickets.join(bookings.select("booking_id", F.col("route").alias("booking_route")), "booking_id", "left")
        .select(
            "ticket_id",
            "booking_id",
            F.when(~is_blank("route"), F.col("route")).otherwise(F.col("booking_route")).alias("ticket_route"),
        )
        .select("ticket_id", "booking_id", F.explode(route_legs_expr("ticket_route")).alias("leg"))
        .select("ticket_id", "booking_id", "leg.leg", "leg.origin", "leg.destination")
    )
    flown = (
        segments.filter(F.col("carrier").isNotNull())
        .select(
            "booking_id",
            F.upper(F.trim("origin")).alias("origin"),
            F.upper(F.trim("destination")).alias("destination"),
            "seq",
            "carrier",
        )
        .groupBy("booking_id", "origin", "destination")
        .agg(F.min_by("carrier", "seq").alias("carrier"))
    )
    by_leg = (
        legs.join(flown, ["booking_id", "origin", "destination"], "inner")
        .groupBy("ticket_id")
        .agg(F.array_sort(F.collect_list(F.struct("leg", "carrier"))).alias("carriers"))
        .select(
            "ticket_id",
            F.array_join(F.transform("carriers", lambda c: c["carrier"]), "/").alias("leg_carriers"),
        )
    )
    fallback = (
        segments.filter(F.col("carrier").isNotNull())
        .groupBy("booking_id")
        .agg(F.array_sort(F.collect_list(F.struct("seq", "carrier"))).alias("carriers"))
        .select(
            "booking_id",
            F.array_join(
                F.array_distinct(F.transform("carriers", lambda c: c["carrier"])), "/"
            ).alias("booking_carriers"),
        )
    )
    chosen = F.coalesce(
        F.when(F.col("leg_carriers") != "", F.col("leg_carriers")),
        F.when(F.col("booking_carriers") != "", F.col("booking_carriers")),
    )
    return (
        tickets.select("ticket_id", "booking_id")
        .join(by_leg, "ticket_id", "left")
        .join(fallback, "booking_id", "left")
        .select("ticket_id", "booking_id", F.substring(chosen, 1, CARRIERS_LENGTH).alias("carriers"))
    )


def uncovered_segments(segments: DataFrame, ticket_routes: DataFrame) -> DataFrame:
    """What is left of each booking's itinerary once the tickets with a route of their own are taken out.

    ``ticket_routes`` has ``booking_id`` and ``legs``, an array of ``ORG-DST`` texts in
    order. A ticket covers every run of neighbouring segments that equals all its legs.
    Segments are the distinct rows of a booking, in order of flight; those left form
    the route of the tickets without one. A booking's itinerary is held as one array,
    as its route is one text.
    """
    airport = {name: F.upper(F.trim(name)) for name in ("origin", "destination")}
    order = ["seq", "departs_at", "arrives_at", "origin", "destination"]
    flown = segments.withColumns(airport).distinct().groupBy("booking_id").agg(
        F.array_sort(F.collect_list(F.struct(*order))).alias("flown")
    )
    leg = lambda s: F.concat(s["origin"], F.lit("-"), s["destination"])
    itineraries = flown.select("booking_id", F.transform("flown", leg).alias("itinerary"))
    routes = ticket_routes.filter(F.size("legs") > 0).groupBy("booking_id").agg(F.collect_set("legs").alias("routes"))

    def covered_by(legs: Column) -> Column:
        """Positions of the itinerary that a run equal to ``legs`` covers."""
        starts = F.filter(
            F.sequence(F.lit(1), F.greatest(F.size("itinerary") - F.size(legs) + 1, F.lit(1))),
            lambda i: F.slice("itinerary", i, F.size(legs)) == legs,
        )
        return F.flatten(F.transform(starts, lambda i: F.sequence(i, i + F.size(legs) - 1)))

    covered = F.flatten(F.transform(F.coalesce("routes", F.array()), covered_by))
    left = F.filter("itinerary", lambda _, i: ~F.array_contains("covered", i + 1))
    return (
        itineraries.join(routes, "booking_id", "left")
        .withColumn("covered", covered)
        .select("booking_id", left.alias("left"))
        .filter(F.size("left") > 0)
        .select("booking_id", F.size("left").cast("long").alias("segments"), F.array_join("left", "/").alias("route"))
    )
