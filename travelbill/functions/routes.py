"""Route texts: airport codes joined by ``/`` or ``-``.

Reservation systems write routes such as ``BOG/MDE/ /CTG`` (a blank leg
between slashes) or ``BOG-MDE-BOG``. A route becomes an array of points, and
legs pair each point with the next one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from travelbill.functions.codes import col


def route_points(route: Column | str) -> Column:
    """Array of trimmed, upper-cased airport codes; empty parts dropped.

    ``'/ /'`` collapses to ``'/'`` first; both ``/`` and ``-`` separate points.
    A null route gives null.
    """
    text = F.replace(col(route), F.lit("/ /"), F.lit("/"))
    parts = F.transform(F.split(text, "[/-]"), lambda p: F.upper(F.trim(p)))
    return F.filter(parts, lambda p: p != "")


def route_legs(route: Column | str) -> Column:
    """Array of ``struct(leg, origin, destination)`` for consecutive points."""
    points = route_points(route)
    n = F.size(points)
    legs = F.arrays_zip(
        F.slice(points, 1, F.greatest(n - 1, F.lit(0))).alias("origin"),
        F.slice(points, 2, F.greatest(n - 1, F.lit(0))).alias("destination"),
    )
    return F.transform(
        legs,
        lambda leg, i: F.struct(
            (i + 1).alias("leg"),
            leg["origin"].alias("origin"),
            leg["destination"].alias("destination"),
        ),
    )


def trip_type(route: Column | str) -> Column:
    """``'RT'`` when the route ends where it starts (2+ points), else ``'OW'``."""
    points = route_points(route)
    is_return = (F.size(points) >= 2) & (
        F.try_element_at(points, F.lit(1)) == F.try_element_at(points, F.lit(-1))
    )
    return F.when(is_return, F.lit("RT")).otherwise(F.lit("OW"))


def route_touches(route: Column | str, airports: list[str] | tuple[str, ...]) -> Column:
    """True when any point of the route is one of ``airports``."""
    codes = sorted({a.strip().upper() for a in airports if a and a.strip()})
    if not codes:
        return F.lit(False)
    listed = F.array(*[F.lit(a) for a in codes])
    return F.coalesce(F.arrays_overlap(route_points(route), listed), F.lit(False))
