"""Custom fields read from the raw reservation text.

A reservation record is a block of lines joined by CRLF. Agents leave remark
lines such as ``RM*CC-4471`` (cost centre) or ``RM*PO-778`` (purchase order).
A field spec names a line prefix and a marker; the field's value is what
follows the marker on the last such line. Everything runs as array
expressions on each booking's own text, so no shuffle is needed and the whole
text is read, however long.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_BREAK = "\r\n"
ANY_GDS = 0


@dataclass(frozen=True)
class FieldSpec:
    """Where a document-level field sits in the raw text."""

    field: str
    prefix: str
    marker: str
    gds: int = ANY_GDS
    start: int | None = None
    length: int | None = None


# Remark fields read from every reservation: cost centre, purchase order and
# travel reason, each on a remark line (prefix RM) after its marker.
DEFAULT_SPECS = (
    FieldSpec("cost_center", "RM", "CC-"),
    FieldSpec("purchase_order", "RM", "PO-"),
    FieldSpec("reason", "RM", "MOTIVO-"),
)


def _spec_value(lines: Column, gds: Column, spec: FieldSpec) -> Column:
    matching = F.filter(
        lines, lambda line: line.startswith(F.lit(spec.prefix)) & line.contains(F.lit(spec.marker))
    )
    last = F.try_element_at(matching, F.lit(-1))
    after = F.substr(last, F.instr(last, spec.marker) + F.lit(len(spec.marker)))
    value = F.rtrim(after)
    if spec.start is not None and spec.length is not None:
        value = F.substr(value, F.lit(spec.start), F.lit(spec.length))
    if spec.gds != ANY_GDS:
        value = F.when(gds == spec.gds, value)
    return value


def custom_field_values(bookings: DataFrame, specs: Sequence[FieldSpec] = DEFAULT_SPECS) -> DataFrame:
    """One row per booking and field with a non-blank value."""
    lines = F.split(F.col("raw_text"), LINE_BREAK, -1)
    values = F.array(
        *[
            F.struct(F.lit(spec.field).alias("field"), _spec_value(lines, F.col("gds"), spec).alias("value"))
            for spec in specs
        ]
    )
    return (
        bookings.select("booking_id", F.inline(values))
        .filter(F.col("value").isNotNull() & (F.trim("value") != ""))
        .select("booking_id", "field", "value")
    )


@dataclass(frozen=True)
class FieldFormula:
    """A field computed from other fields: ``Z!VAR_<name>!`` placeholders joined by ``&`` or ``+``."""

    field: str
    formula: str


PLACEHOLDER = r"Z!VAR_([A-Za-z0-9_]+)!"


def fill_templates(values: DataFrame, formulas: Sequence[FieldFormula]) -> DataFrame:
    """Field formulas evaluated with the document-level values of the same booking.

    ``values`` is the output of :func:`custom_field_values`. Each placeholder
    is replaced by the booking's value of that field (empty when absent); the
    ``&`` and ``+`` joiners and quotes around literals are dropped. One
    substitution pass: a value that itself holds a placeholder is not expanded.
    """
    per_booking = values.groupBy("booking_id").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields")
    )
    outputs = []
    for formula in formulas:
        tokens = F.split(F.lit(formula.formula), r"[&+]")

        def render(token: Column) -> Column:
            token = F.trim(token)
            name = F.regexp_extract(token, "^" + PLACEHOLDER + "$", 1)
            literal = F.regexp_replace(token, "^'(.*)'$", "$1")
            return F.when(name != "", F.coalesce(F.col("fields")[name], F.lit(""))).otherwise(literal)

        outputs.append(
            F.struct(F.lit(formula.field).alias("field"), F.array_join(F.transform(tokens, render), "").alias("value"))
        )
    return per_booking.select("booking_id", F.inline(F.array(*outputs))).filter(F.trim("value") != "")


@dataclass(frozen=True)
class FieldDefinition:
    """A custom field stored on items of one type (``AIRE`` tickets, ``SRV`` services)."""

    field: str
    item_kind: str


DEFAULT_DEFINITIONS = tuple(
    FieldDefinition(spec.field, kind) for spec in DEFAULT_SPECS for kind in ("AIRE", "SRV")
)


def item_variables(
    values: DataFrame,
    tickets: DataFrame,
    services: DataFrame,
    definitions: Sequence[FieldDefinition] = DEFAULT_DEFINITIONS,
) -> DataFrame:
    """Document-level field values attached to each ticket and service of the booking.

    Only fields defined for the item's type are attached; blank values are not
    stored. Each (item, field) appears once.
    """
    defs = values.sparkSession.createDataFrame(
        [(d.field, d.item_kind) for d in definitions], "field string, kind string"
    )
    items = tickets.select("booking_id", F.lit("AIRE").alias("kind"), F.col("ticket_id").alias("item_id")).unionByName(
        services.select("booking_id", F.lit("SRV").alias("kind"), F.col("service_id").alias("item_id"))
    )
    # The definitions are the handful of rows passed in, so broadcasting them is bounded.
    defined = values.join(F.broadcast(defs), "field", "inner")
    return (
        items.join(defined, ["booking_id", "kind"], "inner")
        .filter(F.trim("value") != "")
        .select("kind", "item_id", "field", "value")
        .distinct()
    )


FORMULA_COLUMNS = "formula_id long, gds int, field string, formula string"
NAMED_VALUE = r"Z!VAR_([^!]+)!"


def formula_values(bookings: DataFrame, values: DataFrame, formulas: DataFrame) -> DataFrame:
    """Fields computed by ``formulas`` (see ``FORMULA_COLUMNS``) for each booking they apply to.

    Formulas are data: each is cut into texts and names once, and bookings meet the
    formulas of their reservation system (or of any, ``gds`` 0) in a join, so any number
    of them runs in the same plan. ``&`` and ``+`` only join the parts. A name stands for
    the booking's value in ``values``, whatever its case, or for nothing.
    """
    plain = F.regexp_replace("formula", "[&+]", "")
    parsed = formulas.select(
        "formula_id", F.col("gds").alias("for_gds"), F.lower(F.trim("field")).alias("field"),
        F.split(plain, NAMED_VALUE).alias("texts"),
        F.transform(F.regexp_extract_all(plain, F.lit(NAMED_VALUE), F.lit(1)), F.lower).alias("names"),
    )
    known = values.groupBy("booking_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.lower("field"), "value"))).alias("known")
    )
    systems = F.array_distinct(F.array(F.lit(ANY_GDS), F.coalesce("gds", F.lit(ANY_GDS))))
    asked = bookings.select("booking_id", F.explode(systems).alias("for_gds")).join(parsed, "for_gds")
    named = F.transform("names", lambda name: F.coalesce(F.try_element_at("known", name), F.lit("")))
    parts = F.zip_with("texts", named, lambda text, value: F.concat(text, F.coalesce(value, F.lit(""))))
    return asked.join(known, "booking_id", "left").withColumn("known", F.coalesce("known", F.create_map().cast("map<string, string>"))).select(
        "booking_id", "field", "formula_id", F.rtrim(F.array_join(parts, "")).alias("value")
    ).filter(F.trim("value") != "")


def invoice_fields(items: DataFrame, bookings: DataFrame, formulas: DataFrame) -> DataFrame:
    """The custom fields of each invoice: ``invoice_key``, ``field`` and ``value``.

    ``items`` pair invoice keys with their bookings. A computed value beats one read
    from the booking's text, and the highest formula id beats others. Among an
    invoice's bookings the first one with a value gives it.
    """
    pairs = items.select("invoice_key", "booking_id").distinct()
    billed = bookings.join(pairs, "booking_id", "left_semi")
    read = custom_field_values(billed)
    found = formula_values(billed, read, formulas).unionByName(
        read.select("booking_id", F.lower(F.trim("field")).alias("field"), F.lit(None).cast("long").alias("formula_id"), F.rtrim("value").alias("value"))
    )
    # Nulls, the values read, are the lowest.
    chosen = found.groupBy("booking_id", "field").agg(
        F.max(F.struct(F.col("formula_id").isNotNull().alias("computed"), "formula_id", "value")).alias("best")
    )
    return (
        pairs.join(chosen, "booking_id")
        .groupBy("invoice_key", "field")
        .agg(F.min_by("best.value", "booking_id").alias("value"))
    )
