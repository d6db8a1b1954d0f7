"""Invoice validation: each check yields (invoice_key, rule, message) rows.

A violation rejects that invoice only. :func:`route_outcomes` keeps the first
violation of each invoice in a fixed rule order and splits accepted from
rejected invoices; callers may add violation rows of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travelbill.functions.codes import is_true, norm_code
from travelbill.sources.schema import MONEY

# Order in which violations are reported; the first one found rejects.
RULE_ORDER = (
    "implant_branch",
    "seller_blank",
    "duplicate_number",
    "authorization_expired",
    "range_exhausted",
    "unknown_supplier",
    "missing_parent_service",
    "ticket_cap",
    "vat_tolerance",
    "empty_invoice",
)
VIOLATION_COLUMNS = ("invoice_key", "rule", "message")

MESSAGES = {
    "implant_branch": "El implante no pertenece a la sucursal",
    "seller_blank": "El vendedor es obligatorio",
    "duplicate_number": "El número de factura ya existe",
    "authorization_expired": "La resolución de facturación está vencida",
    "range_exhausted": "No quedan números autorizados en la serie",
    "unknown_supplier": "Proveedor no existe",
    "missing_parent_service": "El concepto requiere un servicio padre",
    "ticket_cap": "La factura supera el máximo de tiquetes",
    "vat_tolerance": "El IVA no corresponde a la base",
    "empty_invoice": "La factura no tiene ítems",
}


def violation(df: DataFrame, rule: str, detail: Column | None = None) -> DataFrame:
    """Violation rows of ``rule`` for the invoice keys of ``df``."""
    message = F.lit(MESSAGES[rule])
    if detail is not None:
        message = F.concat_ws(": ", message, detail)
    return df.select("invoice_key", F.lit(rule).alias("rule"), message.alias("message"))


def header_violations(check_header_rows: DataFrame) -> DataFrame:
    """Rows of ``issue.check_header`` with their messages."""
    message = F.lit(None).cast("string")
    for rule in ("implant_branch", "seller_blank"):
        message = F.when(F.col("rule") == rule, F.lit(MESSAGES[rule])).otherwise(message)
    return check_header_rows.select("invoice_key", "rule", message.alias("message"))


def check_duplicate_number(numbered: DataFrame, used: DataFrame) -> DataFrame:
    """Invoices whose number is already used in its series, or repeats in the batch.

    ``used`` holds the ``source``, ``series`` and ``number`` of issued invoices.
    """
    key = ["source", "series", "number"]
    own = numbered.select("invoice_key", F.upper(F.trim("source")).alias("source"), F.upper(F.trim("series")).alias("series"), "number")
    taken = own.join(used.select(*key), key, "left_semi").select("invoice_key")
    repeated = own.join(own.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*key), key, "left_semi")
    return violation(taken.unionByName(repeated.select("invoice_key")).distinct(), "duplicate_number")


def reject_unnumbered(numbered: DataFrame) -> DataFrame:
    """Accepted invoices for which no authorised number was left become rejected."""
    lacking = (F.col("status") == "accepted") & F.col("number").isNull()
    rule = "range_exhausted"
    changed = {"status": F.lit("rejected"), "rule": F.lit(rule), "message": F.lit(MESSAGES[rule])}
    return numbered.withColumns({name: F.when(lacking, value).otherwise(F.col(name)) for name, value in changed.items()})


def check_suppliers(items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Invoices naming a non-blank supplier missing from the supplier directory.

    ``items`` has ``invoice_key`` and ``supplier``; ``suppliers`` has
    ``supplier``. The unknown codes of an invoice are listed, sorted.
    """
    known = suppliers.select(norm_code("supplier").alias("supplier_key")).distinct()
    named = items.select("invoice_key", norm_code("supplier").alias("supplier_key")).filter(
        F.col("supplier_key").isNotNull()
    )
    unknown = named.join(known, "supplier_key", "left_anti").distinct()
    listed = unknown.groupBy("invoice_key").agg(
        F.array_join(F.array_sort(F.collect_set("supplier_key")), ", ").alias("codes")
    )
    return violation(listed, "unknown_supplier", F.col("codes"))


def check_parent_service(items: DataFrame, needs_parent: Sequence[str]) -> DataFrame:
    """Invoices holding an item whose concept demands a parent item that is missing.

    ``items`` has ``invoice_key``, ``concept`` and ``has_parent``.
    """
    concepts = sorted({c.strip().upper() for c in needs_parent})
    if not concepts:
        return violation(items.filter(F.lit(False)), "missing_parent_service")
    orphans = items.filter(norm_code("concept").isin(*concepts) & ~is_true("has_parent"))
    return violation(orphans.select("invoice_key").distinct(), "missing_parent_service")


def check_item_counts(headers: DataFrame, items: DataFrame, ticket_cap: int | None = None) -> DataFrame:
    """Empty invoices, and manual invoices with more routed tickets than the cap.

    ``headers`` has ``invoice_key`` and ``manual``; ``items`` has
    ``invoice_key``, ``kind`` and ``route``. Without a cap only empty invoices count.
    """
    counts = items.groupBy("invoice_key").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if((F.col("kind") == "AIRE") & F.col("route").isNotNull() & (F.trim("route") != "")).alias(
            "n_routed"
        ),
    )
    joined = headers.select("invoice_key", "manual").join(counts, "invoice_key", "left")
    empty = violation(joined.filter(F.coalesce("n_items", F.lit(0)) == 0), "empty_invoice")
    if ticket_cap is None:
        return empty
    over = joined.filter(is_true("manual") & (F.coalesce("n_routed", F.lit(0)) > ticket_cap))
    return over.transform(lambda df: violation(df, "ticket_cap")).unionByName(empty)


def check_vat_tolerance(headers: DataFrame, lines: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Manual invoices whose VAT lines differ from base times rate by ``tolerance`` or more.

    ``lines`` are tax lines with ``invoice_key``, ``base`` (the parent
    charge), ``rate`` and ``amount``; the difference is summed per invoice.
    """
    manual = headers.filter(is_true("manual")).select("invoice_key")
    gaps = (
        lines.join(manual, "invoice_key", "left_semi")
        .filter(F.col("rate").isNotNull() & (F.col("rate") > 0) & F.col("base").isNotNull())
        .groupBy("invoice_key")
        .agg(
            F.sum(F.col("base").cast(MONEY) * F.col("rate") * F.lit(0.01).cast("decimal(3,2)") - F.col("amount")).alias(
                "difference"
            )
        )
    )
    over = gaps.filter(F.abs("difference") >= F.lit(tolerance))
    return violation(over, "vat_tolerance", F.round("difference", 2).cast("string"))


def route_outcomes(headers: DataFrame, violations: DataFrame) -> DataFrame:
    """Headers with ``status`` accepted or rejected and the first violation's rule and message."""
    order = F.lit(len(RULE_ORDER))
    for rank, rule in enumerate(RULE_ORDER):
        order = F.when(F.col("rule") == rule, F.lit(rank)).otherwise(order)
    first = violations.groupBy("invoice_key").agg(
        F.min_by(F.struct("rule", "message"), F.struct(order, F.col("rule"), F.col("message"))).alias("first")
    )
    joined = headers.join(first, "invoice_key", "left")
    return joined.select(
        *headers.columns,
        F.when(F.col("first").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        F.col("first.rule").alias("rule"),
        F.col("first.message").alias("message"),
    )
