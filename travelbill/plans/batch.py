"""Jobs over a folder of billing tables: the full billing run and its outputs.

A run bills every queued booking: item feed, fees, charges, derived taxes,
payments, rebalancing, validation, numbering, invoice documents and the
attempt log. The jobs here return one of its outputs each.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travelbill.functions.codes import is_true, norm_code, normalize_kind
from travelbill.operators import billing, charges, fields, issue, numbering, validate
from travelbill.operators.feed import (
    AIR,
    SERVICE_KEY_SUFFIX,
    billable_item_feed,
    billable_services,
    billable_tickets,
    car_items,
    hotel_items,
    queued_bookings,
)
from travelbill.operators.numbering import numbers_in_use
from travelbill.plans.feed import as_of_column
from travelbill.plans.reports import LEDGER_FORMULAS
from travelbill.session import state_dir
from travelbill.sources.runs import RunStore, fingerprint
from travelbill.sources.schema import MONEY, PCT, TABLES
from travelbill.sources.settings import Settings, load_settings, settings_in_force
from travelbill.sources.tables import Tables


def run(
    spark: SparkSession, base_dir: str, as_of=None, settings: Settings | None = None, store: billing.Store | None = None
) -> billing.BillingResult:
    """The billing run over one data folder."""
    return billing.bill(Tables(spark, base_dir), settings or Settings(), as_of_column(as_of), store=store)


def stored_run(
    spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None, settings: Settings | None = None
) -> billing.BillingResult:
    """The billing run, stored once and read again by every job that needs it.

    A run is told by its folder, the state of the tables in it, its settings and its
    reference time: today when omitted. All tables of a run appear together, and only
    once all are written.
    """
    as_of = str(as_of or dt.date.today())
    settings = settings or Settings()
    tables = fingerprint(spark, [f"{base_dir.rstrip('/')}/{name}.parquet" for name in TABLES])
    name = hashlib.sha256(repr((base_dir, as_of, settings, tables)).encode()).hexdigest()
    store = RunStore(spark, state_dir(spark, "billing-runs"))
    found = store.read(name)
    if found is None:
        attempt = store.attempt()
        found = store.commit(name, vars(run(spark, base_dir, as_of, settings, attempt.write)), attempt)
    return billing.BillingResult(**found)


def bill_batch(spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Every invoice of the run with status, first violation, number and totals."""
    return stored_run(spark, base_dir, as_of).headers


def stored_settings(spark: SparkSession, base_dir: str) -> Settings:
    """The deployment's own settings, for :func:`run`."""
    return load_settings(settings_rows(spark, base_dir))


def settings_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parameter rows in force: the stored ones and the defaults of missing run parameters."""
    return settings_in_force(Tables(spark, base_dir).settings)


def create_invoices(spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Store the accepted invoices of a run and give each invoice's result: its number, or why it was rejected."""
    _store(spark, base_dir, as_of)
    return invoice_response(spark, base_dir, as_of)


def invoice_response(spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Result message of each invoice with the authorisation-expiry warning."""
    headers = stored_run(spark, base_dir, as_of).headers
    return billing.invoice_response(headers, Tables(spark, base_dir).offices, as_of_column(as_of))


def assemble_invoices(spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Nested invoice documents of the run."""
    t = Tables(spark, base_dir)
    result = stored_run(spark, base_dir, as_of)
    return billing.assemble_invoices(
        result.headers, result.items, result.lines, result.payments, t.flight_segments, t.air_tickets,
        _invoice_fields(spark, t, result.items),
    )


def _invoice_fields(spark: SparkSession, t: Tables, items: DataFrame) -> DataFrame:
    formulas = spark.createDataFrame(LEDGER_FORMULAS, fields.FORMULA_COLUMNS)
    return fields.invoice_fields(items, t.bookings, formulas)


def write_invoices(spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Store the accepted invoices of a run and return their documents.

    Documents and the flat tables of headers, items, lines, payments, segments,
    passengers, fields and log are committed together; a rejected invoice leaves nothing.
    """
    return _store(spark, base_dir, as_of)["documents"]


def _store(spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None) -> dict[str, DataFrame]:
    """Commit a run's accepted invoices and its log as a new set of tables."""
    t = Tables(spark, base_dir)
    result = stored_run(spark, base_dir, as_of)
    headers = result.headers.filter(F.col("status") == "accepted")
    items = result.items.join(headers.select("invoice_key"), "invoice_key", "left_semi")
    lines, paid = (rows.join(items.select("item_key"), "item_key", "left_semi") for rows in (result.lines, result.payments))
    extra = _invoice_fields(spark, t, items)
    tickets = items.filter(F.col("kind") == AIR).select("invoice_key", F.col("item_id").alias("ticket_id"), "booking_id")
    tables = {
        "documents": billing.assemble_invoices(headers, items, lines, paid, t.flight_segments, t.air_tickets, extra),
        "headers": headers,
        "items": items,
        "lines": lines,
        "payments": paid,
        "segments": t.flight_segments.distinct().join(tickets.select("invoice_key", "booking_id").distinct(), "booking_id"),
        "passengers": tickets.join(t.air_tickets.select("ticket_id", "first_name", "last_name"), "ticket_id"),
        "fields": extra,
        "log": result.log,
    }
    return RunStore(spark, state_dir(spark, "invoices")).commit(uuid.uuid4().hex, tables)


def office_billing_summary(spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Invoices and amounts of the run per numbering office and booking day."""
    headers = stored_run(spark, base_dir, as_of).headers
    office = issue.invoice_branch(headers.select("invoice_key", "booking_id"), Tables(spark, base_dir).bookings,
                                  Tables(spark, base_dir).offices).select("invoice_key", F.col("office_id").alias("branch_office"))
    with_office = headers.join(office, "invoice_key", "left").withColumn("office_id", F.coalesce("office_id", "branch_office"))
    return billing.office_billing_summary(with_office)


def attempt_log(spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """One log row per billing attempt."""
    return stored_run(spark, base_dir, as_of).log


def settle_queue(spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Queue rows that are left after the run."""
    t = Tables(spark, base_dir)
    result = stored_run(spark, base_dir, as_of)
    return billing.settle_queue(t.booking_queue, result.log)


def print_outbox(spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Accepted automatic invoices queued for printing."""
    return billing.print_outbox(stored_run(spark, base_dir, as_of).headers, automatic=True, manual=False)


def einvoice_outbox(spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Electronic-invoice requests of accepted invoices; clients that opted out send none."""
    t = Tables(spark, base_dir)
    opted_out = t.client_accounts.filter(is_true("opted_out")).select(norm_code("client_code").alias("client_code"))
    return billing.einvoice_outbox(stored_run(spark, base_dir, as_of).headers, True, opted_out)


def fiscal_number(spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Fiscal receipt numbers of accepted invoices of non-exempt clients."""
    t = Tables(spark, base_dir)
    return billing.fiscal_number(stored_run(spark, base_dir, as_of).headers, t.client_accounts)


def normalize_header(spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Invoice headers with null zero keys, default type, attachment flag and due date."""
    t = Tables(spark, base_dir)
    return billing.normalize_header(stored_run(spark, base_dir, as_of).headers, t.client_accounts, as_of_column(as_of))


def route_outcomes(spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Accepted or rejected, with the first violation, for every invoice of the run."""
    return stored_run(spark, base_dir, as_of).headers.select("invoice_key", "status", "rule", "message")


def _pending_numbers(t: Tables) -> DataFrame:
    tickets = billable_tickets(t.bookings, t.booking_queue, t.air_tickets, t.flight_segments, t.client_accounts)
    return issue.number_invoices(tickets.select("invoice_key", "booking_id"), t.bookings, t.offices)


def check_duplicate_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending invoices whose new number is already used in its series."""
    t = Tables(spark, base_dir)
    return validate.check_duplicate_number(_pending_numbers(t), numbers_in_use(t.issued_invoices))


def check_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service invoices naming a supplier missing from the supplier table."""
    t = Tables(spark, base_dir)
    services = billable_services(t.bookings, t.booking_queue, t.booking_services)
    return validate.check_suppliers(services.select("invoice_key", "supplier"), t.suppliers.select(F.col("supplier_code").alias("supplier")))


def check_parent_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service invoices holding an insurance service without a billable ticket in its booking."""
    t = Tables(spark, base_dir)
    services = billable_services(t.bookings, t.booking_queue, t.booking_services)
    tickets = billable_tickets(t.bookings, t.booking_queue, t.air_tickets, t.flight_segments, t.client_accounts)
    with_ticket = tickets.select("booking_id").distinct().withColumn("has_parent", F.lit(True))
    items = services.join(with_ticket, "booking_id", "left").select("invoice_key", "concept", "has_parent")
    return validate.check_parent_service(items, billing.NEEDS_PARENT)


def check_item_counts(spark: SparkSession, base_dir: str, ticket_cap: int | None = None) -> DataFrame:
    """Invoices of queued locators that would be empty (no billable item)."""
    t = Tables(spark, base_dir)
    feed = billable_item_feed(
        t.bookings, t.booking_queue, t.air_tickets, t.flight_segments, t.booking_services, t.client_accounts
    )
    queued = queued_bookings(t.bookings.select("booking_id", "pnr"), t.booking_queue)
    headers = queued.select(F.upper(F.trim("pnr")).alias("invoice_key")).distinct().withColumn("manual", F.lit(False))
    # Services are billed apart, under the locator and a suffix.
    locator = F.regexp_replace("invoice_key", f"{SERVICE_KEY_SUFFIX}$", "").alias("invoice_key")
    items = feed.select(locator, "kind", F.lit(None).cast("string").alias("route"))
    return validate.check_item_counts(headers, items, ticket_cap)


def check_vat_tolerance(spark: SparkSession, base_dir: str, tolerance: float = 2.0) -> DataFrame:
    """Bookings whose typed-in tax lines differ from base times rate by the tolerance or more.

    Lines an agent typed into the reservation are treated as a manual invoice
    per booking; the base of a tax line is its parent charge line's amount.
    """
    t = Tables(spark, base_dir)
    lines = t.source_charges.select(
        "line_id", "booking_id", "ticket_id", "service_id",
        F.upper(F.trim("code")).alias("code"), F.upper(F.trim("parent_code")).alias("parent_code"),
        F.trim("line_type").alias("line_type"), F.col("rate").cast(PCT).alias("rate"), F.col("amount").cast(MONEY).alias("amount"),
    )
    item = ["booking_id", "ticket_id", "service_id"]
    parents = (
        lines.filter(F.col("line_type") == "1")
        .groupBy(*item, "code")
        .agg(F.min_by("amount", "line_id").alias("base"))
        .select(*[F.col(c).alias(f"p_{c}") for c in item], F.col("code").alias("p_code"), "base")
    )
    taxes = lines.filter(F.col("line_type") == "3")
    joined = taxes.join(
        parents,
        [taxes[c].eqNullSafe(parents[f"p_{c}"]) for c in item] + [taxes["parent_code"] == parents["p_code"]],
        "left",
    ).select(F.col("booking_id").cast("string").alias("invoice_key"), "base", "rate", "amount")
    headers = joined.select("invoice_key").distinct().withColumn("manual", F.lit(True))
    return validate.check_vat_tolerance(headers, joined, tolerance)


def invoice_replacements(spark: SparkSession, base_dir: str) -> DataFrame:
    """The invoice that finally stands for each replaced one."""
    return numbering.final_replacements(Tables(spark, base_dir).issued_invoices)


# ---------------------------------------------------------------- quote mode


# Billing concepts of quote-mode items: car rentals and hotel stays.
QUOTE_CONCEPTS = {"AUTO": "CAR", "HOTEL": "HOT"}


def _quote_items(t: Tables) -> DataFrame:
    """Car and hotel items of queued quote bookings, with their billing concept."""
    quotes = t.bookings.filter(is_true("is_quote"))
    cars = car_items(quotes, t.booking_queue, t.booking_services).select(
        "service_id", "booking_id", "invoice_key", "description", "supplier", "amount", F.lit("CAR").alias("concept")
    )
    hotels = hotel_items(quotes, t.booking_queue, t.booking_services).select(
        "service_id", "booking_id", "invoice_key", F.col("label").alias("description"), "supplier", "amount",
        F.lit("HOT").alias("concept"),
    )
    return cars.unionByName(hotels)


def quote_billing(spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Quote-mode invoices of queued quote bookings' car and hotel services.

    Each item is charged its rate as the concept's fare line, plus the taxes
    the concept's schedule defines for that charge, computed from their
    rates; invoices are validated for their header and numbered.
    """
    t = Tables(spark, base_dir)
    items = _quote_items(t)
    clients = t.bookings.select("booking_id", norm_code("client_code").alias("client_code"))
    pairs = items.join(clients, "booking_id", "left").select("concept", "client_code").distinct()
    pairs = pairs.join(
        t.client_accounts.select(norm_code("client_code").alias("client_code"), norm_code("fiscal_category").alias("fiscal_category")),
        "client_code",
        "left",
    )
    taxes = charges.concept_taxes(pairs, t.charge_schedule).filter(F.col("charge_code") == "TAR")
    with_client = items.join(clients, "booking_id", "left")
    taxed = with_client.join(
        taxes.select("concept", "client_code", "tax_code", "rate"),
        [with_client["concept"] == taxes["concept"], with_client["client_code"].eqNullSafe(taxes["client_code"])],
        "left",
    ).select(with_client["*"], "tax_code", "rate")
    tax_amount = F.coalesce(F.round(F.col("amount") * F.col("rate") * F.lit(0.01).cast("decimal(3,2)"), 2), F.lit(0)).cast(MONEY)
    withholding = F.col("tax_code") == "RTF"
    per_item = taxed.groupBy("invoice_key", "booking_id", "service_id", "amount").agg(
        F.sum(F.when(~withholding, tax_amount).otherwise(F.lit(0))).alias("taxes"),
        F.sum(F.when(withholding, tax_amount).otherwise(F.lit(0))).alias("withholdings"),
    )
    headers = per_item.groupBy("invoice_key").agg(
        F.min("booking_id").alias("booking_id"),
        F.count(F.lit(1)).alias("items"),
        F.sum(F.coalesce("amount", F.lit(0))).cast(MONEY).alias("subtotal"),
        F.sum("taxes").cast(MONEY).alias("taxes"),
        F.sum("withholdings").cast(MONEY).alias("withholdings"),
    ).withColumn("total", (F.col("subtotal") + F.col("taxes") - F.col("withholdings")).cast(MONEY))
    header_fields = t.bookings.select(
        "booking_id",
        norm_code("client_code").alias("client_code"),
        norm_code("branch").alias("branch"),
        norm_code("implant").alias("implant"),
        norm_code("seller").alias("seller"),
    )
    full = headers.join(header_fields, "booking_id", "left")
    routed = validate.route_outcomes(full, validate.header_violations(issue.check_header(full, t.offices)))
    numbered = issue.number_invoices(
        routed.filter(F.col("status") == "accepted").select("invoice_key", "booking_id"), t.bookings, t.offices
    ).select("invoice_key", "source", "series", "number_text")
    return routed.join(numbered, "invoice_key", "left")


def quote_status(spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """State of each queued quote after quote billing: partly settled (2) or settled (3).

    The quote total is the rate of all its car and hotel services; billed is
    what accepted quote invoices charged.
    """
    t = Tables(spark, base_dir)
    quotes_b = queued_bookings(t.bookings.filter(is_true("is_quote")).select("booking_id"), t.booking_queue)
    services = t.booking_services.filter(normalize_kind("kind").isin(*QUOTE_CONCEPTS)).join(quotes_b, "booking_id", "left_semi")
    rate = F.coalesce(F.col("car.rate"), F.col("hotel.rate"), F.lit(0)).cast(MONEY)
    quotes = services.groupBy(F.col("booking_id").alias("quote_id")).agg(
        F.sum(rate).cast(MONEY).alias("total"), F.count(F.lit(1)).alias("services")
    ).withColumn("closable", F.lit(False))
    billed_items = _quote_items(t)
    accepted = quote_billing(spark, base_dir, as_of).filter(F.col("status") == "accepted").select("invoice_key")
    billed = (
        billed_items.join(accepted, "invoice_key", "left_semi")
        .groupBy(F.col("booking_id").alias("quote_id"))
        .agg(F.sum("amount").cast(MONEY).alias("billed_amount"), F.count(F.lit(1)).alias("billed_services"))
    )
    return billing.quote_status(quotes, billed)
