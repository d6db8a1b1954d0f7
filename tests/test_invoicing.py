"""Hand-worked cases for invoice lines, rule fees, settings and the billing run's checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.test_cases import table
from travelbill.functions.money import quotient
from travelbill.operators import billing, charges, fees, reports
from travelbill.plans import batch, feed
from travelbill.plans import reports as report_jobs
from travelbill.sources.settings import Settings
from travelbill.sources.tables import Tables

AS_OF = "2026-07-02 00:00:00"


def test_quotients_round_once(spark):
    rows = [(D("1"), D("3")), (D("-1"), D("8")), (D("0.005"), D("1.0001")), (D("10"), D("0")), (D("0.01"), D("2"))]
    df = spark.createDataFrame(rows, "v decimal(19,4), d decimal(19,4)")
    got = [r[0] for r in df.select(quotient(F.col("v"), F.col("d"))).collect()]
    assert got == [D("0.33"), D("-0.13"), D("0.00"), None, D("0.01")]


def test_schedule_adds_charges_and_their_taxes(spark):
    services = table(spark, "booking_services", [
        {"service_id": 1, "booking_id": 1, "kind": "Srv", "concept": " seg", "fare": D("100"), "vat": D("19")},
        {"service_id": 2, "booking_id": 1, "kind": "Srv", "concept": "SEG", "fare": D("7")},
    ]).withColumn("client_code", F.lit("C1"))
    schedule = table(spark, "charge_schedule", [
        {"schedule_id": 1, "concept_code": "SEG", "charge_code": "PAP", "charge_type": "C", "default_amount": D("50")},
        {"schedule_id": 2, "concept_code": "SEG", "charge_code": "PAP", "charge_type": "C", "tax_code": "ICA", "tax_type": "I",
         "auto_calculate": True, "rate": D("1.25")},
        {"schedule_id": 3, "concept_code": "SEG", "charge_code": "TAR", "charge_type": "C", "default_amount": D("9")},
        {"schedule_id": 4, "client_code": "C1", "charge_code": "DTO", "charge_type": "D", "default_amount": D("5")},
    ])
    source = table(spark, "source_charges", [
        {"line_id": 9, "booking_id": 1, "service_id": 2, "code": "tar ", "line_type": "2", "amount": D("7")},
    ])
    clients = table(spark, "client_accounts", [{"client_code": "C1"}])
    lines = charges.service_charge_lines(services, source, schedule, clients)
    got = {(r.service_id, r.source, r.line_ref, r.code, r.kind, r.amount) for r in lines.collect()}
    assert got == {
        (1, "fixed", 0, "TAR", "C", D("100.0000")), (1, "fixed", 0, "OTR", "C", D("0.0000")),
        (1, "fixed", 0, "IVA", "I", D("19.0000")), (1, "schedule", 1, "PAP", "C", D("50.0000")),
        (1, "schedule", 2, "ICA", "I", D("0.6300")), (1, "schedule", 4, "DTO", "D", D("-5.0000")),
        (2, "source", 9, "TAR", "D", D("-7.0000")),
    }


def test_rule_fees_are_billed_in_the_tickets_currency(spark):
    ticket = {"fare": D("100"), "airline": "AV"}
    tickets = table(spark, "air_tickets", [
        {**ticket, "ticket_id": 1, "booking_id": 1, "currency": "COP", "fare_cash": D("100")},
        {**ticket, "ticket_id": 2, "booking_id": 1, "currency": "usd "},
        {**ticket, "ticket_id": 3, "booking_id": 2, "currency": "USD"},
        {**ticket, "ticket_id": 4, "booking_id": 1, "currency": "EUR"},
    ])
    bookings = table(spark, "bookings", [
        {"booking_id": 1, "nationality": 1, "fx_rate": D("4000")}, {"booking_id": 2, "nationality": 1, "fx_rate": D("0")},
    ])
    rule = {"concept_id": "1", "nationality": 0, "active": True, "reissued": 0, "emd": 0, "exempt_route": 0, "trip_type": 0,
            "price_kind": "fixed"}
    rules = table(spark, "fee_rules", [
        {**rule, "line_id": 10, "rule_id": 1, "amount": D("10"), "price_currency": "USD"},
        {**rule, "line_id": 11, "rule_id": 1, "amount": D("10"), "price_currency": "USD"},
        {**rule, "line_id": 20, "rule_id": 2, "amount": D("20000"), "price_currency": "COP"},
    ])
    day = dt.date(2026, 6, 1)
    rates = table(spark, "fx_rates", [
        {"rate_id": 1, "currency": "USD", "day": day, "rate": D("3900")},
        {"rate_id": 2, "currency": "usd ", "day": day, "rate": D("5000")},  # the day's corrected rate
        {"rate_id": 3, "currency": "USD", "day": dt.date(2026, 7, 2), "rate": D("1")},
    ])
    as_of = F.lit(dt.datetime(2026, 7, 1))
    got = {(r.ticket_id, r.line_id): (r.price, r.cash, r.card)
           for r in fees.billed_rule_fees(tickets, bookings, rules, rates, as_of).collect()}
    nothing = (None, None, None)
    assert got == {
        (1, 10): (D("50000"), D("50000"), D("0")), (1, 20): (D("20000"), D("20000"), D("0")),
        (2, 10): (D("10"), D("0"), D("10")), (2, 20): (D("5"), D("0"), D("5")),
        (3, 10): (D("10"), D("0"), D("10")), (3, 20): (D("4"), D("0"), D("4")),
        # No rate for euros: all three prices are unknown, and equal fees are one.
        (4, 10): nothing,
    }


def test_travel_report(spark):
    bookings = table(spark, "bookings", [
        {"booking_id": 1, "client_code": " c1", "booked_at": dt.datetime(2026, 3, 5), "cost_center": "x1", "raw_text": "", "gds": 1},
        {"booking_id": 2, "client_code": "C1", "booked_at": dt.datetime(2026, 3, 9), "cost_center": "X1 ", "raw_text": "", "gds": 1},
        {"booking_id": 3, "client_code": "0", "gds": 1},
    ])
    tickets = spark.createDataFrame(
        [(1, "COP", D("10")), (1, "cop", D("5")), (2, "COP", D("1")), (3, "USD", D("2"))],
        "booking_id long, currency string, source_amount decimal(19,4)",
    )
    leg = {"booking_id": 1, "seq": 1, "co2_kg": D("100")}
    segments = table(spark, "flight_segments", [leg, leg, {**leg, "seq": 2}, {**leg, "booking_id": 2}])
    got = {tuple(r) for r in reports.client_travel(tickets, bookings, segments).collect()}
    assert got == {("C1", "2026-03", "X1", "COP", 3, 2, D("16"), D("500")), (None, None, None, "USD", 1, 1, D("2"), D("0"))}


def test_travel_report_covers_the_pending_tickets(spark, small_dir):
    reported = report_jobs.client_travel_report(spark, small_dir).agg(F.sum("tickets"), F.sum("spend")).first()
    pending = feed.pending_invoice_totals(spark, small_dir).agg(F.sum("tickets"), F.sum("source_total")).first()
    assert tuple(reported) == tuple(pending)


@pytest.fixture(scope="module")
def own_settings(spark, small_dir):
    return batch.stored_settings(spark, small_dir)


def test_stored_settings_price_the_administrative_fee(spark, small_dir, own_settings):
    assert own_settings.fee_return == D("46000") and own_settings.admin_fee_on
    t = Tables(spark, small_dir)
    only_prices = Settings(admin_fee_on=True, fee_one_way=own_settings.fee_one_way, fee_return=own_settings.fee_return,
                           fallback_vat_rate=10)
    result = billing.bill(t, only_prices, F.lit(dt.datetime(2026, 7, 2)))
    domestic = result.items.filter((F.col("kind") == "TAO") & (F.col("concept") == "CAN"))
    paid = {(r.source_amount, r.vat) for r in domestic.select("source_amount", "vat").distinct().collect()}
    assert {(D("46000"), D("4600")), (D("28000"), D("2800"))} <= paid


def test_run_rejects_unknown_suppliers_and_lone_insurance(spark, small_dir):
    t = Tables(spark, small_dir)
    few = spark.createDataFrame([("P0001",)], "supplier string")
    result = billing.bill(t, Settings(), F.lit(dt.datetime(2026, 7, 2)), suppliers=few, needs_parent=("SEG", "ASI"))
    rules = {r.rule for r in result.violations.select("rule").distinct().collect()}
    assert {"unknown_supplier", "missing_parent_service"} <= rules
    scheduled = result.lines.filter(F.col("source") == "schedule")
    assert scheduled.count() > 0
    billed = result.lines.join(result.items, "item_key").agg(F.sum("amount")).first()[0]
    assert billed == result.lines.agg(F.sum("amount")).first()[0] == result.headers.agg(F.sum("billed_total")).first()[0]
    unpaid = result.items.filter(F.col("source_amount") > 0).join(result.payments, "item_key", "left_anti")
    assert unpaid.count() == 0


def test_disabled_billing_and_quote_mode(spark, small_dir):
    assert batch.run(spark, small_dir, AS_OF, Settings(enabled=False)).headers.count() == 0
    quotes = batch.run(spark, small_dir, AS_OF, Settings(quote_mode=True))
    assert {r.kind for r in quotes.items.select("kind").distinct().collect()} == {"SRV"}


def test_unbillable_bookings_go_to_the_quarantine(spark, odd_dir):
    from travelbill.session import state_dir
    from travelbill.sources.bookings import read_bookings

    kept = read_bookings(spark, odd_dir).count()
    written = spark.read.option("recursiveFileLookup", True).parquet(state_dir(spark, "quarantine"))
    own = written.select("booking_id", "reason").distinct()
    assert own.filter(F.col("reason").isNull()).count() == 0
    assert kept + own.count() == Tables(spark, odd_dir).bookings.count()
