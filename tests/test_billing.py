"""Invariants of the whole billing run on the small data folder."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import next_free_numbers
from travelbill.operators import billing, charges
from travelbill.plans import batch
from travelbill.sources.settings import Settings
from travelbill.sources.tables import Tables

AS_OF = "2026-07-02 00:00:00"


@pytest.fixture(scope="module")
def result(spark, small_dir):
    return batch.run(spark, small_dir, AS_OF)


def test_every_invoice_is_accepted_or_rejected(result):
    headers = result.headers.collect()
    assert headers
    assert {h.status for h in headers} <= {"accepted", "rejected"}
    assert all((h.status == "rejected") == (h.rule is not None) for h in headers)
    assert all((h.status == "accepted") == (h.number is not None) for h in headers)
    assert len({h.invoice_key for h in headers}) == len(headers)


def test_numbers_are_the_next_free_ones(spark, small_dir, result):
    per_office: dict[int, list[int]] = {}
    for h in result.headers.filter(F.col("status") == "accepted").collect():
        per_office.setdefault(h.office_id, []).append(h.number)
    for office, numbers in per_office.items():
        assert sorted(numbers) == next_free_numbers(Tables(spark, small_dir), office, len(numbers))


def test_each_source_item_is_billed_once(result):
    items = result.items.filter(F.col("kind").isin("AIRE", "SRV"))
    assert items.groupBy("kind", "item_id").count().filter(F.col("count") > 1).count() == 0
    fees = result.items.filter(~F.col("kind").isin("AIRE", "SRV"))
    assert fees.filter(F.col("parent_ticket_id").isNull()).count() == 0


def test_payments_add_up_to_lines(result):
    lines = result.lines.groupBy("item_key").agg(F.sum("amount").alias("lines"))
    paid = result.payments.groupBy("item_key").agg(F.sum("amount").alias("paid"))
    gaps = lines.join(paid, "item_key").filter(F.col("lines") != F.col("paid"))
    assert gaps.count() == 0


def test_cash_and_card_add_up(spark, small_dir):
    lines = charges.fixed_charge_lines(Tables(spark, small_dir).air_tickets)
    assert lines.filter(F.col("cash") + F.col("card") != F.col("value")).count() == 0


def test_log_covers_every_queued_booking(spark, small_dir, result):
    t = Tables(spark, small_dir)
    queued = t.booking_queue.join(t.bookings.select("booking_id"), "booking_id", "left_semi").select("booking_id").distinct()
    logged = result.log.select("booking_id").distinct()
    assert queued.join(logged, "booking_id", "left_anti").count() == 0
    assert result.log.filter(F.col("message").isNull()).count() == 0


def test_result_does_not_depend_on_partitioning(spark, small_dir, result):
    columns = ["invoice_key", "status", "rule", "number", "source_total", "billed_total", "item_count"]
    before = sorted(tuple(r) for r in result.headers.select(*columns).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(tuple(r) for r in batch.run(spark, small_dir, AS_OF).headers.select(*columns).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert again == before


def test_documents_nest_items_under_invoices(spark, small_dir):
    docs = batch.assemble_invoices(spark, small_dir, AS_OF)
    ticket = docs.select("fields", F.explode("items").alias("item")).filter("item.kind = 'AIRE' and fields is not null").first()
    assert ticket.item.passenger.last_name and ticket.item.segments[0].origin and ticket.fields
    row = docs.filter(F.size("items") > 0).first()
    assert row is not None
    assert row["item_count"] == len(row["items"])
    item = row["items"][0]
    total = sum((c["amount"] for c in item["charges"]), Decimal(0)) + sum(
        (t["amount"] for c in item["charges"] for t in c["taxes"]), Decimal(0)
    ) + sum((t["amount"] for t in item["unattached_taxes"]), Decimal(0))
    assert total == sum((p["amount"] for p in item["payments"]), Decimal(0)) or not item["payments"]


def test_office_summary_counts_every_invoice(spark, small_dir, result):
    summary = billing.office_billing_summary(result.headers)
    assert summary.agg(F.sum("invoices")).first()[0] == result.headers.count()


@pytest.mark.parametrize(
    "settings",
    [Settings(group_by_client=True, tickets_per_invoice=3), Settings(one_invoice_per_ticket=True, emd_override=True, emd_airlines=("AV",))],
    ids=["per_client", "per_ticket"],
)
def test_grouping_settings(spark, small_dir, settings):
    result = batch.run(spark, small_dir, AS_OF, settings)
    air = result.items.filter(F.col("kind") == "AIRE")
    per_key = air.groupBy("invoice_key").count().collect()
    limit = 3 if settings.group_by_client else 1
    client_keys = [r for r in per_key if "-" in r.invoice_key or settings.one_invoice_per_ticket]
    assert all(r["count"] <= limit for r in client_keys if not r.invoice_key.endswith("-C"))
    assert result.headers.filter(F.col("status").isNull()).count() == 0


def test_replayed_micro_batch_gives_the_same_invoices(spark, small_dir):
    import tempfile

    from travelbill.plans.feed import as_of_column
    from travelbill.streaming.billing import BillingLedger, bill_increment

    t = Tables(spark, small_dir)
    ledger = BillingLedger(spark, tempfile.mkdtemp(prefix="travelbill-ledger-"))
    first, second = t.booking_queue.randomSplit([0.5, 0.5], seed=7)
    columns = ["invoice_key", "status", "number", "billed_total"]
    bill_increment(t, ledger, first, 0, Settings(), as_of_column(AS_OF))
    bill_increment(t, ledger, second, 1, Settings(), as_of_column(AS_OF))
    before = sorted(tuple(r) for r in ledger.read("headers").select("batch", *columns).collect())
    bill_increment(t, ledger, second, 1, Settings(), as_of_column(AS_OF))
    after = sorted(tuple(r) for r in ledger.read("headers").select("batch", *columns).collect())
    assert after == before
    items = ledger.read("items").join(
        ledger.read("headers").filter(F.col("status") == "accepted").select("batch", "invoice_key"), ["batch", "invoice_key"]
    ).filter(F.col("kind").isin("AIRE", "SRV"))
    assert items.groupBy("kind", "item_id").count().filter(F.col("count") > 1).count() == 0
    for stored in ("lines", "payments"):  # each batch keeps those of its own items
        assert ledger.read(stored).join(ledger.read("items"), ["batch", "item_key"], "left_anti").count() == 0
        assert ledger.read(stored).select("batch").distinct().count() == 2


def test_quote_mode_bills_cars_and_hotels(spark, small_dir):
    result = batch.run(spark, small_dir, AS_OF, Settings(quote_mode=True))
    services = result.items.filter(F.col("kind") == "SRV")
    assert services.count() > 0
    assert {r.concept for r in services.select("concept").distinct().collect()} <= {"CAR", "HOT"}
    t = Tables(spark, small_dir)
    quotes = t.bookings.filter(F.col("is_quote")).select("booking_id")
    assert services.join(quotes, "booking_id", "left_anti").count() == 0
