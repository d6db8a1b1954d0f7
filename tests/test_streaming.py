"""The queue read as a stream gives the batch result, in any batching and after restarts."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_as_sql, next_free_numbers, rows_of
from travelbill.plans import feed
from travelbill.sources.tables import Tables
from travelbill.sql import statement
from travelbill.streaming import items as item_stream
from travelbill.streaming import queue as stream


def _split_copy(spark, small_dir: str, parts: int) -> str:
    """A folder with the small tables, the queue split into ``parts`` files in arrival order."""
    folder = Path(tempfile.mkdtemp(prefix="travelbill-stream-"))
    for table in Path(small_dir).glob("*.parquet"):
        if table.name != "booking_queue.parquet":
            shutil.copy(table, folder / table.name)
    queue = spark.read.parquet(f"{small_dir}/booking_queue.parquet")
    ordered = queue.withColumn("part", F.ntile(parts).over(Window.orderBy("queued_at", "booking_id")))
    for part in range(1, parts + 1):
        ordered.filter(F.col("part") == part).drop("part").coalesce(1).write.parquet(
            str(folder / "booking_queue.parquet" / f"part={part:03d}")
        )
    return str(folder)


def test_queue_intake_matches_batch(spark, small_dir):
    t = Tables(spark, small_dir)
    expected = rows_of(stream.queue_intake(t.booking_queue, t.bookings))
    assert rows_of(stream.queue_intake_stream(spark, small_dir)) == expected


def test_pending_totals_independent_of_batching_and_restart(spark, small_dir):
    expected = rows_of(feed.pending_invoice_totals(spark, small_dir))
    assert rows_of(stream.pending_totals_stream(spark, small_dir)) == expected
    split = _split_copy(spark, small_dir, 4)
    one_file_per_batch = stream.pending_totals_stream(spark, split, max_files_per_trigger=1)
    assert rows_of(one_file_per_batch) == expected
    restarted = stream.pending_totals_stream(spark, split, max_files_per_trigger=1)
    assert rows_of(restarted) == expected


def test_carried_state_bills_each_item_once_and_numbers_continue(spark, small_dir):
    from travelbill.streaming import billing as stream_billing

    headers = stream_billing.carry_state(spark, small_dir, batches=3)
    accepted = headers.filter(F.col("status") == "accepted")
    assert {r.batch for r in headers.select("batch").distinct().collect()} == {0, 1, 2}
    per_office: dict[int, list[int]] = {}
    for r in accepted.select("office_id", "number").collect():
        per_office.setdefault(r.office_id, []).append(r.number)
    for office, numbers in per_office.items():
        numbers.sort()
        assert numbers == next_free_numbers(Tables(spark, small_dir), office, len(numbers))


def test_stream_billing_accepts_what_the_batch_accepts(spark, small_dir):
    from travelbill.plans import batch
    from travelbill.streaming import billing as stream_billing

    streamed = stream_billing.bill_stream(spark, small_dir)
    whole = batch.bill_batch(spark, small_dir)
    def accepted_keys(df):
        return sorted(r.invoice_key for r in df.filter(F.col("status") == "accepted").select("invoice_key").collect())

    assert accepted_keys(streamed) == accepted_keys(whole)


def test_queue_intake_independent_of_batching(spark, small_dir):
    t = Tables(spark, small_dir)
    expected = rows_of(stream.queue_intake(t.booking_queue, t.bookings))
    split = _split_copy(spark, small_dir, 3)
    assert rows_of(stream.queue_intake_stream(spark, split, max_files_per_trigger=1)) == expected
    assert rows_of(stream.queue_intake_stream(spark, split, max_files_per_trigger=1)) == expected


def test_stream_billing_over_several_files_bills_each_item_once(spark, small_dir):
    from travelbill.streaming import billing as stream_billing

    split = _split_copy(spark, small_dir, 3)
    headers = stream_billing.bill_stream(spark, split, max_files_per_trigger=1)
    assert {r.batch for r in headers.select("batch").distinct().collect()} == {0, 1, 2}
    ledger = stream_billing.BillingLedger(spark, stream.StreamRun.for_job(spark, "bill_stream", split).table)
    accepted = ledger.read("headers").filter(F.col("status") == "accepted").select("batch", "invoice_key")
    items = ledger.read("items").join(accepted, ["batch", "invoice_key"], "left_semi").filter(F.col("kind").isin("AIRE", "SRV"))
    assert items.count() > 0
    assert items.groupBy("kind", "item_id").count().filter(F.col("count") > 1).count() == 0
    numbers = accepted.join(ledger.read("headers"), ["batch", "invoice_key"]).groupBy("office_id", "number").count()
    assert numbers.filter(F.col("count") > 1).count() == 0


# The sums of each item of the feed, over the lines and payments that plain SQL gives it.
BILLED_ITEMS = f"""
WITH feed AS ({statement("billable_item_feed")}),
codes AS (
    SELECT 'AIRE' AS kind, ticket_id AS item_id, upper(trim(currency)) AS currency FROM air_tickets
    UNION ALL SELECT 'SRV', service_id, upper(trim(currency)) FROM booking_services
), ticket_lines AS ({statement("item_charges")}), service_lines AS ({statement("service_charge_lines")}),
lines AS (
    SELECT 'AIRE' AS kind, ticket_id AS item_id, amount FROM ticket_lines
    UNION ALL SELECT 'SRV', service_id, amount FROM service_lines
), ticket_payments AS ({statement("item_payments")}),
payments AS (
    SELECT 'AIRE' AS kind, ticket_id AS item_id, method_id, amount FROM ticket_payments
    UNION ALL
    SELECT 'SRV', service_id, CASE upper(trim(method)) WHEN 'EFE' THEN 1 ELSE 2 END, amount
    FROM source_payments WHERE service_id IS NOT NULL AND upper(trim(method)) IN ('EFE', 'TC')
    UNION ALL
    SELECT 'SRV', service_id, CASE WHEN pay_amount > 0 AND upper(trim(pay_card_code)) NOT IN ('', '0') THEN 2 ELSE 1 END,
           CASE WHEN coalesce(pay_amount, 0) = 0 THEN greatest(fare, 0) ELSE greatest(pay_amount, 0) END
    FROM booking_services WHERE service_id NOT IN (SELECT service_id FROM source_payments WHERE service_id IS NOT NULL)
), charged AS (SELECT kind, item_id, sum(amount) AS charged FROM lines GROUP BY ALL
), paid AS (
    SELECT kind, item_id, sum(amount) FILTER (method_id = 1) AS paid_cash, sum(amount) FILTER (method_id = 2) AS paid_card
    FROM payments GROUP BY ALL
)
SELECT kind, item_id, invoice_key, currency, coalesce(charged, 0) AS charged, coalesce(paid_cash, 0) AS paid_cash,
       coalesce(paid_card, 0) AS paid_card
FROM feed LEFT JOIN codes USING (kind, item_id) LEFT JOIN charged USING (kind, item_id) LEFT JOIN paid USING (kind, item_id)
"""


def test_billed_items_equal_sql_in_any_batching(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same_as_sql(item_stream.billed_items_stream(spark, folder), BILLED_ITEMS, folder)
    split = _split_copy(spark, small_dir, 3)
    for _ in range(2):  # the second time nothing new arrives
        assert_same_as_sql(item_stream.billed_items_stream(spark, split, max_files_per_trigger=1), BILLED_ITEMS, small_dir)


def test_a_failed_batch_of_items_is_billed_again(spark, small_dir, monkeypatch):
    split = _split_copy(spark, small_dir, 2)
    whole = item_stream.booking_items
    calls = []

    def fails_once(t, bookings):
        calls.append(1)
        found = whole(t, bookings)
        if len(calls) == 2:
            found["lines"] = found["lines"].withColumn("amount", F.raise_error(F.lit("lost")).cast("decimal(19,4)"))
        return found

    monkeypatch.setattr(item_stream, "booking_items", fails_once)
    with pytest.raises(StreamingQueryException):
        item_stream.billed_items_stream(spark, split, max_files_per_trigger=1)
    assert_same_as_sql(item_stream.billed_items_stream(spark, split, max_files_per_trigger=1), BILLED_ITEMS, small_dir)
