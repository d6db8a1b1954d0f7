"""Jobs without a plain-SQL statement, checked against straightforward pandas versions."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from travelbill.plans import batch, feed, fees
from travelbill.sources.tables import Tables

AS_OF = dt.datetime(2026, 7, 2)


def frame(base_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{base_dir}/{name}.parquet")


def norm(value):
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return None
    text = str(value).strip().upper()
    return None if text in ("", "0") else text


def truthy(value) -> bool:
    return bool(value) if value is not None and not pd.isna(value) else False


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_service_items(spark, request, folder):
    base = request.getfixturevalue(folder)
    bookings = frame(base, "bookings").set_index("booking_id")
    queued = set(frame(base, "booking_queue").booking_id) & set(bookings.index)
    expected = set()
    for s in frame(base, "booking_services").itertuples():
        if s.booking_id not in queued or str(s.kind).strip().upper() != "SRV":
            continue
        if truthy(s.used) or truthy(s.void):
            continue
        hotel = s.hotel if isinstance(s.hotel, dict) else None
        checkin = (hotel or {}).get("checkin") or AS_OF
        amount = sum(Decimal(0) if v is None or pd.isna(v) else Decimal(v) for v in (s.fare, s.vat, s.other_tax))
        expected.add((s.service_id, norm(s.concept) or "ASI", pd.Timestamp(checkin).to_pydatetime(), amount.quantize(Decimal("0.0001"))))
    got = {
        (r.service_id, r.concept, r.checkin, r.amount)
        for r in feed.service_items(spark, base, as_of=AS_OF).collect()
    }
    assert got == expected


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_classify_items(spark, request, folder):
    base = request.getfixturevalue(folder)
    bookings = frame(base, "bookings").set_index("booking_id")
    segments = frame(base, "flight_segments").sort_values(["seq", "departs_at"])
    first = segments.groupby("booking_id").departs_at.first()
    expected = set()
    for t in frame(base, "air_tickets").itertuples():
        b = bookings.loc[t.booking_id] if t.booking_id in bookings.index else None
        kind = norm(b.transaction_type) if b is not None else None
        tx = "1" if kind in ("A", "B") else kind
        depart = first.get(t.booking_id, AS_OF)
        expected.add(("AIRE", t.ticket_id, tx, 2 if norm(t.pay1_card_code) else 1, pd.Timestamp(depart).to_pydatetime()))
    got = {
        (r.kind, r.item_id, r.transaction_type, r.method_id, r.depart_at)
        for r in feed.classify_items(spark, base, as_of=AS_OF).filter(F.col("kind") == "AIRE").collect()
    }
    assert got == expected


def test_dedupe_keeps_one_fee_per_ticket_rule_and_price(spark, small_dir):
    priced = fees.price_rule_lines(spark, small_dir).toPandas()
    rules = frame(small_dir, "fee_rules")[["line_id", "rule_id"]]
    merged = priced[priced.price > 0].merge(rules, on="line_id")
    expected = merged.groupby(["ticket_id", "rule_id", "price"]).agg(line_id=("line_id", "min"), collapsed=("line_id", "size"))
    got = fees.dedupe_fees(spark, small_dir).toPandas().set_index(["ticket_id", "rule_id", "price"]).sort_index()
    assert got[["line_id", "collapsed"]].equals(expected.sort_index()[["line_id", "collapsed"]])


def test_convert_currency(spark, small_dir):
    rows = fees.convert_currency(spark, small_dir).collect()
    t = Tables(spark, small_dir)
    sold = {r.ticket_id: (r.booked_at, r.fx_rate) for r in t.air_tickets.join(t.bookings, "booking_id").select("ticket_id", "booked_at", "fx_rate").collect()}
    rates = t.fx_rates.collect()
    cent = lambda x: x.quantize(Decimal("0.01"), ROUND_HALF_UP)

    def rate(currency, when):
        if currency == "COP":
            return Decimal(1)
        quoted = [(r.day, r.rate_id, r.rate) for r in rates if r.currency.strip().upper() == currency and when and r.day <= when.date()]
        return max(quoted)[2] if quoted else None

    assert any(r.converted != r.amount for r in rows)
    for r in rows:
        when, own = sold[r.ticket_id]
        if r.price_currency in (None, r.ticket_currency):
            assert r.converted == r.amount
            continue
        first, then = rate(r.price_currency, when), (r.ticket_currency == "USD" and own) or rate(r.ticket_currency, when)
        assert r.converted == (cent(cent(r.amount * first) / then) if first and then else None)


def test_stored_invoices_round_trip(spark, small_dir):
    stored = batch.write_invoices(spark, small_dir, as_of=AS_OF)
    result = batch.run(spark, small_dir, AS_OF)
    accepted = result.headers.filter(F.col("status") == "accepted")
    assert stored.count() == accepted.count()
    def keys(df):
        return sorted(r.invoice_key for r in df.select("invoice_key").collect())

    assert keys(stored) == keys(accepted)
    stored_items = stored.select(F.explode("items").alias("i")).count()
    accepted_items = result.items.join(accepted.select("invoice_key"), "invoice_key", "left_semi").count()
    assert stored_items == accepted_items


def test_fee_revenue_summary_adds_up(spark, small_dir):
    generated = fees.generate_fees(spark, small_dir).toPandas()
    summary = fees.fee_revenue_summary(spark, small_dir).toPandas()
    assert summary.fees.sum() == len(generated)
    assert summary.amount.sum() == generated.amount.sum()
    by_source = generated.groupby("fee_source").size().to_dict()
    assert summary.groupby("fee_source").fees.sum().to_dict() == by_source
