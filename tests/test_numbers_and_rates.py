"""Issued numbers, replacement chains, exchange rates, formulas and stored runs on rows written by hand."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.test_cases import table
from travelbill.operators import billing, exchange, fees, fields, issue, numbering, routes, validate
from travelbill.plans import batch
from travelbill.session import new_run_dir
from travelbill.sources.runs import RunStore


def test_runs_of_numbers_go_on_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(numbering, "BLOCK", 4)
    numbers = [1, 2, 2, 3, 3, 3, 4, 4, 5, 9, 17, 18, 18, 30]
    issued = table(spark, "issued_invoices", [{"invoice_id": i, "source": " f1", "series": "A", "number": n} for i, n in enumerate(numbers)])
    found = {(r.state, r.first_number, r.last_number, r.numbers, r.invoices) for r in numbering.number_audit(issued).collect()}
    assert found == {
        ("repeated", 2, 4, 3, 7), ("repeated", 18, 18, 1, 2),
        ("missing", 6, 8, 3, 0), ("missing", 10, 16, 7, 0), ("missing", 19, 29, 11, 0),
    }


def test_replacement_chains_of_any_length_and_circles(spark):
    chain = {i: i + 1 for i in range(300)} | {400: 401, 401: 402, 402: 401, 410: 410, 420: 999, 421: 150}
    rows = [{"invoice_id": i, "replaced_by": n, "total": D(i)} for i, n in chain.items()] + [{"invoice_id": 300, "total": D(7)}]
    found = {r.invoice_id: tuple(r)[1:] for r in numbering.final_replacements(table(spark, "issued_invoices", rows)).collect()}
    assert found == {i: (300, 300 - i, D(7)) for i in range(300)} | {
        400: (None,) * 3, 401: (None,) * 3, 402: (None,) * 3, 410: (None,) * 3, 420: (999, 1, None), 421: (300, 151, D(7)),
    }


def test_numbers_skip_used_ones_and_stop_with_the_authorisation(spark, monkeypatch):
    monkeypatch.setattr(issue, "RANK_BLOCK", 2)
    offices = table(spark, "offices", [
        {"office_id": 1, "source": "F", "series": "A", "last_number": 10, "auth_last_no": 22},
        {"office_id": 2, "source": "F", "series": "B", "last_number": 5, "auth_last_no": 0},
    ])
    used = spark.createDataFrame([("F", "A", n, 1) for n in (3, 12, 13, 18)], "source string, series string, number long, invoices long")
    rows = [(f"k{i}", 1, "F", "A", 10 + i) for i in range(1, 12)] + [("x", 2, "F", "B", 6)]
    numbered = spark.createDataFrame(rows, "invoice_key string, office_id long, source string, series string, number long")
    found = {r.invoice_key: r.number for r in issue.free_numbers(numbered, offices, used).collect()}
    free = [11, 14, 15, 16, 17, 19, 20, 21, 22, None, None]
    assert found == {f"k{i}": n for i, n in enumerate(free, 1)} | {"x": 6}
    routed = issue.free_numbers(numbered, offices, used).select(
        "number", F.lit("accepted").alias("status"), *[F.lit(None).cast("string").alias(c) for c in ("rule", "message")]
    )
    assert {(r.status, r.rule) for r in validate.reject_unnumbered(routed).filter("number is null").collect()} == {("rejected", "range_exhausted")}
    taken = validate.check_duplicate_number(numbered, used)
    assert {r.invoice_key for r in taken.collect()} == {"k2", "k3", "k8"}


def test_each_sale_takes_the_rate_of_its_day(spark):
    day = lambda n: dt.date(2026, 3, n)
    rates = table(spark, "fx_rates", [
        {"rate_id": 1, "currency": "USD", "day": day(2), "rate": D(4000)}, {"rate_id": 4, "currency": "usd ", "day": day(2), "rate": D(4100)},
        {"rate_id": 2, "currency": "USD", "day": day(6), "rate": D(4200)}, {"rate_id": 3, "currency": "USD", "day": day(7), "rate": D(0)},
    ])
    sales = spark.createDataFrame([(n, "Usd", dt.datetime(2026, 3, n, 23, 59)) for n in (1, 2, 5, 6, 7, 30)] + [(99, "COP", None), (98, "USD", None)],
                                  "id int, currency string, at timestamp_ntz")
    found = {r.id: r.rate for r in exchange.with_rate(sales, rates, "currency", F.col("at"), "rate").collect()}
    assert found == {1: None, 2: D(4100), 5: D(4100), 6: D(4200), 7: D(4200), 30: D(4200), 99: D(1), 98: None}


def test_generated_rule_fees_are_the_billed_ones(spark, small_dir):
    from travelbill.plans import fees as jobs

    generated = jobs.generate_fees(spark, small_dir).filter("fee_source = 'rule'").select("parent_ticket_id", "fee_ref", "amount")
    billed = jobs.billed_rule_fees(spark, small_dir).filter("price > 0").select("ticket_id", "line_id", "price")
    assert generated.count() and sorted(map(tuple, generated.collect())) == sorted(map(tuple, billed.collect()))


def test_rule_rows_joined_grow_with_the_matches(spark):
    ticket = {"ticket_id": 1, "booking_id": 1, "airline": "AV", "currency": "COP"}
    facts = fees.ticket_rule_facts(table(spark, "air_tickets", [ticket]), table(spark, "bookings", [{"booking_id": 1, "nationality": 1, "client_code": "C1"}]))
    rule = {"concept_id": "1", "nationality": 0}
    asked = [{"airline": f"X{i}"} for i in range(500)] + [{"airline": "AV"}, {"client_code": "C1", "currency": "COP"}, {}, {"tour_code": "T"}, {"nationality": 2}]
    rules = table(spark, "fee_rules", [{**rule, **a, "rule_id": i, "line_id": i} for i, a in enumerate(asked)])
    assert {r.rule_id for r in fees.match_fee_rules(facts, rules).collect()} == {500, 501, 502}


def test_rules_met_more_than_once_are_billed_once_without_comparing_pairs(spark):
    tickets = [{"ticket_id": i, "booking_id": 1, "airline": a, "currency": "COP"} for i, a in ((1, "AV"), (2, "LA"), (3, None))]
    bookings = table(spark, "bookings", [{"booking_id": 1, "nationality": 1, "client_code": "C1"}])
    facts = fees.ticket_rule_facts(table(spark, "air_tickets", tickets), bookings)
    asked = [(1, {"airline": "AV"}), (1, {"client_code": "C1"}), (1, {"airline": "AV", "currency": "COP"}), (2, {"airline": "LA"}), (2, {"airline": "AV"}), (2, {"airline": "AV"})]
    rules = table(spark, "fee_rules", [{"concept_id": "1", "nationality": 0, "active": True, "reissued": 0, "emd": 0, "exempt_route": 0, "trip_type": 0,
                                       "price_kind": "fixed", "amount": D(10), **a, "rule_id": rule, "line_id": i} for i, (rule, a) in enumerate(asked)])
    assert sorted(map(tuple, fees.match_fee_rules(facts, rules).collect())) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)]
    billed = fees.billed_rule_fees(table(spark, "air_tickets", tickets), bookings, rules, table(spark, "fx_rates", []), F.lit(dt.datetime(2026, 7, 2)))
    assert sorted((r.ticket_id, r.line_id, r.price) for r in billed.collect()) == [(1, 0, D(10)), (2, 0, D(10)), (3, 0, D(10))]
    assert not re.search(r"Aggregate \[ticket_id#\w+, rule_id#", billed._jdf.queryExecution().optimizedPlan().toString())


def test_formulas_are_rows(spark):
    bookings = table(spark, "bookings", [{"booking_id": i, "gds": i, "raw_text": text} for i, text in ((1, "RM*CC-A+1 \r\nRM*PO-7"), (2, ""))])
    many = [(i, 0, f"field{i}", f"n{i}&Z!VAR_Cost_Center!") for i in range(2000)] + [(3000, 2, " Own ", "Z!VAR_reason!+fixed ")]
    values = fields.formula_values(bookings, fields.custom_field_values(bookings), spark.createDataFrame(many, fields.FORMULA_COLUMNS))
    found = {(r.booking_id, r.field): r.value for r in values.collect()}
    assert len(found) == 4001 and found[1, "field7"] == "n7A+1" and found[2, "field7"] == "n7" and found[2, "own"] == "fixed"


def test_segments_left_by_ticket_routes(spark):
    flown = [("BOG", "MDE"), ("mde ", "CTG"), ("CTG", "BOG"), ("BOG", "MDE")]
    segments = table(spark, "flight_segments", [{"booking_id": 1, "seq": i, "origin": a, "destination": b} for i, (a, b) in enumerate(flown)] * 2)
    legs = lambda *routes_: spark.createDataFrame([(1, list(r)) for r in routes_], "booking_id long, legs array<string>")
    left = lambda *r: [tuple(x) for x in routes.uncovered_segments(segments, legs(*r)).collect()]
    assert left(["MDE-CTG"]) == [(1, 3, "BOG-MDE/CTG-BOG/BOG-MDE")]
    assert left(["BOG-MDE"], ["MDE-CTG", "CTG-BOG"]) == []
    assert left([], ["MDE-CTG", "BOG-MDE"], ["BOG-MDE"] * 9) == [(1, 4, "BOG-MDE/MDE-CTG/CTG-BOG/BOG-MDE")]


def test_a_run_cut_short_leaves_nothing_visible(spark):
    store = RunStore(spark, new_run_dir(spark, "test-runs"))
    good = spark.range(3)
    with pytest.raises(PySparkException):
        store.commit("one", {"headers": good, "lines": good.select(F.raise_error(F.lit("lost")).cast("string").alias("x"))})
    assert store.read("one") is None
    assert {name: rows.count() for name, rows in store.commit("one", {"headers": good, "lines": good}).items()} == {"headers": 3, "lines": 3}


def test_a_run_reads_its_outputs_from_where_they_are_stored(spark, small_dir):
    store = RunStore(spark, new_run_dir(spark, "test-runs"))
    attempt = store.attempt()
    result = vars(batch.run(spark, small_dir, "2026-07-02 00:00:00", store=attempt.write))
    assert {name for name, rows in result.items() if rows is attempt.tables.get(name)} == {"headers", "items", "lines", "payments", "violations"}
    assert store.read("one") is None
    stored = store.commit("one", result, attempt)
    assert set(stored) == set(result) and all(stored[name].count() == rows.count() > 0 for name, rows in result.items())


HEADERS = "invoice_key string, status string, client_code string, source string, series string, number long, number_text string, office_id long, message string, manual boolean"


def test_outboxes_and_answers(spark):
    rows = [("a", "accepted", "C1", "F", "A", 7, "00000007", 1, None, False), ("b", "accepted", "C2", "F", "K", 8, "00000008", 2, None, True),
            ("c", "rejected", "C1", "F", None, None, None, None, "No", False), ("d", "accepted", "C3", "F", "A", 9, "00000009", 1, None, False)]
    headers = spark.createDataFrame(rows, HEADERS)
    keys = lambda df: sorted(r.invoice_key for r in df.collect())
    assert keys(billing.print_outbox(headers)) == ["a", "d"] and keys(billing.print_outbox(headers, False, True)) == ["b"]
    out = spark.createDataFrame([("C3",)], "client_code string")
    assert sorted((r.invoice_key, r.request) for r in billing.einvoice_outbox(headers, True, out, ("K",)).collect()) == [
        ("a", "request"), ("b", "contingency"), ("b", "request"),
    ]
    clients = table(spark, "client_accounts", [{"client_code": "C1", "fiscal_category": "b02"}, {"client_code": "C2", "vat_exempt": True}, {"client_code": "C3", "fiscal_category": "B02"}])
    assert {tuple(r) for r in billing.fiscal_number(headers, clients).collect()} == {("a", "B02-00000001"), ("d", "B02-00000002")}
    queue = spark.createDataFrame([(1,), (1,), (2,)], "booking_id long")
    assert billing.settle_queue(queue, spark.createDataFrame([(1,)], "booking_id long")).count() == 1
    offices = table(spark, "offices", [
        {"office_id": i, "level": "branch", "code": f"S{i}", "auth_number": "1", "auth_text": "x", "auth_first_no": 1, "auth_last_no": 99, "warn_days": warn,
         "auth_expires_at": dt.datetime(2026, 7, 10)} for i, warn in ((1, 30), (2, 0))])
    answers = {r.invoice_key: r for r in billing.invoice_response(headers, offices, F.lit(dt.datetime(2026, 7, 2))).collect()}
    assert answers["a"].expiry_warning and "8 días" in answers["a"].response
    assert not answers["b"].expiry_warning and answers["c"].response == "No"
