"""Hand-worked cases for the billing steps, on small rows built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from travelbill.functions.money import money_round, percent_of
from travelbill.functions.ranking import id_bucket, prefix_bucket, rank_within
from travelbill.functions.routes import route_points, trip_type
from travelbill.functions.tickets import mask_card, normalize_ticket_number
from travelbill.operators import billing, charges, fees, fields, grouping, issue, payments, routes
from travelbill.operators.feed import filter_scope, ticket_amounts
from travelbill.sources import loaders
from travelbill.sources.schema import schema
from travelbill.sources.settings import load_settings, seed_missing, seed_rows


def table(spark, name, rows):
    """A DataFrame of table ``name`` with the given columns set and all others null."""
    s = schema(name)
    full = [tuple(r.get(f.name) for f in s.fields) for r in rows]
    return spark.createDataFrame(full, s)


def test_discount_lines_are_negated(spark):
    charges_df = table(
        spark, "source_charges",
        [{"line_id": 1, "booking_id": 7, "ticket_id": 70, "seq": 1, "code": " dsc ", "name": "x",
          "line_type": "2 ", "cash": D("50"), "card": D("0"), "amount": D("50")}],
    )
    queue = table(spark, "booking_queue", [{"booking_id": 7, "branch": "SUC01", "queued_at": dt.datetime(2026, 1, 1)}])
    row = loaders.load_charges(charges_df, queue).first()
    assert (row.code, row.kind, row.amount, row.cash, row.rate, row.service_id) == ("DSC", "D", D("-50.0000"), D("-50.0000"), D("0.0000"), 0)


def test_other_taxes_lose_fuel_and_airport_tax(spark):
    tickets = table(
        spark, "air_tickets",
        [{"ticket_id": 1, "fare": D("1000"), "vat": D("190"), "other_tax": D("100"), "fuel": D("30"), "airport_tax": D("20")},
         {"ticket_id": 2, "fare": D("10"), "other_tax": D("5"), "fuel": D("-1"), "airport_tax": None}],
    )
    rows = {r.ticket_id: r for r in ticket_amounts(tickets).collect()}
    assert rows[1].other_net == D("50.0000")
    assert rows[1].source_amount == D("1290.0000")
    assert rows[2].other_net == D("5.0000")
    assert rows[2].source_amount == D("14.0000")


def test_cash_share_follows_the_fare_ratio(spark):
    tickets = table(
        spark, "air_tickets",
        [{"ticket_id": 1, "fare": D("1000"), "fare_cash": D("250"), "airport_tax": D("20"), "vat_cash": D("0")},
         {"ticket_id": 2, "fare": D("0"), "vat_cash": D("1"), "airport_tax": D("20")},
         {"ticket_id": 3, "fare": D("3"), "fare_cash": D("1"), "airport_tax": D("1")}],
    )
    rows = {r.ticket_id: r for r in charges.split_cash_credit(tickets).collect()}
    assert (rows[1].airport_tax_cash, rows[1].airport_tax_card) == (D("5.0000"), D("15.0000"))
    assert (rows[2].airport_tax_cash, rows[2].airport_tax_card) == (D("20.0000"), D("0.0000"))
    assert (rows[3].airport_tax_cash, rows[3].airport_tax_card) == (D("0.3333"), D("0.6667"))
    for r in rows.values():
        assert r.fuel_cash + r.fuel_card == D("0") and r.other_cash + r.other_card == D("0")


def test_percentages_round_half_away_from_zero_or_truncate(spark):
    df = spark.createDataFrame([(D("100.30"), D("2.5")), (D("-100.30"), D("2.5"))], "v decimal(19,4), r decimal(8,4)")
    rows = df.select(
        percent_of(F.col("v"), F.col("r")).alias("p"), percent_of(F.col("v"), F.col("r"), truncate=True).alias("t"),
        money_round(F.lit(D("2.345")), 2).alias("h"),
    ).collect()
    assert (rows[0].p, rows[0].t) == (D("2.5100"), D("2.5000"))
    assert (rows[1].p, rows[1].t) == (D("-2.5100"), D("-2.5000"))
    assert rows[0].h == D("2.3500")


def test_client_groups_hold_at_most_n_tickets(spark):
    rows = [(i, 100 + i // 2, "C1", "PNR") for i in range(5)] + [(9, 300, None, "ABC")]
    tickets = spark.createDataFrame(rows, "ticket_id long, booking_id long, client_key string, invoice_key string")
    keys = {r.ticket_id: r.invoice_key for r in grouping.group_by_client(tickets, 2).collect()}
    assert [keys[i] for i in range(5)] == ["C1-0", "C1-0", "C1-1", "C1-1", "C1-2"]
    assert keys[9] == "ABC"


def test_bucketed_rank_equals_row_number(spark):
    rows = [(g, i * 7919 % 1_000_003, f"K{i * 31 % 997:05d}") for g in ("A", "B", "C") for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id long, key string")
    by_id = rank_within(df, ["g"], [id_bucket("id", 1000)], ["id"], "r").collect()
    by_key = rank_within(df, ["g"], [prefix_bucket("key", 3)], ["key", "id"], "r").collect()
    for ranked, order in ((by_id, lambda r: r.id), (by_key, lambda r: (r.key, r.id))):
        for g in ("A", "B", "C"):
            group = sorted((r for r in ranked if r.g == g), key=order)
            assert [r.r for r in group] == list(range(1, len(group) + 1))


def test_admin_fee_fare_bands(spark):
    fares = [D("300"), D("300.01"), D("800"), D("800.01")]
    tickets = spark.createDataFrame(
        [(i, 1, f, 2, "C1") for i, f in enumerate(fares)],
        "ticket_id long, booking_id long, fare decimal(19,4), booking_nationality int, client_key string",
    )
    segments = table(spark, "flight_segments", [])
    clients = table(
        spark, "client_accounts",
        [{"client_code": "C1", "tax_id": "1", "name": "n", "intl_300_price": D("1"), "intl_500_price": D("2"),
          "intl_800_price": D("3"), "intl_above_price": D("4")}],
    )
    result = {r.ticket_id: (r.band, r.price) for r in fees.admin_fee(tickets, segments, clients).collect()}
    assert result == {0: ("b300", D("1.0000")), 1: ("b500", D("2.0000")), 2: ("b800", D("3.0000")), 3: ("above", D("4.0000"))}


def test_empty_tax_line_takes_rate_of_parent(spark):
    lines = table(
        spark, "source_charges",
        [{"line_id": 1, "booking_id": 1, "ticket_id": 5, "seq": 1, "code": "TAR", "name": "t", "line_type": "1",
          "cash": D("50"), "card": D("150"), "amount": D("200")},
         {"line_id": 2, "booking_id": 1, "ticket_id": 5, "seq": 2, "code": "IVA", "name": "v", "line_type": "3",
          "parent_code": "tar ", "rate": D("19"), "cash": D("0"), "card": D("0"), "amount": D("0")},
         {"line_id": 3, "booking_id": 1, "ticket_id": None, "seq": 2, "code": "IVA", "name": "v", "line_type": "3",
          "parent_code": "TAR", "rate": D("19"), "cash": D("0"), "card": D("0"), "amount": D("0")}],
    )
    rows = {r.line_id: r for r in charges.derive_taxes(lines).collect()}
    assert (rows[2].amount, rows[2].cash, rows[2].card, rows[2].derived) == (D("38.0000"), D("9.5000"), D("28.5000"), True)
    assert rows[3].derived is False and rows[3].amount == D("0.0000")
    assert rows[1].derived is False


def test_first_payment_absorbs_the_difference(spark):
    lines = spark.createDataFrame([(1, D("1290"))], "ticket_id long, amount decimal(19,4)")
    paid = spark.createDataFrame([(1, 10, D("600")), (1, 11, D("400"))], "ticket_id long, payment_ref long, amount decimal(19,4)")
    rows = {r.payment_ref: r.amount for r in payments.rebalance_payments(lines, paid).collect()}
    assert rows == {10: D("890.0000"), 11: D("400.0000")}


def test_ticket_numbers_cards_and_routes(spark):
    # Card and ticket numbers below are made up for the test.
    df = spark.createDataFrame(
        [("1341234567890", "4111111111111111", "VI", "BOG/MDE/ /CTG"), (" 1234567890 ", "12345", "VI", "BOG-MDE-BOG")],
        "number string, card string, card_type string, route string",
    )
    rows = df.select(
        normalize_ticket_number("number").alias("n"), mask_card("card", "card_type").alias("m"),
        mask_card("card", "card_type", "vi").alias("shown"), route_points("route").alias("p"), trip_type("route").alias("t"),
    ).collect()
    assert [r.n for r in rows] == ["1234567890", "1234567890"]
    assert [r.m for r in rows] == ["1111", "12345"]
    assert rows[0].shown == "4111111111111111"
    assert rows[0].p == ["BOG", "MDE", "CTG"] and rows[0].t == "OW" and rows[1].t == "RT"
    bookings = spark.createDataFrame([(1, "BOG/MDE/ /CTG"), (2, "BOG"), (3, " ")], "booking_id long, route string")
    legs = [(r.booking_id, r.leg, r.origin, r.destination) for r in routes.route_legs(bookings).orderBy("booking_id", "leg").collect()]
    assert legs == [(1, 1, "BOG", "MDE"), (1, 2, "MDE", "CTG")]


def test_booking_route_and_first_destination(spark):
    segments = table(
        spark, "flight_segments",
        [{"booking_id": 1, "seq": 2, "origin": "mde", "destination": "BOG ", "departs_at": dt.datetime(2026, 1, 3)},
         {"booking_id": 1, "seq": 1, "origin": "BOG", "destination": "MDE", "departs_at": dt.datetime(2026, 1, 1)},
         {"booking_id": 1, "seq": 1, "origin": "BOG", "destination": "MDE", "departs_at": dt.datetime(2026, 1, 1)}],
    )
    bookings = spark.createDataFrame([(1,), (2,)], "booking_id long")
    assert routes.booking_route(segments).first().route == "BOG-MDE-BOG"
    dest = {r.booking_id: r.destination for r in routes.first_destination(bookings, segments).collect()}
    assert dest == {1: "MDE", 2: "XXX"}


def test_custom_fields_take_the_last_matching_line(spark):
    # A reservation record made up for the test.
    text = "\r\n".join(["HDR", "RM*CC-AB1234", "RM*PO-77  ", "RM*CC-ZZ9", "XRM*CC-NO", "RM*MOTIVO-   "])
    bookings = spark.createDataFrame([(1, 1, text)], "booking_id long, gds int, raw_text string")
    values = {r.field: r.value for r in fields.custom_field_values(bookings).collect()}
    assert values == {"cost_center": "ZZ9", "purchase_order": "77"}
    cut = fields.FieldSpec("cc", "RM", "CC-", start=3, length=4)
    first_only = spark.createDataFrame([(1, 1, "RM*CC-AB1234")], "booking_id long, gds int, raw_text string")
    assert fields.custom_field_values(first_only, [cut]).first().value == "1234"
    formula = fields.FieldFormula("ref", "Z!VAR_cost_center! & '/' + Z!VAR_purchase_order!")
    filled = fields.fill_templates(fields.custom_field_values(bookings), [formula]).first()
    assert filled.value == "ZZ9/77"


def test_quote_states(spark):
    quotes = spark.createDataFrame(
        [(1, D("100"), 1, False), (2, D("100"), 1, True), (3, D("100"), 2, False)],
        "quote_id long, total decimal(19,4), services int, closable boolean",
    )
    billed = spark.createDataFrame([(1, D("60"), 1), (2, D("60"), 1), (3, D("100"), 1)], "quote_id long, billed_amount decimal(19,4), billed_services int")
    states = {r.quote_id: r.state for r in billing.quote_status(quotes, billed).collect()}
    assert states == {1: 2, 2: 3, 3: 2}


def test_scope_lists_only_narrow(spark):
    queue = table(
        spark, "booking_queue",
        [{"booking_id": i, "branch": b, "implant": im, "queued_at": dt.datetime(2026, 1, 1)}
         for i, (b, im) in enumerate([("SUC01", None), (" suc02", "0"), ("SUC01", "IM011"), ("SUC03", " ")])],
    )
    everything = filter_scope(queue).count()
    one = {r.booking_id for r in filter_scope(queue, ["SUC01"]).collect()}
    more = {r.booking_id for r in filter_scope(queue, ["SUC01", "SUC02"]).collect()}
    no_implant = {r.booking_id for r in filter_scope(queue, [], ["0"]).collect()}
    assert everything == 4 and one == {0, 2} and one <= more and more == {0, 1, 2}
    assert no_implant == {0, 1, 3}


def test_authorisation_choice(spark):
    base = {"auth_expires_at": dt.datetime(2027, 1, 1), "block_expired": False, "use_seller": False, "warn_days": 0,
            "series": "AA", "last_number": 0}
    rows = [
        {**base, "office_id": 1, "code": "B1", "level": "branch", "source": "F1", "auth_number": "1", "auth_text": "t",
         "auth_first_no": 1, "auth_last_no": 9},
        {**base, "office_id": 2, "code": "I1", "level": "implant", "branch_id": 1, "source": "F2", "auth_number": "",
         "auth_text": "t", "auth_first_no": 1, "auth_last_no": 9},
        {**base, "office_id": 3, "code": "I2", "level": "implant", "branch_id": 1, "source": "F3", "auth_number": "3",
         "auth_text": "t", "auth_first_no": 1, "auth_last_no": 9},
        {**base, "office_id": 4, "code": "I3", "level": "implant", "branch_id": 5, "fulfilment_office_id": 3, "source": "F4",
         "auth_number": "4", "auth_text": "t", "auth_first_no": 1, "auth_last_no": 9},
        {**base, "office_id": 5, "code": "B2", "level": "branch", "source": "F5", "auth_number": None, "auth_text": None,
         "auth_first_no": 0, "auth_last_no": 0},
        {**base, "office_id": 6, "code": "I4", "level": "implant", "branch_id": 5, "source": "F6", "auth_number": None,
         "auth_text": None, "auth_first_no": 0, "auth_last_no": 0},
    ]
    offices = table(spark, "offices", rows)
    chosen = {r.office_id: r.auth_office_id for r in issue.resolve_authorization(offices).collect()}
    assert chosen == {1: 1, 2: 1, 3: 3, 4: 3, 5: None, 6: None}


def test_settings_rows_are_typed_and_seeded_without_overwriting(spark):
    rows = spark.createDataFrame([(901, "30"), (902, "suc01, SUC02"), (445, "S"), (33, "x")], "setting_id long, value string")
    settings = load_settings(rows)
    assert settings.wait_seconds == 30 and settings.branches == ("SUC01", "SUC02") and settings.group_by_client
    assert settings.decimals == 2 and settings.enabled
    seeded = {r.setting_id: r.value for r in seed_missing(rows, seed_rows(spark)).collect()}
    assert seeded[901] == "30" and seeded[900] == "S" and seeded[903] == ""


def test_lists_numbers_and_quote_items(spark, small_dir):
    from travelbill.functions.codes import safe_number, split_list
    from travelbill.operators.feed import billable_items
    from travelbill.sources.tables import Tables

    df = spark.createDataFrame([("F1, F2,,F3", " 42 "), (None, "4x")], "refs string, code string")
    rows = df.select(split_list("refs").alias("l"), safe_number("code").alias("n")).collect()
    assert [(p.pos, p.value) for p in rows[0].l] == [(1, "F1"), (2, "F2"), (4, "F3")]
    assert rows[0].n == 42 and rows[1].n is None and rows[1].l == []
    t = Tables(spark, small_dir)
    quote = billable_items(t.bookings, t.booking_queue, t.air_tickets, t.flight_segments, t.booking_services,
                           t.client_accounts, mode="quote")
    assert {r.kind for r in quote.select("kind").distinct().collect()} <= {"AUTO", "HOTEL"}
    assert quote.filter(F.col("invoice_key").endswith("-C")).count() == quote.count()


def test_range_bucketed_rank_equals_row_number(spark):
    from travelbill.functions.ranking import rank_within_ranges

    # Keys sharing a long prefix, as client-grouped invoice keys do.
    rows = [("O1", f"C00042-{i:05d}") for i in range(700)] + [("O2", f"P{i:04d}") for i in range(50)]
    ranked = rank_within_ranges(spark.createDataFrame(rows, "office string, key string"), ["office"], ["key"], "r", 7)
    for office in ("O1", "O2"):
        group = sorted((r for r in ranked.collect() if r.office == office), key=lambda r: r.key)
        assert [r.r for r in group] == list(range(1, len(group) + 1))


def test_agent_and_nationality_options(spark):
    from travelbill.operators.feed import resolve_agent, resolve_nationality

    base = {"auth_expires_at": dt.datetime(2027, 1, 1), "block_expired": False, "warn_days": 0, "series": "AA",
            "last_number": 0, "auth_first_no": 0, "auth_last_no": 0, "source": "F"}
    offices = table(spark, "offices", [
        {**base, "office_id": 1, "code": "SUC01", "level": "branch", "use_seller": False},
        {**base, "office_id": 2, "code": "SUC02", "level": "branch", "use_seller": True},
        {**base, "office_id": 3, "code": "IM011", "level": "implant", "branch_id": 1, "use_seller": False},
    ])
    bookings = table(spark, "bookings", [
        {"booking_id": 1, "branch": "suc01", "agent": "a1", "seller": "s1", "office": "X", "issuing_office": "Y", "gds": 2, "nationality": 1},
        {"booking_id": 2, "branch": "SUC02", "agent": "a2", "seller": " ", "office": "X", "issuing_office": "X", "gds": 1, "nationality": 1},
        {"booking_id": 3, "branch": "SUC01", "agent": "a3", "seller": "s3", "office": "X", "issuing_office": "IM011", "gds": 1, "nationality": 2},
    ])
    plain = {r.booking_id: r.agent for r in resolve_agent(bookings, offices).collect()}
    with_rule = {r.booking_id: r.agent for r in resolve_agent(bookings, offices, issuing_office_rule=True).collect()}
    assert plain == {1: "A1", 2: "A2", 3: "A3"}
    assert with_rule == {1: "S1", 2: "A2", 3: "A3"}

    tickets = table(spark, "air_tickets", [
        {"ticket_id": 10, "booking_id": 1, "airline": " av", "penalty": "50", "nationality": 2},
        {"ticket_id": 11, "booking_id": 3, "airline": "AV", "doc_type": "emd"},
        {"ticket_id": 12, "booking_id": 2, "airline": "LA", "penalty": "50"},
    ])
    services = table(spark, "booking_services", [{"service_id": 20, "booking_id": 9}])
    default = {r.item_id: r.nationality for r in resolve_nationality(tickets, services, bookings).collect()}
    assert default == {10: 1, 11: 2, 12: 1, 20: 1}
    emd = {r.item_id: r.nationality for r in resolve_nationality(
        tickets, services, bookings, emd_override=True, emd_airlines=["AV"], emd_value=3).collect()}
    assert emd == {10: 3, 11: 3, 12: 1, 20: 1}
    own = {r.item_id: r.nationality for r in resolve_nationality(tickets, services, bookings, use_own=True).collect()}
    assert own[10] == 2


def test_parameter_laws_on_sample_data(spark, small_dir):
    from travelbill.plans import feed as jobs

    assert jobs.gate_gds_services(spark, small_dir, enabled_gds=()).count() == 0
    everything = jobs.filter_billable(spark, small_dir).count()
    enrolled = jobs.filter_billable(spark, small_dir, enrolled_only=True).count()
    assert 0 < enrolled <= everything
    bsp = jobs.classify_items(spark, small_dir, bsp_only=True, as_of="2026-07-02 00:00:00")
    assert {r.transaction_type for r in bsp.filter(F.col("kind") == "AIRE").collect()} == {"1"}
    distinct_queued = spark.read.parquet(f"{small_dir}/booking_queue.parquet").select("booking_id").distinct().count()
    assert jobs.take_batch(spark, small_dir, n=10**6).count() == distinct_queued
    forced = {r.ticket_id: r for r in jobs.resolve_lodge_card(spark, small_dir, force_lodge=True).collect()}
    own = {r.ticket_id: r for r in jobs.resolve_lodge_card(spark, small_dir, own_fee_method=True).collect()}
    assert forced.keys() == own.keys()
    assert sum(r.fee_method == "TC" for r in forced.values()) >= sum(r.fee_method == "TC" for r in own.values())


def test_quote_items_describe_stays_and_rentals(spark):
    from travelbill.operators.feed import car_items, hotel_items

    queue = table(spark, "booking_queue", [{"booking_id": 1, "branch": "B", "queued_at": dt.datetime(2026, 1, 1)}])
    bookings = table(spark, "bookings", [{"booking_id": 1, "pnr": " abc123 "}])
    hotel = {"hotel_code": "h01", "checkin": dt.datetime(2026, 3, 1, 15), "checkout": dt.datetime(2026, 3, 4, 11),
             "nights": None, "rooms": 2, "rate": D("300")}
    car = {"car_type": "SUV", "pickup_at": dt.datetime(2026, 3, 1), "dropoff_at": dt.datetime(2026, 3, 5, 9),
           "city": "Bogota", "currency": "COP", "rate": D("120")}
    services = table(spark, "booking_services", [
        {"service_id": 1, "booking_id": 1, "kind": " hotel", "supplier": " ", "hotel": hotel, "used": False},
        {"service_id": 2, "booking_id": 1, "kind": "Auto ", "supplier": " hz ", "car": car, "void": None},
        {"service_id": 3, "booking_id": 1, "kind": "HOTEL", "hotel": None},
    ])
    h = hotel_items(bookings, queue, services).collect()
    assert [(r.service_id, r.nights, r.label, r.supplier, r.invoice_key, r.amount) for r in h] == [
        (1, 3, "3 noche(s), 2 hab.", "H01", "ABC123-C", D("300.0000"))
    ]
    c = car_items(bookings, queue, services).collect()
    assert [(r.service_id, r.description, r.supplier, r.amount) for r in c] == [
        (2, "Desde Bogota hasta 2026-03-05", "HZ", D("120.0000"))
    ]
