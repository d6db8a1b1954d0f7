"""Fee generation: booking fees, the administrative fee and rule fees.

Rule fees come from a rule table matched against every ticket on eight
attributes, any of which a rule may leave open; it is joined on its equality
keys, and Spark chooses whether to broadcast it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travelbill.functions.codes import is_set, is_true, norm_code, norm_text
from travelbill.functions.money import money_round, percent_of, quotient, zero_if_null
from travelbill.functions.routes import trip_type
from travelbill.functions.tickets import normalize_ticket_number
from travelbill.operators.exchange import LOCAL_CURRENCY, in_local, with_rate
from travelbill.operators.feed import client_master
from travelbill.sources.schema import MONEY, PCT

# Keys that the tickets of one billing concept are dealt over.
CONCEPT_SALTS = 16

DOMESTIC_ADMIN_FEE = "CAN"
INTERNATIONAL_ADMIN_FEE = "CAI"
BOOKING_FEE_CONCEPTS = ("1", "2")
# International administrative-fee fare bands: upper bound (inclusive) and name.
FARE_BANDS = ((300, "b300"), (500, "b500"), (800, "b800"))
ABOVE_BAND = "above"
CLIENT_BAND_PRICES = {
    "ow": "dom_oneway_price",
    "rt": "dom_return_price",
    "b300": "intl_300_price",
    "b500": "intl_500_price",
    "b800": "intl_800_price",
    "above": "intl_above_price",
}


# ---------------------------------------------------------------- booking fees


def ticket_fees(fees: DataFrame, tickets: DataFrame) -> DataFrame:
    """Booking fees attached to the tickets whose number they carry.

    Numbers compare in their ten-digit form. Only fee concepts 1 and 2 count.
    A reissued number can match several tickets; each match is a row.
    """
    fee_rows = fees.withColumn("concept", F.trim("concept")).filter(
        F.col("concept").isin(*BOOKING_FEE_CONCEPTS)
    ).select(
        "fee_id",
        "booking_id",
        normalize_ticket_number("ticket_number").alias("number_key"),
        "concept",
        "amount",
        "description",
    )
    ticket_rows = tickets.select(
        "ticket_id",
        "booking_id",
        normalize_ticket_number("number").alias("number_key"),
        norm_code("fee_method").alias("fee_method"),
    )
    matched = fee_rows.join(ticket_rows, ["booking_id", "number_key"], "inner")
    return matched.select(
        "fee_id",
        "ticket_id",
        "concept",
        F.col("amount").cast(MONEY).alias("amount"),
        F.coalesce(norm_text("description"), F.concat(F.lit("Fee "), F.col("number_key"))).alias(
            "description"
        ),
        F.when(F.col("fee_method") == "TC", F.lit(2)).otherwise(F.lit(1)).alias("method_id"),
    )


# ---------------------------------------------------------------- administrative fee


@dataclass(frozen=True)
class AdminFeeTariff:
    """Agency-wide administrative-fee prices and switch."""

    ow: float | None = None
    rt: float | None = None
    b300: float | None = None
    b500: float | None = None
    b800: float | None = None
    above: float | None = None
    global_on: bool = False

    def price(self, band: str):
        return getattr(self, band)


def segment_round_trip(segments: DataFrame) -> DataFrame:
    """Per booking: true when its segments, by seq, end where they start."""
    order = F.struct("seq", "departs_at")
    ends = segments.groupBy("booking_id").agg(
        F.min_by(F.upper(F.trim("origin")), order).alias("first_origin"),
        F.max_by(F.upper(F.trim("destination")), order).alias("last_destination"),
    )
    return ends.select(
        "booking_id",
        F.coalesce(F.col("first_origin") == F.col("last_destination"), F.lit(False)).alias("round_trip"),
    )


def admin_fee(
    tickets: DataFrame, segments: DataFrame, clients: DataFrame, tariff: AdminFeeTariff = AdminFeeTariff()
) -> DataFrame:
    """Administrative fee of each billable ticket, priced by route type or fare band.

    ``tickets`` are billable tickets (with ``client_key`` and
    ``booking_nationality``). Domestic tickets pay the one-way or return price;
    international ones a price by fare band on the fare as stored. The client's
    own price beats the agency's; the fee applies when the client has any own
    price or the agency switch is on, and only a positive price is emitted.
    """
    client_prices = [F.col(c) for c in CLIENT_BAND_PRICES.values()]
    prices = client_master(clients).select(
        "client_key",
        *[F.col(c).cast(MONEY).alias(c) for c in CLIENT_BAND_PRICES.values()],
        F.greatest(*[c.isNotNull() for c in client_prices]).alias("own_tariff"),
    )
    fare = zero_if_null("fare")
    band = F.when(
        F.col("booking_nationality") == 1,
        F.when(is_true("round_trip"), F.lit("rt")).otherwise(F.lit("ow")),
    )
    intl = F.lit(ABOVE_BAND)
    for bound, name in reversed(FARE_BANDS):
        intl = F.when(fare <= bound, F.lit(name)).otherwise(intl)
    band = band.otherwise(intl)
    flown = segments.join(tickets.select("booking_id").distinct(), "booking_id", "left_semi")
    joined = (
        tickets.join(segment_round_trip(flown), "booking_id", "left")
        .join(prices, "client_key", "left")
        .withColumn("band", band)
    )
    own = F.lit(None).cast(MONEY)
    agency = F.lit(None).cast(MONEY)
    for name, column in CLIENT_BAND_PRICES.items():
        own = F.when(F.col("band") == name, F.col(column)).otherwise(own)
        value = tariff.price(name)
        if value is not None:
            agency = F.when(F.col("band") == name, F.lit(value).cast(MONEY)).otherwise(agency)
    applies = is_true("own_tariff") | F.lit(tariff.global_on)
    priced = joined.withColumn("price", F.coalesce(own, agency).cast(MONEY))
    return priced.filter(applies & (F.col("price") > 0)).select("ticket_id", "band", "price")


def admin_fee_vat(
    tickets: DataFrame,
    bookings: DataFrame,
    domestic_rate: float = 19,
    international_rate: float = 0,
    fallback_rate: float = 19,
) -> DataFrame:
    """VAT of the agency fee on each ticket, by domestic or international tax rate."""
    joined = tickets.filter(F.col("fee") > 0).join(
        bookings.select("booking_id", F.col("nationality").alias("booking_nationality")), "booking_id", "left"
    )
    domestic = F.coalesce(F.col("booking_nationality") == 1, F.lit(False))
    def effective(rate_value: float) -> Column:
        return F.lit(rate_value if rate_value else fallback_rate).cast(PCT)

    rate = F.when(domestic, effective(domestic_rate)).otherwise(effective(international_rate))
    vat = percent_of(F.col("fee"), rate)
    by_card = F.coalesce(norm_code("fee_method") == "TC", F.lit(False))
    cash = F.when(by_card, F.lit(0).cast(MONEY)).otherwise(vat)
    return joined.select(
        "ticket_id",
        F.when(domestic, F.lit(DOMESTIC_ADMIN_FEE)).otherwise(F.lit(INTERNATIONAL_ADMIN_FEE)).alias("fee_code"),
        rate.alias("rate"),
        vat.alias("vat"),
        cash.alias("cash_vat"),
        (vat - cash).cast(MONEY).alias("card_vat"),
    )


# ---------------------------------------------------------------- rule fees


def ticket_rule_facts(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """The attributes rules test, for every ticket, codes normalised.

    concept is the booking's nationality as ``'1'``/``'2'``; method ``TC``
    when the first payment slot names a card, else ``EFE``.
    """
    booking_cols = bookings.select(
        "booking_id",
        F.col("nationality").alias("booking_nationality"),
        norm_code("client_code").alias("client"),
        norm_code("tour_code").alias("tour"),
        norm_code("branch").alias("branch_key"),
        norm_code("implant").alias("implant_key"),
        trip_type(F.col("route")).alias("trip"),
        F.col("route").alias("booking_route"),
        F.col("fx_rate").cast(MONEY).alias("booking_rate"),
    )
    joined = tickets.join(booking_cols, "booking_id", "left")
    return joined.select(
        "ticket_id",
        "booking_id",
        F.col("booking_nationality").cast("string").alias("concept"),
        "booking_nationality",
        "client",
        norm_code("airline").alias("airline_key"),
        "tour",
        F.when(is_set("pay1_card_code"), F.lit("TC")).otherwise(F.lit("EFE")).alias("method_key"),
        norm_code("currency").alias("currency_key"),
        "branch_key",
        "implant_key",
        is_set("reissued_number").alias("is_reissued"),
        F.coalesce(norm_code("doc_type") == "EMD", F.lit(False)).alias("is_emd"),
        F.lit(False).alias("is_exempt_route"),
        F.coalesce(F.col("trip") == "RT", F.lit(False)).alias("is_round_trip"),
        zero_if_null("fare").alias("fare0"),
        zero_if_null("vat").alias("vat0"),
        zero_if_null("other_tax").alias("other0"),
        zero_if_null("commission").alias("commission0"),
        "currency",
        "pay1_card_code",
        "fare_cash",
        "vat_cash",
        "other_cash",
        "booking_rate",
    )


def _rule_attributes(rules: DataFrame) -> DataFrame:
    return rules.select(
        "rule_id",
        F.trim("concept_id").alias("r_concept"),
        norm_code("client_code").alias("r_client"),
        norm_code("service_type").alias("r_service_type"),
        F.col("nationality").alias("r_nationality"),
        norm_code("airline").alias("r_airline"),
        norm_code("tour_code").alias("r_tour"),
        norm_code("method").alias("r_method"),
        norm_code("currency").alias("r_currency"),
    )


def _open_or_equal(rule_value: Column, item_value: Column) -> Column:
    return rule_value.isNull() | (rule_value == item_value)


# What a rule may ask of a ticket besides its concept: rule column, ticket column.
_ASKED = (
    ("r_client", "client"), ("r_nationality", "booking_nationality"), ("r_airline", "airline_key"),
    ("r_tour", "tour"), ("r_method", "method_key"), ("r_currency", "currency_key"),
)


def matched_rules(facts: DataFrame, rules: DataFrame, repeats: bool = False) -> DataFrame:
    """``facts`` rows paired with every rule whose attributes match, one row per (ticket, rule).

    ``facts`` come from :func:`ticket_rule_facts`; their columns are carried
    along so later steps need not join them again. A rule matches when its
    concept equals the ticket's and each other attribute is open or equal.

    Rules are indexed by what they leave open. A ticket meets the few patterns of
    open attributes that its concept's rules have, and within each pattern only the
    rules that ask for exactly its values, by equality. So the rows joined grow with
    the matches and not with the rules.

    Lines of one rule may ask for different things, so a ticket can meet a rule more than
    once. With ``repeats`` such pairs stay, for callers that group their rows anyway:
    dropping them shuffles every pair with all its columns.
    """
    attrs = _rule_attributes(rules).filter(F.col("r_service_type").isNull() & F.col("r_nationality").isNotNull()).withColumn(
        "r_nationality", F.when(~F.col("r_nationality").isin(0, 3), F.col("r_nationality"))
    )
    open_ = F.array(*[F.col(rule).isNull() for rule, _ in _ASKED])
    wanted = F.array(*[F.coalesce(F.col(rule).cast("string"), F.lit("")) for rule, _ in _ASKED])
    indexed = attrs.select("rule_id", "r_concept", open_.alias("pattern"), wanted.alias("wanted")).distinct()
    patterns = indexed.groupBy("r_concept").agg(F.collect_set("pattern").alias("patterns"))

    # A ticket without a value meets no rule that asks for one: no rule asks for a blank.
    own = [F.coalesce(F.col(item).cast("string"), F.lit(" ")) for _, item in _ASKED]
    items = (
        facts.filter(F.col("concept").isNotNull())
        .join(patterns, facts["concept"] == patterns["r_concept"], "inner")
        .select(*[facts[name] for name in facts.columns], F.explode("patterns").alias("pattern"))
        .withColumn("wanted", F.array(*[F.when(F.col("pattern")[i], F.lit("")).otherwise(value) for i, value in enumerate(own)]))
        # Most tickets share a few concepts, so each open pattern is dealt over several keys.
        .withColumn("salt", F.pmod(F.xxhash64("ticket_id"), F.lit(CONCEPT_SALTS)))
    )
    dealt = indexed.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(CONCEPT_SALTS - 1).cast("long"))))
    keyed = dealt.withColumnRenamed("r_concept", "concept")
    joined = items.join(keyed, ["concept", "pattern", "wanted", "salt"], "inner")
    pairs = joined.select(*facts.columns, "rule_id")
    return pairs if repeats else pairs.dropDuplicates(["ticket_id", "rule_id"])


def match_fee_rules(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (ticket, rule) whose attributes match; generic and client rules all fire."""
    return matched_rules(facts, rules).select("ticket_id", "rule_id")


def _tri_state(state: Column, fact: Column) -> Column:
    """Rule tri-state: 1 requires the fact, 2 forbids it, 0 or 3 ignore it."""
    return F.when(state == 1, fact).when(state == 2, ~fact).otherwise(F.lit(True))


def applicable_rule_lines(matched: DataFrame, rules: DataFrame) -> DataFrame:
    """Active lines of each matched rule that apply to the ticket, fact columns carried along.

    Branch and implant must be open or equal to the booking's, and the
    reissue, EMD, exempt-route and trip-type tri-states must hold.
    """
    lines = rules.select(
        "rule_id",
        "line_id",
        "active",
        F.col("reissued").alias("t_reissued"),
        F.col("emd").alias("t_emd"),
        F.col("exempt_route").alias("t_exempt"),
        F.col("trip_type").alias("t_trip"),
        norm_code("branch").alias("l_branch"),
        norm_code("implant").alias("l_implant"),
    )
    small = lines
    joined = matched.join(small, "rule_id", "inner")
    applies = (
        is_true("active")
        & _open_or_equal(F.col("l_branch"), F.col("branch_key"))
        & _open_or_equal(F.col("l_implant"), F.col("implant_key"))
        & _tri_state(F.col("t_reissued"), F.col("is_reissued"))
        & _tri_state(F.col("t_emd"), F.col("is_emd"))
        & _tri_state(F.col("t_exempt"), F.col("is_exempt_route"))
        & _tri_state(F.col("t_trip"), F.col("is_round_trip"))
    )
    return joined.filter(F.coalesce(applies, F.lit(False))).select(*matched.columns, "line_id")


def filter_rule_lines(matches: DataFrame, facts: DataFrame, rules: DataFrame) -> DataFrame:
    """(ticket, rule, line) of the applicable lines of matched (ticket, rule) pairs."""
    matched = matches.select("ticket_id", "rule_id").join(facts, "ticket_id", "inner")
    return applicable_rule_lines(matched, rules).select("ticket_id", "rule_id", "line_id")


def tier_amount(tiers: Column, value: Column) -> Column:
    """Amount of the tier with ``low <= value < high`` (lowest low on overlap), else 0."""
    holding = F.filter(tiers, lambda t: (t["low"] <= value) & (value < t["high"]))
    ordered = F.sort_array(F.transform(holding, lambda t: F.struct(t["low"].alias("low"), t["amount"].alias("amount"))))
    return F.coalesce(F.try_element_at(ordered, F.lit(1))["amount"], F.lit(0)).cast(MONEY)


def pct_base(base: Column) -> Column:
    """Base amount of a percentage line: 0 fare, 1 and 3 the ticket total, 2 commission."""
    total = F.col("fare0") + F.col("vat0") + F.col("other0")
    return (
        F.when(base == 0, F.col("fare0"))
        .when(base.isin(1, 3), total)
        .when(base == 2, F.col("commission0"))
        .cast(MONEY)
    )


def priced_rule_lines(applicable: DataFrame, rules: DataFrame, decimals: int = 2, truncate: bool = False) -> DataFrame:
    """Applicable lines with ``base_value``, ``rate`` and ``price`` added (fact columns kept)."""
    lines = rules.select(
        "line_id",
        F.lower(F.trim("price_kind")).alias("price_kind"),
        F.col("amount").alias("l_amount"),
        F.col("rate").cast(PCT).alias("l_rate"),
        "base",
        "tiers",
    )
    small = lines
    joined = applicable.join(small, "line_id", "inner")
    base_value = pct_base(F.col("base"))
    pct_price = money_round(
        zero_if_null(base_value) * F.coalesce(F.col("l_rate"), F.lit(0).cast(PCT)) * F.lit(0.01).cast("decimal(3,2)"),
        decimals,
        truncate,
    )
    is_pct = F.col("price_kind") == "pct"
    price = (
        F.when(F.col("price_kind") == "fixed", zero_if_null("l_amount"))
        .when(is_pct, pct_price)
        .when(F.col("price_kind") == "tiered", tier_amount(F.col("tiers"), F.col("fare0")))
        .otherwise(F.lit(0))
        .cast(MONEY)
    )
    return joined.select(
        *applicable.columns,
        F.when(is_pct, base_value).cast(MONEY).alias("base_value"),
        F.when(is_pct, F.col("l_rate")).cast(PCT).alias("rate"),
        price.alias("price"),
    )


def price_rule_lines(
    pairs: DataFrame, facts: DataFrame, rules: DataFrame, decimals: int = 2, truncate: bool = False
) -> DataFrame:
    """Price of each applicable (ticket, line): fixed, percentage of a base, or tier."""
    applicable = pairs.select("ticket_id", "line_id").join(facts, "ticket_id", "inner")
    return priced_rule_lines(applicable, rules, decimals, truncate).select(
        "ticket_id", "line_id", "base_value", "rate", "price"
    )


def tier_price(tickets: DataFrame, rules: DataFrame) -> DataFrame:
    """Tier price of every tiered rule line for every ticket fare.

    The result has one row per (ticket, tiered line) by definition, which is for
    looking at a few tickets; :func:`price_rule_lines` prices the lines that match.
    """
    small = rules.filter(F.lower(F.trim("price_kind")) == "tiered").select("line_id", "tiers")
    fares = tickets.select("ticket_id", zero_if_null("fare").alias("fare0"))
    return fares.crossJoin(small).select(
        "ticket_id", "line_id", tier_amount(F.col("tiers"), F.col("fare0")).alias("price")
    )


def paid_in_cash() -> Column:
    """Whether a ticket's rule fees go to cash: it paid some cash, or has no card."""
    return ((zero_if_null("fare_cash") + zero_if_null("vat_cash")) > 0) | ~is_set("pay1_card_code")


def convert_currency(pairs: DataFrame, facts: DataFrame, rules: DataFrame, bookings: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Fixed rule prices in the ticket's currency, at the rates of the booking's day.

    A price in another currency goes through the local one: multiplied by its own
    rate, then divided by that of the ticket's currency, where a dollar ticket keeps
    the rate its booking was sold at. Without a needed rate ``converted`` is null.
    """
    lines = rules.filter(F.lower(F.trim("price_kind")) == "fixed").select(
        "line_id", F.col("amount").cast(MONEY).alias("l_amount"), norm_code("price_currency").alias("l_currency")
    )
    sold = bookings.select("booking_id", "booked_at", F.col("fx_rate").cast(MONEY).alias("own_rate"))
    joined = pairs.join(facts, "ticket_id", "inner").join(lines, "line_id", "inner").join(sold, "booking_id", "left")
    priced = with_rate(joined, fx_rates, "l_currency", F.col("booked_at"), "from_rate")
    both = with_rate(priced, fx_rates, "currency_key", F.col("booked_at"), "day_rate")
    own_rate = F.when((F.col("currency_key") == "USD") & (F.col("own_rate") != 0), F.col("own_rate"))
    to_rate = F.coalesce(own_rate, F.col("day_rate"))
    differs = F.col("l_currency").isNotNull() & ~F.col("l_currency").eqNullSafe(F.col("currency_key"))
    converted = F.when(differs, quotient(in_local(F.col("l_amount"), F.col("from_rate")), to_rate)).otherwise(F.col("l_amount"))
    return both.select(
        "ticket_id",
        "line_id",
        F.col("l_currency").alias("price_currency"),
        F.col("currency_key").alias("ticket_currency"),
        F.when(differs, F.col("from_rate")).alias("from_rate"),
        F.when(differs, to_rate).alias("to_rate"),
        F.col("l_amount").alias("amount"),
        converted.cast(MONEY).alias("converted"),
    )


def allocate_rule_fee(
    priced: DataFrame,
    facts: DataFrame,
    bookings: DataFrame,
    offices: DataFrame,
    implant_cost_center: bool = True,
    branch_cost_center: bool = True,
) -> DataFrame:
    """Cash or card side and cost centre of each rule fee.

    A fee goes to cash when its ticket paid anything in cash or was not paid by
    card; otherwise to card. The cost centre is the implant's, else the
    branch's (each when enabled), else the booking's.
    """
    centres = offices.select(norm_code("code").alias("office_key"), norm_text("cost_center").alias("cc"))
    small = centres
    booking_cols = bookings.select("booking_id", norm_text("cost_center").alias("booking_cc"))
    joined = (
        priced.filter(F.col("price") > 0)
        .join(facts, "ticket_id", "inner")
        .join(booking_cols, "booking_id", "left")
        .join(small.select(F.col("office_key").alias("implant_key"), F.col("cc").alias("implant_cc")), "implant_key", "left")
        .join(small.select(F.col("office_key").alias("branch_key"), F.col("cc").alias("branch_cc")), "branch_key", "left")
    )
    to_cash = paid_in_cash()
    cash = F.when(to_cash, F.col("price")).otherwise(F.lit(0)).cast(MONEY)
    centre_choices = []
    if implant_cost_center:
        centre_choices.append(F.col("implant_cc"))
    if branch_cost_center:
        centre_choices.append(F.col("branch_cc"))
    centre_choices.append(F.col("booking_cc"))
    return joined.select(
        "ticket_id",
        "line_id",
        "price",
        F.when(to_cash, F.lit(1)).otherwise(F.lit(2)).alias("method_id"),
        cash.alias("cash"),
        (F.col("price") - cash).cast(MONEY).alias("card"),
        F.coalesce(*centre_choices).alias("cost_center"),
    )


def dedupe_fees(priced: DataFrame, rules: DataFrame) -> DataFrame:
    """Identical rule fees of one parent ticket collapsed into one.

    Fees are identical when they come from the same rule with the same price;
    equal fees of different tickets stay apart because the parent is part of
    the key.
    """
    rule_of_line = rules.select("line_id", "rule_id")
    small = rule_of_line
    return (
        priced.filter(F.col("price") > 0)
        .join(small, "line_id", "inner")
        .groupBy("ticket_id", "rule_id", "price")
        .agg(F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("collapsed"))
        .select("ticket_id", "rule_id", "line_id", "price", "collapsed")
    )


def rates_in_force(fx_rates: DataFrame, as_of: Column) -> DataFrame:
    """Latest usable rate of each currency (``currency``, ``rate``) up to ``as_of``; corrections win."""
    usable = fx_rates.filter((F.col("rate") != 0) & (F.col("day") <= F.to_date(as_of)))
    return usable.groupBy(F.upper(F.trim("currency")).alias("currency")).agg(
        F.max_by(F.col("rate").cast(MONEY), F.struct("day", "rate_id")).alias("rate")
    ).filter(F.col("currency") != LOCAL_CURRENCY)


def billed_rule_fees(
    tickets: DataFrame, bookings: DataFrame, rules: DataFrame, fx_rates: DataFrame, as_of: Column,
    decimals: int = 2, truncate: bool = False,
) -> DataFrame:
    """Rule fees of ``tickets`` in each ticket's currency, on the side that paid the ticket.

    A price in another currency goes through the local one at the rates in force
    on ``as_of``; dollar tickets are billed at their booking's own rate where it
    has one. Without a rate the price stays null. Equal fees of one ticket are
    one fee, under the lowest line id.
    """
    facts = ticket_rule_facts(tickets, bookings)
    matched = matched_rules(facts, rules, repeats=True)  # equal fees are grouped below
    priced = priced_rule_lines(applicable_rule_lines(matched, rules), rules, decimals, truncate)
    currencies = rules.select("line_id", norm_code("price_currency").alias("price_currency"))
    rates = rates_in_force(fx_rates, as_of)
    joined = (
        priced.join(currencies, "line_id")
        .join(rates.select(F.col("currency").alias("price_currency"), F.col("rate").alias("from_rate")), "price_currency", "left")
        .join(rates.select(F.col("currency").alias("currency_key"), F.col("rate").alias("to_rate")), "currency_key", "left")
    )
    one = F.lit(1).cast(MONEY)
    from_rate = F.when(F.col("price_currency") == LOCAL_CURRENCY, one).otherwise(F.col("from_rate"))
    own_rate = F.when((F.col("currency_key") == "USD") & (F.col("booking_rate") != 0), F.col("booking_rate"))
    to_rate = F.when(F.col("currency_key") == LOCAL_CURRENCY, one).otherwise(F.coalesce(own_rate, "to_rate"))
    local = F.round(F.col("price") * from_rate, 2).cast(MONEY)
    differs = F.col("price_currency").isNotNull() & ~F.col("price_currency").eqNullSafe(F.col("currency_key"))
    cash_paid = zero_if_null("fare_cash") + zero_if_null("vat_cash") + zero_if_null("other_cash")
    fees = joined.select(
        "ticket_id",
        "line_id",
        F.col("currency_key").alias("currency"),
        F.when(differs, quotient(local, to_rate)).otherwise(F.col("price")).cast(MONEY).alias("price"),
        "base_value",
        "rate",
        (cash_paid != 0).alias("by_cash"),
    )
    cash = F.when(F.col("by_cash") | F.col("price").isNull(), F.col("price")).otherwise(F.lit(0)).cast(MONEY)
    return (
        fees.groupBy("ticket_id", "currency", "price", "base_value", "rate", "by_cash")
        .agg(F.min("line_id").alias("line_id"))
        .withColumn("cash", cash)
        .select("ticket_id", "line_id", "currency", "price", "cash", (F.col("price") - F.col("cash")).cast(MONEY).alias("card"))
    )


GENERATED_FEE_COLUMNS = (
    "parent_ticket_id", "fee_source", "fee_ref", "concept", "amount", "vat", "method_id", "description",
)


def generate_fees(
    tickets: DataFrame,
    bookings: DataFrame,
    booking_fees: DataFrame,
    segments: DataFrame,
    clients: DataFrame,
    rules: DataFrame,
    fx_rates: DataFrame,
    as_of: Column,
    tariff: AdminFeeTariff = AdminFeeTariff(),
    decimals: int = 2,
    truncate: bool = False,
    vat_rate: float = 19,
) -> DataFrame:
    """Generated fee items of billable tickets, each tied to its parent ticket.

    Booking fees the reservation carries, the administrative fee (with VAT),
    and every rule fee with a positive price, as :func:`billed_rule_fees` bills it.
    """
    booking = ticket_fees(booking_fees, tickets).select(
        F.col("ticket_id").alias("parent_ticket_id"),
        F.lit("booking_fee").alias("fee_source"),
        F.col("fee_id").alias("fee_ref"),
        "concept",
        "amount",
        F.lit(0).cast(MONEY).alias("vat"),
        "method_id",
        "description",
    )
    admin = admin_fee(tickets, segments, clients, tariff)
    domestic = F.coalesce(F.col("booking_nationality") == 1, F.lit(False))
    admin_rows = admin.join(
        tickets.select("ticket_id", "booking_nationality", norm_code("fee_method").alias("fee_method_key")),
        "ticket_id",
    ).select(
        F.col("ticket_id").alias("parent_ticket_id"),
        F.lit("admin_fee").alias("fee_source"),
        F.lit(None).cast("long").alias("fee_ref"),
        F.when(domestic, F.lit(DOMESTIC_ADMIN_FEE)).otherwise(F.lit(INTERNATIONAL_ADMIN_FEE)).alias("concept"),
        F.col("price").alias("amount"),
        percent_of(F.col("price"), F.lit(vat_rate)).alias("vat"),
        F.when(F.col("fee_method_key") == "TC", F.lit(2)).otherwise(F.lit(1)).alias("method_id"),
        F.concat(F.lit("Tarifa administrativa "), F.col("band")).alias("description"),
    )
    billed = billed_rule_fees(tickets.drop("booking_nationality", "client_key"), bookings, rules, fx_rates, as_of, decimals, truncate)
    rule_rows = billed.filter(F.col("price") > 0).join(rules.select("line_id", "rule_id"), "line_id").select(
        F.col("ticket_id").alias("parent_ticket_id"),
        F.lit("rule").alias("fee_source"),
        F.col("line_id").alias("fee_ref"),
        F.col("rule_id").cast("string").alias("concept"),
        F.col("price").alias("amount"),
        F.lit(0).cast(MONEY).alias("vat"),
        F.when(F.col("cash") != 0, F.lit(1)).otherwise(F.lit(2)).alias("method_id"),
        F.concat(F.lit("Cargo por regla "), F.col("rule_id").cast("string")).alias("description"),
    )
    return booking.unionByName(admin_rows).unionByName(rule_rows)


def fee_revenue_summary(generated: DataFrame) -> DataFrame:
    """Generated fees per source and concept: how many, on how many tickets, for how much.

    ``generated`` is the output of :func:`generate_fees`. The aggregation is
    partial before the shuffle, so a concept that most tickets carry costs no
    more than any other.
    """
    return generated.groupBy("fee_source", "concept").agg(
        F.count(F.lit(1)).alias("fees"),
        F.approx_count_distinct("parent_ticket_id").alias("tickets_approx"),
        F.sum("amount").cast(MONEY).alias("amount"),
        F.sum("vat").cast(MONEY).alias("vat"),
    )
