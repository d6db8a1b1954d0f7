"""Jobs over a folder of billing tables: booking, administrative and rule fees."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from travelbill.operators import fees
from travelbill.operators.feed import billable_tickets
from travelbill.plans.feed import as_of_column
from travelbill.sources.tables import Tables


def _billable(t: Tables) -> DataFrame:
    return billable_tickets(t.bookings, t.booking_queue, t.air_tickets, t.flight_segments, t.client_accounts)


def ticket_fees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking fees attached to their tickets."""
    t = Tables(spark, base_dir)
    return fees.ticket_fees(t.booking_fees, t.air_tickets)


def admin_fee(
    spark: SparkSession, base_dir: str, tariff: fees.AdminFeeTariff = fees.AdminFeeTariff()
) -> DataFrame:
    """Administrative fee of each billable ticket."""
    t = Tables(spark, base_dir)
    return fees.admin_fee(_billable(t), t.flight_segments, t.client_accounts, tariff)


def admin_fee_vat(
    spark: SparkSession,
    base_dir: str,
    domestic_rate: float = 19,
    international_rate: float = 0,
    fallback_rate: float = 19,
) -> DataFrame:
    """VAT of each ticket's agency fee."""
    t = Tables(spark, base_dir)
    return fees.admin_fee_vat(t.air_tickets, t.bookings, domestic_rate, international_rate, fallback_rate)


def _facts(t: Tables) -> DataFrame:
    return fees.ticket_rule_facts(t.air_tickets, t.bookings)


def match_fee_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (ticket, rule) whose attributes match."""
    t = Tables(spark, base_dir)
    return fees.match_fee_rules(_facts(t), t.fee_rules)


def _applicable(t: Tables) -> tuple[DataFrame, DataFrame]:
    facts = _facts(t)
    applicable = fees.applicable_rule_lines(fees.matched_rules(facts, t.fee_rules), t.fee_rules)
    return applicable, facts


def filter_rule_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule lines that apply to each matched ticket."""
    return _applicable(Tables(spark, base_dir))[0].select("ticket_id", "rule_id", "line_id")


def price_rule_lines(
    spark: SparkSession, base_dir: str, decimals: int = 2, truncate: bool = False
) -> DataFrame:
    """Price of each applicable rule line of a ticket."""
    t = Tables(spark, base_dir)
    applicable, _ = _applicable(t)
    return fees.priced_rule_lines(applicable, t.fee_rules, decimals, truncate).select(
        "ticket_id", "line_id", "base_value", "rate", "price"
    )


def tier_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier price of every tiered rule line for every ticket."""
    t = Tables(spark, base_dir)
    return fees.tier_price(t.air_tickets, t.fee_rules)


def convert_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed rule prices of applicable lines in the ticket's currency."""
    t = Tables(spark, base_dir)
    pairs, facts = _applicable(t)
    return fees.convert_currency(pairs.select("ticket_id", "line_id"), facts, t.fee_rules, t.bookings, t.fx_rates)


def allocate_rule_fee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cash or card side and cost centre of each rule fee."""
    t = Tables(spark, base_dir)
    applicable, facts = _applicable(t)
    priced = fees.priced_rule_lines(applicable, t.fee_rules).select("ticket_id", "line_id", "price")
    return fees.allocate_rule_fee(priced, facts, t.bookings, t.offices)


def dedupe_fees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule fees with identical fees of one ticket collapsed."""
    t = Tables(spark, base_dir)
    applicable, _ = _applicable(t)
    priced = fees.priced_rule_lines(applicable, t.fee_rules).select("ticket_id", "line_id", "price")
    return fees.dedupe_fees(priced, t.fee_rules)


# Billing day whose exchange rates price the fees unless another is given.
RATES_AS_OF = "2026-07-01 00:00:00"


def generate_fees(spark: SparkSession, base_dir: str, as_of: dt.datetime | str = RATES_AS_OF) -> DataFrame:
    """All generated fee items of the billable tickets of queued bookings."""
    t = Tables(spark, base_dir)
    return fees.generate_fees(
        _billable(t), t.bookings, t.booking_fees, t.flight_segments, t.client_accounts, t.fee_rules,
        t.fx_rates, as_of_column(as_of),
    )


def billed_rule_fees(spark: SparkSession, base_dir: str, as_of: dt.datetime | str = RATES_AS_OF) -> DataFrame:
    """Rule fees of billable tickets in the ticket's currency, on its cash or card side."""
    t = Tables(spark, base_dir)
    tickets = _billable(t).select(*t.air_tickets.columns)
    return fees.billed_rule_fees(tickets, t.bookings, t.fee_rules, t.fx_rates, as_of_column(as_of))


def fee_revenue_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generated fees of billable tickets per source and concept, with amounts."""
    return fees.fee_revenue_summary(generate_fees(spark, base_dir))
