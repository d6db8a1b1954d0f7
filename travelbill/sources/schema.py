"""Declared schemas of the booking, queue and master tables.

Money is ``decimal(19,4)``, percentages ``decimal(8,4)`` on a 0-100 scale and
times ``timestamp_ntz`` (local agency time, no zone). Reading with a declared
schema keeps types stable whatever the files say and lets the Parquet reader
prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql.types import DecimalType, StructType

MONEY = DecimalType(19, 4)
PCT = DecimalType(8, 4)

_DDL = {
    "bookings": """
        booking_id BIGINT, pnr STRING, gds INT, booked_at TIMESTAMP_NTZ,
        client_code STRING, client_tax_id STRING, client_name STRING,
        address STRING, city STRING, phone STRING, email STRING,
        branch STRING, implant STRING, agent STRING, seller STRING,
        office STRING, issuing_office STRING, route STRING, nationality INT,
        fx_rate DECIMAL(19,4), tour_code STRING, cost_center STRING,
        transaction_type STRING, is_quote BOOLEAN, raw_text STRING""",
    "booking_queue": """
        booking_id BIGINT, branch STRING, implant STRING, file_name STRING,
        queued_at TIMESTAMP_NTZ""",
    "air_tickets": """
        ticket_id BIGINT, booking_id BIGINT, number STRING, airline STRING,
        airline_prefix STRING, currency STRING, first_name STRING,
        last_name STRING, route STRING, nationality INT,
        fare DECIMAL(19,4), vat DECIMAL(19,4), airport_tax DECIMAL(19,4),
        fuel DECIMAL(19,4), other_tax DECIMAL(19,4), commission DECIMAL(19,4),
        fee DECIMAL(19,4), fee_vat DECIMAL(19,4),
        fare_cash DECIMAL(19,4), vat_cash DECIMAL(19,4), other_cash DECIMAL(19,4),
        fare_card DECIMAL(19,4), vat_card DECIMAL(19,4), other_card DECIMAL(19,4),
        pay1_amount DECIMAL(19,4), pay1_card_code STRING, pay1_card_number STRING,
        pay1_approval STRING, pay1_voucher STRING, pay1_instalments INT,
        pay2_amount DECIMAL(19,4), pay2_card_code STRING, pay2_card_number STRING,
        fee_method STRING, fee_card_code STRING, fee_card_number STRING,
        reissued_number STRING, penalty STRING, doc_type STRING,
        conjunctions INT, partial_pct DECIMAL(19,4), used BOOLEAN, void BOOLEAN""",
    "flight_segments": """
        booking_id BIGINT, seq INT, origin STRING, destination STRING,
        cabin STRING, departs_at TIMESTAMP_NTZ, arrives_at TIMESTAMP_NTZ,
        carrier STRING, flight STRING, fare_basis STRING,
        amount DECIMAL(19,4), co2_kg DECIMAL(19,4)""",
    "booking_services": """
        service_id BIGINT, booking_id BIGINT, idx INT, kind STRING,
        concept STRING, service_type STRING, supplier STRING,
        description STRING, currency STRING, nationality INT,
        fare DECIMAL(19,4), vat DECIMAL(19,4), other_tax DECIMAL(19,4),
        fare_cash DECIMAL(19,4), vat_cash DECIMAL(19,4),
        fare_card DECIMAL(19,4), vat_card DECIMAL(19,4),
        pay_amount DECIMAL(19,4), pay_card_code STRING, pay_card_number STRING,
        used BOOLEAN, void BOOLEAN,
        car STRUCT<car_type: STRING, pickup_at: TIMESTAMP_NTZ,
                   dropoff_at: TIMESTAMP_NTZ, city: STRING, currency: STRING,
                   rate: DECIMAL(19,4)>,
        hotel STRUCT<hotel_code: STRING, name: STRING, checkin: TIMESTAMP_NTZ,
                     checkout: TIMESTAMP_NTZ, nights: INT, rooms: INT,
                     city: STRING, rate: DECIMAL(19,4)>""",
    "source_charges": """
        line_id BIGINT, booking_id BIGINT, ticket_id BIGINT, service_id BIGINT,
        seq INT, code STRING, name STRING, line_type STRING,
        parent_code STRING, rate DECIMAL(8,4), cash DECIMAL(19,4),
        card DECIMAL(19,4), amount DECIMAL(19,4)""",
    "source_payments": """
        payment_id BIGINT, booking_id BIGINT, ticket_id BIGINT,
        service_id BIGINT, seq INT, method STRING, card_code STRING,
        card_number STRING, voucher STRING, expiry STRING, approval STRING,
        instalments INT, amount DECIMAL(19,4)""",
    "booking_fees": """
        fee_id BIGINT, booking_id BIGINT, ticket_number STRING, seq INT,
        concept STRING, subcode STRING, amount DECIMAL(19,4),
        description STRING""",
    "client_accounts": """
        client_code STRING, tax_id STRING, name STRING, address STRING,
        city STRING, phone STRING, email STRING, seller STRING,
        company_type STRING, fiscal_category STRING, vat_exempt BOOLEAN,
        opted_out BOOLEAN, enrolled BOOLEAN,
        dom_oneway_price DECIMAL(19,4), dom_return_price DECIMAL(19,4),
        intl_300_price DECIMAL(19,4), intl_500_price DECIMAL(19,4),
        intl_800_price DECIMAL(19,4), intl_above_price DECIMAL(19,4),
        lodge_card_code STRING, lodge_card_number STRING""",
    "offices": """
        office_id BIGINT, code STRING, level STRING, branch_id BIGINT,
        business_unit STRING, cost_center STRING, fixed_agent STRING,
        use_seller BOOLEAN, fulfilment_office_id BIGINT, source STRING,
        series STRING, last_number BIGINT, auth_number STRING,
        auth_text STRING, auth_first_no BIGINT, auth_last_no BIGINT,
        auth_expires_at TIMESTAMP_NTZ, block_expired BOOLEAN, warn_days INT""",
    "fee_rules": """
        line_id BIGINT, rule_id BIGINT, client_code STRING, concept_id STRING,
        service_type STRING, nationality INT, airline STRING,
        tour_code STRING, method STRING, currency STRING, active BOOLEAN,
        reissued INT, emd INT, exempt_route INT, trip_type INT,
        branch STRING, implant STRING, price_kind STRING,
        amount DECIMAL(19,4), rate DECIMAL(8,4), base INT,
        price_currency STRING,
        tiers ARRAY<STRUCT<low: DECIMAL(19,4), high: DECIMAL(19,4),
                           amount: DECIMAL(19,4)>>""",
    "charge_schedule": """
        schedule_id BIGINT, concept_code STRING, client_code STRING,
        fiscal_category STRING, charge_code STRING, charge_name STRING,
        charge_type STRING, charge_order INT, tax_code STRING,
        tax_type STRING, tax_order INT, default_amount DECIMAL(19,4),
        auto_calculate BOOLEAN, rate DECIMAL(8,4)""",
    "suppliers": """
        supplier_code STRING, name STRING, tax_id STRING, city STRING""",
    "fx_rates": """
        rate_id BIGINT, currency STRING, day DATE, rate DECIMAL(19,4)""",
    "settings": """
        setting_id BIGINT, value STRING""",
    "issued_invoices": """
        invoice_id BIGINT, source STRING, series STRING, number BIGINT,
        issued_at TIMESTAMP_NTZ, client_code STRING, total DECIMAL(19,4),
        replaced_by BIGINT""",
}

TABLES = tuple(_DDL)

# Tables whose size grows with the business; the rest are master data whose
# size is fixed by the agency's setup (offices, rules, schedules, clients).
GROWING = frozenset(
    {
        "bookings",
        "booking_queue",
        "air_tickets",
        "flight_segments",
        "booking_services",
        "source_charges",
        "source_payments",
        "booking_fees",
        "issued_invoices",
    }
)


def ddl(name: str) -> str:
    """DDL string of table ``name``."""
    return " ".join(_DDL[name].split())


def schema(name: str) -> StructType:
    """Declared ``StructType`` of table ``name``."""
    return StructType.fromDDL(ddl(name))
