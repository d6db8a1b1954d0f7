"""Charge and tax lines of billed items, and the default charge schedule.

An item either carries its own charge lines from the reservation (source
lines) or gets the fixed lines derived from its amounts. Services and fees
also take the charges and taxes their billing concept defines, adjusted for
the client's own discounts and fiscal category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travelbill.functions.codes import is_true, norm_code, normalize_kind
from travelbill.functions.money import cash_part, percent_of, zero_if_null
from travelbill.operators.feed import ticket_amounts
from travelbill.sources.loaders import line_kind, signed
from travelbill.sources.schema import MONEY, PCT

# Fixed lines of a ticket without source lines: fare, airport tax, fuel,
# other taxes (charges, kind C) and VAT (tax, kind I).
FIXED_LINES = (
    ("TAR", "C", "fare0", "always"),
    ("TUA", "C", "airport_tax0", "always"),
    ("CMB", "C", "fuel0", "always"),
    ("OTR", "C", "other_net", "non_negative"),
    ("IVA", "I", "vat0", "non_negative"),
)
FIXED_CODES = tuple(code for code, *_ in FIXED_LINES)
CLIENT_DISCOUNT_ORDER = 999


def _fixed_lines_array():
    return F.array(
        *[
            F.struct(
                F.lit(code).alias("code"),
                F.lit(kind).alias("kind"),
                F.col(value).alias("value"),
                (F.lit(True) if rule == "always" else F.col(value) >= 0).alias("keep"),
            )
            for code, kind, value, rule in FIXED_LINES
        ]
    )


def _with_fixed_values(tickets: DataFrame) -> DataFrame:
    return (
        ticket_amounts(tickets)
        .withColumn("fare0", zero_if_null("fare"))
        .withColumn("vat0", zero_if_null("vat"))
    )


def fixed_charge_lines(tickets: DataFrame) -> DataFrame:
    """Fixed charge and tax lines of each ticket, split into cash and card.

    ``TAR``, ``TUA`` and ``CMB`` always; ``OTR`` and ``IVA`` when not
    negative. The cash part follows the ticket's cash fare ratio.
    """
    lines = _with_fixed_values(tickets).select(
        "ticket_id",
        "fare",
        "fare_cash",
        "vat_cash",
        F.inline(F.filter(_fixed_lines_array(), lambda line: line["keep"])),
    )
    cash = cash_part(F.col("value"), F.col("fare"), F.col("fare_cash"), F.col("vat_cash"))
    return lines.select(
        "ticket_id",
        "code",
        "kind",
        F.col("value").cast(MONEY).alias("value"),
        cash.alias("cash"),
        (F.col("value") - cash).cast(MONEY).alias("card"),
    )


def split_cash_credit(tickets: DataFrame) -> DataFrame:
    """Cash and card parts of airport tax, fuel and other taxes by the cash fare ratio."""
    parts = []
    for name, out in (("airport_tax", "airport_tax"), ("fuel", "fuel"), ("other_tax", "other")):
        value = zero_if_null(name)
        cash = cash_part(value, F.col("fare"), F.col("fare_cash"), F.col("vat_cash"))
        parts += [cash.alias(f"{out}_cash"), (value - cash).cast(MONEY).alias(f"{out}_card")]
    return tickets.select("ticket_id", *parts)


def item_charges(tickets: DataFrame, charges: DataFrame) -> DataFrame:
    """Charge lines of each ticket: its source lines if it has any, else the fixed lines.

    Source lines keep repeats, get their kind from the line type and are
    negated for discounts and withholdings.
    """
    line_type = F.trim("line_type")
    with_ticket = charges.filter(F.col("ticket_id").isNotNull())
    source = with_ticket.join(tickets.select("ticket_id"), "ticket_id", "left_semi").select(
        "ticket_id",
        F.lit("source").alias("source"),
        F.col("line_id").alias("line_ref"),
        F.upper(F.trim("code")).alias("code"),
        line_kind(line_type).alias("kind"),
        signed(F.col("amount"), line_type).alias("amount"),
    )
    without = tickets.join(with_ticket.select("ticket_id"), "ticket_id", "left_anti")
    fixed = _with_fixed_values(without).select(
        "ticket_id", F.inline(F.filter(_fixed_lines_array(), lambda line: line["keep"]))
    ).select(
        "ticket_id",
        F.lit("fixed").alias("source"),
        F.lit(None).cast("long").alias("line_ref"),
        "code",
        "kind",
        F.col("value").cast(MONEY).alias("amount"),
    )
    return source.unionByName(fixed)


def derive_taxes(charges: DataFrame) -> DataFrame:
    """Zero-valued tax lines filled from their parent charge and rate, one level deep.

    The parent is the item's non-zero charge line (type 1) whose code equals
    the tax's parent code, the lowest line id when several. Lines of one item
    share (booking, ticket, service); a null id is a value of its own.
    """
    item = ["booking_id", "ticket_id", "service_id"]
    lines = charges.select(
        *item,
        "line_id",
        F.upper(F.trim("code")).alias("code"),
        F.upper(F.trim("parent_code")).alias("parent_code"),
        F.upper(F.trim("line_type")).alias("line_type"),
        "rate",
        "cash",
        "card",
        "amount",
    )
    parents = (
        lines.filter((F.col("line_type") == "1") & (F.col("amount") != 0))
        .groupBy(*item, "code")
        .agg(F.min_by(F.struct("amount", "cash", "card"), "line_id").alias("parent"))
        .select(*[F.col(c).alias(f"p_{c}") for c in item], F.col("code").alias("p_code"), "parent")
    )
    wanted = (F.col("line_type") == "3") & (F.col("amount") == 0) & (F.col("rate") > 0)
    to_derive = lines.filter(wanted)
    matched = to_derive.join(
        parents,
        [to_derive[c].eqNullSafe(parents[f"p_{c}"]) for c in item]
        + [to_derive["parent_code"] == parents["p_code"]],
        "left",
    )
    derived = matched.select(
        "line_id",
        F.when(F.col("parent").isNotNull(), percent_of(F.col("parent.amount"), F.col("rate")))
        .otherwise(F.col("amount"))
        .alias("amount"),
        F.when(F.col("parent").isNotNull(), percent_of(F.col("parent.cash"), F.col("rate")))
        .otherwise(F.col("cash"))
        .alias("cash"),
        F.when(F.col("parent").isNotNull(), percent_of(F.col("parent.card"), F.col("rate")))
        .otherwise(F.col("card"))
        .alias("card"),
        F.col("parent").isNotNull().alias("derived"),
    )
    kept = lines.filter(~F.coalesce(wanted, F.lit(False))).select(
        "line_id",
        F.col("amount").cast(MONEY).alias("amount"),
        F.col("cash").cast(MONEY).alias("cash"),
        F.col("card").cast(MONEY).alias("card"),
        F.lit(False).alias("derived"),
    )
    return kept.unionByName(derived)


# ---------------------------------------------------------------- schedule


def concept_pairs(services: DataFrame, bookings: DataFrame, clients: DataFrame) -> DataFrame:
    """Distinct (concept, client) pairs of services with a set concept.

    Carries the client's normalised fiscal category (null when the client is
    unknown or has none).
    """
    pairs = (
        services.filter(norm_code("concept").isNotNull())
        .join(bookings.select("booking_id", "client_code"), "booking_id", "left")
        .select(norm_code("concept").alias("concept"), norm_code("client_code").alias("client_code"))
        .distinct()
    )
    categories = (
        clients.select(
            norm_code("client_code").alias("client_code"),
            norm_code("fiscal_category").alias("fiscal_category"),
        )
        .filter(F.col("client_code").isNotNull())
        .groupBy("client_code")
        .agg(F.min("fiscal_category").alias("fiscal_category"))
    )
    return pairs.join(categories, "client_code", "left").select("concept", "client_code", "fiscal_category")


def normalized_schedule(schedule: DataFrame) -> DataFrame:
    """Charge schedule with codes normalised."""
    return schedule.select(
        "schedule_id",
        norm_code("concept_code").alias("concept_code"),
        norm_code("client_code").alias("s_client"),
        norm_code("fiscal_category").alias("s_category"),
        norm_code("charge_code").alias("charge_code"),
        "charge_name",
        F.upper(F.trim("charge_type")).alias("charge_type"),
        "charge_order",
        norm_code("tax_code").alias("tax_code"),
        F.upper(F.trim("tax_type")).alias("tax_type"),
        "tax_order",
        F.col("default_amount").cast(MONEY).alias("default_amount"),
        "auto_calculate",
        F.col("rate").cast(PCT).alias("rate"),
    )


def _default_rows(pairs: DataFrame, sched: DataFrame) -> DataFrame:
    """Rows of the pair's concept that belong to no client and no category."""
    defaults = sched.filter(F.col("s_client").isNull() & F.col("s_category").isNull())
    return pairs.join(defaults, pairs["concept"] == defaults["concept_code"], "inner")


def _category_rows(pairs: DataFrame, sched: DataFrame) -> DataFrame:
    """Rows of the client's fiscal category for the pair's concept."""
    rows = sched.filter(F.col("s_category").isNotNull())
    return pairs.join(
        rows,
        (pairs["concept"] == rows["concept_code"]) & (pairs["fiscal_category"] == rows["s_category"]),
        "inner",
    )


def _client_rows(pairs: DataFrame, sched: DataFrame) -> DataFrame:
    """The client's own rows for the pair's concept or for every concept."""
    rows = sched.filter(F.col("s_client").isNotNull())
    joined = pairs.join(rows, pairs["client_code"] == rows["s_client"], "inner")
    return joined.filter(F.col("concept_code").isNull() | (F.col("concept_code") == F.col("concept")))


def _pairs_with_category(pairs: DataFrame, sched: DataFrame) -> DataFrame:
    return _category_rows(pairs, sched).select("concept", "client_code").distinct()


def concept_charges(pairs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Default charges of each pair's concept, minus those the client's discounts override.

    None when the client's fiscal category defines its own lines for the concept.
    """
    sched = normalized_schedule(schedule)
    charges = _default_rows(pairs, sched).filter(F.col("tax_code").isNull())
    overridden = _client_rows(pairs, sched).select("concept", "client_code", "charge_code").distinct()
    kept = (
        charges.join(_pairs_with_category(pairs, sched), ["concept", "client_code"], "left_anti")
        .join(overridden, ["concept", "client_code", "charge_code"], "left_anti")
    )
    return kept.select(
        "concept", "client_code", "schedule_id", "charge_code", "charge_order", "default_amount"
    )


def concept_taxes(pairs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Default taxes on the charges :func:`concept_charges` keeps for each pair."""
    sched = normalized_schedule(schedule)
    taxes = _default_rows(pairs, sched).filter(F.col("tax_code").isNotNull())
    kept_charges = concept_charges(pairs, schedule).select("concept", "client_code", "charge_code").distinct()
    return (
        taxes.join(kept_charges, _pair_key_condition(taxes, kept_charges, ["charge_code"]), "left_semi")
        .join(_pairs_with_category(pairs, sched), ["concept", "client_code"], "left_anti")
        .select("concept", "client_code", "schedule_id", "charge_code", "tax_code", "tax_order", "rate")
    )


def _pair_key_condition(left: DataFrame, right: DataFrame, extra: list[str]):
    return [left["concept"] == right["concept"], left["client_code"].eqNullSafe(right["client_code"])] + [
        left[c] == right[c] for c in extra
    ]


def fiscal_category_lines(pairs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Charges and taxes the client's fiscal category defines for the concept."""
    sched = normalized_schedule(schedule)
    return _category_rows(pairs, sched).select(
        "concept", "client_code", "schedule_id", "charge_code", "tax_code", "rate"
    )


def client_discounts(pairs: DataFrame, schedule: DataFrame) -> DataFrame:
    """The client's own discount lines for the concept or for all concepts (order 999)."""
    sched = normalized_schedule(schedule)
    return _client_rows(pairs, sched).select(
        "concept",
        "client_code",
        "schedule_id",
        "charge_code",
        F.lit(CLIENT_DISCOUNT_ORDER).alias("charge_order"),
        "default_amount",
        "rate",
        F.coalesce(F.col("rate") > 0, F.lit(False)).alias("calculate"),
    )


def charge_schedule_lookup(pairs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Distinct default charge and tax schedule of each (concept, client) pair.

    Default rows of the concept, or the fiscal category's rows when the
    category defines any, plus the client's own rows; a default charge row
    gives way to a client row of the same charge code.
    """
    sched = normalized_schedule(schedule)
    cols = [
        "concept", "client_code", "schedule_id", "charge_code", "charge_type", "charge_order",
        "tax_code", "tax_type", "rate",
    ]
    with_category = _pairs_with_category(pairs, sched)
    client_rows = _client_rows(pairs, sched)
    overridden = client_rows.select("concept", "client_code", "charge_code").distinct()
    defaults = _default_rows(pairs, sched).join(with_category, ["concept", "client_code"], "left_anti")
    default_charges = defaults.filter(F.col("tax_code").isNull()).join(
        overridden, ["concept", "client_code", "charge_code"], "left_anti"
    )
    default_taxes = defaults.filter(F.col("tax_code").isNotNull())
    union = (
        default_charges.select(*cols)
        .unionByName(default_taxes.select(*cols))
        .unionByName(_category_rows(pairs, sched).select(*cols))
        .unionByName(client_rows.select(*cols))
    )
    return union.filter(F.col("charge_code").isNotNull()).distinct()


# Concept of reservation services that name none.
DEFAULT_CONCEPT = "ASI"
SERVICE_LINE = "struct<source: string, line_ref: bigint, code: string, kind: string, amount: decimal(19,4), parent_code: string>"


def _schedule_per_pair(pairs: DataFrame, schedule: DataFrame) -> DataFrame:
    """The schedule rows of each (concept, client) pair in one array, which the schedule's size bounds."""
    rows = charge_schedule_lookup(pairs, schedule).join(
        normalized_schedule(schedule).select("schedule_id", "default_amount", "auto_calculate"), "schedule_id"
    )
    row = F.struct(
        "schedule_id", "charge_code", "charge_type", "tax_code", "tax_type", "rate", "default_amount", "auto_calculate"
    )
    return rows.groupBy("concept", "client_code").agg(F.collect_list(row).alias("schedule"))


def _service_line(source: str, ref: Column, code: Column, kind: Column, amount: Column, parent: Column) -> Column:
    return F.struct(F.lit(source), ref, code, kind, amount.cast(MONEY), parent).cast(SERVICE_LINE)


def service_charge_lines(
    services: DataFrame, source_charges: DataFrame, schedule: DataFrame, clients: DataFrame
) -> DataFrame:
    """Invoice lines of each service: its source lines if it has any, else fixed and scheduled ones.

    ``services`` carry their booking's ``client_code``. Fixed lines are the fare,
    other taxes and VAT. The charge schedule of the service's concept and client
    adds its charges at their default amount and its taxes, computed from the
    charges they belong to when the schedule says so; it never repeats a fixed
    code. ``parent_code`` names the charge a tax or withholding belongs to.
    """
    line_type = F.trim("line_type")
    own = source_charges.filter(F.col("service_id").isNotNull())
    source = own.join(services.select("service_id"), "service_id", "left_semi").select(
        "service_id",
        F.lit("source").alias("source"),
        F.col("line_id").alias("line_ref"),
        F.upper(F.trim("code")).alias("code"),
        line_kind(line_type).alias("kind"),
        signed(F.col("amount"), line_type).alias("amount"),
        F.when(line_type.isin("3", "4"), F.upper(F.trim("parent_code"))).alias("parent_code"),
    )

    unset = F.when(normalize_kind("kind") == "SRV", F.lit(DEFAULT_CONCEPT))
    lacking = services.join(own.select("service_id"), "service_id", "left_anti").select(
        "service_id", "fare", "other_tax", "vat",
        F.coalesce(norm_code("concept"), unset).alias("concept"), norm_code("client_code").alias("client_code"),
    )
    categories = clients.select(
        norm_code("client_code").alias("client_code"), norm_code("fiscal_category").alias("fiscal_category")
    ).filter(F.col("client_code").isNotNull()).groupBy("client_code").agg(F.min("fiscal_category").alias("fiscal_category"))
    pairs = lacking.select("concept", "client_code").distinct().join(categories, "client_code", "left")
    scheduled = _schedule_per_pair(pairs, schedule).select(
        F.col("concept").alias("s_concept"), F.col("client_code").alias("s_client"), "schedule"
    )
    rows = lacking.join(
        scheduled,
        F.col("concept").eqNullSafe(F.col("s_concept")) & F.col("client_code").eqNullSafe(F.col("s_client")),
        "left",
    )

    none = F.lit(None).cast("string")
    fixed = F.filter(
        F.array(
            *[
                _service_line("fixed", F.lit(0), F.lit(code), F.lit(kind), zero_if_null(value), F.lit(parent))
                for code, kind, value, parent in (
                    ("TAR", "C", "fare", None), ("OTR", "C", "other_tax", None), ("IVA", "I", "vat", "TAR"),
                )
            ]
        ),
        lambda line: (line["code"] == "TAR") | (line["amount"] >= 0),
    )
    entries = F.coalesce("schedule", F.array())
    charges = F.transform(
        F.filter(entries, lambda e: e["tax_code"].isNull() & ~e["charge_code"].isin(*FIXED_CODES)),
        lambda e: _service_line(
            "schedule", e["schedule_id"], e["charge_code"], e["charge_type"],
            F.when(e["charge_type"].isin("D", "R"), -zero_if_null(e["default_amount"])).otherwise(zero_if_null(e["default_amount"])),
            none,
        ),
    )

    def base(entry: Column) -> Column:
        """What the lines of the charge that a tax belongs to come to."""
        parents = F.filter("charged", lambda line: (line["kind"] == "C") & (line["code"] == entry["charge_code"]))
        return F.aggregate(parents, F.lit(0).cast(MONEY), lambda total, line: (total + line["amount"]).cast(MONEY))

    taxes = F.transform(
        F.filter(entries, lambda e: e["tax_code"].isNotNull() & ~e["tax_code"].isin(*FIXED_CODES)),
        lambda e: _service_line(
            "schedule", e["schedule_id"], e["tax_code"], e["tax_type"],
            F.when(
                (e["tax_type"] == "I") & is_true(e["auto_calculate"]), percent_of(base(e), F.coalesce(e["rate"], F.lit(0)))
            ).otherwise(F.lit(0)),
            e["charge_code"],
        ),
    )
    derived = rows.withColumn("charged", F.concat(fixed, charges)).select(
        "service_id", F.inline(F.concat("charged", taxes))
    )
    return source.unionByName(derived)
