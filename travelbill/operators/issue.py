"""Invoice headers, numbering authorisations and gap-free invoice numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from travelbill.functions.codes import is_true, norm_code, norm_text
from travelbill.functions.ranking import rank_within_ranges
from travelbill.operators.feed import branch_offices, implant_offices
from travelbill.sources.schema import MONEY

DEFAULT_BRANCH = "OFP"
SALE_TYPE = "1"
NUMBER_DIGITS = 8


def resolve_header(bookings: DataFrame, offices: DataFrame) -> DataFrame:
    """Billing office, business unit and sale defaults of each booking.

    A blank or unknown branch bills from the default office ``OFP`` without an
    implant. The business unit is the implant's when set, else the branch's.
    """
    branches = branch_offices(offices).select(
        F.col("office_key").alias("branch_key"),
        F.col("office_id").alias("branch_id"),
        norm_text("business_unit").alias("branch_bu"),
    )
    implants = implant_offices(offices).groupBy("office_key").agg(
        F.min_by("office_id", "office_id").alias("implant_id"),
        F.min_by(norm_text("business_unit"), "office_id").alias("implant_bu"),
    ).withColumnRenamed("office_key", "implant_key")
    keyed = bookings.select("booking_id", norm_code("branch").alias("raw_branch"), norm_code("implant").alias("raw_implant"), "fx_rate")
    known = keyed.join(branches.select(F.col("branch_key").alias("raw_branch"), F.lit(True).alias("known")), "raw_branch", "left")
    resolved = known.select(
        "booking_id",
        F.when(is_true("known"), F.col("raw_branch")).otherwise(F.lit(DEFAULT_BRANCH)).alias("branch_key"),
        F.when(is_true("known"), F.col("raw_implant")).alias("implant_key"),
        "fx_rate",
    )
    joined = resolved.join(branches, "branch_key", "left").join(implants, "implant_key", "left")
    rate = F.col("fx_rate").cast(MONEY)
    return joined.select(
        "booking_id",
        "branch_id",
        "implant_id",
        F.coalesce("implant_bu", "branch_bu").alias("business_unit"),
        F.lit(SALE_TYPE).alias("sale_type"),
        F.when(rate.isNull() | (rate == 0), F.lit(1).cast(MONEY)).otherwise(rate).alias("fx_rate"),
    )


def _complete(prefix: str) -> Column:
    return (
        norm_text(F.col(f"{prefix}auth_number")).isNotNull()
        & norm_text(F.col(f"{prefix}auth_text")).isNotNull()
        & F.coalesce(F.col(f"{prefix}auth_first_no") != 0, F.lit(False))
        & F.coalesce(F.col(f"{prefix}auth_last_no") != 0, F.lit(False))
    )


AUTH_FIELDS = ("office_id", "auth_number", "auth_text", "auth_first_no", "auth_last_no", "auth_expires_at", "block_expired", "warn_days")


def resolve_authorization(offices: DataFrame) -> DataFrame:
    """The numbering authorisation that governs each office's invoices.

    An implant served by a fulfilment office uses that office's authorisation
    if complete, else its branch's. Any other office uses its own when it is
    an implant with a complete one, else its fulfilment office's when set and
    complete, else its branch's (a branch: its own). An authorisation is
    complete with number and text present and both bounds non-zero; when the
    chosen one is not, the result fields are null.
    """
    def side(prefix: str) -> DataFrame:
        return offices.select(*[F.col(c).alias(f"{prefix}{c}") for c in AUTH_FIELDS])

    base = offices.select(
        "office_id",
        F.lower(F.trim("level")).alias("level"),
        "branch_id",
        "fulfilment_office_id",
        *[F.col(c).alias(f"o_{c}") for c in AUTH_FIELDS if c != "office_id"],
    )
    joined = (
        base.join(side("f_"), base["fulfilment_office_id"] == F.col("f_office_id"), "left")
        .join(side("b_"), base["branch_id"] == F.col("b_office_id"), "left")
    )
    is_implant = F.col("level") == "implant"
    has_fulfilment = F.col("fulfilment_office_id").isNotNull() & F.col("f_office_id").isNotNull()
    own_branch = F.when(is_implant, F.col("b_office_id")).otherwise(F.col("office_id"))
    own_branch_complete = F.when(is_implant, _complete("b_")).otherwise(_complete("o_"))
    chosen = (
        F.when(is_implant & has_fulfilment, F.when(_complete("f_"), F.col("f_office_id")).otherwise(own_branch))
        .when(is_implant & _complete("o_"), F.col("office_id"))
        .when(has_fulfilment & _complete("f_"), F.col("f_office_id"))
        .otherwise(own_branch)
    )
    chosen_complete = (
        F.when(is_implant & has_fulfilment, _complete("f_") | own_branch_complete)
        .when(is_implant & _complete("o_"), F.lit(True))
        .when(has_fulfilment & _complete("f_"), F.lit(True))
        .otherwise(own_branch_complete)
    )
    picked = joined.select("office_id", chosen.alias("chosen_id"), chosen_complete.alias("complete"))
    fields = side("a_")
    result = picked.join(fields, picked["chosen_id"] == fields["a_office_id"], "left")
    keep = F.coalesce(F.col("complete"), F.lit(False))
    return result.select(
        "office_id",
        F.when(keep, F.col("chosen_id")).alias("auth_office_id"),
        F.when(keep, F.col("a_auth_number")).alias("auth_number"),
        F.when(keep, F.col("a_auth_first_no")).alias("auth_first_no"),
        F.when(keep, F.col("a_auth_last_no")).alias("auth_last_no"),
    )


def invoice_branch(invoices: DataFrame, bookings: DataFrame, offices: DataFrame) -> DataFrame:
    """Branch office of each invoice: its lowest booking's branch, else ``OFP``.

    ``invoices`` has ``invoice_key`` and ``booking_id`` (any number of rows per key).
    """
    firsts = invoices.groupBy("invoice_key").agg(F.min("booking_id").alias("booking_id"))
    branches = branch_offices(offices)
    known = branches.select(F.col("office_key").alias("branch_key"))
    keyed = firsts.join(bookings.select("booking_id", norm_code("branch").alias("branch_key")), "booking_id", "left")
    checked = keyed.join(known.withColumn("known", F.lit(True)), "branch_key", "left").select(
        "invoice_key",
        "booking_id",
        F.when(is_true("known"), F.col("branch_key")).otherwise(F.lit(DEFAULT_BRANCH)).alias("branch_key"),
    )
    office_cols = branches.select(
        F.col("office_key").alias("branch_key"), "office_id", "source", "series", "last_number"
    )
    return checked.join(office_cols, "branch_key", "left")


def number_invoices(invoices: DataFrame, bookings: DataFrame, offices: DataFrame) -> DataFrame:
    """Gap-free numbers continuing each branch office's series.

    Invoices of one office are numbered in invoice-key order after the office's
    last issued number. Ranks are computed per (office, key range) with
    offsets from a running count, the ranges cut by sampling the keys, so one
    busy office does not sit on a single task whatever its keys look like.
    """
    branch = invoice_branch(invoices, bookings, offices)
    ranked = rank_within_ranges(branch, group=["office_id"], order=["invoice_key"], out="invoice_rank")
    number = (F.coalesce("last_number", F.lit(0)) + F.col("invoice_rank")).cast("long")
    return ranked.select(
        "invoice_key",
        "office_id",
        "source",
        "series",
        number.alias("number"),
        F.lpad(number.cast("string"), NUMBER_DIGITS, "0").alias("number_text"),
    )


RANK_BLOCK = 4096  # numbers of one series that meet their free interval together


def free_numbers(numbered: DataFrame, offices: DataFrame, used: DataFrame) -> DataFrame:
    """The gap-free ``numbered`` invoices moved to numbers that are still free.

    The numbers in ``used`` cut those after an office's last one into free intervals.
    An invoice's place in its series tells which interval it falls in, and where. Where
    the office's authorisation names a last number, invoices beyond it get none.
    """
    counters = offices.select(
        "office_id", F.upper(F.trim("source")).alias("source"), F.upper(F.trim("series")).alias("series"),
        F.coalesce("last_number", F.lit(0)).cast("long").alias("last_number"), "auth_last_no",
    )
    taken = counters.join(used, ["source", "series"]).filter(F.col("number") > F.col("last_number")).select(
        "office_id", "last_number", "number"
    )
    order = Window.partitionBy("office_id").orderBy("number")
    # Before the k-th number taken lie (number - last - k) free ones; after it all are k higher.
    holes = taken.withColumn("skipped", F.row_number().over(order)).select(
        "office_id", "skipped", (F.col("number") - F.col("last_number") - F.col("skipped")).alias("free_before"),
        F.lead("number").over(order).alias("next"), "number",
    )
    intervals = holes.filter(F.col("next").isNull() | (F.col("next") > F.col("number") + 1)).withColumn(
        "free_until", F.when(F.col("next").isNotNull(), F.col("free_before") + F.col("next") - F.col("number") - 1)
    )
    closed = intervals.filter("free_until is not null").select(
        "office_id", "skipped", "free_before", "free_until",
        F.explode(F.sequence(F.floor((F.col("free_before") + 1) / RANK_BLOCK), F.floor(F.col("free_until") / RANK_BLOCK))).alias("block"),
    )
    last = intervals.filter("free_until is null").select("office_id", F.col("skipped").alias("all_taken"), F.col("free_before").alias("last_free"))
    ranked = numbered.join(counters.select("office_id", "last_number", "auth_last_no"), "office_id", "left").withColumn(
        "place", F.col("number") - F.coalesce("last_number", F.lit(0))
    ).withColumn("block", F.floor(F.col("place") / RANK_BLOCK))
    inside = [
        ranked["office_id"] == closed["office_id"], ranked["block"] == closed["block"],
        ranked["place"] > closed["free_before"], ranked["place"] <= closed["free_until"],
    ]
    placed = ranked.join(closed, inside, "left").select(ranked["*"], closed["skipped"]).join(last, "office_id", "left")
    beyond = F.when(F.col("place") > F.col("last_free"), F.col("all_taken"))
    number = (F.col("number") + F.coalesce("skipped", beyond, F.lit(0))).cast("long")
    allowed = F.when(~F.coalesce((F.col("auth_last_no") > 0) & (number > F.col("auth_last_no")), F.lit(False)), number)
    return placed.select(
        "invoice_key", "office_id", "source", "series", allowed.alias("number"),
        F.lpad(allowed.cast("string"), NUMBER_DIGITS, "0").alias("number_text"),
    )


def check_header(headers: DataFrame, offices: DataFrame) -> DataFrame:
    """Header violations: an implant not of the invoice's branch, or a blank seller."""
    branches = branch_offices(offices).select(F.col("office_key").alias("branch"), F.col("office_id").alias("branch_office_id"))
    implants = implant_offices(offices).select(
        F.col("office_key").alias("implant"), F.col("branch_id").alias("branch_office_id"), F.lit(True).alias("belongs")
    ).distinct()
    with_branch = headers.join(branches, "branch", "left")
    checked = with_branch.join(implants, ["implant", "branch_office_id"], "left")
    implant_rule = checked.filter(F.col("implant").isNotNull() & ~is_true("belongs")).select(
        "invoice_key", F.lit("implant_branch").alias("rule")
    )
    seller_rule = headers.filter(F.col("seller").isNull()).select("invoice_key", F.lit("seller_blank").alias("rule"))
    return implant_rule.unionByName(seller_rule)


def check_authorization(numbered: DataFrame, offices: DataFrame, as_of: Column) -> DataFrame:
    """Invoices whose governing authorisation expired and forbids use after expiry."""
    auth = resolve_authorization(offices)
    expiry = offices.select(
        F.col("office_id").alias("auth_office_id"), "block_expired", "auth_expires_at"
    )
    joined = numbered.select("invoice_key", "office_id").join(auth, "office_id", "left").join(
        expiry, "auth_office_id", "inner"
    )
    return joined.filter(is_true("block_expired") & (F.col("auth_expires_at") < as_of)).select(
        "invoice_key", "auth_office_id"
    )
