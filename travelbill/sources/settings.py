"""Billing settings: key-value parameter rows turned into one typed object.

Parameters are rows of (id, value) with text values; ``'S'`` means yes. Unknown
ids are ignored and absent ones take their default. The settings are the only
thing a billing run collects to the driver: one row of a few dozen values.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Param:
    ident: int
    kind: str
    default: object


# Parameter ids of the billing job and their defaults.
PARAMS = {
    "enabled": Param(900, "flag", True),
    "wait_seconds": Param(901, "int", 5),
    "branches": Param(902, "list", ()),
    "implants": Param(903, "list", ()),
    "enrolled_only": Param(525, "flag", False),
    "quote_mode": Param(526, "flag", False),
    "group_by_client": Param(445, "flag", False),
    "tickets_per_invoice": Param(446, "int", 10),
    "one_invoice_per_ticket": Param(423, "flag", False),
    "emd_override": Param(451, "flag", False),
    "emd_airlines": Param(452, "list", ()),
    "emd_value": Param(453, "int", 2),
    "use_ticket_nationality": Param(582, "flag", False),
    "issuing_office_rule": Param(373, "flag", False),
    "force_lodge": Param(608, "flag", False),
    "own_fee_method": Param(609, "flag", False),
    "default_service_concept": Param(496, "text", "ASI"),
    "decimals": Param(33, "int", 2),
    "truncate": Param(521, "flag", False),
    "admin_fee_on": Param(192, "flag", False),
    "fallback_vat_rate": Param(389, "int", 19),
    "ticket_cap": Param(444, "int", 9999),
    # Agency-wide administrative fees: domestic one way and return, then
    # international by fare band.
    "fee_one_way": Param(61, "money", None),
    "fee_return": Param(62, "money", None),
    "fee_to_300": Param(67, "money", None),
    "fee_to_500": Param(68, "money", None),
    "fee_to_800": Param(69, "money", None),
    "fee_above": Param(70, "money", None),
}

# Rows every installation starts with: job enabled, 5 seconds between polls,
# no branch and no implant restriction.
SEED_ROWS = ((900, "S"), (901, "5"), (902, ""), (903, ""))


@dataclass(frozen=True)
class Settings:
    """Typed billing settings with their defaults."""

    enabled: bool = True
    wait_seconds: int = 5
    branches: tuple = ()
    implants: tuple = ()
    enrolled_only: bool = False
    quote_mode: bool = False
    group_by_client: bool = False
    tickets_per_invoice: int = 10
    one_invoice_per_ticket: bool = False
    emd_override: bool = False
    emd_airlines: tuple = ()
    emd_value: int = 2
    use_ticket_nationality: bool = False
    issuing_office_rule: bool = False
    force_lodge: bool = False
    own_fee_method: bool = False
    default_service_concept: str = "ASI"
    decimals: int = 2
    truncate: bool = False
    admin_fee_on: bool = False
    fallback_vat_rate: int = 19
    ticket_cap: int = 9999
    fee_one_way: Decimal | None = None
    fee_return: Decimal | None = None
    fee_to_300: Decimal | None = None
    fee_to_500: Decimal | None = None
    fee_to_800: Decimal | None = None
    fee_above: Decimal | None = None

    @classmethod
    def from_values(cls, values: dict[int, str | None]) -> "Settings":
        """Settings from raw text values by parameter id."""
        parsed = {}
        for name, param in PARAMS.items():
            raw = values.get(param.ident)
            parsed[name] = _parse(raw, param)
        return cls(**parsed)


def _parse(raw: str | None, param: Param):
    if raw is None:
        return param.default
    text = raw.strip()
    if param.kind == "flag":
        return text.upper() == "S" if text else param.default
    if param.kind == "int":
        try:
            return int(text)
        except ValueError:
            return param.default
    if param.kind == "money":
        try:
            return Decimal(text)
        except InvalidOperation:
            return param.default
    if param.kind == "list":
        return tuple(part.strip().upper() for part in text.split(",") if part.strip())
    return text or param.default


def settings_frame(rows: DataFrame) -> DataFrame:
    """One row with one text column per known parameter (``p<id>``), null when absent.

    ``rows`` has columns ``setting_id`` and ``value``; when an id repeats the
    greatest value wins, so the result does not depend on row order.
    """
    ids = sorted({p.ident for p in PARAMS.values()})
    known = rows.select(F.col("setting_id").cast("int").alias("id"), F.col("value").cast("string").alias("value")).filter(
        F.col("id").isin(*ids)
    )
    return known.groupBy().pivot("id", ids).agg(F.max("value")).select(
        *[F.col(str(i)).alias(f"p{i}") for i in ids]
    )


def load_settings(rows: DataFrame) -> Settings:
    """Typed settings from parameter rows (collects the single settings row)."""
    row = settings_frame(rows).first()
    values = {} if row is None else {int(k[1:]): v for k, v in row.asDict().items()}
    return Settings.from_values(values)


def seed_missing(target: DataFrame, defaults: DataFrame, key: str = "setting_id") -> DataFrame:
    """``target`` plus the ``defaults`` rows whose key it lacks; existing rows are never changed."""
    missing = defaults.join(target.select(key), key, "left_anti")
    return target.unionByName(missing.select(*target.columns))


def seed_rows(spark) -> DataFrame:
    """The default parameter rows as a DataFrame (``setting_id``, ``value``)."""
    return spark.createDataFrame(list(SEED_ROWS), "setting_id long, value string")


def settings_in_force(rows: DataFrame) -> DataFrame:
    """Every stored parameter row with its value trimmed, plus the default rows that are missing.

    ``is_default`` marks the added ones. A stored row counts even when its value is empty.
    """
    stored = rows.select("setting_id", F.trim("value").alias("value"), F.lit(False).alias("is_default"))
    return seed_missing(stored, seed_rows(rows.sparkSession).withColumn("is_default", F.lit(True)))


__all__ = ["PARAMS", "SEED_ROWS", "Settings", "load_settings", "seed_missing", "seed_rows", "settings_frame",
           "settings_in_force"]
